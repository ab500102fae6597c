-- The dense panel: each customer year with its own fact and the last values known by then.
-- uses: valid_facts, entity_period_spine
SELECT s.customer_id, s.fiscal_period, s.first_fiscal_period,
       own.customer_id IS NOT NULL AS has_fact,
       own.total_count, own.measure_1, own.measure_2, own.measure_3,
       arg_max(past.measure_1, past.fiscal_period) AS known_measure_1,
       arg_max(past.dimension_1, past.fiscal_period) AS known_dimension_1,
       arg_max(past.country_of_origin, past.fiscal_period) AS known_country_of_origin
FROM entity_period_spine s
JOIN valid_facts past ON past.customer_id = s.customer_id AND past.fiscal_period <= s.fiscal_period
LEFT JOIN valid_facts own ON own.customer_id = s.customer_id AND own.fiscal_period = s.fiscal_period
GROUP BY ALL
