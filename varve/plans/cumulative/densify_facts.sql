-- The spine with the measures of its active years.
-- uses: valid_facts, entity_period_spine
SELECT customer_id, fiscal_period, first_fiscal_period, total_count, measure_1, measure_2, measure_3
FROM entity_period_spine
LEFT JOIN valid_facts USING (customer_id, fiscal_period)
