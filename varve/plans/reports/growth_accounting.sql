-- The status and volume of every customer year, summed.
-- uses: entity_period_spine, valid_facts
SELECT s.fiscal_period AS fiscal_year,
       CASE
           WHEN s.fiscal_period = first_fiscal_period THEN 'new'
           WHEN now.customer_id IS NOT NULL AND before.customer_id IS NOT NULL THEN 'retained'
           WHEN now.customer_id IS NOT NULL THEN 'returned'
           WHEN before.customer_id IS NOT NULL THEN 'lapsed'
           ELSE 'dormant'
       END AS status,
       count(*) AS n_customers,
       sum(coalesce(now.measure_2, 0))::DECIMAL(30, 7) AS volume,
       (volume - sum(coalesce(before.measure_2, 0)))::DECIMAL(30, 7) AS volume_change
FROM entity_period_spine s
LEFT JOIN valid_facts now ON now.customer_id = s.customer_id AND now.fiscal_period = s.fiscal_period
LEFT JOIN valid_facts before
    ON before.customer_id = s.customer_id AND before.fiscal_period = s.fiscal_period - 1
GROUP BY ALL
