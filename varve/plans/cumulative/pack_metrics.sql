-- The spine with the history element of each active year.
-- uses: history_elements, entity_period_spine
SELECT customer_id, fiscal_period, metrics
FROM entity_period_spine
LEFT JOIN history_elements USING (customer_id, fiscal_period)
