-- The spine with all history elements up to each year.
-- uses: history_elements, entity_period_spine
SELECT s.customer_id, s.fiscal_period,
       coalesce(list(metrics ORDER BY e.fiscal_period) FILTER (e.fiscal_period IS NOT NULL), [])
           AS fiscal_data
FROM entity_period_spine s
LEFT JOIN history_elements e ON e.customer_id = s.customer_id AND e.fiscal_period <= s.fiscal_period
GROUP BY ALL
