-- The customer years whose state differs between the facts before and after the change log.
-- uses: yearly_states, fact_change_merge, band_ranges
WITH spine AS (
    SELECT customer_id, unnest(range(greatest(min(fiscal_period), 1996), 2023))::INT AS y
    FROM fact_change_merge
    GROUP BY customer_id
), restated AS (
    SELECT s.customer_id, y AS current_fiscal_year, band AS new_category,
           y = f.fiscal_period AS new_active
    FROM spine s
    ASOF LEFT JOIN (FROM fact_change_merge WHERE fiscal_period >= 1996) f
        ON f.customer_id = s.customer_id AND f.fiscal_period <= y
    JOIN band_ranges ON coalesce(measure_1, 0) > low AND coalesce(measure_1, 0) <= high
)
SELECT customer_id, current_fiscal_year AS fiscal_year, performance_category AS old_category,
       is_currently_active AS old_active, new_category, new_active
FROM yearly_states
FULL JOIN restated USING (customer_id, current_fiscal_year)
WHERE old_category IS DISTINCT FROM new_category OR old_active IS DISTINCT FROM new_active
