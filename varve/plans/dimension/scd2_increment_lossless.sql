-- Generation 2022 with every stored version kept.
-- uses: stored_generation
WITH stored AS (
    FROM stored_generation WHERE start_fiscal_year <= 2021
), offered AS (
    FROM incoming_snapshots WHERE current_fiscal_year = 2022
), confirmed AS (
    SELECT customer_id, start_fiscal_year, 'extended' AS action
    FROM (
        SELECT DISTINCT ON (customer_id) *
        FROM stored
        WHERE end_fiscal_year = 2021
        ORDER BY start_fiscal_year DESC
    ) v
    JOIN offered s USING (customer_id)
    WHERE s.performance_category IS NOT DISTINCT FROM v.performance_category
      AND s.is_currently_active IS NOT DISTINCT FROM v.is_currently_active
)
SELECT stored.* REPLACE (if(action IS NULL, end_fiscal_year, 2022) AS end_fiscal_year),
       2022 AS current_fiscal_year, coalesce(action, 'kept') AS action
FROM stored
LEFT JOIN confirmed USING (customer_id, start_fiscal_year)
UNION ALL
SELECT customer_id, performance_category, is_currently_active, 2022, 2022, 2022, 'inserted'
FROM offered
ANTI JOIN confirmed USING (customer_id)
