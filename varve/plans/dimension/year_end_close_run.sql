-- The runs of equal state in the stored snapshots and those of 2023.
-- uses: cumulative_snapshot_increment
WITH states AS (
    SELECT customer_id, current_fiscal_year::BIGINT AS y, performance_category, is_currently_active
    FROM (
        FROM customer_snapshots WHERE current_fiscal_year <= 2022
        UNION ALL BY NAME
        FROM cumulative_snapshot_increment
    )
)
SELECT customer_id, performance_category, is_currently_active,
       min(y)::INT AS start_fiscal_year, max(y)::INT AS end_fiscal_year, 2023 AS current_fiscal_year
FROM (
    SELECT *, y - row_number() OVER (
        PARTITION BY customer_id, performance_category, is_currently_active ORDER BY y
    ) AS run
    FROM states
)
GROUP BY customer_id, performance_category, is_currently_active, run
