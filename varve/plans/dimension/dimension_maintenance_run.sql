-- The runs of equal state in the corrected years, the placeholder years and 2022.
-- uses: scd2_apply_corrections, scd2_inferred_members
WITH states AS (
    SELECT customer_id, unnest(generate_series(start_fiscal_year, end_fiscal_year)) AS y,
           performance_category, is_currently_active
    FROM (FROM scd2_apply_corrections UNION ALL BY NAME FROM scd2_inferred_members)
    UNION ALL
    SELECT customer_id, 2022, performance_category, is_currently_active
    FROM incoming_snapshots
    WHERE current_fiscal_year = 2022
)
SELECT customer_id, performance_category, is_currently_active,
       min(y)::INT AS start_fiscal_year, max(y)::INT AS end_fiscal_year, 2022 AS current_fiscal_year
FROM (
    SELECT *, y - row_number() OVER (
        PARTITION BY customer_id, performance_category, is_currently_active ORDER BY y
    ) AS run
    FROM states
)
GROUP BY customer_id, performance_category, is_currently_active, run
