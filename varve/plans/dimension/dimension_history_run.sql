-- A full rebuild through 2022, which the staged run must equal.
-- uses: yearly_states
WITH numbered AS (
    SELECT *, current_fiscal_year - row_number() OVER (
        PARTITION BY customer_id, performance_category, is_currently_active
        ORDER BY current_fiscal_year
    ) AS run
    FROM yearly_states
)
SELECT customer_id, performance_category, is_currently_active,
       min(current_fiscal_year) AS start_fiscal_year,
       (start_fiscal_year + count(*) - 1)::INT AS end_fiscal_year,
       2022 AS current_fiscal_year
FROM numbered
GROUP BY customer_id, performance_category, is_currently_active, run
