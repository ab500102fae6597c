-- The runs of equal state among the covered years.
-- uses: scd2_expand_to_years
WITH numbered AS (
    SELECT *, fiscal_year - row_number() OVER (
        PARTITION BY customer_id, performance_category, is_currently_active ORDER BY fiscal_year
    ) AS run
    FROM scd2_expand_to_years
)
SELECT customer_id, performance_category, is_currently_active,
       min(fiscal_year) AS start_fiscal_year, max(fiscal_year) AS end_fiscal_year,
       2021 AS current_fiscal_year
FROM numbered
GROUP BY customer_id, performance_category, is_currently_active, run
