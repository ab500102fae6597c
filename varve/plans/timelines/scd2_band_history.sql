-- The runs of equal band among the covered years.
-- uses: scd2_expand_to_years
WITH numbered AS (
    SELECT *, fiscal_year - row_number() OVER (
        PARTITION BY customer_id, performance_category ORDER BY fiscal_year
    ) AS run
    FROM scd2_expand_to_years
)
SELECT customer_id, performance_category,
       min(fiscal_year) AS start_fiscal_year, max(fiscal_year) AS end_fiscal_year,
       count(*) FILTER (is_currently_active) AS n_active_years
FROM numbered
GROUP BY customer_id, performance_category, run
