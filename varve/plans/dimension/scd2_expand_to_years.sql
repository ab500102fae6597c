-- The latest-starting version that covers each customer year.
-- uses: stored_generation
SELECT customer_id, y::INT AS fiscal_year, performance_category, is_currently_active,
       start_fiscal_year, count(*) OVER covering AS n_covering
FROM stored_generation
JOIN range(1996, 2022) AS years(y) ON y BETWEEN start_fiscal_year AND end_fiscal_year
WINDOW covering AS (PARTITION BY customer_id, y)
QUALIFY start_fiscal_year = max(start_fiscal_year) OVER covering
