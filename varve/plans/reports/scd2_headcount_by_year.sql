-- The versions that cover each year, counted by state.
-- uses: stored_generation
SELECT y::INT AS fiscal_year, performance_category, is_currently_active,
       count(*) AS n_versions, count(DISTINCT customer_id) AS n_customers,
       count(*) FILTER (y = start_fiscal_year) AS n_opened,
       count(*) FILTER (y = end_fiscal_year AND y < 2021) AS n_closed
FROM stored_generation
JOIN range(1996, 2022) AS years(y) ON y BETWEEN start_fiscal_year AND end_fiscal_year
GROUP BY ALL
