-- The snapshots of each year, cubed.
SELECT current_fiscal_year,
       grouping(country_of_origin, source_system, performance_category)::INT AS grouping_level,
       country_of_origin, source_system, performance_category,
       count(*) AS n_customers, count(*) FILTER (is_currently_active) AS n_active,
       avg(years_since_last_activity) AS mean_idle_years
FROM customer_snapshots
GROUP BY current_fiscal_year, CUBE (country_of_origin, source_system, performance_category)
