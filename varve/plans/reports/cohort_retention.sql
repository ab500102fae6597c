-- Each cohort's active share in each year since its first.
WITH customers AS (
    SELECT min(fiscal_period) AS cohort_year, list(fiscal_period) AS active_years
    FROM customer_fiscal_periods
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT cohort_year, y::INT AS fiscal_year, count(*) AS cohort_size,
       count(*) FILTER (list_contains(active_years, y)) AS n_active,
       n_active / cohort_size AS retention
FROM customers
JOIN range(1996, 2023) AS years(y) ON cohort_year BETWEEN 1996 AND y
GROUP BY cohort_year, y
