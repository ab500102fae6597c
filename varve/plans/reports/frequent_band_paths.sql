-- Every three successive bands in each customer's list of distinct steps.
-- uses: stored_generation
WITH histories AS (
    SELECT customer_id, list(performance_category ORDER BY start_fiscal_year) AS bands
    FROM stored_generation
    WHERE performance_category IS NOT NULL
    GROUP BY customer_id
), routes AS (
    SELECT customer_id, [band FOR band, i IN bands IF i = 1 OR band <> bands[i - 1]] AS steps
    FROM histories
)
SELECT steps[i] AS first_category, steps[i + 1] AS second_category, steps[i + 2] AS third_category,
       count(*) AS n_paths, count(DISTINCT customer_id) AS n_customers
FROM (SELECT *, unnest(range(1, len(steps) - 1)) AS i FROM routes)
GROUP BY ALL
