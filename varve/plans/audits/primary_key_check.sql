-- The null and repeated fact keys.
SELECT customer_id, fiscal_period, count(*) AS n_rows, count(DISTINCT f) AS n_distinct_rows,
       CASE
           WHEN customer_id IS NULL OR fiscal_period IS NULL THEN 'null_key'
           WHEN n_distinct_rows > 1 THEN 'conflict'
           ELSE 'repeat'
       END AS problem
FROM customer_fiscal_periods f
GROUP BY customer_id, fiscal_period
HAVING n_rows > 1 OR problem = 'null_key'
