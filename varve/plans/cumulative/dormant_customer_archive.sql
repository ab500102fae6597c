-- Each snapshot with its customer's last active year, and the table that it belongs in.
WITH customers AS (
    SELECT customer_id, max(list_max([e.fiscal_year FOR e IN fiscal_data])) AS last_active_year,
           min(current_fiscal_year) AS first_year
    FROM customer_snapshots
    GROUP BY customer_id
)
SELECT s.*, last_active_year,
       CASE
           WHEN coalesce(last_active_year, first_year) <= 2012 AND NOT EXISTS (
               FROM customer_fiscal_periods f
               WHERE f.customer_id = s.customer_id AND fiscal_period = 2023
           ) THEN 'archive'
           ELSE 'live'
       END AS destination
FROM customer_snapshots s
JOIN customers USING (customer_id)
