-- Each customer's active dates up to the end of 2022.
WITH days AS (
    SELECT DISTINCT customer_id, posted_at::DATE AS d, DATE '2022-12-31' - d AS age
    FROM customer_postings
    WHERE customer_id IS NOT NULL AND age >= 0
)
SELECT customer_id, list(d ORDER BY d) AS active_dates, min(age)::INT AS days_since_last_activity,
       sum(if(age < 32, 2 ** least(age, 32), 0))::BIGINT AS activity_bits,
       bool_or(age < 7) AS active_last_7, bool_or(age < 30) AS active_last_30
FROM days
GROUP BY customer_id
