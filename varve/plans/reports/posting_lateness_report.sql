-- Late postings and delays per source and year.
WITH postings AS (
    SELECT DISTINCT *, year(received_at) > year(posted_at) AS late,
           (received_at::DATE - posted_at::DATE)::INT AS delay
    FROM customer_postings
    WHERE posted_at IS NOT NULL
)
SELECT source_system, year(posted_at)::INT AS fiscal_year, count(*) AS n_postings,
       count(*) FILTER (late) AS n_late,
       count(DISTINCT customer_id) FILTER (late) AS n_late_customers,
       coalesce(sum(amount) FILTER (late), 0)::DECIMAL(30, 7) AS late_amount,
       list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay_days,
       max(delay) AS max_delay_days
FROM postings
GROUP BY ALL
