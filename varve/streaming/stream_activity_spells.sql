-- A posting belongs to the latest moment that follows more than ninety silent days.
WITH postings AS (
    SELECT DISTINCT * FROM customer_postings WHERE customer_id IS NOT NULL AND posted_at IS NOT NULL
), starts AS (
    SELECT customer_id, posted_at AS first_posted_at
    FROM postings
    WINDOW in_time AS (PARTITION BY customer_id ORDER BY posted_at)
    QUALIFY (posted_at <= lag(posted_at) OVER in_time + INTERVAL 90 DAYS) IS NOT TRUE
)
SELECT p.customer_id, first_posted_at, max(posted_at) AS last_posted_at, count(*) AS n_postings,
       coalesce(sum(amount), 0)::DECIMAL(30, 7) AS total_amount
FROM postings p
ASOF JOIN starts s ON s.customer_id = p.customer_id AND first_posted_at <= posted_at
GROUP BY ALL
