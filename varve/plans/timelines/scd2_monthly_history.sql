-- The runs of equal state in a dense panel of months.
-- uses: band_ranges
WITH active AS (
    SELECT customer_id, source_system, date_trunc('month', posted_at)::TIMESTAMP AS m,
           coalesce(max(amount), 0) AS score
    FROM customer_postings
    WHERE customer_id IS NOT NULL AND source_system IS NOT NULL
      AND year(posted_at) BETWEEN 1996 AND 2022
    GROUP BY ALL
), spine AS (
    SELECT customer_id, source_system,
           unnest(range(min(m), TIMESTAMP '2023-01-01', INTERVAL 1 MONTH)) AS m
    FROM active
    GROUP BY customer_id, source_system
), numbered AS (
    SELECT s.*, band, s.m = a.m AS is_currently_active,
           s.m - to_months(row_number() OVER (
               PARTITION BY s.customer_id, s.source_system, band, s.m = a.m ORDER BY s.m
           )::INT) AS run
    FROM spine s
    ASOF JOIN active a
        ON a.customer_id = s.customer_id AND a.source_system = s.source_system AND a.m <= s.m
    JOIN band_ranges ON score > low AND score <= high
)
SELECT customer_id, source_system, band AS performance_category, is_currently_active,
       min(m)::DATE AS start_month, max(m)::DATE AS end_month
FROM numbered
GROUP BY customer_id, source_system, band, is_currently_active, run
