-- The runs of equal country among each customer's postings.
WITH counted AS (
    SELECT DISTINCT ON (customer_id, posted_at) customer_id, posted_at, country_of_origin
    FROM customer_postings
    WHERE customer_id IS NOT NULL AND posted_at IS NOT NULL AND country_of_origin IS NOT NULL
    ORDER BY posting_id DESC
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY posted_at)
        - row_number() OVER (PARTITION BY customer_id, country_of_origin ORDER BY posted_at) AS run
    FROM counted
), runs AS (
    SELECT customer_id, country_of_origin, min(posted_at) AS valid_from, count(*) AS n_postings
    FROM numbered
    GROUP BY customer_id, country_of_origin, run
)
SELECT customer_id, row_number() OVER in_time AS version_number, country_of_origin, valid_from,
       lead(valid_from) OVER in_time AS valid_to, valid_to IS NULL AS is_current, n_postings
FROM runs
WINDOW in_time AS (PARTITION BY customer_id ORDER BY valid_from)
