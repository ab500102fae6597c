-- Walks back from every id without a link, one hop at a time. Ids never reached are endless.
WITH RECURSIVE links AS (
    SELECT customer_id, arg_max(merged_into, merge_id) AS target
    FROM customer_merges
    WHERE customer_id <> merged_into
    GROUP BY customer_id
), reached AS (
    SELECT customer_id, target AS surviving_id, 1 AS hops
    FROM links
    WHERE target NOT IN (SELECT customer_id FROM links)
    UNION ALL
    SELECT links.customer_id, surviving_id, hops + 1
    FROM reached
    JOIN links ON links.target = reached.customer_id
)
SELECT customer_id, surviving_id, hops, hops IS NOT NULL AS resolved
FROM links
LEFT JOIN reached USING (customer_id)
