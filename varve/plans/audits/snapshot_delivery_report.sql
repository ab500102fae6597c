-- Each waiting year against the customers known in the year before it.
-- uses: scd2_open_versions, band_ranges
WITH delivered AS (
    SELECT *, current_fiscal_year AS y FROM incoming_snapshots WHERE y BETWEEN 2022 AND 2025
), known AS (
    SELECT customer_id, y, delivered_at FROM delivered
    UNION
    SELECT customer_id, 2021, NULL FROM scd2_open_versions
), entries AS (
    SELECT d.*, true AS arrived, k.y IS NULL AS is_new, d.delivered_at < k.delivered_at AS overtook
    FROM delivered d
    LEFT JOIN known k ON k.customer_id = d.customer_id AND k.y = d.y - 1
    UNION ALL BY NAME
    SELECT k.y + 1 AS y, false AS arrived
    FROM known k
    ANTI JOIN delivered d ON k.customer_id = d.customer_id AND k.y = d.y - 1
    WHERE k.y < 2025
)
SELECT y AS fiscal_year, count(*) FILTER (arrived) AS n_rows, count(*) FILTER (is_new) AS n_new,
       count(*) - n_rows AS n_missing,
       n_rows - count(performance_category || is_currently_active) AS n_null_states,
       count(*) FILTER (performance_category NOT IN (SELECT band FROM band_ranges))
           AS n_unknown_bands,
       count(*) FILTER (overtook) AS n_out_of_order, max(delivered_at) AS last_delivered_at
FROM entries
GROUP BY y
