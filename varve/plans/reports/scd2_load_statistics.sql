-- Each year's snapshots against those of the year before.
WITH states AS (
    SELECT customer_id, current_fiscal_year AS y,
           struct_pack(performance_category, is_currently_active) AS state
    FROM customer_snapshots
    WHERE y BETWEEN 1996 AND 2022
), kinds AS (
    SELECT y, CASE
        WHEN before.state IS NULL THEN 'new'
        WHEN now.state IS NULL THEN 'missing'
        WHEN now.state IS DISTINCT FROM before.state THEN 'changed'
        ELSE 'unchanged'
    END AS kind
    FROM states now
    FULL JOIN (SELECT * REPLACE (y + 1 AS y) FROM states) before USING (customer_id, y)
), counts AS (
    SELECT y::INT AS fiscal_year,
           count(*) FILTER (kind = 'new') AS n_new,
           count(*) FILTER (kind = 'unchanged') AS n_unchanged,
           count(*) FILTER (kind = 'changed') AS n_changed,
           count(*) FILTER (kind = 'missing') AS n_missing
    FROM range(1996, 2023) AS years(y)
    LEFT JOIN kinds USING (y)
    GROUP BY y
)
SELECT *, (sum(n_new + n_changed) OVER so_far)::BIGINT AS n_versions,
       (sum(n_missing + n_changed) OVER so_far)::BIGINT AS n_closed
FROM counts
WINDOW so_far AS (ORDER BY fiscal_year)
