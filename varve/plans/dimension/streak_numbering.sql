-- The changes between non-null values up to each snapshot, and the rows since the last of them.
-- uses: state_change_flags
WITH past AS (
    SELECT s.customer_id, s.current_fiscal_year,
           count(*) FILTER (c.change_indicator = 1) AS streak_identifier,
           coalesce(
               max(c.current_fiscal_year) FILTER (c.change_indicator = 1),
               min(c.current_fiscal_year)
           ) AS streak_start_year,
           list(c.current_fiscal_year) AS years
    FROM customer_snapshots s
    JOIN state_change_flags c
        ON c.customer_id = s.customer_id AND c.current_fiscal_year <= s.current_fiscal_year
    GROUP BY ALL
)
SELECT * EXCLUDE (years), len([y FOR y IN years IF y >= streak_start_year])::INT AS rows_so_far
FROM past
