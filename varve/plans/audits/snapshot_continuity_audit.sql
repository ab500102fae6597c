-- Gaps, early ends and rewritten histories.
WITH snapshots AS (
    SELECT customer_id, current_fiscal_year, coalesce(fiscal_data, []) AS history
    FROM customer_snapshots
), pairs AS (
    SELECT s.*, p.history AS earlier, s.current_fiscal_year - p.current_fiscal_year - 1 AS skipped
    FROM snapshots s
    ASOF JOIN snapshots p
        ON p.customer_id = s.customer_id AND p.current_fiscal_year < s.current_fiscal_year
)
SELECT customer_id, current_fiscal_year, 'gap_before' AS problem, skipped AS missing_years
FROM pairs
WHERE skipped > 0
UNION ALL
SELECT customer_id, current_fiscal_year, 'history_rewritten', 0
FROM pairs
WHERE history[1:len(earlier)]::VARCHAR <> earlier::VARCHAR
UNION ALL
SELECT customer_id, max(current_fiscal_year) AS last_year, 'ends_early', 2022 - last_year
FROM snapshots
GROUP BY customer_id
HAVING last_year < 2022
