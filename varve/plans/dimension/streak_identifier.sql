-- The number of null-safe changes up to each snapshot.
-- uses: change_indicator
SELECT s.customer_id, s.current_fiscal_year, s.performance_category, s.is_currently_active,
       count(*) FILTER (c.change_indicator = 1) AS streak_identifier
FROM customer_snapshots s
JOIN change_indicator c
    ON c.customer_id = s.customer_id AND c.current_fiscal_year <= s.current_fiscal_year
GROUP BY ALL
