-- The null-safe versions through 2021.
-- uses: streak_ranges
SELECT * EXCLUDE (streak_identifier), 2021 AS current_fiscal_year
FROM streak_ranges
