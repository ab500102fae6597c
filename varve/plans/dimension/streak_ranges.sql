-- The extent of each null-safe streak through 2021.
-- uses: streak_identifier
SELECT DISTINCT customer_id, streak_identifier, performance_category, is_currently_active,
       min(current_fiscal_year) OVER streak AS start_fiscal_year,
       max(current_fiscal_year) OVER streak AS end_fiscal_year
FROM streak_identifier
WHERE current_fiscal_year < 2022
WINDOW streak AS (PARTITION BY customer_id, streak_identifier)
