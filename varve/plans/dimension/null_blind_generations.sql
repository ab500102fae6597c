-- Generations 2021 and 2022, each built in full from streaks that overlook nulls and gaps.
-- uses: streak_numbering
SELECT DISTINCT customer_id, performance_category, is_currently_active,
       min(s.current_fiscal_year) OVER version AS start_fiscal_year,
       max(s.current_fiscal_year) OVER version AS end_fiscal_year,
       stamp AS current_fiscal_year
FROM customer_snapshots s
JOIN streak_numbering USING (customer_id, current_fiscal_year)
JOIN (VALUES (2021), (2022)) AS stamps(stamp) ON s.current_fiscal_year <= stamp
WINDOW version AS (
    PARTITION BY stamp, customer_id, streak_start_year, performance_category, is_currently_active
)
