-- The versions that only the increment, or only the rebuild, has.
-- uses: null_blind_generations, snapshot_at_period
WITH before AS (
    SELECT * EXCLUDE (current_fiscal_year)
    FROM null_blind_generations
    WHERE current_fiscal_year = 2021
), rebuilt AS (
    SELECT * EXCLUDE (current_fiscal_year)
    FROM null_blind_generations
    WHERE current_fiscal_year = 2022
), verdicts AS (
    SELECT s.*, v.start_fiscal_year,
           s.performance_category = v.performance_category
               AND s.is_currently_active = v.is_currently_active AS same
    FROM snapshot_at_period s
    LEFT JOIN before v ON v.customer_id = s.customer_id AND v.end_fiscal_year = 2021
), advanced AS (
    SELECT v.* REPLACE (if(same, 2022, end_fiscal_year) AS end_fiscal_year)
    FROM before v
    LEFT JOIN verdicts USING (customer_id, start_fiscal_year)
    WHERE end_fiscal_year < 2021 OR same IS NOT NULL
    UNION ALL
    SELECT customer_id, performance_category, is_currently_active, 2022, 2022
    FROM verdicts
    WHERE start_fiscal_year IS NULL OR NOT same
)
SELECT *, 'increment' AS found_in FROM (FROM advanced EXCEPT FROM rebuilt)
UNION ALL
SELECT *, 'rebuild' FROM (FROM rebuilt EXCEPT FROM advanced)
