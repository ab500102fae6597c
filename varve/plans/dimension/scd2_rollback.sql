-- The extent of each version's years up to 2018.
-- uses: stored_generation
SELECT * REPLACE (least(end_fiscal_year, 2018) AS end_fiscal_year), 2018 AS current_fiscal_year
FROM stored_generation
WHERE start_fiscal_year <= 2018 AND start_fiscal_year <= end_fiscal_year
