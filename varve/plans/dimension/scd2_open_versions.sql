-- The versions in force in 2021.
-- uses: stored_generation
SELECT *, end_fiscal_year AS current_fiscal_year
FROM stored_generation
WHERE end_fiscal_year = 2021
