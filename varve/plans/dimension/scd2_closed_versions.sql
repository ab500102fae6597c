-- The versions that ended by 2020.
-- uses: stored_generation
FROM stored_generation
WHERE end_fiscal_year <= 2020
