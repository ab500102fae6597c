-- Taking over generation 2021 changes no row.
-- uses: stored_generation
SELECT *, 2021 AS current_fiscal_year
FROM stored_generation
