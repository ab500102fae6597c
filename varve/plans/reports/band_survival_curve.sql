-- The product-limit estimate per state.
-- uses: stored_generation
WITH spells AS (
    SELECT *, end_fiscal_year - start_fiscal_year + 1 AS lasted
    FROM stored_generation
    WHERE start_fiscal_year >= 1996 AND end_fiscal_year BETWEEN start_fiscal_year AND 2021
), counts AS (
    SELECT performance_category, is_currently_active, duration_years,
           count(*) FILTER (lasted >= duration_years) AS n_at_risk,
           count(*) FILTER (lasted = duration_years AND end_fiscal_year < 2021) AS n_ended,
           count(*) FILTER (lasted = duration_years AND end_fiscal_year = 2021) AS n_censored
    FROM (
        SELECT DISTINCT performance_category, is_currently_active, lasted AS duration_years
        FROM spells
    )
    JOIN spells USING (performance_category, is_currently_active)
    GROUP BY ALL
)
SELECT *, product(1 - n_ended / n_at_risk) OVER (
    PARTITION BY performance_category, is_currently_active ORDER BY duration_years
) AS survival
FROM counts
