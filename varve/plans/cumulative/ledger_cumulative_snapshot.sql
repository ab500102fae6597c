-- The yearly roll-up of the ledger, nested per customer as of 2022.
-- uses: ledger_years, band_ranges
WITH nested AS (
    SELECT customer_id, max(COLUMNS('^(dimension|source|country)_')),
           coalesce(list(
               struct_pack(
                   fiscal_year := fiscal_period, total_count, measure_1, measure_2, measure_3
               )
               ORDER BY fiscal_period
           ) FILTER (fiscal_period BETWEEN 1996 AND 2022), []) AS fiscal_data
    FROM ledger_years
    GROUP BY customer_id
    HAVING min(fiscal_period) <= 2022
)
SELECT nested.*, band AS performance_category,
       2022 - fiscal_data[-1].fiscal_year AS years_since_last_activity, 2022 AS current_fiscal_year,
       years_since_last_activity = 0 AS is_currently_active
FROM nested
JOIN band_ranges
    ON coalesce(fiscal_data[-1].measure_1, 0) > low
   AND coalesce(fiscal_data[-1].measure_1, 0) <= high
