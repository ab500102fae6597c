-- The ledger per customer and year, in the columns and types of the fact table.
-- uses: ledger_years
SELECT * REPLACE (
           try_cast(total_count AS INT) AS total_count,
           try_cast(measure_2 AS DECIMAL(20, 7)) AS measure_2
       ),
       NULL::TEXT AS registration_year, NULL::TEXT AS registration_round,
       NULL::TEXT AS registration_number
FROM ledger_years
