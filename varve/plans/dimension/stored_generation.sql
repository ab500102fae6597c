-- The versions stamped 2021, without the stamp.
SELECT * EXCLUDE (current_fiscal_year)
FROM customers_scd
WHERE current_fiscal_year = 2021
