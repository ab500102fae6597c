-- The stored snapshots before 2022.
FROM customer_snapshots
WHERE current_fiscal_year < 2022
