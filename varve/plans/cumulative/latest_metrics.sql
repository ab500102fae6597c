-- The fields of each history's last element.
SELECT customer_id, current_fiscal_year, unnest(fiscal_data[-1])
FROM customer_snapshots
