-- The histories without null elements.
SELECT customer_id, current_fiscal_year, [e FOR e IN fiscal_data IF e IS NOT NULL] AS fiscal_data
FROM customer_snapshots
