-- The length of each history.
SELECT customer_id, current_fiscal_year, len(fiscal_data)::INT AS n_elements
FROM customer_snapshots
