-- Whether each history's last element is of the snapshot's year.
-- uses: latest_metrics
SELECT customer_id, current_fiscal_year, current_fiscal_year = fiscal_year AS is_currently_active
FROM latest_metrics
