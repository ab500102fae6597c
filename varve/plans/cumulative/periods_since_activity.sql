-- The age of each history's last element.
-- uses: latest_metrics
SELECT customer_id, current_fiscal_year,
       current_fiscal_year - fiscal_year AS years_since_last_activity
FROM latest_metrics
