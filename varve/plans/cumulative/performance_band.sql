-- The band of each history's last score.
-- uses: latest_metrics, band_ranges
SELECT customer_id, current_fiscal_year, band AS performance_category
FROM latest_metrics
JOIN band_ranges ON coalesce(measure_1, 0) > low AND coalesce(measure_1, 0) <= high
