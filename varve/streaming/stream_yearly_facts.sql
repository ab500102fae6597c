-- The final table is the batch roll-up of the ledger, with the band.
-- uses: ledger_years, band_ranges
SELECT customer_id, fiscal_period, total_count, measure_1, measure_2, measure_3,
       band AS performance_category
FROM ledger_years
JOIN band_ranges ON coalesce(measure_1, 0) > low AND coalesce(measure_1, 0) <= high
