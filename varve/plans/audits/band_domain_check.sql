-- The labels that are no band, per table.
-- uses: band_ranges
SELECT table_name, label, count(*) AS n_rows
FROM (
    SELECT 'customer_snapshots', performance_category FROM customer_snapshots
    UNION ALL SELECT 'customers_scd', performance_category FROM customers_scd
    UNION ALL SELECT 'incoming_snapshots', performance_category FROM incoming_snapshots
    UNION ALL SELECT 'band_corrections', performance_category FROM band_corrections
) AS found(table_name, label)
WHERE label NOT IN (SELECT band FROM band_ranges)
GROUP BY ALL
