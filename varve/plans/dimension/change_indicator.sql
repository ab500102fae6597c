-- The null-safe change indicator, which a missing year also sets.
-- uses: snapshot_pairs
SELECT * NOT LIKE 'test_%',
       ((test_band OR test_flag OR test_years_apart > 1) IS TRUE)::INT AS change_indicator
FROM snapshot_pairs
