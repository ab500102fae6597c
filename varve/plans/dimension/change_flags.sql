-- Null-safe change flags.
-- uses: snapshot_pairs
SELECT * NOT LIKE 'test_%',
       test_band::INT AS performance_category_change_indicator,
       test_flag::INT AS is_currently_active_change_indicator
FROM snapshot_pairs
