-- Change flags between non-null values.
-- uses: snapshot_pairs
SELECT * NOT LIKE 'test_%',
       test_known_band::INT AS performance_category_change_indicator,
       test_known_flag::INT AS is_currently_active_change_indicator,
       (test_known_band OR test_known_flag)::INT AS change_indicator
FROM snapshot_pairs
