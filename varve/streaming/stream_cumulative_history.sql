-- The final table is the batch merge of the change log, nested per customer.
-- uses: fact_change_merge, band_ranges
WITH nested AS (
    SELECT customer_id, max(fiscal_period) AS last_active,
           arg_max(coalesce(measure_1, 0), fiscal_period) AS score,
           list(
               struct_pack(
                   fiscal_year := fiscal_period, total_count, measure_1, measure_2, measure_3
               )
               ORDER BY fiscal_period
           ) AS fiscal_data
    FROM fact_change_merge
    WHERE fiscal_period BETWEEN 1996 AND 2022
    GROUP BY customer_id
)
SELECT customer_id, fiscal_data, band AS performance_category,
       2022 - last_active AS years_since_last_activity, last_active = 2022 AS is_currently_active
FROM nested
JOIN band_ranges ON score > low AND score <= high
