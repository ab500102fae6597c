-- The valid facts of the series as history elements.
-- uses: valid_facts
SELECT customer_id, fiscal_period,
       struct_pack(fiscal_year := fiscal_period, total_count, measure_1, measure_2, measure_3)
           AS metrics
FROM valid_facts
WHERE fiscal_period BETWEEN 1996 AND 2022
