-- The histories as array literals.
SELECT customer_id, current_fiscal_year,
       '{' || array_to_string([
           if(e IS NULL, 'NULL', concat(
               '"(', e.fiscal_year, ',', e.total_count, ',', e.measure_1, ',', e.measure_2, ',',
               e.measure_3, ')"'
           ))
           FOR e IN fiscal_data
       ], ',') || '}' AS history_text
FROM customer_snapshots
