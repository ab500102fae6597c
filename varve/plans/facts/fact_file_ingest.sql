-- Every line with its verdict, and its typed values if it is good.
WITH raw AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS fields
    FROM fact_file_lines
), unquoted AS (
    SELECT *,
           [nullif(if(x[1] = '"', replace(x[2:-2], '""', '"'), x), '') FOR x IN fields] AS v
    FROM raw
), classified AS (
    SELECT *,
           CASE
               WHEN line_text = 'customer_id,fiscal_period,total_count,measure_1,measure_2,'
                   || 'measure_3,dimension_1,source_system,country_of_origin,registration_year,'
                   || 'registration_round,registration_number' THEN 'header'
               WHEN len(fields) <> 12 OR array_to_string(fields, ',') <> line_text THEN 'malformed'
               WHEN len([x FOR x IN v[2:3] IF NOT regexp_full_match(x, '-?[0-9]{1,9}')])
                   + len([
                       x FOR x IN v[4:6] IF NOT regexp_full_match(x, '-?[0-9]{1,13}(\.[0-9]{1,7})?')
                   ]) > 0 THEN 'bad_number'
               WHEN v[1] IS NULL OR v[2] IS NULL THEN 'missing_key'
               ELSE 'ok'
           END AS status,
           if(status = 'ok', v, NULL) AS ok
    FROM unquoted
)
SELECT line_id, file_name, line_number, status,
       ok[1] AS customer_id, ok[2]::INT AS fiscal_period, ok[3]::INT AS total_count,
       ok[4]::DECIMAL(20, 7) AS measure_1, ok[5]::DECIMAL(20, 7) AS measure_2,
       ok[6]::DECIMAL(20, 7) AS measure_3,
       ok[7] AS dimension_1, ok[8] AS source_system, ok[9] AS country_of_origin,
       ok[10] AS registration_year, ok[11] AS registration_round, ok[12] AS registration_number
FROM classified
