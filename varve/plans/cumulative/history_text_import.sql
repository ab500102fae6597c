-- The array literals as histories. A literal is well-formed if, with each good record replaced by
-- NULL, it is a list of NULLs, and the first two fields of every record fit an integer.
WITH classified AS (
    SELECT DISTINCT *,
           regexp_full_match(
               regexp_replace(
                   history_text,
                   '"\((-?[0-9]{1,10})?,(-?[0-9]{1,10})?(,(-?[0-9]{1,13}(\.[0-9]{1,7})?)?){3}\)"',
                   'NULL', 'g'
               ),
               '\{(NULL(,NULL)*)?\}'
           ) AND len([
               n FOR n IN flatten([
                   split(body, ',')[:2] FOR body IN regexp_extract_all(history_text, '\((.*?)\)', 1)
               ]) IF n <> '' AND try_cast(n AS INT) IS NULL
           ]) = 0 AS ok
    FROM history_dump
)
SELECT customer_id, current_fiscal_year,
       CASE ok WHEN true THEN 'ok' WHEN false THEN 'malformed' ELSE 'missing' END AS status,
       [
           struct_pack(
               fiscal_year := try_cast(f[1] AS INT), total_count := try_cast(f[2] AS INT),
               measure_1 := try_cast(f[3] AS DECIMAL(20, 7)),
               measure_2 := try_cast(f[4] AS DECIMAL(20, 7)),
               measure_3 := try_cast(f[5] AS DECIMAL(20, 7))
           )
           FOR f IN [
               split(body, ',')
               FOR body IN regexp_extract_all(if(ok, history_text, NULL), '\((.*?)\)', 1)
           ]
       ] AS fiscal_data
FROM classified
