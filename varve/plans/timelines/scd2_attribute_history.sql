-- The facts at which a last reported attribute changes.
-- uses: valid_facts
WITH facts AS (
    FROM valid_facts WHERE fiscal_period BETWEEN 1996 AND 2022
), held AS (
    SELECT f.customer_id, f.fiscal_period,
           [
               arg_max(p.dimension_1, p.fiscal_period), arg_max(p.source_system, p.fiscal_period),
               arg_max(p.country_of_origin, p.fiscal_period)
           ] AS now
    FROM facts f
    JOIN facts p ON p.customer_id = f.customer_id AND p.fiscal_period <= f.fiscal_period
    GROUP BY ALL
), compared AS (
    SELECT *, lag(now) OVER (PARTITION BY customer_id ORDER BY fiscal_period) AS before FROM held
)
SELECT customer_id, now[1] AS dimension_1, now[2] AS source_system, now[3] AS country_of_origin,
       fiscal_period AS start_fiscal_year,
       lead(fiscal_period - 1, 1, 2022) OVER (PARTITION BY customer_id ORDER BY fiscal_period)
           AS end_fiscal_year,
       [
           ['dimension_1', 'source_system', 'country_of_origin'][i] FOR i IN [1, 2, 3]
           IF before IS NOT NULL AND now[i] IS DISTINCT FROM before[i]
       ] AS changed_attributes
FROM compared
WHERE now IS DISTINCT FROM before
