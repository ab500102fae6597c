-- The twenty greatest rises and falls of each year.
-- uses: valid_facts
WITH moves AS (
    SELECT f.fiscal_period AS fiscal_year, f.customer_id, p.measure_1 AS previous_measure_1,
           f.measure_1, (f.measure_1 - p.measure_1)::DECIMAL(21, 7) AS measure_change
    FROM valid_facts f
    JOIN valid_facts p ON p.customer_id = f.customer_id AND p.fiscal_period = f.fiscal_period - 1
    WHERE f.fiscal_period BETWEEN 1997 AND 2022 AND f.measure_1 <> p.measure_1
)
SELECT fiscal_year, if(measure_change > 0, 'rise', 'fall') AS direction,
       row_number() OVER (
           PARTITION BY fiscal_year, direction ORDER BY abs(measure_change) DESC, customer_id
       )::INT AS place,
       * EXCLUDE (fiscal_year)
FROM moves
QUALIFY place <= 20
