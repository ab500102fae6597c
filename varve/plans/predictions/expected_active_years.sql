-- Value iteration, carried on until the discount has made further steps immaterial.
WITH RECURSIVE used AS (
    SELECT customer_id, current_fiscal_year AS y,
           struct_pack(performance_category, idle_years := least(years_since_last_activity, 5))
               AS state
    FROM customer_snapshots
    WHERE y <= 2022 AND performance_category IS NOT NULL AND years_since_last_activity >= 0
), moves AS MATERIALIZED (
    SELECT a.state AS source, b.state AS target,
           count(*) / sum(count(*)) OVER (PARTITION BY a.state) AS chance
    FROM used a
    JOIN used b ON b.customer_id = a.customer_id AND b.y = a.y + 1
    GROUP BY a.state, b.state
), iterated AS (
    SELECT DISTINCT 0 AS step, source AS state, 0::DOUBLE AS value FROM moves
    UNION ALL
    SELECT (SELECT max(step) FROM iterated) + 1, source,
           0.9 * sum(chance * ((target.idle_years = 0)::INT + coalesce(value, 0)))
    FROM moves
    LEFT JOIN iterated ON state = target
    WHERE (SELECT max(step) FROM iterated) < 300
    GROUP BY source
)
SELECT customer_id, state.*, coalesce(value, 0) AS expected_years
FROM (FROM used LEFT JOIN (FROM iterated WHERE step = 300) USING (state))
WHERE y = 2022
