-- Ten steps of the chain of band and flag.
WITH RECURSIVE used AS (
    SELECT customer_id, current_fiscal_year AS y,
           struct_pack(performance_category, is_currently_active) AS state
    FROM customer_snapshots
    WHERE y <= 2022 AND performance_category IS NOT NULL AND is_currently_active IS NOT NULL
), today AS (
    SELECT state, count(*) FILTER (y = 2022)::DOUBLE AS customers FROM used GROUP BY state
), moves AS (
    SELECT a.state AS source, b.state AS target, count(*) AS n
    FROM used a
    JOIN used b ON b.customer_id = a.customer_id AND b.y = a.y + 1
    GROUP BY ALL
), matrix AS (
    SELECT s.state AS source, t.state AS target,
           coalesce(coalesce(n, 0) / sum(n) OVER (PARTITION BY s.state), (s.state = t.state)::INT)
               AS chance
    FROM today s
    CROSS JOIN today t
    LEFT JOIN moves m ON m.source = s.state AND m.target = t.state
), projected AS (
    SELECT 2022 AS fiscal_year, * FROM today
    UNION ALL
    SELECT fiscal_year + 1, target, sum(customers * chance)
    FROM projected
    JOIN matrix ON source = state
    WHERE fiscal_year < 2032
    GROUP BY ALL
)
SELECT fiscal_year, state.*, customers AS expected_customers
FROM projected
WHERE fiscal_year > 2022
