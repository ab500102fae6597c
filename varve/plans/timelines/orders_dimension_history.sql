-- The runs of equal state in a dense panel of order customers' years.
WITH active AS (
    SELECT o_custkey, year(o_orderdate) AS y,
           max(o_totalprice) FILTER (NOT isnan(o_totalprice)) AS price
    FROM orders
    WHERE o_custkey IS NOT NULL AND y BETWEEN 1995 AND 2001
    GROUP BY ALL
), spine AS (
    SELECT o_custkey, unnest(range(min(y), 2002))::INT AS y FROM active GROUP BY o_custkey
), states AS (
    SELECT s.*, s.y = a.y AS is_currently_active,
           ['bad', 'average', 'good', 'star'][
               1 + len([bound FOR bound IN [200000, 300000, 400000] IF price > bound])
           ] AS performance_category
    FROM spine s
    ASOF JOIN active a ON a.o_custkey = s.o_custkey AND a.y <= s.y
), numbered AS (
    SELECT *, y - row_number() OVER (
        PARTITION BY o_custkey, performance_category, is_currently_active ORDER BY y
    ) AS run
    FROM states
)
SELECT o_custkey, performance_category, is_currently_active,
       min(y) AS start_fiscal_year, max(y) AS end_fiscal_year
FROM numbered
GROUP BY o_custkey, performance_category, is_currently_active, run
