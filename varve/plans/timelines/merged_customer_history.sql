-- The runs of equal state in a dense panel of the pooled facts.
-- uses: valid_facts, surviving_customer_ids, band_ranges
WITH active AS (
    SELECT coalesce(surviving_id, customer_id) AS id, fiscal_period AS y,
           coalesce(max(measure_1), 0) AS score
    FROM valid_facts
    LEFT JOIN surviving_customer_ids USING (customer_id)
    WHERE y BETWEEN 1996 AND 2022
    GROUP BY ALL
), spine AS (
    SELECT id, unnest(range(min(y), 2023))::INT AS y FROM active GROUP BY id
), numbered AS (
    SELECT s.*, band, s.y = a.y AS is_currently_active,
           s.y - row_number() OVER (PARTITION BY s.id, band, s.y = a.y ORDER BY s.y) AS run
    FROM spine s
    ASOF JOIN active a ON a.id = s.id AND a.y <= s.y
    JOIN band_ranges ON score > low AND score <= high
)
SELECT id AS customer_id, band AS performance_category, is_currently_active,
       min(y) AS start_fiscal_year, max(y) AS end_fiscal_year
FROM numbered
GROUP BY id, band, is_currently_active, run
