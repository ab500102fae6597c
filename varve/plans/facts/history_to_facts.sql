-- Every year of the nested histories, as it was last told.
WITH elements AS (
    SELECT customer_id, current_fiscal_year, unnest(fiscal_data) AS e,
           generate_subscripts(fiscal_data, 1) AS position
    FROM customer_snapshots
)
SELECT customer_id, e.fiscal_year AS fiscal_period,
       e.total_count, e.measure_1, e.measure_2, e.measure_3,
       min(current_fiscal_year) OVER tellings AS first_seen_year,
       count(DISTINCT e::VARCHAR) OVER tellings AS n_variants
FROM elements
WHERE e.fiscal_year IS NOT NULL
WINDOW tellings AS (PARTITION BY customer_id, e.fiscal_year)
QUALIFY row_number() OVER (tellings ORDER BY current_fiscal_year DESC, position DESC) = 1
