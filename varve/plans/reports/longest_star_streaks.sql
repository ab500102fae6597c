-- Streaks run from a star year without one before it to the first without one after it.
WITH stars AS (
    SELECT customer_id, current_fiscal_year AS y, country_of_origin
    FROM customer_snapshots
    WHERE performance_category = 'star' AND is_currently_active
), starts AS (
    FROM stars s ANTI JOIN stars o ON o.customer_id = s.customer_id AND o.y = s.y - 1
), ends AS (
    FROM stars s ANTI JOIN stars o ON o.customer_id = s.customer_id AND o.y = s.y + 1
)
SELECT e.country_of_origin,
       row_number() OVER (
           PARTITION BY e.country_of_origin ORDER BY e.y - s.y DESC, e.y DESC, e.customer_id
       )::INT AS place,
       e.customer_id, s.y AS start_fiscal_year, e.y AS end_fiscal_year, e.y - s.y + 1 AS n_years
FROM ends e
ASOF JOIN starts s ON s.customer_id = e.customer_id AND s.y <= e.y
QUALIFY place <= 10
