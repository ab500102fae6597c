-- The cumulative table of the facts that the stored histories tell last, held against those rows.
-- uses: band_ranges
WITH stored AS (
    FROM customer_snapshots WHERE current_fiscal_year BETWEEN 1996 AND 2022
), facts AS (
    SELECT customer_id, e.fiscal_year AS y, arg_max(e, (current_fiscal_year, place)) AS fact
    FROM (
        SELECT *, unnest(fiscal_data) AS e, generate_subscripts(fiscal_data, 1) AS place FROM stored
    )
    WHERE e.fiscal_year BETWEEN 1996 AND 2022
    GROUP BY ALL
), starts AS (
    SELECT customer_id, min(y) AS first_year
    FROM (
        SELECT customer_id, y FROM facts UNION SELECT customer_id, current_fiscal_year FROM stored
    )
    GROUP BY ALL
), histories AS (
    SELECT s.customer_id, n::INT AS this_year,
           coalesce(list(fact ORDER BY y) FILTER (y IS NOT NULL), []) AS history
    FROM starts s
    JOIN range(1996, 2023) AS years(n) ON n >= first_year
    LEFT JOIN facts f ON f.customer_id = s.customer_id AND y <= n
    GROUP BY s.customer_id, n
), rebuilt AS (
    SELECT latest.* REPLACE (
        history AS fiscal_data, band AS performance_category,
        this_year - history[-1].fiscal_year AS years_since_last_activity,
        this_year AS current_fiscal_year, this_year = history[-1].fiscal_year AS is_currently_active
    )
    FROM (
        FROM stored
        QUALIFY current_fiscal_year = max(current_fiscal_year) OVER (PARTITION BY customer_id)
    ) latest
    JOIN histories USING (customer_id)
    JOIN band_ranges
        ON coalesce(history[-1].measure_1, 0) > low AND coalesce(history[-1].measure_1, 0) <= high
)
SELECT r.*,
       CASE
           WHEN s.customer_id IS NULL THEN 'restored'
           WHEN r IS NOT DISTINCT FROM s THEN 'kept'
           ELSE 'rewritten'
       END AS action
FROM rebuilt r
LEFT JOIN stored s
    ON s.customer_id = r.customer_id AND s.current_fiscal_year = r.current_fiscal_year
