-- The spans between the moments at which the belief about a fact's band changes.
-- uses: valid_facts, usable_changes, band_ranges
WITH events AS (
    (
        SELECT DISTINCT ON (customer_id, fiscal_period, changed_at) *
        FROM usable_changes
        ORDER BY change_id DESC
    )
    UNION ALL BY NAME
    FROM valid_facts
), turns AS (
    SELECT customer_id, fiscal_period, changed_at,
           if(change_type = 'delete', 'gone', band) AS belief
    FROM events
    JOIN band_ranges ON coalesce(measure_1, 0) > low AND coalesce(measure_1, 0) <= high
    QUALIFY belief IS DISTINCT FROM lag(belief) OVER (
        PARTITION BY customer_id, fiscal_period ORDER BY changed_at NULLS FIRST
    )
)
SELECT customer_id, fiscal_period,
       (count(*) FILTER (belief <> 'gone') OVER in_time)::INT AS revision,
       belief AS performance_category, changed_at AS known_from,
       lead(changed_at) OVER in_time AS known_to
FROM turns
WINDOW in_time AS (PARTITION BY customer_id, fiscal_period ORDER BY changed_at NULLS FIRST)
QUALIFY belief <> 'gone'
