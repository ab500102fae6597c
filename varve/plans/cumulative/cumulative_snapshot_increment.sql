-- The snapshots of 2023: customers with a fact that year, and the idle rest.
-- uses: valid_facts
WITH stored AS (
    SELECT * REPLACE (coalesce(fiscal_data, []) AS fiscal_data)
    FROM customer_snapshots
    WHERE current_fiscal_year = 2022
), arrived AS (
    FROM valid_facts WHERE fiscal_period = 2023
), attributes AS (
    SELECT customer_id, max(COLUMNS('^(dimension|source|country|registration)_'))
    FROM (FROM stored UNION ALL BY NAME FROM arrived)
    GROUP BY customer_id
), states AS (
    SELECT customer_id,
           list_append(
               fiscal_data,
               struct_pack(fiscal_year := 2023, total_count, measure_1, measure_2, measure_3)
           ) AS fiscal_data,
           ['bad', 'average', 'good', 'star'][1 + len([b FOR b IN [10, 15, 20] IF measure_1 > b])]
               AS performance_category,
           0 AS years_since_last_activity, 2023 AS current_fiscal_year, true AS is_currently_active
    FROM arrived
    LEFT JOIN stored USING (customer_id)
    UNION ALL
    SELECT customer_id, fiscal_data, performance_category, years_since_last_activity + 1, 2023,
           if(len(fiscal_data) > 0, false, NULL)
    FROM stored
    ANTI JOIN arrived USING (customer_id)
)
FROM attributes
JOIN states USING (customer_id)
