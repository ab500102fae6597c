-- A dense panel of states under each scheme, counted by band.
-- uses: valid_facts
WITH facts AS (
    FROM valid_facts WHERE fiscal_period BETWEEN 1996 AND 2022
), spine AS (
    SELECT customer_id, unnest(range(min(fiscal_period), 2023)) AS y FROM facts GROUP BY customer_id
), states AS (
    SELECT scheme_name, s.customer_id, y, y = fiscal_period AS active,
           coalesce(['star', 'good', 'average'][list_position(
               [measure_1 > star_above, measure_1 > good_above, measure_1 > average_above], true
           )], 'bad') AS band
    FROM band_schemes, spine s
    ASOF JOIN facts f ON f.customer_id = s.customer_id AND fiscal_period <= y
), numbered AS (
    SELECT *,
           y - rank() OVER (PARTITION BY scheme_name, customer_id, band, active ORDER BY y) AS run
    FROM states
)
SELECT scheme_name, band AS performance_category, count(*) AS n_customer_years,
       count(DISTINCT (customer_id, active, run)) AS n_versions,
       count(*) FILTER (y = 2022) AS n_customers_2022
FROM numbered
GROUP BY ALL
