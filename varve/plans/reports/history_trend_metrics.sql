-- Aggregates over the scored elements of each history.
WITH elements AS (
    SELECT customer_id, current_fiscal_year, unnest(fiscal_data, recursive := true),
           generate_subscripts(fiscal_data, 1) AS position
    FROM customer_snapshots
)
SELECT customer_id, current_fiscal_year, count(position)::INT AS n_scores,
       arg_max(measure_1, position)::DOUBLE / nullif(arg_min(measure_1, position), 0)
           AS growth_ratio,
       max(measure_1) AS best_measure,
       first(fiscal_year ORDER BY measure_1 DESC, fiscal_year) AS best_year,
       avg(measure_1) FILTER (current_fiscal_year - fiscal_year IN (0, 1, 2)) AS recent_mean
FROM customer_snapshots
LEFT JOIN (FROM elements WHERE fiscal_year IS NOT NULL AND measure_1 IS NOT NULL)
    USING (customer_id, current_fiscal_year)
GROUP BY ALL
