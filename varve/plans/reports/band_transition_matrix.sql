-- The moves between bands in consecutive years.
-- uses: snapshot_pairs
SELECT current_fiscal_year AS fiscal_year, previous_performance_category AS from_category,
       performance_category AS to_category, count(*) AS n_customers,
       count(*) / sum(count(*)) OVER (PARTITION BY fiscal_year, from_category) AS share
FROM snapshot_pairs
WHERE test_years_apart = 1 AND from_category IS NOT NULL AND to_category IS NOT NULL
GROUP BY fiscal_year, from_category, to_category
