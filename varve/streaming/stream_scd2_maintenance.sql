-- The final table. Each open version and each snapshot is walked forward for as long as the next
-- year confirms it; a snapshot that an earlier walk passes through starts no version.
-- uses: stored_generation
WITH RECURSIVE stored AS (
    FROM stored_generation WHERE start_fiscal_year <= 2021 AND end_fiscal_year <= 2021
), offered AS (
    SELECT customer_id, performance_category, is_currently_active,
           current_fiscal_year AS start_fiscal_year, current_fiscal_year AS end_fiscal_year
    FROM incoming_snapshots
    WHERE current_fiscal_year BETWEEN 2022 AND 2025
), in_force AS (
    SELECT DISTINCT ON (customer_id) *
    FROM stored
    WHERE end_fiscal_year = 2021
    ORDER BY start_fiscal_year DESC
), walks AS (
    FROM (FROM in_force UNION ALL FROM offered)
    UNION ALL
    SELECT w.* REPLACE (s.end_fiscal_year AS end_fiscal_year)
    FROM walks w
    JOIN offered s ON s.customer_id = w.customer_id AND s.start_fiscal_year = w.end_fiscal_year + 1
    WHERE s.performance_category IS NOT DISTINCT FROM w.performance_category
      AND s.is_currently_active IS NOT DISTINCT FROM w.is_currently_active
), from_the_start AS (
    SELECT DISTINCT ON (customer_id, end_fiscal_year) * FROM walks ORDER BY start_fiscal_year
), longest AS (
    SELECT DISTINCT ON (customer_id, start_fiscal_year) *
    FROM from_the_start
    ORDER BY end_fiscal_year DESC
)
FROM longest
UNION ALL
FROM stored ANTI JOIN in_force USING (customer_id, start_fiscal_year)
