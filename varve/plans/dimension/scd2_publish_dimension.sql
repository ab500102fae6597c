-- The sound versions in reporting form.
-- uses: stored_generation
SELECT sha256(start_fiscal_year || ':' || customer_id) AS version_key,
       customer_id, start_fiscal_year,
       (row_number() OVER oldest_first)::INT AS version_number,
       performance_category, is_currently_active,
       lead(performance_category) OVER newest_first AS previous_category,
       first_value(performance_category) OVER newest_first AS latest_category,
       make_date(start_fiscal_year, 1, 1) AS valid_from,
       make_date(end_fiscal_year, 12, 31) AS valid_to,
       row_number() OVER newest_first = 1 AND end_fiscal_year = 2021 AS is_current
FROM stored_generation
WHERE start_fiscal_year >= 1996 AND end_fiscal_year BETWEEN start_fiscal_year AND 2021
WINDOW oldest_first AS (PARTITION BY customer_id ORDER BY start_fiscal_year),
       newest_first AS (PARTITION BY customer_id ORDER BY start_fiscal_year DESC)
