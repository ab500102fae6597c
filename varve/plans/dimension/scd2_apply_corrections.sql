-- The runs of equal state after each covered year has taken its newest correction.
-- uses: scd2_expand_to_years, band_ranges
WITH corrected AS (
    SELECT s.* REPLACE (
        coalesce((
            SELECT arg_max(c.performance_category, correction_id)
            FROM band_corrections c
            JOIN band_ranges ON band = c.performance_category
            WHERE c.customer_id = s.customer_id AND s.fiscal_year BETWEEN from_year AND to_year
        ), s.performance_category) AS performance_category
    )
    FROM scd2_expand_to_years s
), numbered AS (
    SELECT *, fiscal_year - row_number() OVER (
        PARTITION BY customer_id, performance_category, is_currently_active ORDER BY fiscal_year
    ) AS run
    FROM corrected
)
SELECT customer_id, performance_category, is_currently_active,
       min(fiscal_year) AS start_fiscal_year, max(fiscal_year) AS end_fiscal_year
FROM numbered
GROUP BY customer_id, performance_category, is_currently_active, run
