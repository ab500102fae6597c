-- The runs of equal state and country among the covered years.
-- uses: scd2_expand_to_years
WITH countries AS (
    SELECT DISTINCT ON (customer_id, y) customer_id, year(posted_at) AS y, country_of_origin
    FROM customer_postings
    WHERE posted_at IS NOT NULL AND country_of_origin IS NOT NULL
    ORDER BY posted_at DESC, posting_id DESC
), numbered AS (
    SELECT s.*, country_of_origin, fiscal_year - row_number() OVER (
        PARTITION BY s.customer_id, performance_category, is_currently_active, country_of_origin
        ORDER BY fiscal_year
    ) AS run
    FROM scd2_expand_to_years s
    ASOF LEFT JOIN countries c ON c.customer_id = s.customer_id AND y <= fiscal_year
)
SELECT customer_id, performance_category, is_currently_active, country_of_origin,
       min(fiscal_year) AS start_fiscal_year, max(fiscal_year) AS end_fiscal_year
FROM numbered
GROUP BY customer_id, performance_category, is_currently_active, country_of_origin, run
