-- Generation 2025, by recursion over the generations. A snapshot takes the start of the version
-- that it confirms, and so replaces it.
WITH RECURSIVE generations AS (
    FROM customers_scd WHERE current_fiscal_year = 2021 AND start_fiscal_year <= 2021
    UNION ALL
    (
        WITH carried AS (
            SELECT * REPLACE (current_fiscal_year + 1 AS current_fiscal_year)
            FROM generations
            WHERE current_fiscal_year < 2025
        ), in_force AS (
            FROM carried
            WHERE end_fiscal_year = current_fiscal_year - 1
            QUALIFY start_fiscal_year = max(start_fiscal_year) OVER (PARTITION BY customer_id)
        ), offered AS (
            SELECT s.customer_id, s.performance_category, s.is_currently_active,
                   coalesce(v.start_fiscal_year, s.current_fiscal_year) AS start_fiscal_year,
                   s.current_fiscal_year AS end_fiscal_year, s.current_fiscal_year
            FROM incoming_snapshots s
            LEFT JOIN in_force v
                ON v.customer_id = s.customer_id
               AND v.performance_category IS NOT DISTINCT FROM s.performance_category
               AND v.is_currently_active IS NOT DISTINCT FROM s.is_currently_active
            WHERE s.current_fiscal_year IN (SELECT current_fiscal_year FROM carried)
        )
        FROM offered
        UNION ALL
        FROM carried ANTI JOIN offered USING (customer_id, start_fiscal_year)
    )
)
FROM generations
WHERE current_fiscal_year = 2025
