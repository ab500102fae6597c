-- Each snapshot beside the customer's nearest earlier one, with what differs between them.
SELECT s.customer_id, s.current_fiscal_year, s.performance_category, s.is_currently_active,
       p.performance_category AS previous_performance_category,
       p.is_currently_active AS previous_is_currently_active,
       s.current_fiscal_year - p.current_fiscal_year AS test_years_apart,
       p.customer_id IS NOT NULL AND s.performance_category IS DISTINCT FROM p.performance_category
           AS test_band,
       p.customer_id IS NOT NULL AND s.is_currently_active IS DISTINCT FROM p.is_currently_active
           AS test_flag,
       (s.performance_category != p.performance_category) IS TRUE AS test_known_band,
       (s.is_currently_active != p.is_currently_active) IS TRUE AS test_known_flag
FROM customer_snapshots s
ASOF LEFT JOIN customer_snapshots p
    ON p.customer_id = s.customer_id AND p.current_fiscal_year < s.current_fiscal_year
