-- The snapshots that disagree with what their history implies.
-- uses: performance_band, periods_since_activity
SELECT customer_id, current_fiscal_year, b.performance_category AS expected_category,
       r.years_since_last_activity AS expected_years_since,
       expected_years_since = 0 AS expected_active,
       s.performance_category IS DISTINCT FROM expected_category AS category_wrong,
       s.years_since_last_activity IS DISTINCT FROM expected_years_since AS years_since_wrong,
       s.is_currently_active IS DISTINCT FROM expected_active AS active_wrong
FROM customer_snapshots s
JOIN performance_band b USING (customer_id, current_fiscal_year)
JOIN periods_since_activity r USING (customer_id, current_fiscal_year)
WHERE category_wrong OR years_since_wrong OR active_wrong
