-- Each customer year's band, recency and flag, from the latest fact of the series by then.
-- uses: valid_facts, entity_period_spine, band_ranges
SELECT s.customer_id, band AS performance_category,
       s.fiscal_period - f.fiscal_period AS years_since_last_activity,
       s.fiscal_period AS current_fiscal_year,
       s.fiscal_period = f.fiscal_period AS is_currently_active
FROM entity_period_spine s
ASOF LEFT JOIN (FROM valid_facts WHERE fiscal_period >= 1996) f
    ON f.customer_id = s.customer_id AND f.fiscal_period <= s.fiscal_period
JOIN band_ranges ON coalesce(measure_1, 0) > low AND coalesce(measure_1, 0) <= high
