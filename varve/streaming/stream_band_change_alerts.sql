-- The downgrades and lapses between consecutive years.
-- uses: band_ranges
WITH pairs AS (
    SELECT customer_id, current_fiscal_year, performance_category,
           lag(performance_category) OVER in_time AS previous_category,
           low < lag(low) OVER in_time AS downgrade,
           is_currently_active < lag(is_currently_active) OVER in_time AS lapse
    FROM incoming_snapshots
    LEFT JOIN band_ranges ON band = performance_category
    WINDOW in_time AS (PARTITION BY customer_id ORDER BY current_fiscal_year)
    QUALIFY current_fiscal_year = lag(current_fiscal_year) OVER in_time + 1
)
SELECT customer_id, current_fiscal_year, alert, previous_category, performance_category
FROM (UNPIVOT pairs ON downgrade, lapse INTO NAME alert VALUE raised)
WHERE raised
