-- The customer years that are in the spine, have a fact, or both.
-- uses: valid_facts, entity_period_spine
SELECT customer_id, fiscal_period, bool_or(is_spine) AS in_spine, bool_or(NOT is_spine) AS has_fact
FROM (
    SELECT customer_id, fiscal_period, true AS is_spine FROM entity_period_spine
    UNION ALL
    SELECT customer_id, fiscal_period, false FROM valid_facts
)
GROUP BY ALL
