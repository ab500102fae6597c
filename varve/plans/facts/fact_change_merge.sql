-- The facts after the change log. A stored fact is an upsert that precedes all changes.
-- uses: valid_facts, usable_changes
SELECT * EXCLUDE (change_type, change_id, changed_at), change_id AS last_change_id
FROM (SELECT *, 'upsert' AS change_type FROM valid_facts UNION ALL BY NAME FROM usable_changes)
QUALIFY change_type = 'upsert' AND row_number() OVER (
    PARTITION BY customer_id, fiscal_period ORDER BY changed_at DESC NULLS LAST, change_id DESC
) = 1
