-- The offered state beside the held one.
-- uses: increment_candidates
SELECT customer_id, offered.performance_category, offered.is_currently_active,
       held.performance_category AS previous_performance_category,
       held.is_currently_active AS previous_is_currently_active
FROM increment_candidates
