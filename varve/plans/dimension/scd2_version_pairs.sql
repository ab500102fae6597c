-- The held and the offered version where they differ.
-- uses: increment_candidates
SELECT customer_id, [held, offered] AS version_pair
FROM increment_candidates
WHERE differs
