-- The versions offered where none is held.
-- uses: increment_candidates
SELECT customer_id, offered.*
FROM increment_candidates
WHERE held IS NULL
