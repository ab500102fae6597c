-- The offered states that are new or known to differ, with the start of the held version.
-- uses: increment_candidates
SELECT customer_id, offered.* REPLACE (held.start_fiscal_year AS start_fiscal_year)
FROM increment_candidates
WHERE held IS NULL OR known_to_differ
