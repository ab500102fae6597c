-- Both sides of every version that is known to change.
-- uses: increment_candidates
SELECT customer_id, held.start_fiscal_year AS old_start_fiscal_year,
       unnest(['old', 'new']) AS side, unnest([held, offered]) AS records
FROM increment_candidates
WHERE known_to_differ
