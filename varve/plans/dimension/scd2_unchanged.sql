-- The confirmed versions, extended to 2022.
-- uses: increment_candidates
SELECT customer_id, held.* REPLACE (2022 AS end_fiscal_year)
FROM increment_candidates
WHERE held IS NOT NULL AND NOT differs
