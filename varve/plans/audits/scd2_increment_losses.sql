-- The stored versions that are no longer there after the increment by SQL's rules.
-- uses: stored_generation, increment_candidates
SELECT v.*,
       CASE
           WHEN end_fiscal_year IS DISTINCT FROM 2021 THEN 'bad_end'
           WHEN held IS NULL THEN 'missing_customer'
           ELSE 'undecided'
       END AS reason
FROM stored_generation v
LEFT JOIN increment_candidates c
    ON c.customer_id = v.customer_id AND held.start_fiscal_year = v.start_fiscal_year
WHERE (end_fiscal_year < 2021) IS NOT TRUE AND known_to_differ IS NULL
