-- The null-safe increment, with the open versions of missing customers kept.
-- uses: scd2_union, scd2_open_versions, increment_candidates
FROM scd2_union
UNION ALL
SELECT * EXCLUDE (current_fiscal_year)
FROM scd2_open_versions
ANTI JOIN increment_candidates USING (customer_id)
