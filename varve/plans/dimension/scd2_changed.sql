-- The members of the pairs as plain rows.
-- uses: scd2_unnest_versions
SELECT customer_id, records.*
FROM scd2_unnest_versions
