-- The members of the pairs.
-- uses: scd2_version_pairs
SELECT customer_id, unnest(version_pair) AS records
FROM scd2_version_pairs
