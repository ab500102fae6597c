-- The four kinds of versions after a null-safe increment.
-- uses: scd2_closed_versions, scd2_unchanged, scd2_changed, scd2_new
FROM scd2_closed_versions
UNION ALL FROM scd2_unchanged
UNION ALL FROM scd2_changed
UNION ALL FROM scd2_new
