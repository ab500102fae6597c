-- What the null-safe load stores.
-- uses: scd2_backfill
FROM scd2_backfill
