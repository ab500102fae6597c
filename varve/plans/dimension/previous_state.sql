-- Each state beside the preceding one.
-- uses: snapshot_pairs
SELECT * NOT LIKE 'test_%'
FROM snapshot_pairs
