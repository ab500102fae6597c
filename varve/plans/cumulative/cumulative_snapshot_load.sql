-- What the load stores is the cumulative table.
-- uses: cumulative_snapshot
FROM cumulative_snapshot
