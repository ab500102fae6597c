"""DataFrame transformations that work for any entity, given its `Layout`.

Raw inputs (facts, postings, change logs) may be heavily skewed towards one key, so they are
aggregated first, which lets Spark apply partial aggregation before the shuffle. After that, and in
the stored snapshots and versions, an entity has at most one row per period. Window functions and
collected arrays are used only on such data, where the number of periods bounds their size.

Temporary columns are prefixed with an underscore to avoid collisions with the caller's columns.
"""
