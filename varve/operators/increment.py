"""Incremental SCD Type 2 loads that advance a dimension by one period using only the new snapshot.

`dimension` always holds the versions as of the previous period, and `snapshot` has one row of keys
and tracked columns per entity. `apply_increment` and `merge_snapshot` run the complete load; the
other functions each return one category of its rows, for previews and change feeds.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varve.functions.change import has_changed, previous_column_name
from varve.layout import CUSTOMERS, Layout

VERSION_PAIR_COL = "version_pair"
RECORDS_COL = "records"


def get_open_versions(
    dimension: DataFrame, as_of: int, layout: Layout = CUSTOMERS
) -> DataFrame:
    """Return the versions that are current in the dimension's `as_of` period."""
    return dimension.filter(F.col(layout.end) == as_of)


def get_closed_versions(
    dimension: DataFrame, as_of: int, layout: Layout = CUSTOMERS
) -> DataFrame:
    """Return the versions that ended before `as_of`. Incremental loads never modify them."""
    return dimension.filter(F.col(layout.end) < as_of).select(*layout.version_columns)


def join_open_versions(
    dimension: DataFrame,
    snapshot: DataFrame,
    period: int,
    layout: Layout = CUSTOMERS,
    *,
    how: str = "left",
) -> DataFrame:
    """Join the snapshot to the open versions, adding `previous_<name>`, start and end columns."""
    previous = get_open_versions(dimension, period - 1, layout).select(
        *layout.version_columns
    )
    previous = previous.withColumnsRenamed(
        {name: previous_column_name(name) for name in layout.tracked}
    )
    return snapshot.join(previous, list(layout.keys), how)


def extend_unchanged_versions(
    joined: DataFrame,
    period: int,
    layout: Layout = CUSTOMERS,
    *,
    null_safe: bool = True,
) -> DataFrame:
    """Return the open versions that are unchanged in the snapshot, extended to `period`."""
    unchanged = joined.filter(
        _has_version(layout) & ~has_changed(layout.tracked, null_safe)
    )
    return unchanged.withColumn(layout.end, F.lit(period)).select(
        *layout.version_columns
    )


def get_new_or_changed_states(
    joined: DataFrame,
    period: int,
    layout: Layout = CUSTOMERS,
    *,
    null_safe: bool = True,
) -> DataFrame:
    """Report new or changed states with the start of the version they replace (null if none)."""
    new_or_changed = joined.filter(
        ~_has_version(layout) | has_changed(layout.tracked, null_safe)
    )
    return new_or_changed.withColumn(layout.end, F.lit(period)).select(
        *layout.version_columns
    )


def get_unmatched_entities(joined: DataFrame, layout: Layout = CUSTOMERS) -> DataFrame:
    """Return the entities that have no open version.

    If only these rows are needed, call `join_open_versions` with an anti join instead.
    """
    return joined.filter(~_has_version(layout))


def build_initial_versions(
    new_entities: DataFrame, period: int, layout: Layout = CUSTOMERS
) -> DataFrame:
    """Build one version per entity that starts and ends in `period`."""
    bounds = dict.fromkeys((layout.start, layout.end), F.lit(period))
    return new_entities.withColumns(bounds).select(*layout.version_columns)


def build_version_pairs(
    joined: DataFrame,
    period: int,
    layout: Layout = CUSTOMERS,
    *,
    null_safe: bool = True,
) -> DataFrame:
    """Build a `version_pair` array of the old and new version structs for each changed version."""
    changed = joined.filter(
        _has_version(layout) & has_changed(layout.tracked, null_safe)
    )
    pair = F.array(
        _previous_version_struct(F.col(layout.end), layout),
        _new_version_struct(period, layout),
    )
    return changed.select(*layout.keys, pair.alias(VERSION_PAIR_COL))


def unnest_pairs(pairs: DataFrame, layout: Layout = CUSTOMERS) -> DataFrame:
    """Return two rows per pair, with `side` 'old' or 'new', linked by the old version's start."""
    old = F.col(VERSION_PAIR_COL)[0]
    new = F.col(VERSION_PAIR_COL)[1]
    return pairs.select(
        *layout.keys,
        old[layout.start].alias(f"old_{layout.start}"),
        F.stack(F.lit(2), F.lit("old"), old, F.lit("new"), new).alias(
            "side", RECORDS_COL
        ),
    )


def flatten_records(unnested: DataFrame, layout: Layout = CUSTOMERS) -> DataFrame:
    """Flatten the output of `unnest_pairs` into version rows."""
    return unnested.select(*layout.keys, f"{RECORDS_COL}.*")


def union_versions(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, without deduplicating."""
    return reduce(DataFrame.unionByName, dfs)


def apply_increment(
    dimension: DataFrame,
    snapshot: DataFrame,
    period: int,
    layout: Layout = CUSTOMERS,
    *,
    null_safe: bool = True,
    keep_missing: bool = True,
) -> DataFrame:
    """Return the closed, unchanged, changed and new versions as of `period`, using a single join.

    Closed versions, the bulk of a mature dimension, are not shuffled. Each open version is compared
    independently, and versions that are neither open nor closed are dropped. Two flags reproduce a
    hand-written SQL load: `null_safe=False` drops an open version when the comparison evaluates to
    null, and `keep_missing=False` drops it when its entity is missing from the snapshot.
    """
    flagged = snapshot.withColumn("_in_snapshot", F.lit(True))
    joined = join_open_versions(
        dimension, flagged, period, layout, how="full" if keep_missing else "left"
    )
    is_changed = has_changed(layout.tracked, null_safe)
    old = _previous_version_struct(F.col(layout.end), layout)
    new = _new_version_struct(period, layout)
    output_versions = (
        F.when(F.isnull("_in_snapshot"), F.array(old))
        .when(~_has_version(layout), F.array(new))
        .when(is_changed, F.array(old, new))
        .when(~is_changed, F.array(_previous_version_struct(F.lit(period), layout)))
    )
    return union_versions(
        get_closed_versions(dimension, period - 1, layout),
        joined.select(*layout.keys, F.inline(output_versions)),
    )


def merge_snapshot(
    dimension: DataFrame, snapshot: DataFrame, period: int, layout: Layout = CUSTOMERS
) -> DataFrame:
    """Merge the snapshot for `period`, keeping every version that started earlier, even if invalid.

    Only an entity's latest open version can be extended, so the key stays unique even in a corrupt
    dimension. `action` records whether a row was 'kept', 'extended' or 'inserted'.
    """
    start = F.col(layout.start)
    existing = dimension.filter(start < period).select(*layout.version_columns)
    is_open = F.col(layout.end).eqNullSafe(period - 1)
    incoming = snapshot.withColumns(
        dict.fromkeys((layout.start, layout.end), F.lit(period))
    )

    # Ordered by start, each snapshot row directly follows the only version it can extend.
    window = Window.partitionBy(*layout.keys).orderBy(start)
    state = F.struct(*layout.tracked)
    is_unchanged = (F.lead(start).over(window) == period) & (
        F.lead(state).over(window) == state
    )
    action = (
        F.when(is_unchanged, "extended")
        .when(start < period, "kept")
        .when(~F.lag(state).over(window).eqNullSafe(state), "inserted")
    )
    new_end = F.when(F.col("action") == "extended", period).otherwise(F.col(layout.end))
    merged = (
        union_versions(existing.filter(is_open), incoming)
        .withColumn("action", action)
        .dropna(subset="action")
        .withColumn(layout.end, new_end)
    )
    return union_versions(
        existing.filter(~is_open).withColumn("action", F.lit("kept")), merged
    )


def _has_version(layout: Layout) -> Column:
    return F.col(layout.end).isNotNull()


def _previous_version_struct(end: Column, layout: Layout) -> Column:
    tracked_cols = [
        F.col(previous_column_name(name)).alias(name) for name in layout.tracked
    ]
    return F.struct(*tracked_cols, layout.start, end.alias(layout.end))


def _new_version_struct(period: int, layout: Layout) -> Column:
    bounds = [F.lit(period).alias(name) for name in (layout.start, layout.end)]
    return F.struct(*layout.tracked, *bounds)
