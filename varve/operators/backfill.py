"""Backfill SCD Type 2 versions from snapshots.

Two flags control change detection. With both disabled, consecutive rows are compared with SQL's
`<>`, as in a hand-written warehouse load. That is correct for dense snapshots without nulls, but
otherwise produces overlapping versions and covers periods that were never observed.

* `null_safe`: use null-safe comparison, treating null as a regular value.
* `split_gaps`: close a version when a period is missing.

All steps use the same partitioning, so chaining them requires only one shuffle.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from varve.functions.change import has_changed, indicator, previous_column_name
from varve.layout import CUSTOMERS, Layout
from varve.operators.cumulative import snapshots_through

CHANGE_INDICATOR_COL = "change_indicator"
STREAK_ID_COL = "streak_identifier"


def snapshot_window(layout: Layout = CUSTOMERS) -> WindowSpec:
    """Return a window partitioned by entity and ordered by snapshot period."""
    return Window.partitionBy(*layout.keys).orderBy(layout.as_of)


def with_previous_state(snapshots: DataFrame, layout: Layout = CUSTOMERS) -> DataFrame:
    """Return each snapshot's state with the period and state of the entity's previous row."""
    columns = [layout.as_of, *layout.tracked]
    lagged_cols = [
        F.lag(name).over(snapshot_window(layout)).alias(previous_column_name(name))
        for name in columns
    ]
    return snapshots.select(*layout.keys, *columns, *lagged_cols)


def change_flags(
    lagged: DataFrame, layout: Layout = CUSTOMERS, *, null_safe: bool = True
) -> DataFrame:
    """Add a 0/1 `<name>_change_indicator` per tracked column to `with_previous_state` output."""
    has_previous = F.col(previous_column_name(layout.as_of)).isNotNull()
    return lagged.withColumns(
        {
            f"{name}_{CHANGE_INDICATOR_COL}": indicator(
                has_previous & has_changed([name], null_safe)
            )
            for name in layout.tracked
        }
    )


def change_indicator(
    lagged: DataFrame,
    layout: Layout = CUSTOMERS,
    *,
    null_safe: bool = True,
    split_gaps: bool = True,
) -> DataFrame:
    """Add a 0/1 `change_indicator` to `with_previous_state` output. An entity's first row is 0."""
    previous_period = F.col(previous_column_name(layout.as_of))
    changed = has_changed(layout.tracked, null_safe)
    if split_gaps:
        changed |= previous_period + 1 < F.col(layout.as_of)
    return lagged.withColumn(
        CHANGE_INDICATOR_COL, indicator(previous_period.isNotNull() & changed)
    )


def streak_identifier(flagged: DataFrame, layout: Layout = CUSTOMERS) -> DataFrame:
    """Number each entity's streaks from 0 using a running sum of the change indicator."""
    cumulative_window = snapshot_window(layout).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return flagged.withColumn(
        STREAK_ID_COL, F.sum(CHANGE_INDICATOR_COL).over(cumulative_window)
    )


def assign_streak_ids(
    snapshots: DataFrame,
    layout: Layout = CUSTOMERS,
    *,
    null_safe: bool = True,
    split_gaps: bool = True,
) -> DataFrame:
    """Detect changes between consecutive snapshots and assign each row a `streak_identifier`."""
    lagged = with_previous_state(snapshots, layout)
    flagged = change_indicator(
        lagged, layout, null_safe=null_safe, split_gaps=split_gaps
    )
    return streak_identifier(flagged, layout)


def with_streak_progress(streaks: DataFrame, layout: Layout = CUSTOMERS) -> DataFrame:
    """Add each streak's first period (`streak_start`) and running row count (`rows_so_far`)."""
    streak_window = Window.partitionBy(*layout.keys, STREAK_ID_COL).orderBy(
        layout.as_of
    )
    return streaks.withColumns(
        {
            "streak_start": F.first(layout.as_of).over(streak_window),
            "rows_so_far": F.row_number().over(streak_window),
        }
    )


def aggregate_streak_ranges(
    streaks: DataFrame, layout: Layout = CUSTOMERS
) -> DataFrame:
    """Return the first and last period of each streak and state."""
    return streaks.groupBy(*layout.keys, STREAK_ID_COL, *layout.tracked).agg(
        F.min(layout.as_of).alias(layout.start), F.max(layout.as_of).alias(layout.end)
    )


def backfill(
    snapshots: DataFrame,
    cutoff_period: int,
    layout: Layout = CUSTOMERS,
    *,
    null_safe: bool = True,
    split_gaps: bool = True,
) -> DataFrame:
    """Build all versions through `cutoff_period`, with the as-of column set to that period."""
    filtered = snapshots_through(snapshots, cutoff_period, layout)
    streaks = assign_streak_ids(
        filtered, layout, null_safe=null_safe, split_gaps=split_gaps
    )
    as_of = F.lit(cutoff_period).alias(layout.as_of)
    return aggregate_streak_ranges(streaks, layout).select(
        *layout.version_columns, as_of
    )
