"""Build, expand, truncate and compare SCD2 versions represented as period ranges."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from varve.functions.bands import score_to_band
from varve.functions.periods import periods_between
from varve.layout import CUSTOMERS, Layout, Periods


def version_window(layout: Layout = CUSTOMERS) -> WindowSpec:
    """Return a window over each entity's versions, ordered by start period."""
    return Window.partitionBy(*layout.keys).orderBy(layout.start)


def is_within_periods(periods: Periods, layout: Layout = CUSTOMERS) -> Column:
    """Return whether a version has a valid range that lies entirely within `periods`."""
    start = F.col(layout.start)
    return (start >= periods.first) & F.col(layout.end).between(start, periods.last)


def collapse_to_versions(
    states: DataFrame, layout: Layout = CUSTOMERS, **aggregates: Column
) -> DataFrame:
    """Collapse each run of consecutive periods with the same state (null-safe) into one version.

    `states` must have one row per entity and `layout.period`. `aggregates` are computed per run.
    """
    period = F.col(layout.period)
    state_window = Window.partitionBy(*layout.keys).orderBy(*layout.tracked, period)
    # Gaps and islands: period minus row number is constant within a run, so it identifies the run.
    run_id = period.cast("long") - F.row_number().over(state_window)
    return (
        states.withColumn("_run", run_id)
        .groupBy(*layout.keys, *layout.tracked, "_run")
        .agg(
            F.min(period).alias(layout.start),
            F.max(period).alias(layout.end),
            *[expr.alias(name) for name, expr in aggregates.items()],
        )
        .drop("_run")
    )


def expand_to_periods(
    versions: DataFrame, periods: Periods, layout: Layout = CUSTOMERS
) -> DataFrame:
    """Return one row per entity and covered period, with the effective version's state and start.

    Where versions overlap, the one with the latest start is used and `n_covering` exceeds 1.
    Versions are repartitioned before the explode, and later per-entity steps reuse the partitioning.
    """
    covered_periods = periods_between(F.col(layout.start), F.col(layout.end), periods)
    latest_first = Window.partitionBy(*layout.fact_key).orderBy(F.desc(layout.start))
    overlap_window = latest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        versions.repartition(*layout.keys)
        .withColumn(layout.period, F.explode(covered_periods))
        .withColumns(
            {
                "_winner": F.first(layout.start).over(overlap_window),
                "n_covering": F.count("*").over(overlap_window),
            }
        )
        .filter(F.col(layout.start) == F.col("_winner"))
        .select(*layout.fact_key, *layout.tracked, layout.start, "n_covering")
    )


def versions_from_facts(
    facts: DataFrame, periods: Periods, layout: Layout = CUSTOMERS
) -> DataFrame:
    """Build band and activity versions directly from valid facts.

    Equivalent to a backfill from the cumulative table, but inactive periods are never expanded into
    rows, so the cost scales with the number of facts rather than the number of periods.
    """
    period = F.col(layout.period)
    band = F.col(layout.band)
    start = F.col(layout.start)
    end = F.col(layout.end)
    # Facts before the first period get no band: they only show that the entity already existed.
    banded_facts = facts.filter(period <= periods.last).withColumn(
        layout.band,
        F.when(
            periods.contain(period), score_to_band(F.col(layout.score), layout.bands)
        ),
    )
    runs = collapse_to_versions(banded_facts, replace(layout, tracked=(layout.band,)))
    inactive_end = F.coalesce(
        F.lead(start).over(version_window(layout)) - 1, F.lit(periods.last)
    )
    active_version = F.struct(band, F.lit(True).alias(layout.active), start, end)
    inactive_version = F.struct(
        F.coalesce(band, F.lit(layout.bands.fallback)).alias(layout.band),
        F.when(band.isNotNull(), False).alias(layout.active),
        F.greatest(end + 1, F.lit(periods.first)).alias(layout.start),
        F.col("_idle_until").alias(layout.end),
    )
    return (
        runs.withColumn("_idle_until", inactive_end)
        .select(*layout.keys, F.inline(F.array(active_version, inactive_version)))
        .filter(is_within_periods(periods, layout))
    )


def roll_back(
    generation: DataFrame, period: int, layout: Layout = CUSTOMERS
) -> DataFrame:
    """Return the versions as of an earlier period, reopening those in effect at that time."""
    start = F.col(layout.start)
    end = F.col(layout.end)
    return generation.filter((start <= period) & (start <= end)).withColumns(
        {layout.end: F.least(end, F.lit(period)), layout.as_of: F.lit(period)}
    )


def find_unmatched_versions(
    layout: Layout = CUSTOMERS, **sides: DataFrame
) -> DataFrame:
    """Return the versions present in only one of two named inputs, with its name as `found_in`."""
    (left_name, left_df), (right_name, right_df) = sides.items()
    tagged = left_df.select(
        *layout.version_columns, F.lit(True).alias("_is_left")
    ).unionByName(
        right_df.select(*layout.version_columns, F.lit(False).alias("_is_left"))
    )
    found_in = F.when(F.every("_is_left"), left_name).when(
        ~F.some("_is_left"), right_name
    )
    compared = tagged.groupBy(*layout.version_columns).agg(found_in.alias("found_in"))
    return compared.dropna(subset="found_in")


def diff_states(
    old: DataFrame, new: DataFrame, periods: Periods, layout: Layout = CUSTOMERS
) -> DataFrame:
    """Return each entity and period whose state differs between two sets of versions.

    Versions within a set must not overlap. States are returned as the structs `old` and `new`, each
    null where that side does not cover the period. Versions common to both sides are dropped before
    the rest are exploded into periods.
    """
    covered_periods = periods_between(F.col(layout.start), F.col(layout.end), periods)
    state = F.struct(*layout.tracked)
    state_aggs = [
        F.max(F.when(F.col("found_in") == side, state)).alias(side)
        for side in ("old", "new")
    ]
    return (
        find_unmatched_versions(layout, old=old, new=new)
        .withColumn(layout.period, F.explode(covered_periods))
        .groupBy(*layout.fact_key)
        .agg(*state_aggs)
        .filter(~F.col("old").eqNullSafe(F.col("new")))
    )


def splice_snapshots(
    versions: DataFrame,
    snapshots: DataFrame,
    periods: Periods,
    layout: Layout = CUSTOMERS,
) -> DataFrame:
    """Merge the snapshots within `periods` into the versions as if all had arrived in order.

    Within `periods`, versions are exploded to one row per period, upserted with `snapshots` and
    collapsed again. A late-arriving snapshot can therefore merge two versions, and reapplying one
    is idempotent. Versions before `periods` are left unchanged, including any data quality issues.
    """
    start = F.col(layout.start)
    end = F.col(layout.end)
    period = F.col(layout.as_of)
    base_period = periods.first - 1
    state = F.struct(*layout.tracked)

    covered_periods = F.coalesce(periods_between(start, end, periods), F.array())
    existing = versions.withColumn(
        layout.start, F.explode(F.array_union(F.array(start), covered_periods))
    ).withColumn(
        layout.end,
        F.when(start <= base_period, F.least(end, F.lit(base_period))).otherwise(start),
    )
    incoming = snapshots.filter(periods.contain(period)).withColumns(
        {layout.start: period, layout.end: period}
    )
    segments = (
        existing.select(*layout.version_columns, F.lit(0).alias("_priority"))
        .unionByName(
            incoming.select(*layout.version_columns, F.lit(1).alias("_priority"))
        )
        .repartition(*layout.keys)
        .groupBy(*layout.version_key)
        .agg(
            *[
                F.max_by(name, "_priority").alias(name)
                for name in (*layout.tracked, layout.end)
            ]
        )
    )

    # Versions closed before `periods` get their own window partition so nothing merges into them.
    merge_window = Window.partitionBy(*layout.keys, end >= base_period).orderBy(start)
    extends_previous = (
        (start > base_period)
        & (F.lag(end).over(merge_window) == start - 1)
        & (F.lag(state).over(merge_window) == state)
    )
    return (
        segments.withColumn("_opens", F.when(extends_previous, None).otherwise(start))
        .withColumn(layout.start, F.max("_opens").over(merge_window))
        .groupBy(*layout.keys, *layout.tracked, layout.start)
        .agg(F.max(end).alias(layout.end))
    )
