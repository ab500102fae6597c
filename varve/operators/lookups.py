"""Temporal joins that look up an entity's state in a given period."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varve.functions.periods import periods_between
from varve.layout import CUSTOMERS, Layout, Periods

# Columns that `spans_in_force` returns in addition to the keys.
SPAN_FROM = "span_from"
SPAN_UNTIL = "span_until"
VERSION = "version"


def spans_in_force(versions: DataFrame, layout: Layout = CUSTOMERS) -> DataFrame:
    """Split each entity's timeline into disjoint spans, each with its effective `version` struct.

    Where versions overlap, the one with the latest start takes precedence. The effective version
    can only change at a version boundary, so the periods in between are never exploded into rows.
    An entity starts at most one version per period, which keeps the collected list small.
    """
    version = F.struct(layout.start, layout.end, *layout.tracked)
    versions_by_entity = (
        versions.filter(F.col(layout.start) <= F.col(layout.end))
        .groupBy(*layout.keys)
        .agg(F.collect_list(version).alias("_all"))
    )
    exclusive_ends = F.transform(
        F.col("_all")[layout.end], lambda end: end.cast("long") + 1
    )
    boundaries = F.sort_array(
        F.array_union(F.col("_all")[layout.start], exclusive_ends)
    )
    candidates = F.filter(
        "_all", lambda v: F.col(SPAN_FROM).between(v[layout.start], v[layout.end])
    )
    return (
        versions_by_entity.withColumn("_turns", boundaries)
        .select("*", F.posexplode("_turns").alias("_turn", SPAN_FROM))
        .withColumn(SPAN_UNTIL, F.get("_turns", F.col("_turn") + 1) - 1)
        .dropna(subset=SPAN_UNTIL)
        .select(
            *layout.keys, SPAN_FROM, SPAN_UNTIL, F.array_max(candidates).alias(VERSION)
        )
    )


def point_in_time_join(
    events: DataFrame, spans: DataFrame, keys: Sequence[str], period: Column
) -> DataFrame:
    """Join each event to the `version` effective in its `period`, or null if there is none.

    `spans` comes from `spans_in_force`, so no event is dropped or duplicated. If events are skewed
    by entity, pass both sides through `skew.add_join_salt` and add the salt to the join keys.
    """
    span_keys = {name: f"span_{name}" for name in keys}
    conditions = [
        F.col(name) == F.col(span_name) for name, span_name in span_keys.items()
    ]
    conditions.append(F.col("_looked_up").between(F.col(SPAN_FROM), F.col(SPAN_UNTIL)))
    return (
        events.withColumn("_looked_up", period)
        .join(spans.withColumnsRenamed(span_keys), conditions, "left")
        .select(*events.columns, VERSION)
    )


def as_of_join(
    df: DataFrame,
    observations: DataFrame,
    values: Sequence[str],
    layout: Layout = CUSTOMERS,
) -> DataFrame:
    """Add to each row the entity's latest non-null `values` observed in or before the row's period.

    Both inputs must have at most one row per entity and period. They are unioned and forward-filled
    in a single sort, which avoids a range join.
    """
    running_window = (
        Window.partitionBy(*layout.keys)
        .orderBy(layout.period, F.asc_nulls_first("_is_row"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.withColumn("_is_row", F.lit(True))
        .unionByName(
            observations.select(*layout.fact_key, *values), allowMissingColumns=True
        )
        .withColumns(
            {
                name: F.last(name, ignorenulls=True).over(running_window)
                for name in values
            }
        )
        .filter("_is_row")
        .drop("_is_row")
    )


def override_bands(
    states: DataFrame,
    overrides: DataFrame,
    periods: Periods,
    layout: Layout = CUSTOMERS,
) -> DataFrame:
    """Replace the band in `states` for every period covered by an override.

    An override has keys, start, end, band and `priority`. If several apply, the one with the
    highest priority is used.
    """
    covered_periods = periods_between(F.col(layout.start), F.col(layout.end), periods)
    effective_overrides = (
        overrides.withColumn(layout.period, F.explode(covered_periods))
        .groupBy(*layout.fact_key)
        .agg(F.max_by(layout.band, "priority").alias("_override"))
    )
    joined = states.join(effective_overrides, layout.fact_key, "left")
    return joined.withColumn(layout.band, F.coalesce("_override", layout.band)).drop(
        "_override"
    )
