"""Event-time versioning, where the number of rows per entity is unbounded."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varve.functions.change import indicator
from varve.operators.skew import build_hot_key_predicate

# Hour number assigned to initial values. Sorts before every real hour.
NULL_HOUR_SENTINEL = -(2**62)


def build_event_versions(
    events: DataFrame,
    keys: Sequence[str],
    value_col: str,
    *,
    time: str,
    sequence: str,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Build one version for each run of an entity's consecutive events with equal `value_col`.

    Events with the same `time` are deduplicated, keeping the highest `sequence`. A null value is a
    tombstone: it closes a version without opening a new one. `initial` holds the state before any
    event, with at most one row of keys and `value_col` per entity; the resulting versions have a
    null `valid_from`.

    Returns keys, `value_col`, `version_number`, `valid_from`, exclusive `valid_to` and `n_events`.

    Regular keys need one shuffle. Hot keys are partitioned by hour and processed in parallel, so
    only one summary row per hour goes through a single task when the results are merged.
    """
    events = events.select(*keys, value_col, F.col(time).alias("valid_from"), sequence)
    is_hot_key = build_hot_key_predicate(events, keys)
    if initial is not None:
        initial_events = initial.withColumn(sequence, F.lit(0))
        events = events.unionByName(initial_events, allowMissingColumns=True)
    regular_events = events.filter(~is_hot_key).repartition(*keys)
    hot_events = events.filter(is_hot_key).withColumn(
        "_hour", _hour_number(F.col("valid_from"))
    )
    hourly_runs = _compute_runs(hot_events, [*keys, "_hour"], value_col, sequence)
    regular_runs = _compute_runs(regular_events, keys, value_col, sequence).dropna(
        subset=value_col
    )
    return regular_runs.unionByName(_merge_hourly_runs(hourly_runs, keys, value_col))


def _hour_number(timestamp: Column) -> Column:
    hours = F.unix_date(F.to_date(timestamp)).cast("long") * 24 + F.hour(timestamp)
    return F.coalesce(hours, F.lit(NULL_HOUR_SENTINEL))


def _compute_runs(
    events: DataFrame, keys: Sequence[str], value_col: str, sequence: str
) -> DataFrame:
    """Find runs of equal values per key. Null runs are kept but don't advance `version_number`."""
    time_window = Window.partitionBy(*keys).orderBy("valid_from")
    running_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    position = F.col("_position")

    deduped = events.groupBy(*keys, "valid_from").agg(
        F.max_by(value_col, sequence).alias(value_col)
    )
    run_starts = deduped.withColumns(
        {
            "_position": F.row_number().over(time_window),
            "_n_instants": F.count("*").over(full_window),
            "_before": F.lag(value_col).over(time_window),
        }
    ).filter((position == 1) | ~F.col(value_col).eqNullSafe(F.col("_before")))
    next_start = F.coalesce(
        F.lead(position).over(time_window), F.col("_n_instants") + 1
    )
    return run_starts.select(
        *keys,
        value_col,
        F.count(value_col).over(running_window).alias("version_number"),
        "valid_from",
        F.lead("valid_from").over(time_window).alias("valid_to"),
        (next_start - position).alias("n_events"),
    )


def _merge_hourly_runs(
    hourly_runs: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Renumber hourly runs per entity and merge runs that cross hour boundaries."""
    run = F.struct("valid_from", value_col)
    hourly_stats = hourly_runs.groupBy(*keys, "_hour").agg(
        F.count(value_col).alias("n_runs"),
        F.min(run).alias("first"),
        F.max(run).alias("last"),
    )
    hour_window = Window.partitionBy(*keys).orderBy("_hour")
    continues_run = F.col("first")[value_col] == F.lag(F.col("last")[value_col]).over(
        hour_window
    )
    offsets = hourly_stats.withColumn(
        "n_new", F.col("n_runs") - indicator(continues_run)
    ).select(
        *keys,
        "_hour",
        (F.sum("n_new").over(hour_window) - F.col("n_runs")).alias("_offset"),
        F.lead("first.valid_from").over(hour_window).alias("next_event"),
    )
    return (
        hourly_runs.dropna(subset=value_col)
        .join(offsets, [*keys, "_hour"])
        .groupBy(
            *keys,
            value_col,
            (F.col("version_number") + F.col("_offset")).alias("version_number"),
        )
        .agg(
            F.min_by("valid_from", "_hour").alias("valid_from"),
            F.max_by(F.coalesce("valid_to", "next_event"), "_hour").alias("valid_to"),
            F.sum("n_events").alias("n_events"),
        )
    )
