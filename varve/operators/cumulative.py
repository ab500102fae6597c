"""The cumulative table: one row per entity and period, holding the entity's history to date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.functions.bands import score_to_band
from varve.functions.history import (
    derived_state,
    history_length,
    or_empty,
    pack_metrics,
)
from varve.functions.periods import periods_between
from varve.layout import CUSTOMERS, Layout, Periods


def collect_history(periods: Periods, layout: Layout = CUSTOMERS) -> Column:
    """Aggregate a group's facts within `periods` into a sorted, deduplicated history array."""
    in_range = periods.contain(F.col(layout.period))
    return F.sort_array(F.collect_set(pack_metrics(in_range, layout)))


def cumulative_snapshot(
    facts: DataFrame,
    periods: Periods,
    layout: Layout = CUSTOMERS,
    *,
    since: int | None = None,
) -> DataFrame:
    """Build snapshots for each entity from its first fact to the end of `periods`, in one shuffle.

    `facts` may contain exact duplicates, but no null or conflicting keys. Facts outside `periods`
    are excluded from the histories but still contribute to the first period and the attributes.

    Each row holds the full history to date, so the output grows quadratically with the number of
    periods. For long ranges, `since` limits the rows to later periods without truncating histories.
    """
    entities = facts.groupBy(*layout.keys).agg(
        F.min(layout.period).alias(layout.first_period),
        collect_history(periods, layout).alias("_whole"),
        *[F.max(name).alias(name) for name in layout.attributes],
    )
    # The history prefix of length n is valid from the n-th fact until the period before the next.
    full_history, n = F.col("_whole"), F.col("_n")
    valid_from = F.coalesce(
        F.get(full_history, n - 1)[layout.history_period], layout.first_period
    )
    valid_to = F.coalesce(
        F.get(full_history, n)[layout.history_period] - 1, F.lit(periods.last)
    )
    output_periods = (
        periods if since is None else Periods(max(since, periods.first), periods.last)
    )
    return (
        entities.withColumn(
            "_n", F.explode(F.sequence(F.lit(0), history_length(full_history)))
        )
        .withColumn(layout.history, F.slice(full_history, 1, n))
        .withColumn(
            layout.as_of,
            F.explode(periods_between(valid_from, valid_to, output_periods)),
        )
        .withColumns(derived_state(F.col(layout.as_of), layout))
        .select(*layout.snapshot_columns)
    )


def compute_latest_state(
    facts: DataFrame, periods: Periods, layout: Layout = CUSTOMERS
) -> DataFrame:
    """Compute the last period's band and active flag from valid facts, without building history."""
    latest = (
        facts.filter(F.col(layout.period) <= periods.last)
        .groupBy(*layout.keys)
        .agg(
            F.max(layout.period).alias("_at"),
            F.max_by(layout.score, layout.period).alias("_score"),
        )
    )
    in_range = periods.contain(F.col("_at"))
    return latest.select(
        *layout.keys,
        score_to_band(F.when(in_range, F.col("_score")), layout.bands).alias(
            layout.band
        ),
        F.when(in_range, F.col("_at") == periods.last).alias(layout.active),
    )


def advance_snapshot(
    snapshots: DataFrame, facts: DataFrame, period: int, layout: Layout = CUSTOMERS
) -> DataFrame:
    """Build the snapshot for `period` incrementally from its valid facts and the previous snapshot.

    An entity with no new fact keeps its band and history, and its recency increases by one.
    """
    previous_snapshot = snapshots.filter(F.col(layout.as_of) == period - 1)
    new_facts = facts.filter(F.col(layout.period) == period).select(
        *layout.keys,
        pack_metrics(F.lit(True), layout).alias("_fact"),
        *[F.col(name).alias(f"reported_{name}") for name in layout.attributes],
    )
    fact = F.col("_fact")
    history = or_empty(F.col(layout.history))
    is_inactive = fact.isNull()
    updated_cols = {
        **{name: F.greatest(name, f"reported_{name}") for name in layout.attributes},
        layout.history: F.when(is_inactive, history).otherwise(
            F.concat(history, F.array(fact))
        ),
        layout.band: F.when(is_inactive, F.col(layout.band)).otherwise(
            score_to_band(fact[layout.score], layout.bands)
        ),
        layout.recency: F.when(
            is_inactive, F.try_add(layout.recency, F.lit(1))
        ).otherwise(0),
        layout.as_of: F.lit(period),
        layout.active: F.when(~is_inactive, True).when(
            history_length(history) > 0, False
        ),
    }
    joined = previous_snapshot.join(new_facts, list(layout.keys), "full")
    return joined.withColumns(updated_cols).select(*layout.snapshot_columns)


def snapshot_at(
    snapshots: DataFrame, period: int, layout: Layout = CUSTOMERS
) -> DataFrame:
    """Return each entity's tracked state in `period`."""
    return snapshots.filter(F.col(layout.as_of) == period).select(
        *layout.keys, *layout.tracked
    )


def snapshots_through(
    snapshots: DataFrame, period: int, layout: Layout = CUSTOMERS
) -> DataFrame:
    """Return the snapshots up to and including `period`."""
    return snapshots.filter(F.col(layout.as_of) <= period)
