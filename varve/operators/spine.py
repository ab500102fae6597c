"""Individual steps for building the cumulative table from a dense entity-period spine.

`cumulative.cumulative_snapshot` does all of this in a single shuffle. Use these steps to inspect an
intermediate result or to build a custom pipeline. They expect valid facts.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from varve.functions.history import pack_metrics
from varve.functions.periods import periods_between
from varve.layout import CUSTOMERS, Layout, Periods

# Period of the matching fact in a densified row. Null for inactive periods.
ACTIVE_PERIOD_COL = "active_period"


def build_period_series(
    spark: SparkSession, periods: Periods, output_col: str
) -> DataFrame:
    """Return one row per period of the series, in the column `output_col`."""
    series = spark.range(periods.first, periods.last + 1, numPartitions=1)
    return series.select(F.col("id").cast("int").alias(output_col))


def first_period(facts: DataFrame, layout: Layout = CUSTOMERS) -> DataFrame:
    """Return each entity's first period, even if it precedes the series."""
    return facts.groupBy(*layout.keys).agg(
        F.min(layout.period).alias(layout.first_period)
    )


def aggregate_static_attributes(
    facts: DataFrame, layout: Layout = CUSTOMERS
) -> DataFrame:
    """Return the maximum of each attribute per entity across all periods, using binary ordering."""
    return facts.groupBy(*layout.keys).agg(
        *[F.max(name).alias(name) for name in layout.attributes]
    )


def build_entity_period_spine(
    facts: DataFrame, periods: Periods, layout: Layout = CUSTOMERS
) -> DataFrame:
    """Return one row per entity and period of the series, from the entity's first period onward."""
    entity_periods = periods_between(
        F.col(layout.first_period), F.lit(periods.last), periods
    )
    return first_period(facts, layout).withColumn(
        layout.period, F.explode(entity_periods)
    )


def densify_facts(
    facts: DataFrame,
    periods: Periods,
    layout: Layout = CUSTOMERS,
    *,
    keep_strays: bool = False
) -> DataFrame:
    """Expand facts to one row per entity and period of the spine.

    Inactive periods get null metrics, and all other columns are carried forward. Each fact is
    exploded over the periods up to the next one, which avoids a join. With `keep_strays`, facts
    outside the spine are also retained, with their own period and a null first period.
    """
    period = F.col(layout.period)
    window = _period_window(layout)
    end_period = F.coalesce(F.lead(period).over(window) - 1, F.lit(periods.last))
    sparse = facts.select(
        *layout.fact_key,
        F.first(period).over(window).alias(layout.first_period),
        period.alias(ACTIVE_PERIOD_COL),
        *facts.drop(*layout.fact_key).columns,
        end_period.alias("_until"),
    )
    covered_periods = periods_between(period, F.col("_until"), periods)
    if keep_strays:
        covered_periods = F.array_union(
            F.coalesce(covered_periods, F.array()), F.array(period)
        )
    has_fact = F.col(ACTIVE_PERIOD_COL) == period
    masked_cols = {
        name: F.when(has_fact, F.col(name))
        for name in (ACTIVE_PERIOD_COL, *layout.metrics)
    }
    masked_cols[layout.first_period] = F.when(
        periods.contain(period), F.col(layout.first_period)
    )
    return (
        sparse.withColumn(layout.period, F.explode(covered_periods))
        .withColumns(masked_cols)
        .drop("_until")
    )


def active_metrics(layout: Layout = CUSTOMERS) -> Column:
    """Return the history element for a densified row, or null for an inactive period."""
    return pack_metrics(
        F.isnotnull(ACTIVE_PERIOD_COL), replace(layout, period=ACTIVE_PERIOD_COL)
    )


def running_history(dense: DataFrame, layout: Layout = CUSTOMERS) -> DataFrame:
    """Replace each densified row's metrics with the entity's cumulative history, oldest first."""
    running_window = _period_window(layout).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    history = F.collect_list(active_metrics(layout)).over(running_window)
    passthrough = dense.drop(
        *layout.fact_key, layout.first_period, ACTIVE_PERIOD_COL, *layout.metrics
    )
    return dense.select(
        *layout.fact_key, history.alias(layout.history), *passthrough.columns
    )


def attach_attributes(facts: DataFrame, layout: Layout = CUSTOMERS) -> DataFrame:
    """Set each entity's static attributes on all its facts, so they propagate to every period."""
    full_window = _period_window(layout).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return facts.withColumns(
        {name: F.max(name).over(full_window) for name in layout.attributes}
    )


def _period_window(layout: Layout) -> WindowSpec:
    return Window.partitionBy(*layout.keys).orderBy(layout.period)
