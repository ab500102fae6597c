"""Intermediate steps from facts to the cumulative table, one job each, for tracing values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.layout import CUSTOMERS, Periods
from varve.operators import spine
from varve.operators.facts import get_valid_facts
from varve.plans.years import SERIES
from varve.sources.tables import FACTS


def period_series(
    spark: SparkSession, data_dir: str, *, years: Periods = SERIES
) -> DataFrame:
    """Count the fact rows for each year in `years`, including years with no facts."""
    period = CUSTOMERS.period
    facts_in_range = FACTS.read(spark, data_dir).filter(years.contain(F.col(period)))
    counts = facts_in_range.groupBy(period).agg(F.count("*").alias("n_rows"))
    return (
        spine.build_period_series(spark, years, period)
        .join(counts, period, "left")
        .fillna(0)
    )


def first_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year of each customer's first valid fact."""
    return spine.first_period(_facts(spark, data_dir, []))


def static_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum of each string attribute across each customer's valid facts."""
    return spine.aggregate_static_attributes(
        _facts(spark, data_dir, CUSTOMERS.attributes)
    )


def entity_period_spine(
    spark: SparkSession, data_dir: str, *, years: Periods = SERIES
) -> DataFrame:
    """Build a spine with one row per customer and year, starting from their first fact."""
    return spine.build_entity_period_spine(_facts(spark, data_dir, []), years)


def densify_facts(
    spark: SparkSession, data_dir: str, *, years: Periods = SERIES
) -> DataFrame:
    """Return the spine with each year's metrics, which are null in inactive years."""
    return _build_dense_facts(spark, data_dir, years).drop(spine.ACTIVE_PERIOD_COL)


def coalesce_period(
    spark: SparkSession, data_dir: str, *, years: Periods = SERIES
) -> DataFrame:
    """Align the spine and facts by year to show inactive years and facts outside `years`."""
    return _build_dense_facts(spark, data_dir, years, keep_strays=True).select(
        *CUSTOMERS.fact_key,
        F.col(CUSTOMERS.first_period).isNotNull().alias("in_spine"),
        F.col(spine.ACTIVE_PERIOD_COL).isNotNull().alias("has_fact"),
    )


def pack_metrics(
    spark: SparkSession, data_dir: str, *, years: Periods = SERIES
) -> DataFrame:
    """Return the spine with each year's metrics as a struct, which is null in inactive years."""
    dense_facts = _build_dense_facts(spark, data_dir, years)
    return dense_facts.select(
        *CUSTOMERS.fact_key, spine.active_metrics().alias("metrics")
    )


def running_history(
    spark: SparkSession, data_dir: str, *, years: Periods = SERIES
) -> DataFrame:
    """Return the spine with an array of the customer's facts up to each year."""
    return spine.running_history(_build_dense_facts(spark, data_dir, years))


def attach_attributes(
    spark: SparkSession, data_dir: str, *, years: Periods = SERIES
) -> DataFrame:
    """Return the running histories with the customer's static attributes on every row."""
    facts = _facts(spark, data_dir, [*CUSTOMERS.metrics, *CUSTOMERS.attributes])
    return spine.running_history(
        spine.densify_facts(spine.attach_attributes(facts), years)
    )


def _facts(
    spark: SparkSession, data_dir: str, value_columns: Sequence[str]
) -> DataFrame:
    return get_valid_facts(FACTS.read(spark, data_dir), value_columns)


def _build_dense_facts(
    spark: SparkSession, data_dir: str, years: Periods, keep_strays: bool = False
) -> DataFrame:
    facts = _facts(spark, data_dir, CUSTOMERS.metrics)
    return spine.densify_facts(facts, years, keep_strays=keep_strays)
