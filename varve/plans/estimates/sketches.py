"""Approximate distinct counts, quantiles and heavy hitters."""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from varve.functions.periods import month_number, month_start, periods_between
from varve.layout import Periods
from varve.operators.facts import get_valid_facts
from varve.operators.ledger import deduplicate_postings, validate_postings
from varve.plans.years import SERIES
from varve.sources.scratch import materialize
from varve.sources.tables import FACTS, POSTINGS

# Distinct-count sketches have 2 ** 14 entries, for a standard error below 1%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
PERCENTS = (10, 25, 50, 75, 90, 99)
# Keeps the error in a customer's count below 0.04% of the year's postings.
FREQUENT_ITEM_COUNTERS = 10_000


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly, trailing twelve-month and cumulative distinct customer counts.

    The ledger is scanned once to build a HyperLogLog sketch per month. The window aggregations
    only merge those sketches.
    """
    monthly_sketches = (
        validate_postings(POSTINGS.read(spark, data_dir))
        .accepted.groupBy(month_number(F.col("posted_at")).alias("month"))
        .agg(
            F.hll_sketch_agg(_sketch_input("customer_id"), SKETCH_BITS).alias("sketch")
        )
    )
    month_window = Window.orderBy("month")
    merged_sketch = F.hll_union_agg("sketch")
    return monthly_sketches.select(
        month_start(F.col("month")).alias("activity_month"),
        F.hll_sketch_estimate("sketch").alias("monthly_customers"),
        F.hll_sketch_estimate(
            merged_sketch.over(month_window.rangeBetween(-11, 0))
        ).alias("trailing_customers"),
        F.hll_sketch_estimate(merged_sketch.over(month_window)).alias(
            "customers_to_date"
        ),
    )


def approx_year_overlap(
    spark: SparkSession, data_dir: str, *, years: Periods = SERIES
) -> DataFrame:
    """Estimate the union and intersection sizes of active customers for each pair of years.

    Each year is aggregated into one theta sketch, so only the sketches are self-joined.
    """
    year = F.col("fiscal_period")
    yearly_sketches = (
        FACTS.read(spark, data_dir)
        .filter(F.isnotnull("customer_id") & years.contain(year))
        .groupBy(year)
        .agg(F.theta_sketch_agg(_sketch_input("customer_id"), SKETCH_BITS))
    )
    later_years = periods_between(F.col("earlier_year") + 1, F.lit(years.last), years)
    union_count = F.theta_sketch_estimate(
        F.theta_union("earlier", "later", SKETCH_BITS)
    )
    intersection_count = F.theta_sketch_estimate(
        F.theta_intersection("earlier", "later")
    )
    return (
        yearly_sketches.toDF("earlier_year", "earlier")
        .withColumn("later_year", F.explode(later_years))
        .join(yearly_sketches.toDF("later_year", "later"), "later_year")
        .withColumn("in_either", union_count)
        .withColumn("in_both", F.least(intersection_count, "in_either"))
        .select("earlier_year", "later_year", "in_either", "in_both")
    )


def approx_fact_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile fact columns by source: row, null, empty-string and approximate distinct counts."""
    profiles = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("n_rows"),
            (F.count("*") - F.count(field.name)).alias("n_null"),
            F.count_if(
                F.col(field.name) == ""
                if field.dataType == StringType()
                else F.lit(False)
            ).alias("n_empty"),
            F.hll_sketch_estimate(
                F.hll_sketch_agg(_sketch_input(field.name), SKETCH_BITS)
            ).alias("distinct_values"),
        )
        for field in FACTS.schema
        if field.name != "source_system"
    ]
    return (
        FACTS.read(spark, data_dir)
        .groupBy("source_system")
        .agg(F.array(*profiles).alias("profiles"))
        .select("source_system", F.inline("profiles"))
    )


def approx_measure_quantiles(
    spark: SparkSession, data_dir: str, *, years: Periods = SERIES
) -> DataFrame:
    """Estimate score quantiles per year to check whether the band thresholds still fit."""
    year = F.col("fiscal_period")
    scores = materialize(
        get_valid_facts(FACTS.read(spark, data_dir), ["measure_1"])
        .filter(years.contain(year) & F.isnotnull("measure_1"))
        .select(year, "measure_1", F.col("measure_1").cast("double").alias("value"))
    )
    probabilities = [percent / 100 for percent in PERCENTS]
    quantiles = (
        scores.groupBy(year)
        .agg(
            F.count("*").alias("n_values"),
            F.lit(list(PERCENTS)).alias("percent"),
            F.percentile_approx("value", probabilities, QUANTILE_ACCURACY).alias(
                "value"
            ),
        )
        .select(year, "n_values", F.inline(F.arrays_zip("percent", "value")))
    )
    # The sketch uses doubles, which lose precision, so join back to recover the stored score.
    # The broadcast side is small: one row per year and percentile.
    return (
        scores.join(F.broadcast(quantiles), ["fiscal_period", "value"])
        .groupBy(year, "percent", "n_values")
        .agg(F.min("measure_1").alias("estimate"))
    )


def approx_heavy_customers(
    spark: SparkSession, data_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Find customers that account for at least `share` of a year's postings, such as walk-in IDs.

    The threshold is set to 90% of `share` so that sketch error cannot cause false negatives.
    """
    threshold = share * 0.9
    postings = validate_postings(POSTINGS.read(spark, data_dir)).accepted
    # At most 1 / threshold customers can reach the threshold.
    top_customers = F.call_function(
        "approx_top_k",
        F.col("customer_id"),
        F.lit(ceil(1 / threshold)),
        F.lit(FREQUENT_ITEM_COUNTERS),
    )
    return (
        deduplicate_postings(
            postings, "customer_id", F.year("posted_at").alias("fiscal_year")
        )
        .groupBy("fiscal_year")
        .agg(F.count("*").alias("year_postings"), top_customers.alias("frequent"))
        .select(
            "fiscal_year",
            F.inline("frequent").alias("customer_id", "estimated_postings"),
            "year_postings",
        )
        .filter(F.col("estimated_postings") >= F.col("year_postings") * threshold)
    )


def _sketch_input(column_name: str) -> Column:
    """Hash a column's non-null values, since sketches support few types and skip empty strings."""
    return F.when(F.isnotnull(column_name), F.xxhash64(column_name))
