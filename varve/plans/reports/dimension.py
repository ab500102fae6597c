"""Reports built from the stored SCD2 dimension."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varve.functions.periods import overlaps, periods_between
from varve.layout import CUSTOMERS, Periods
from varve.operators.ordering import stratified_sample
from varve.operators.versions import version_window, is_within_periods
from varve.plans.years import STORED_YEAR, STORED_YEARS
from varve.sources.generations import read_generation

BAND = CUSTOMERS.band
STATE = CUSTOMERS.tracked
START = CUSTOMERS.start
END = CUSTOMERS.end


def scd2_headcount_by_year(
    spark: SparkSession, data_dir: str, *, years: Periods = STORED_YEARS
) -> DataFrame:
    """Count versions, distinct customers, and opened and closed versions per state and year.

    To avoid double counting, a version counts its customer only after the latest end year of their
    earlier versions in that state. This lets identical ranges be aggregated first, so only the
    aggregates are exploded by year.
    """
    start = F.col(START)
    end = F.col(END)
    year = F.col("fiscal_year")
    preceding_window = (
        Window.partitionBy("customer_id", *STATE)
        .orderBy(start)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    count_conditions = {
        "n_versions": F.lit(True),
        "n_customers": F.isnull("reach") | (year > F.col("reach")),
        "n_opened": year == start,
        "n_closed": (year == end) & (year < years.last),
    }
    return (
        read_generation(spark, data_dir, years.last)
        .filter(overlaps(start, end, years))
        .withColumn(END, F.least(end, F.lit(years.last)))
        .withColumn("reach", F.max(end).over(preceding_window))
        .groupBy(*STATE, start, end, "reach")
        .count()
        .withColumn("fiscal_year", F.explode(periods_between(start, end, years)))
        .groupBy(year, *STATE)
        .agg(
            *[
                F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
    )


def band_survival_curve(
    spark: SparkSession, data_dir: str, *, years: Periods = STORED_YEARS
) -> DataFrame:
    """Compute a Kaplan-Meier curve per state: the probability of staying beyond each duration.

    Open versions are right-censored and count as at risk for their observed duration.
    """
    end = F.col(END)
    state_window = Window.partitionBy(*STATE)
    n_at_risk = F.sum(F.col("n_ended") + F.col("n_censored"))
    survival_rate = 1 - F.col("n_ended") / F.col("n_at_risk")
    return (
        read_generation(spark, data_dir, years.last)
        .dropna(subset=STATE)
        .filter(is_within_periods(years))
        .groupBy(*STATE, (end - F.col(START) + 1).alias("duration_years"))
        .agg(
            F.count_if(end < years.last).alias("n_ended"),
            F.count_if(end == years.last).alias("n_censored"),
        )
        .withColumn(
            "n_at_risk", n_at_risk.over(state_window.orderBy(F.desc("duration_years")))
        )
        .withColumn(
            "survival",
            F.product(survival_rate).over(state_window.orderBy("duration_years")),
        )
        .select(
            *STATE, "duration_years", "n_at_risk", "n_ended", "n_censored", "survival"
        )
    )


def frequent_band_paths(
    spark: SparkSession, data_dir: str, *, year: int = STORED_YEAR
) -> DataFrame:
    """Count occurrences and distinct customers for each sequence of three successive bands."""
    band = F.col(BAND)
    path_cols = {
        "first_category": F.lag("before").over(version_window()),
        "second_category": F.col("before"),
        "third_category": band,
    }
    return (
        read_generation(spark, data_dir, year)
        .dropna(subset=BAND)
        .withColumn("before", F.lag(band).over(version_window()))
        .filter(band != F.col("before"))
        .withColumns(path_cols)
        .dropna(subset="first_category")
        .groupBy(*path_cols)
        .agg(
            F.count("*").alias("n_paths"),
            F.count_distinct("customer_id").alias("n_customers"),
        )
    )


def customer_history_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = STORED_YEAR,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Return the full version history of a random customer sample, stratified by latest band.

    The sample is deterministic for a given `seed`, regardless of input order.
    """
    versions = read_generation(spark, data_dir, year).select(*CUSTOMERS.version_columns)
    customers = versions.groupBy("customer_id").agg(
        F.max_by(BAND, START).alias("stratum")
    )
    sampled_customers = stratified_sample(
        customers, CUSTOMERS.keys, "stratum", fraction, seed
    )
    return versions.join(sampled_customers, "customer_id")
