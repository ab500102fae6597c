"""Reports built directly from the sparse fact table.

Reports that cover every customer in every year first aggregate customers with the same pattern of
years. Only those aggregates, whose row count is bounded by the year range, are exploded by year.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from varve.functions.bands import score_to_band
from varve.functions.change import indicator
from varve.functions.periods import periods_between
from varve.layout import CUSTOMERS, STANDARD_BANDS, BandScheme, Periods
from varve.operators.facts import get_valid_facts
from varve.operators.ledger import exact_sum
from varve.operators.ordering import top_k
from varve.plans.years import SERIES
from varve.sources.tables import BAND_SCHEMES, FACTS

# Maximum number of schemes inlined into one pass over the facts. More schemes need extra passes.
SCHEMES_PER_PASS = 100


def growth_accounting(
    spark: SparkSession, data_dir: str, *, years: Periods = SERIES
) -> DataFrame:
    """Report customer counts and volume change by year and lifecycle status.

    The statuses are new, retained, returned, lapsed and dormant.
    """
    year = F.col("fiscal_period")
    volume = F.col("volume")
    entry_status = (
        F.when(F.lag(year).over(_customer_year_window()).isNull(), "new")
        .when(_has_previous_year_fact(), "retained")
        .otherwise("returned")
    )
    span_totals = (
        get_valid_facts(FACTS.read(spark, data_dir), ["measure_2"])
        .filter(year <= years.last)
        .withColumns(
            {
                "entry": entry_status,
                "before": _previous_year_value("measure_2"),
                "idle_until": _idle_until(years),
            }
        )
        .groupBy(year, "entry", "idle_until")
        .agg(
            F.count("*").alias("n_customers"),
            exact_sum("measure_2").alias("volume"),
            exact_sum("before").alias("before"),
        )
    )
    covered_year = F.explode(periods_between(year, F.col("idle_until"), years))
    is_active = F.col("fiscal_year") == year
    is_lapsed = F.col("fiscal_year") == year + 1
    status = (
        F.when(is_active, F.col("entry")).when(is_lapsed, "lapsed").otherwise("dormant")
    )
    volume_change = F.when(is_active, volume - F.col("before")).when(is_lapsed, -volume)
    return (
        span_totals.withColumn("fiscal_year", covered_year)
        .groupBy("fiscal_year", status.alias("status"))
        .agg(
            F.sum("n_customers").alias("n_customers"),
            exact_sum(F.when(is_active, volume)).alias("volume"),
            exact_sum(volume_change).alias("volume_change"),
        )
    )


def cohort_retention(
    spark: SparkSession, data_dir: str, *, years: Periods = SERIES
) -> DataFrame:
    """Compute yearly retention rates for customer cohorts defined by first active year."""
    year = F.col("fiscal_period")
    cohort = F.col("cohort_year")
    active_counts = (
        FACTS.read(spark, data_dir)
        .dropna(subset=CUSTOMERS.fact_key)
        .groupBy("customer_id")
        .agg(
            F.min(year).alias("cohort_year"),
            F.collect_set(F.when(years.contain(year), year)).alias("active_years"),
        )
        .filter(years.contain(cohort))
        .select(cohort, F.explode("active_years").alias("fiscal_year"))
        .groupBy(cohort, "fiscal_year")
        .count()
    )
    counts_by_year = F.map_from_entries(
        F.collect_list(F.struct("fiscal_year", "count"))
    )
    return (
        active_counts.groupBy(cohort)
        .agg(counts_by_year.alias("by_year"))
        .withColumn("fiscal_year", F.explode(F.sequence(cohort, F.lit(years.last))))
        .select(
            cohort,
            "fiscal_year",
            F.try_element_at("by_year", cohort).alias("cohort_size"),
            F.coalesce(F.try_element_at("by_year", "fiscal_year"), F.lit(0)).alias(
                "n_active"
            ),
        )
        .withColumn("retention", F.col("n_active") / F.col("cohort_size"))
    )


def top_movers(
    spark: SparkSession, data_dir: str, *, years: Periods = SERIES, top_n: int = 20
) -> DataFrame:
    """Return the customers with the largest year-over-year score increases and decreases per year."""
    change = F.col("measure_change")
    score_changes = (
        get_valid_facts(FACTS.read(spark, data_dir), ["measure_1"])
        .filter(years.contain(F.col("fiscal_period")))
        .withColumn("previous_measure_1", _previous_year_value("measure_1"))
        .withColumn("measure_change", F.col("measure_1") - F.col("previous_measure_1"))
        .filter(change != 0)
        .withColumn("direction", F.when(change > 0, "rise").otherwise("fall"))
        .withColumnRenamed("fiscal_period", "fiscal_year")
    )
    group_keys = ["fiscal_year", "direction"]
    return top_k(
        score_changes, group_keys, [F.abs(change).desc(), F.asc("customer_id")], top_n
    ).select(
        *group_keys, "place", "customer_id", "previous_measure_1", "measure_1", change
    )


def band_scheme_comparison(
    spark: SparkSession, data_dir: str, *, years: Periods = SERIES
) -> DataFrame:
    """Count customer-years, versions and current customers per band under each scheme.

    A fact and its adjacent rows determine how many years and versions it contributes under any
    thresholds, so the facts are shuffled once for all schemes and no versions are built.
    """
    year = F.col("fiscal_period")
    spans = (
        get_valid_facts(FACTS.read(spark, data_dir), ["measure_1"])
        .filter(years.contain(year))
        .select(
            year,
            "measure_1",
            _has_previous_year_fact().alias("follows_on"),
            _previous_year_value("measure_1").alias("before"),
            _idle_until(years).alias("idle_until"),
        )
    )
    batches = batched(
        BAND_SCHEMES.read(spark, data_dir).toLocalIterator(), SCHEMES_PER_PASS
    )
    distributions = [
        _compute_band_distribution(spans, schemes, years)
        for schemes in list(batches) or [()]
    ]
    return reduce(DataFrame.unionByName, distributions)


def _compute_band_distribution(
    spans: DataFrame, schemes: Sequence[Row], years: Periods
) -> DataFrame:
    scheme_array = F.array(*[F.struct(*map(F.lit, scheme)) for scheme in schemes])
    bands = BandScheme(
        {label: F.col(f"{label}_above") for label in STANDARD_BANDS.bounds}
    )
    band = score_to_band(F.col("measure_1"), bands)
    idle_years = F.col("idle_until") - F.col("fiscal_period")
    extends_version = F.col("follows_on") & (
        score_to_band(F.col("before"), bands) == band
    )
    return (
        spans.select(
            "*",
            F.inline(scheme_array.cast(f"array<{BAND_SCHEMES.schema.simpleString()}>")),
        )
        .groupBy("scheme_name", band.alias(CUSTOMERS.band))
        .agg(
            F.sum(idle_years + 1).alias("n_customer_years"),
            F.sum(1 - indicator(extends_version) + indicator(idle_years > 0)).alias(
                "n_versions"
            ),
            F.count_if(F.col("idle_until") == years.last).alias(
                f"n_customers_{years.last}"
            ),
        )
    )


def _customer_year_window() -> WindowSpec:
    return Window.partitionBy("customer_id").orderBy("fiscal_period")


def _has_previous_year_fact() -> Column:
    """Return whether the customer has a fact in the previous year."""
    return F.lag("fiscal_period").over(_customer_year_window()) + 1 == F.col(
        "fiscal_period"
    )


def _previous_year_value(col_name: str) -> Column:
    """Return the column's value in the previous year, or null if the customer was inactive then."""
    return F.when(
        _has_previous_year_fact(), F.lag(col_name).over(_customer_year_window())
    )


def _idle_until(years: Periods) -> Column:
    """Return the year before the customer's next fact, or `years.last` if there is none."""
    return F.coalesce(
        F.lead("fiscal_period").over(_customer_year_window()) - 1, F.lit(years.last)
    )
