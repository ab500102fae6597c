"""Reports built from the stored cumulative table."""

from dataclasses import replace
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varve.functions.change import has_changed, previous_column_name
from varve.functions.history import latest_metrics, or_empty
from varve.layout import CUSTOMERS, Periods
from varve.operators.backfill import with_previous_state
from varve.operators.ordering import top_k
from varve.operators.spine import build_period_series
from varve.operators.versions import collapse_to_versions
from varve.plans.years import SERIES
from varve.sources.tables import SNAPSHOTS, TOTAL_DECIMAL

YEAR, BAND = CUSTOMERS.as_of, CUSTOMERS.band
CUBE_COLUMNS = ("country_of_origin", "source_system", BAND)


def scd2_load_statistics(
    spark: SparkSession, data_dir: str, *, years: Periods = SERIES
) -> DataFrame:
    """Compute control totals for each yearly load: new, unchanged, changed and missing customers.

    `n_versions` is the row count of that year's generation; `n_closed` counts its expired versions.
    """
    snapshots = SNAPSHOTS.read(spark, data_dir).filter(years.contain(F.col(YEAR)))
    is_existing = _has_previous_year_snapshot()
    is_changed = has_changed(CUSTOMERS.tracked)
    counts = (
        with_previous_state(snapshots)
        .groupBy(F.col(YEAR).alias("fiscal_year"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(~is_existing).alias("n_new"),
            F.count_if(is_existing & ~is_changed).alias("n_unchanged"),
            F.count_if(is_existing & is_changed).alias("n_changed"),
        )
    )
    # There is only one row per year from here on, so the unpartitioned window is safe.
    year_spine = build_period_series(spark, years, "fiscal_year")
    yearly_counts = year_spine.join(counts, "fiscal_year", "left").fillna(0)
    year_window = Window.orderBy("fiscal_year")
    n_existing = F.col("n_unchanged") + F.col("n_changed")
    n_versions = F.sum(F.col("n_new") + F.col("n_changed")).over(year_window)
    return yearly_counts.withColumns(
        {
            "n_missing": F.lag("n_rows", default=0).over(year_window) - n_existing,
            "n_versions": n_versions,
            "n_closed": n_versions - F.col("n_rows"),
        }
    ).drop("n_rows")


def band_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count year-over-year customer transitions for each pair of bands."""
    from_band_total = F.sum("n_customers").over(
        Window.partitionBy("fiscal_year", "from_category")
    )
    return (
        with_previous_state(SNAPSHOTS.read(spark, data_dir).dropna(subset=BAND))
        .filter(_has_previous_year_snapshot())
        .groupBy(
            F.col(YEAR).alias("fiscal_year"),
            F.col(previous_column_name(BAND)).alias("from_category"),
            F.col(BAND).alias("to_category"),
        )
        .agg(F.count("*").alias("n_customers"))
        .withColumn("share", F.col("n_customers") / from_band_total)
    )


def longest_star_streaks(
    spark: SparkSession, data_dir: str, *, top_n: int = 10
) -> DataFrame:
    """Return the longest streaks of consecutive years as an active star customer, per country."""
    start = F.col(CUSTOMERS.start)
    end = F.col(CUSTOMERS.end)
    active_stars = SNAPSHOTS.read(spark, data_dir).filter(
        (F.col(BAND) == "star") & F.col(CUSTOMERS.active)
    )
    streaks = collapse_to_versions(
        active_stars,
        replace(CUSTOMERS, period=YEAR, tracked=()),
        country_of_origin=F.max_by("country_of_origin", YEAR),
    ).withColumn("n_years", end - start + 1)
    sort_order = [F.desc("n_years"), end.desc(), F.asc("customer_id")]
    return top_k(streaks, ["country_of_origin"], sort_order, top_n).select(
        "country_of_origin", "place", "customer_id", start, end, "n_years"
    )


def band_mix_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each year's snapshots by country, source system and band, with all subtotals.

    `grouping_level` is a bitmask of the rolled-up columns (country = 4, source system = 2,
    band = 1) that distinguishes subtotals from nulls in the data. Subtotals are computed from the
    finest-grain aggregates instead of the raw rows.
    """
    base_aggregates = (
        SNAPSHOTS.read(spark, data_dir)
        .groupBy(YEAR, *CUBE_COLUMNS)
        .agg(
            F.count("*").alias("n_customers"),
            F.count_if(CUSTOMERS.active).alias("n_active"),
            F.sum(CUSTOMERS.recency).alias("idle_years"),
            F.count(CUSTOMERS.recency).alias("n_idle_years"),
        )
    )
    sizes = range(len(CUBE_COLUMNS) + 1)
    grouping_sets = [
        [YEAR, *cols] for size in sizes for cols in combinations(CUBE_COLUMNS, size)
    ]
    cube = base_aggregates.groupingSets(grouping_sets, YEAR, *CUBE_COLUMNS).agg(
        F.grouping_id().cast("int").alias("grouping_level"),
        F.sum("n_customers").alias("n_customers"),
        F.sum("n_active").alias("n_active"),
        F.try_divide(F.sum("idle_years"), F.sum("n_idle_years")).alias(
            "mean_idle_years"
        ),
    )
    measures = ["n_customers", "n_active", "mean_idle_years"]
    return cube.select(YEAR, "grouping_level", *CUBE_COLUMNS, *measures)


def history_trend_metrics(
    spark: SparkSession, data_dir: str, *, recent_years: int = 3
) -> DataFrame:
    """Compute growth, best year and recent mean score using only each snapshot's history array."""
    scored_history = F.col("scored")
    recent_scores = F.col("recent")
    best_score = F.col("best_measure")

    def is_scored(element: Column) -> Column:
        return element.fiscal_year.isNotNull() & element.measure_1.isNotNull()

    def is_recent(element: Column) -> Column:
        return (F.col(YEAR).cast("long") - element.fiscal_year).between(
            0, recent_years - 1
        )

    best_years = F.filter(
        scored_history, lambda element: element.measure_1 == best_score
    ).fiscal_year
    recent_sum = F.aggregate(
        recent_scores,
        F.lit(0).cast(TOTAL_DECIMAL),
        lambda acc, x: (acc + x).cast(TOTAL_DECIMAL),
    )
    first_score = F.get(scored_history, 0).measure_1
    last_score = latest_metrics(scored_history).measure_1
    return (
        SNAPSHOTS.read(spark, data_dir)
        .withColumn("scored", F.filter(or_empty(F.col(CUSTOMERS.history)), is_scored))
        .withColumn("recent", F.filter(scored_history, is_recent).measure_1)
        .withColumn("best_measure", F.array_max(scored_history.measure_1))
        .select(
            *CUSTOMERS.snapshot_key,
            F.array_size(scored_history).alias("n_scores"),
            F.try_divide(last_score.cast("double"), first_score.cast("double")).alias(
                "growth_ratio"
            ),
            best_score,
            F.array_min(best_years).alias("best_year"),
            F.try_divide(recent_sum.cast("double"), F.array_size(recent_scores)).alias(
                "recent_mean"
            ),
        )
    )


def _has_previous_year_snapshot() -> Column:
    """Return whether the customer's preceding snapshot is from the previous year. Never null."""
    return (F.col(previous_column_name(YEAR)) + 1).eqNullSafe(F.col(YEAR))
