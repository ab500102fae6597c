"""History tables for additional attributes, entities and time grains."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varve.functions.bands import score_to_band
from varve.functions.periods import month_number, month_start, months_of
from varve.layout import CUSTOMERS, BandScheme, Periods
from varve.operators.change_log import is_upsert, validate_changes
from varve.operators.event_time import build_event_versions
from varve.operators.facts import get_valid_facts
from varve.operators.ledger import validate_postings
from varve.operators.versions import (
    collapse_to_versions,
    expand_to_periods,
    versions_from_facts,
)
from varve.plans.years import SERIES, STORED_YEARS
from varve.sources.generations import read_generation
from varve.sources.tables import FACT_CHANGES, FACTS, ORDERS, POSTINGS

TRACKED_ATTRIBUTES = ("dimension_1", "source_system", "country_of_origin")

MONTHLY_CHANNEL_LAYOUT = replace(
    CUSTOMERS,
    keys=("customer_id", "source_system"),
    period="month",
    score="amount",
    start="start_month",
    end="end_month",
)

ORDER_YEARS = Periods(1995, 2001)
ORDER_CUSTOMER_LAYOUT = replace(
    CUSTOMERS,
    keys=("o_custkey",),
    score="o_totalprice",
    bands=BandScheme({"star": 400_000, "good": 300_000, "average": 200_000}),
)

LAST_DAY = date(SERIES.last, 12, 31)
DAYS_IN_MASK = 32


def scd2_attribute_history(
    spark: SparkSession, data_dir: str, *, years: Periods = SERIES
) -> DataFrame:
    """Build SCD2 versions of segment, source system and country, listing the changed attributes.

    A null in a fact means "not reported", so the last non-null value is forward-filled.
    """
    year = F.col("fiscal_period")
    window = Window.partitionBy("customer_id").orderBy(year)
    forward_filled = {
        name: F.last(name, ignorenulls=True).over(window) for name in TRACKED_ATTRIBUTES
    }
    changed_attributes = [
        F.when(
            ~F.col("is_first") & ~F.col(name).eqNullSafe(F.lag(name).over(window)), name
        )
        for name in TRACKED_ATTRIBUTES
    ]
    return (
        get_valid_facts(FACTS.read(spark, data_dir), TRACKED_ATTRIBUTES)
        .filter(years.contain(year))
        .withColumns({**forward_filled, "is_first": F.row_number().over(window) == 1})
        .withColumn("changed_attributes", F.array_compact(F.array(*changed_attributes)))
        .filter(F.col("is_first") | (F.array_size("changed_attributes") > 0))
        .select(
            "customer_id",
            *TRACKED_ATTRIBUTES,
            year.alias("start_fiscal_year"),
            F.coalesce(F.lead(year).over(window) - 1, F.lit(years.last)).alias(
                "end_fiscal_year"
            ),
            "changed_attributes",
        )
    )


def scd2_band_history(
    spark: SparkSession, data_dir: str, *, years: Periods = STORED_YEARS
) -> DataFrame:
    """Return the stored dimension with only the band tracked, for consumers that ignore activity.

    Adjacent versions that differ only in the active flag are merged, and `n_active_years` counts
    the active years in each merged version.
    """
    states = expand_to_periods(read_generation(spark, data_dir, years.last), years)
    band_layout = replace(CUSTOMERS, tracked=(CUSTOMERS.band,))
    return collapse_to_versions(
        states, band_layout, n_active_years=F.count_if(CUSTOMERS.active)
    )


def scd2_monthly_history(
    spark: SparkSession, data_dir: str, *, years: Periods = SERIES
) -> DataFrame:
    """Build monthly band and activity versions per customer and source system from the ledger."""
    layout = MONTHLY_CHANNEL_LAYOUT
    months = months_of(years)
    monthly_facts = (
        POSTINGS.read(spark, data_dir)
        .dropna(subset=layout.keys)
        .withColumn(layout.period, month_number(F.col("posted_at")))
        .filter(months.contain(F.col(layout.period)))
        .groupBy(*layout.fact_key)
        .agg(F.max(layout.score).alias(layout.score))
    )
    date_cols = {name: month_start(F.col(name)) for name in (layout.start, layout.end)}
    return versions_from_facts(monthly_facts, months, layout).withColumns(date_cols)


def orders_dimension_history(
    spark: SparkSession, data_dir: str, *, years: Periods = ORDER_YEARS
) -> DataFrame:
    """Build customer band and activity versions from orders, scored by yearly maximum price."""
    layout = ORDER_CUSTOMER_LAYOUT
    price = F.when(~F.isnan(layout.score), F.col(layout.score))
    yearly_facts = (
        ORDERS.read(spark, data_dir)
        .dropna(subset=layout.keys)
        .withColumn(layout.period, F.year("o_orderdate"))
        .filter(years.contain(F.col(layout.period)))
        .groupBy(*layout.fact_key)
        .agg(F.max(price).alias(layout.score))
    )
    return versions_from_facts(yearly_facts, years, layout)


def scd2_event_time_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build event-time SCD2 versions of each customer's country from their postings."""
    postings = POSTINGS.read(spark, data_dir).dropna(
        subset=["customer_id", "posted_at", "country_of_origin"]
    )
    versions = build_event_versions(
        postings,
        CUSTOMERS.keys,
        "country_of_origin",
        time="posted_at",
        sequence="posting_id",
    )
    return versions.select(
        "customer_id",
        "version_number",
        "country_of_origin",
        "valid_from",
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
        F.col("n_events").alias("n_postings"),
    )


def bitemporal_band_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the system-time history of each fact year's band, so past reports can be reproduced.

    `known_from` is null for values that predate the change log. `known_to` is exclusive and is
    null for the current revision.
    """
    key = CUSTOMERS.fact_key
    band = score_to_band(F.col(CUSTOMERS.score))
    scores = get_valid_facts(FACTS.read(spark, data_dir), [CUSTOMERS.score])
    initial = scores.select(*key, band.alias(CUSTOMERS.band))
    changes = validate_changes(FACT_CHANGES.read(spark, data_dir)).accepted.select(
        *key, F.when(is_upsert(), band).alias(CUSTOMERS.band), "changed_at", "change_id"
    )
    revisions = build_event_versions(
        changes,
        key,
        CUSTOMERS.band,
        time="changed_at",
        sequence="change_id",
        initial=initial,
    )
    return revisions.select(
        *key,
        F.col("version_number").cast("int").alias("revision"),
        CUSTOMERS.band,
        F.col("valid_from").alias("known_from"),
        F.col("valid_to").alias("known_to"),
    )


def daily_activity_history(
    spark: SparkSession, data_dir: str, *, as_of: date = LAST_DAY
) -> DataFrame:
    """Build a daily-grain cumulative row per customer: active dates, recency and a 32-day bitmask.

    Bit k of `activity_bits` is set if the customer posted k days before `as_of`. Dates are
    deduplicated before the shuffle, so even a hot key's set is bounded by the number of days.
    """
    posting_date = F.to_date("posted_at")
    days_ago = F.datediff(F.lit(as_of), posting_date)
    bit = F.when(
        days_ago < DAYS_IN_MASK,
        F.call_function("shiftleft", F.lit(1).cast("long"), days_ago),
    )
    idle_days = F.col("days_since_last_activity")
    return (
        validate_postings(POSTINGS.read(spark, data_dir))
        .accepted.filter(posting_date <= as_of)
        .groupBy("customer_id")
        .agg(
            F.sort_array(F.collect_set(posting_date)).alias("active_dates"),
            F.min(days_ago).alias("days_since_last_activity"),
            F.bit_or(bit.otherwise(0)).alias("activity_bits"),
        )
        .withColumns({"active_last_7": idle_days < 7, "active_last_30": idle_days < 30})
    )
