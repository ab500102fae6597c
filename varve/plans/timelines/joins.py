"""Temporal joins between the ledger and the dimension."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.periods import lookup_year, periods_between
from varve.layout import CUSTOMERS, Periods
from varve.operators.ledger import deduplicate_postings, validate_postings
from varve.operators.lookups import (
    VERSION,
    as_of_join,
    point_in_time_join,
    spans_in_force,
)
from varve.operators.skew import SALT_COL, add_join_salt, salted_join
from varve.operators.versions import collapse_to_versions, expand_to_periods
from varve.plans.gates import VERSION_KEY_CHECK
from varve.plans.years import STORED_YEAR, STORED_YEARS
from varve.sources.generations import (
    GENERATION_COL,
    publish_generation,
    read_generation,
)
from varve.sources.tables import DIMENSION, POSTINGS
from varve.sources.warehouse import Warehouse

COUNTRY_COL = "country_of_origin"


def postings_point_in_time_join(
    spark: SparkSession, data_dir: str, *, year: int = STORED_YEAR
) -> DataFrame:
    """Return one row per posting, enriched with the customer's band and activity at posting time.

    `match_status` is 'matched', 'no_version', or 'no_key' if the customer ID or timestamp is null.
    """
    posting_cols = ["customer_id", "posted_at", "amount"]
    postings, spans = add_join_salt(
        POSTINGS.read(spark, data_dir),
        spans_in_force(read_generation(spark, data_dir, year)),
        CUSTOMERS.keys,
        spread_by=F.col("posting_id"),
    )
    joined = point_in_time_join(
        deduplicate_postings(postings, *posting_cols, SALT_COL),
        spans,
        keys=[*CUSTOMERS.keys, SALT_COL],
        period=lookup_year(F.col("posted_at"), year),
    )
    status = (
        F.when(F.isnull("customer_id") | F.isnull("posted_at"), "no_key")
        .when(F.isnull(VERSION), "no_version")
        .otherwise("matched")
    )
    version_cols = [
        f"{VERSION}.{name}" for name in (CUSTOMERS.start, *CUSTOMERS.tracked)
    ]
    return joined.select(
        "posting_id", *posting_cols, *version_cols, status.alias("match_status")
    )


def scd2_timeline_join(
    spark: SparkSession, data_dir: str, *, years: Periods = STORED_YEARS
) -> DataFrame:
    """Return the dimension with the ledger's country as an additional tracked attribute.

    Each year uses the country from the customer's latest posting in or before that year.
    """
    latest_posting = F.max(F.struct("posted_at", "posting_id", COUNTRY_COL))
    countries = (
        POSTINGS.read(spark, data_dir)
        .dropna(subset=["customer_id", COUNTRY_COL])
        .filter(F.year("posted_at") <= years.last)
        .groupBy("customer_id", F.year("posted_at").alias(CUSTOMERS.period))
        .agg(latest_posting[COUNTRY_COL].alias(COUNTRY_COL))
    )
    states = expand_to_periods(read_generation(spark, data_dir, years.last), years)
    country_layout = replace(CUSTOMERS, tracked=(*CUSTOMERS.tracked, COUNTRY_COL))
    return collapse_to_versions(
        as_of_join(states, countries, [COUNTRY_COL]), country_layout
    )


def scd2_inferred_members(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    years: Periods = STORED_YEARS,
    update_dimension: bool = False,
) -> DataFrame:
    """Write placeholder versions for customer-years that have postings but no version.

    The `inferred_versions` table has the dimension's columns, with a null band and active flag, and
    is overwritten on every run. `reason` is 'unknown_customer' or 'uncovered_years'.

    With `update_dimension`, the generation is republished with the placeholders added. Publishing
    fails if a placeholder has the same customer and start year as a version that covers no years,
    so repair that version first.
    """
    postings = (
        validate_postings(POSTINGS.read(spark, data_dir, verify=True))
        .accepted.withColumn(CUSTOMERS.period, F.year("posted_at"))
        .filter(years.contain(F.col(CUSTOMERS.period)))
    )
    version_years = periods_between(F.col(CUSTOMERS.start), F.col(CUSTOMERS.end), years)
    generation = read_generation(spark, data_dir, years.last, verify=True)
    covered_years = F.flatten(F.collect_list(version_years)).alias("covered")
    members = generation.groupBy("customer_id").agg(covered_years)
    reason = F.when(F.isnull("covered"), "unknown_customer").when(
        ~F.array_contains("covered", F.col(CUSTOMERS.period)), "uncovered_years"
    )
    # Most postings match a version, so deduplicate only the unmatched ones.
    orphaned_postings = (
        salted_join(postings, members, CUSTOMERS.keys, spread_by=F.col("posting_id"))
        .withColumn("reason", reason)
        .dropna(subset="reason")
    )
    orphan_counts = (
        deduplicate_postings(orphaned_postings, *CUSTOMERS.fact_key, "reason")
        .groupBy(*CUSTOMERS.fact_key, "reason")
        .count()
    )
    inferred_versions = collapse_to_versions(
        orphan_counts,
        replace(CUSTOMERS, tracked=("reason",)),
        n_postings=F.sum("count"),
    )
    schema = DIMENSION.schema
    null_cols = {
        name: F.lit(None).cast(schema[name].dataType) for name in CUSTOMERS.tracked
    }
    placeholders = inferred_versions.withColumns(
        {**null_cols, GENERATION_COL: F.lit(years.last)}
    )
    warehouse = Warehouse(spark, output_dir)
    table = warehouse.table("inferred_versions")
    stored_placeholders = table.replace(
        placeholders.select(*schema.names, "n_postings", "reason")
    )
    if update_dimension:
        versions = generation.unionByName(stored_placeholders.select(*schema.names))
        publish_generation(warehouse, versions, years.last, checks=[VERSION_KEY_CHECK])
    return stored_placeholders.drop(*CUSTOMERS.tracked, GENERATION_COL)
