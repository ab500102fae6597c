"""Streaming jobs that maintain aggregate tables from ledger postings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.bands import score_to_band
from varve.functions.periods import lookup_year
from varve.layout import CUSTOMERS
from varve.operators.ledger import (
    deduplicate_postings,
    exact_sum,
    merge_activity_spells,
    validate_postings,
    aggregate_yearly_facts,
)
from varve.operators.lookups import VERSION, point_in_time_join, spans_in_force
from varve.plans.years import STORED_YEAR
from varve.sources.generations import read_generation
from varve.sources.published import Properties
from varve.sources.scratch import staged
from varve.sources.tables import DIMENSION, POSTINGS, TOTAL_DECIMAL
from varve.sources.warehouse import Warehouse
from varve.streaming.runner import DEFAULT_NUM_BATCHES, Sink, StreamJob, append_sink
from varve.streaming.upserts import NUM_BUCKETS, KeyedTable


def stream_yearly_facts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Maintain each customer's yearly fact and band, handling duplicate and late postings.

    Running aggregates are kept in the state store, and each micro-batch upserts those it changed.
    Postings with no customer ID or timestamp are quarantined.
    """
    warehouse = Warehouse(spark, output_dir)
    job = StreamJob("live_yearly_facts", warehouse)
    accepted_df, rejected_df = validate_postings(job.read(data_dir, POSTINGS, batches))
    updates_df = aggregate_yearly_facts(accepted_df).withColumn(
        CUSTOMERS.band, score_to_band(F.col(CUSTOMERS.score))
    )
    facts = KeyedTable(
        warehouse.table("live_yearly_facts"), CUSTOMERS.fact_key, buckets
    )
    job.catch_up(
        facts=Sink(updates_df, facts.table, facts.upsert, output_mode="update"),
        quarantine=append_sink(
            deduplicate_postings(rejected_df), warehouse.quarantine("live_postings")
        ),
    )
    return facts.read()


def stream_activity_spells(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    buckets: int = NUM_BUCKETS,
    max_gap_days: int = 90,
) -> DataFrame:
    """Sessionize each customer's postings into activity spells, split at gaps over `max_gap_days`.

    Each micro-batch is merged with its customers' existing spells, so a late posting can combine
    two spells into one.
    """
    warehouse = Warehouse(spark, output_dir)
    job = StreamJob("activity_spells", warehouse)
    accepted_df = validate_postings(job.read(data_dir, POSTINGS, batches)).accepted
    posting_spells_df = deduplicate_postings(
        accepted_df, "customer_id", "posted_at", "amount"
    ).select(
        "customer_id",
        F.col("posted_at").alias("first_posted_at"),
        F.col("posted_at").alias("last_posted_at"),
        F.lit(1).cast("long").alias("n_postings"),
        F.col("amount").cast(TOTAL_DECIMAL).alias("total_amount"),
    )

    def merge_batch(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        return merge_activity_spells(existing_df.unionByName(batch_df), max_gap_days)

    spells = KeyedTable(warehouse.table("activity_spells"), CUSTOMERS.keys, buckets)
    spells.seed(lambda: spark.createDataFrame([], posting_spells_df.schema).limit(0))
    job.catch_up(
        spells=Sink(posting_spells_df, spells.table, spells.merging(merge_batch))
    )
    return spells.read()


def stream_postings_by_band(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    buckets: int = NUM_BUCKETS,
    year: int = STORED_YEAR,
) -> DataFrame:
    """Maintain monthly ledger totals by each customer's band at the time of posting.

    Each micro-batch is pre-aggregated by customer and month so that high-volume accounts do not
    skew the dimension join. The dimension lookup is built once per generation, and each batch reads
    only the rows for its own customers.
    """
    warehouse = Warehouse(spark, output_dir)
    job = StreamJob("postings_by_band", warehouse)
    totals = warehouse.table("postings_by_band")
    version_lookup = KeyedTable(
        warehouse.table("spans_in_force"), CUSTOMERS.keys, buckets
    )
    version_lookup.seed(
        lambda: spans_in_force(read_generation(spark, data_dir, year, verify=True)),
        origin=f"{year} in {DIMENSION.signature(spark, data_dir, [year])}",
    )
    postings_df = job.read(data_dir, POSTINGS, batches).dropna(subset="posted_at")
    month = F.trunc(F.to_date("posted_at"), "month").alias("posting_month")

    def update_totals(batch_df: DataFrame, progress: Properties) -> None:
        monthly_df = batch_df.groupBy("customer_id", "posting_month").agg(
            F.count("*").alias("n_postings"), exact_sum("amount").alias("total_amount")
        )
        with staged(monthly_df) as staged_df:
            increments_df = _aggregate_by_band(
                staged_df, version_lookup.read(only=staged_df), year
            )
            combined_df = (
                totals.read().unionByName(increments_df)
                if totals.exists()
                else increments_df
            )
            totals_df = combined_df.groupBy(
                "posting_month", "matched", CUSTOMERS.band
            ).agg(
                F.sum("n_postings").alias("n_postings"),
                exact_sum("total_amount").alias("total_amount"),
            )
            totals.replace(totals_df, properties=progress)

    job.catch_up(
        totals=Sink(
            deduplicate_postings(postings_df, "customer_id", month, "amount"),
            totals,
            update_totals,
        )
    )
    return totals.read()


def _aggregate_by_band(
    monthly_df: DataFrame, lookup_df: DataFrame, year: int
) -> DataFrame:
    period = lookup_year(F.col("posting_month"), year)
    return point_in_time_join(monthly_df, lookup_df, CUSTOMERS.keys, period).select(
        "posting_month",
        F.isnotnull(VERSION).alias("matched"),
        F.col(VERSION)[CUSTOMERS.band].alias(CUSTOMERS.band),
        "n_postings",
        "total_amount",
    )
