"""Streaming jobs that maintain tables from late and out-of-order yearly snapshots."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.bands import band_rank
from varve.layout import CUSTOMERS, Periods
from varve.operators.versions import splice_snapshots
from varve.plans.years import INCOMING_YEARS
from varve.sources.generations import read_generation
from varve.sources.tables import INCOMING_SNAPSHOTS
from varve.sources.warehouse import Warehouse
from varve.streaming.runner import DEFAULT_NUM_BATCHES, Sink, StreamJob, append_sink
from varve.streaming.upserts import NUM_BUCKETS, KeyedTable

YEAR = CUSTOMERS.as_of
BAND = CUSTOMERS.band
ACTIVE = CUSTOMERS.active


def stream_scd2_maintenance(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    buckets: int = NUM_BUCKETS,
    years: Periods = INCOMING_YEARS,
) -> DataFrame:
    """Maintain the SCD Type 2 dimension as if all received snapshots were applied in year order.

    The table is seeded from the generation before `years`. Each micro-batch rewrites only its own
    customers' versions. Versions already closed in the seed generation are immutable and stored in
    a separate table.
    """
    warehouse = Warehouse(spark, output_dir)
    job = StreamJob("live_customers_scd", warehouse)
    base_year = years.first - 1
    end_year = F.col(CUSTOMERS.end)

    def read_base_versions(condition: Column) -> DataFrame:
        generation_df = read_generation(spark, data_dir, base_year, verify=True)
        versions_df = generation_df.filter(F.col(CUSTOMERS.start) <= base_year)
        return versions_df.filter(condition).select(*CUSTOMERS.version_columns)

    def merge_batch(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        return splice_snapshots(existing_df, batch_df, years)

    closed_versions = warehouse.table("settled_customers_scd")
    live_versions = KeyedTable(
        warehouse.table("live_customers_scd"), CUSTOMERS.keys, buckets
    )
    if not live_versions.table.exists():
        closed_versions.replace(read_base_versions(end_year < base_year))
    live_versions.seed(lambda: read_base_versions(end_year == base_year))
    snapshots_df = (
        job.read(data_dir, INCOMING_SNAPSHOTS, batches)
        .filter(years.contain(F.col(YEAR)))
        .select(*CUSTOMERS.snapshot_key, *CUSTOMERS.tracked)
    )
    job.catch_up(
        versions=Sink(
            snapshots_df, live_versions.table, live_versions.merging(merge_batch)
        )
    )
    return closed_versions.read().unionByName(live_versions.read())


def stream_band_change_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Append one alert when a customer's band drops ('downgrade') or they go inactive ('lapse').

    A stream-stream self-join buffers snapshots, so consecutive years can arrive in either order.
    """
    warehouse = Warehouse(spark, output_dir)
    job = StreamJob("band_change_alerts", warehouse)
    snapshots_df = job.read(data_dir, INCOMING_SNAPSHOTS, batches)
    previous_year_df = snapshots_df.select(
        "customer_id",
        F.try_add(YEAR, F.lit(1)).alias(YEAR),
        F.col(BAND).alias("previous_category"),
        F.col(ACTIVE).alias("was_active"),
    )
    alert_types = F.array(
        F.when(
            band_rank(F.col(BAND)) > band_rank(F.col("previous_category")), "downgrade"
        ),
        F.when(F.col("was_active") & ~F.col(ACTIVE), "lapse"),
    )
    alerts_df = (
        snapshots_df.join(previous_year_df, CUSTOMERS.snapshot_key)
        .withColumn("alert", F.explode(F.array_compact(alert_types)))
        .select(*CUSTOMERS.snapshot_key, "alert", "previous_category", BAND)
        .dropDuplicates([*CUSTOMERS.snapshot_key, "alert"])
    )
    table = warehouse.table("band_change_alerts")
    job.catch_up(alerts=append_sink(alerts_df, table))
    return table.read()
