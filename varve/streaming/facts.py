"""Maintain the latest cumulative rows from a CDC stream of fact upserts and deletes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.history import (
    derived_state,
    history_length,
    or_empty,
    pack_metrics,
)
from varve.layout import CUSTOMERS, Periods
from varve.operators.change_log import (
    COMMIT_ORDER,
    is_upsert,
    get_latest_changes,
    validate_changes,
)
from varve.operators.cumulative import collect_history
from varve.operators.facts import get_valid_facts
from varve.plans.years import SERIES
from varve.sources.tables import FACT_CHANGES, FACTS
from varve.sources.warehouse import Warehouse
from varve.streaming.runner import DEFAULT_NUM_BATCHES, Sink, StreamJob
from varve.streaming.upserts import NUM_BUCKETS, TOMBSTONE_COL, KeyedTable

HISTORY_COL = CUSTOMERS.history


def stream_cumulative_history(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    buckets: int = NUM_BUCKETS,
    years: Periods = SERIES,
) -> DataFrame:
    """Maintain each customer's history, band, recency and active flag as of `years.last`.

    The table is seeded from the valid facts. The state store retains the latest change per fact,
    including deletes, so a late-arriving older upsert cannot restore a deleted fact.
    """
    warehouse = Warehouse(spark, output_dir)
    job = StreamJob("live_customers", warehouse)
    derived_cols = derived_state(F.lit(years.last))

    def build_initial_snapshot() -> DataFrame:
        facts_df = get_valid_facts(
            FACTS.read(spark, data_dir, verify=True), CUSTOMERS.metrics
        )
        return (
            facts_df.filter(years.contain(F.col(CUSTOMERS.period)))
            .groupBy(*CUSTOMERS.keys)
            .agg(collect_history(years).alias(HISTORY_COL))
            .withColumns(derived_cols)
        )

    def merge_batch(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        is_history_empty = history_length(F.col(HISTORY_COL)) == 0
        return _apply_history_changes(existing_df, batch_df).withColumns(
            {**derived_cols, TOMBSTONE_COL: is_history_empty}
        )

    customers = KeyedTable(warehouse.table("live_customers"), CUSTOMERS.keys, buckets)
    customers.seed(build_initial_snapshot)
    changes_df = validate_changes(job.read(data_dir, FACT_CHANGES, batches)).accepted
    latest_changes_df = get_latest_changes(
        changes_df.filter(years.contain(F.col(CUSTOMERS.period))).select(
            *CUSTOMERS.fact_key, *COMMIT_ORDER, "change_type", *CUSTOMERS.metrics
        )
    )
    job.catch_up(
        customers=Sink(
            latest_changes_df,
            customers.table,
            customers.merging(merge_batch),
            output_mode="update",
        )
    )
    return customers.read()


def _apply_history_changes(
    existing_df: DataFrame, latest_changes_df: DataFrame
) -> DataFrame:
    """Return updated histories for the changed customers. Expects at most one change per fact."""
    customer_changes_df = latest_changes_df.groupBy(*CUSTOMERS.keys).agg(
        F.collect_list(CUSTOMERS.period).alias("changed_years"),
        F.collect_list(pack_metrics(is_upsert())).alias("upserted"),
    )

    def is_unchanged(element: Column) -> Column:
        return ~F.array_contains("changed_years", element[CUSTOMERS.history_period])

    history = F.sort_array(
        F.concat(F.filter(or_empty(F.col(HISTORY_COL)), is_unchanged), "upserted")
    )
    joined_df = existing_df.join(customer_changes_df, list(CUSTOMERS.keys), "right")
    return joined_df.select(*CUSTOMERS.keys, history.alias(HISTORY_COL))
