"""Aggregation of raw postings into periodic facts and activity spells."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varve.functions.change import indicator
from varve.operators.facts import ValidationResult, split_rejected_rows
from varve.sources.tables import TOTAL_DECIMAL

# Customer attributes recorded on each posting.
POSTING_ATTRIBUTES = ("dimension_1", "source_system", "country_of_origin")


def validate_postings(postings: DataFrame) -> ValidationResult:
    """Reject postings with a null customer ID ('no_customer') or timestamp ('no_time')."""
    reason = F.when(F.isnull("customer_id"), "no_customer").when(
        F.isnull("posted_at"), "no_time"
    )
    return split_rejected_rows(postings, reason)


def deduplicate_postings(postings: DataFrame, *columns: str | Column) -> DataFrame:
    """Deduplicate postings, returning `posting_id` and `columns` (default: all).

    The shuffle is keyed by posting, so a high-volume customer does not skew it. Streaming state
    retains every ID indefinitely, because a duplicate can arrive at any time.
    """
    selected = postings.select("posting_id", *columns) if columns else postings
    if not selected.isStreaming:
        return selected.distinct()

    # Unlike batch queries, streams do not deduplicate before the shuffle, so a heavily duplicated
    # posting would overload one task. The function is nested so it is serialized with the tasks.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch["posting_id"], return_index=True)
            yield batch.take(first_indices)

    return selected.mapInArrow(deduplicate_batches, selected.schema).dropDuplicates(
        ["posting_id"]
    )


def exact_sum(amount: str | Column) -> Column:
    """Return the exact sum of the non-null amounts in a group, or 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_DECIMAL)


def aggregate_yearly_facts(postings: DataFrame, *attributes: str) -> DataFrame:
    """Aggregate accepted postings per customer and year into a count and max, sum and min amounts.

    Each column in `attributes` takes its maximum value for the year. Also supports streaming input.
    """
    year = F.year("posted_at").alias("fiscal_period")
    return (
        deduplicate_postings(postings, "customer_id", year, "amount", *attributes)
        .groupBy("customer_id", "fiscal_period")
        .agg(
            F.count("*").alias("total_count"),
            F.max("amount").alias("measure_1"),
            F.sum("amount").cast(TOTAL_DECIMAL).alias("measure_2"),
            F.min("amount").alias("measure_3"),
            *[F.max(name).alias(name) for name in attributes],
        )
    )


def merge_activity_spells(intervals: DataFrame, max_gap_days: int) -> DataFrame:
    """Sessionize each customer's activity by merging intervals at most `max_gap_days` apart.

    An interval is a single posting or an existing spell, with `first_posted_at`, `last_posted_at`,
    `n_postings` and `total_amount`. Intervals that start in the same bucket of `max_gap_days` days
    always belong to the same spell, so they are pre-aggregated. Even a high-volume account then
    contributes only a few rows per year to the window.
    """
    aggregations = [
        F.min("first_posted_at").alias("first_posted_at"),
        F.max("last_posted_at").alias("last_posted_at"),
        F.sum("n_postings").alias("n_postings"),
        exact_sum("total_amount").alias("total_amount"),
    ]
    date_bucket = F.floor(F.unix_date(F.to_date("first_posted_at")) / max_gap_days)
    window = Window.partitionBy("customer_id").orderBy("first_posted_at")
    previous_end = F.max("last_posted_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_spell = F.col("first_posted_at") > previous_end + F.make_dt_interval(
        F.lit(max_gap_days)
    )
    return (
        intervals.groupBy("customer_id", date_bucket.alias("block"))
        .agg(*aggregations)
        .withColumn("opens", indicator(is_new_spell))
        .withColumn("spell", F.sum("opens").over(window))
        .groupBy("customer_id", "spell")
        .agg(*aggregations)
        .drop("spell")
    )
