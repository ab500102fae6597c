"""Apply a change data capture (CDC) log of upserts and deletes to facts.

A change is a full fact row plus `change_id`, `changed_at` and `change_type`. Changes may be
duplicated and may arrive out of order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.layout import CUSTOMERS, Layout
from varve.operators.checks import any_null
from varve.operators.facts import ValidationResult, split_rejected_rows

UPSERT, DELETE = "upsert", "delete"
COMMIT_ORDER = ("changed_at", "change_id")


def is_upsert() -> Column:
    """Return whether a valid change is an upsert rather than a delete."""
    return F.col("change_type") == UPSERT


def validate_changes(
    changes: DataFrame, layout: Layout = CUSTOMERS
) -> ValidationResult:
    """Reject changes that cannot be applied, with the reason 'null_key' or 'unknown_type'."""
    reason = (
        F.when(any_null(layout.fact_key), "null_key")
        .when(F.col("change_type").isin(UPSERT, DELETE), None)
        .otherwise("unknown_type")
    )
    return split_rejected_rows(changes, reason)


def get_latest_changes(changes: DataFrame, layout: Layout = CUSTOMERS) -> DataFrame:
    """Deduplicate validated changes to the latest per fact key. Supports streaming DataFrames."""
    payload_cols = [
        name
        for name in changes.columns
        if name not in (*layout.fact_key, *COMMIT_ORDER)
    ]
    latest = F.max(F.struct(*COMMIT_ORDER, *payload_cols)).alias("latest")
    return (
        changes.groupBy(*layout.fact_key)
        .agg(latest)
        .select(*layout.fact_key, "latest.*")
    )


def apply_changes(
    facts: DataFrame, changes: DataFrame, layout: Layout = CUSTOMERS
) -> DataFrame:
    """Apply validated changes to valid facts and add `last_change_id` (null if unchanged)."""
    latest = get_latest_changes(
        changes.select(*COMMIT_ORDER, "change_type", *facts.columns), layout
    )
    unchanged = facts.join(latest, layout.fact_key, "left_anti")
    upserted = latest.filter(is_upsert()).select(
        *facts.columns, F.col("change_id").alias("last_change_id")
    )
    return upserted.unionByName(unchanged, allowMissingColumns=True)
