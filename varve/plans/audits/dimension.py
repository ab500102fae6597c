"""Audits of the SCD2 dimension and its upstream band labels."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varve.layout import CUSTOMERS
from varve.operators.backfill import backfill
from varve.operators.checks import unknown_bands
from varve.operators.cumulative import snapshot_at
from varve.operators.increment import apply_increment
from varve.operators.versions import find_unmatched_versions
from varve.plans.years import NEW_YEAR, STORED_YEAR
from varve.sources.generations import GENERATION_COL
from varve.sources.scratch import materialize
from varve.sources.tables import (
    BAND_CORRECTIONS,
    DIMENSION,
    INCOMING_SNAPSHOTS,
    SNAPSHOTS,
)

TABLES_WITH_BANDS = (SNAPSHOTS, DIMENSION, INCOMING_SNAPSHOTS, BAND_CORRECTIONS)


def band_domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report labels other than the four valid bands in every table with a band column."""
    violations = [
        unknown_bands(table.read(spark, data_dir)).withColumn(
            "table_name", F.lit(table.name)
        )
        for table in TABLES_WITH_BANDS
    ]
    return reduce(DataFrame.unionByName, violations).select(
        "table_name", "label", "n_rows"
    )


def scd2_integrity_audit(
    spark: SparkSession, data_dir: str, *, year: int = STORED_YEAR
) -> DataFrame:
    """Report integrity violations, one row per stored version and `problem`.

    'stale_stamp' and 'bad_range' are row-level errors. Versions without them are compared with each
    other to detect an 'overlap', a 'gap', adjacent versions with the same state ('unmerged'), and
    an open version superseded by a later one ('extra_open').
    """
    start = F.col(CUSTOMERS.start)
    end = F.col(CUSTOMERS.end)
    state = F.struct(*CUSTOMERS.tracked)
    row_error = (
        F.when(~F.col(GENERATION_COL).eqNullSafe(year), "stale_stamp")
        .when(end.between(start, year), None)
        .otherwise("bad_range")
    )
    window = Window.partitionBy("customer_id", "defect").orderBy(start)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    max_previous_end = (
        F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1)).cast("long")
    )
    is_adjacent = F.lag(end).over(window).cast("long") + 1 == start
    last_open_start = F.max(F.when(end == year, start)).over(unbounded_window)
    cross_row_errors = F.array(
        F.when(start <= max_previous_end, "overlap"),
        F.when(start > max_previous_end + 1, "gap"),
        F.when(is_adjacent & (F.lag(state).over(window) == state), "unmerged"),
        F.when((end == year) & (start < last_open_start), "extra_open"),
    )
    return (
        DIMENSION.read(spark, data_dir, as_of=year)
        .withColumn("defect", row_error)
        .withColumn(
            "problems",
            F.when(F.isnull("defect"), cross_row_errors).otherwise(F.array("defect")),
        )
        .select(*CUSTOMERS.version_key, F.explode("problems").alias("problem"))
        .dropna(subset="problem")
    )


def scd2_rebuild_reconciliation(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = NEW_YEAR,
    safe_rules: bool = False
) -> DataFrame:
    """Return the versions that differ between a yearly incremental load and a full rebuild.

    Under plain SQL semantics the two diverge wherever snapshots have nulls or gaps. With
    `safe_rules` they always match.
    """
    snapshots = SNAPSHOTS.read(spark, data_dir)
    previous_versions, rebuilt_versions = (
        backfill(snapshots, end_year, null_safe=safe_rules, split_gaps=safe_rules)
        for end_year in (year - 1, year)
    )
    # Materialize to avoid recomputation: the increment reads open and closed versions separately.
    existing = materialize(previous_versions)
    snapshot = snapshot_at(snapshots, year)
    incremental_versions = apply_increment(
        existing, snapshot, year, null_safe=safe_rules, keep_missing=safe_rules
    )
    return find_unmatched_versions(
        increment=incremental_versions, rebuild=rebuilt_versions
    )
