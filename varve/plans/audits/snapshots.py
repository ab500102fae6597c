"""Audits of the stored cumulative table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.history import derived_state, has_history_prefix
from varve.layout import CUSTOMERS
from varve.operators.backfill import snapshot_window
from varve.plans.years import NEW_YEAR
from varve.sources.tables import SNAPSHOTS

# Maps each derived snapshot column to its alias in the audit output.
COLUMN_ALIASES = {
    CUSTOMERS.band: "category",
    CUSTOMERS.recency: "years_since",
    CUSTOMERS.active: "active",
}


def snapshot_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report snapshots whose band, recency or active flag is inconsistent with their history."""
    derived = derived_state(F.col(CUSTOMERS.as_of))
    expected_columns = [
        derived[name].alias(f"expected_{alias}")
        for name, alias in COLUMN_ALIASES.items()
    ]
    mismatch_flags = [
        (~F.col(name).eqNullSafe(derived[name])).alias(f"{alias}_wrong")
        for name, alias in COLUMN_ALIASES.items()
    ]
    return (
        SNAPSHOTS.read(spark, data_dir)
        .select(*CUSTOMERS.snapshot_key, *expected_columns, *mismatch_flags)
        .filter("category_wrong OR years_since_wrong OR active_wrong")
    )


def snapshot_continuity_audit(
    spark: SparkSession, data_dir: str, *, last_year: int = NEW_YEAR
) -> DataFrame:
    """Report snapshots that follow a gap, end a customer's series early or alter prior history."""
    year = F.col(CUSTOMERS.as_of).cast("long")
    window_columns = {
        "skipped": year - F.lag(year).over(snapshot_window()) - 1,
        "is_last": F.lead(year).over(snapshot_window()).isNull(),
        "earlier_history": F.lag(CUSTOMERS.history).over(snapshot_window()),
    }
    is_append_only = has_history_prefix(
        F.col(CUSTOMERS.history), F.col("earlier_history")
    )
    findings = F.array(
        _finding_struct("gap_before", F.col("skipped") > 0, F.col("skipped")),
        _finding_struct(
            "ends_early", F.col("is_last") & (year < last_year), last_year - year
        ),
        _finding_struct("history_rewritten", ~is_append_only, F.lit(0)),
    )
    return (
        SNAPSHOTS.read(spark, data_dir)
        .withColumns(window_columns)
        .select(*CUSTOMERS.snapshot_key, F.inline(findings))
        .dropna(subset="problem")
    )


def _finding_struct(problem: str, condition: Column, missing_years: Column) -> Column:
    missing_count = missing_years.try_cast("int").alias("missing_years")
    return F.when(condition, F.struct(F.lit(problem).alias("problem"), missing_count))
