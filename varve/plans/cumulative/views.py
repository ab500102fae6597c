"""Read-only views of the stored cumulative table. None of these jobs triggers a shuffle."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions import history
from varve.layout import CUSTOMERS
from varve.operators.cumulative import snapshot_at, snapshots_through
from varve.plans.years import NEW_YEAR, STORED_YEAR
from varve.sources.tables import SNAPSHOTS

HISTORY, YEAR = CUSTOMERS.history, CUSTOMERS.as_of


def snapshot_at_period(
    spark: SparkSession, data_dir: str, *, year: int = NEW_YEAR
) -> DataFrame:
    """Return each customer's stored band and active flag for `year`."""
    return snapshot_at(SNAPSHOTS.read(spark, data_dir), year)


def snapshots_through_period(
    spark: SparkSession, data_dir: str, *, year: int = STORED_YEAR
) -> DataFrame:
    """Return the stored snapshots up to and including `year`."""
    return snapshots_through(SNAPSHOTS.read(spark, data_dir), year)


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's history with null elements removed."""
    return _derive_snapshot_column(
        spark, data_dir, HISTORY, history.compact_history(F.col(HISTORY))
    )


def history_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of elements in each snapshot's history."""
    return _derive_snapshot_column(
        spark, data_dir, "n_elements", history.history_length(F.col(HISTORY))
    )


def latest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year and metrics from the last element of each snapshot's history."""
    latest = _derive_snapshot_column(
        spark, data_dir, "latest", history.latest_metrics(F.col(HISTORY))
    )
    return latest.select(*CUSTOMERS.snapshot_key, "latest.*")


def performance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the band from each snapshot's history."""
    return _derive_snapshot_column(
        spark, data_dir, CUSTOMERS.band, history.latest_band(F.col(HISTORY))
    )


def periods_since_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the number of years since the last activity from each snapshot's history."""
    recency = history.periods_since_activity(F.col(HISTORY), F.col(YEAR))
    return _derive_snapshot_column(spark, data_dir, CUSTOMERS.recency, recency)


def activity_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each snapshot's history shows activity in the snapshot year."""
    is_active = history.activity_flag(F.col(HISTORY), F.col(YEAR))
    return _derive_snapshot_column(spark, data_dir, CUSTOMERS.active, is_active)


def _derive_snapshot_column(
    spark: SparkSession, data_dir: str, name: str, expr: Column
) -> DataFrame:
    return SNAPSHOTS.read(spark, data_dir).select(
        *CUSTOMERS.snapshot_key, expr.alias(name)
    )
