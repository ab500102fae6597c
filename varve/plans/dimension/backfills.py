"""Jobs that backfill the SCD2 dimension from stored snapshots or expose the intermediate steps."""

from pyspark.sql import DataFrame, SparkSession

from varve.functions.change import previous_column_name
from varve.layout import CUSTOMERS
from varve.operators import backfill
from varve.operators.cumulative import snapshots_through
from varve.plans.gates import VERSION_KEY_CHECK, report_unknown_bands
from varve.plans.years import STORED_YEAR
from varve.sources.generations import publish_generation
from varve.sources.tables import SNAPSHOTS
from varve.sources.warehouse import Warehouse

PREVIOUS_YEAR_COL = previous_column_name(CUSTOMERS.as_of)


def scd2_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = STORED_YEAR,
    null_safe: bool = True,
    split_gaps: bool = True,
) -> DataFrame:
    """Collapse the snapshots up to and including `year` into versions without writing them."""
    snapshots = SNAPSHOTS.read(spark, data_dir)
    return backfill.backfill(
        snapshots, year, null_safe=null_safe, split_gaps=split_gaps
    )


def scd2_backfill_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    year: int = STORED_YEAR,
) -> DataFrame:
    """Publish a generation using plain SQL change detection, which ignores nulls and missing years.

    Use it to match a dimension built that way in a database; otherwise prefer the null-safe load.
    """
    return _run_backfill(spark, data_dir, output_dir, year, safe=False)


def scd2_backfill_null_safe(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    year: int = STORED_YEAR,
) -> DataFrame:
    """Publish a generation whose versions never overlap and cover only the observed years."""
    return _run_backfill(spark, data_dir, output_dir, year, safe=True)


def _run_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None, year: int, safe: bool
) -> DataFrame:
    warehouse = Warehouse(spark, output_dir)
    snapshots = SNAPSHOTS.read(spark, data_dir, verify=True)
    versions = backfill.backfill(snapshots, year, null_safe=safe, split_gaps=safe)
    checks = [VERSION_KEY_CHECK, report_unknown_bands(warehouse, f"generation_{year}")]
    return publish_generation(warehouse, versions, year, checks=checks)


def previous_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's band and active flag with those of the customer's previous one."""
    return _read_with_previous_state(spark, data_dir).drop(PREVIOUS_YEAR_COL)


def change_flags(
    spark: SparkSession, data_dir: str, *, null_safe: bool = True
) -> DataFrame:
    """Return each snapshot with its previous state and a 0/1 change flag per tracked attribute."""
    return backfill.change_flags(
        _read_with_previous_state(spark, data_dir), null_safe=null_safe
    ).drop(PREVIOUS_YEAR_COL)


def change_indicator(
    spark: SparkSession,
    data_dir: str,
    *,
    null_safe: bool = True,
    split_gaps: bool = True,
) -> DataFrame:
    """Return each snapshot with its previous state and a 0/1 flag for the start of a version."""
    with_previous = _read_with_previous_state(spark, data_dir)
    flagged = backfill.change_indicator(
        with_previous, null_safe=null_safe, split_gaps=split_gaps
    )
    return flagged.drop(PREVIOUS_YEAR_COL)


def state_change_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot with its previous state and all change flags (plain SQL semantics)."""
    flagged = backfill.change_flags(
        _read_with_previous_state(spark, data_dir), null_safe=False
    )
    return backfill.change_indicator(flagged, null_safe=False, split_gaps=False).drop(
        PREVIOUS_YEAR_COL
    )


def streak_identifier(
    spark: SparkSession,
    data_dir: str,
    *,
    null_safe: bool = True,
    split_gaps: bool = True,
) -> DataFrame:
    """Return each snapshot's state with its zero-based streak ID."""
    snapshots = SNAPSHOTS.read(spark, data_dir)
    with_streak_ids = backfill.assign_streak_ids(
        snapshots, null_safe=null_safe, split_gaps=split_gaps
    )
    return with_streak_ids.select(
        *CUSTOMERS.snapshot_key, *CUSTOMERS.tracked, backfill.STREAK_ID_COL
    )


def streak_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's streak ID, start year and running length (plain SQL semantics)."""
    snapshots = SNAPSHOTS.read(spark, data_dir)
    with_streak_ids = backfill.assign_streak_ids(
        snapshots, null_safe=False, split_gaps=False
    )
    return (
        backfill.with_streak_progress(with_streak_ids)
        .select(
            *CUSTOMERS.snapshot_key,
            backfill.STREAK_ID_COL,
            "streak_start",
            "rows_so_far",
        )
        .withColumnRenamed("streak_start", "streak_start_year")
    )


def streak_ranges(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = STORED_YEAR,
    null_safe: bool = True,
    split_gaps: bool = True,
) -> DataFrame:
    """Return one row per streak through `year`, with its ID, state, first year and last year."""
    snapshots = snapshots_through(SNAPSHOTS.read(spark, data_dir), year)
    with_streak_ids = backfill.assign_streak_ids(
        snapshots, null_safe=null_safe, split_gaps=split_gaps
    )
    return backfill.aggregate_streak_ranges(with_streak_ids)


def _read_with_previous_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return backfill.with_previous_state(SNAPSHOTS.read(spark, data_dir))
