"""Maintenance jobs that correct, repair, roll back and publish the SCD2 dimension."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varve.functions.bands import band_rank
from varve.functions.periods import overlaps
from varve.layout import CUSTOMERS, Periods
from varve.operators.checks import any_null, version_integrity_check, unique_key_check
from varve.operators.facts import split_rejected_rows
from varve.operators.lookups import override_bands
from varve.operators.versions import (
    version_window,
    collapse_to_versions,
    expand_to_periods,
    is_within_periods,
    roll_back,
)
from varve.plans.gates import VERSION_KEY_CHECK, report_unknown_bands
from varve.plans.years import STORED_YEAR, STORED_YEARS
from varve.sources.generations import (
    GENERATION_COL,
    publish_generation,
    read_generation,
)
from varve.sources.tables import BAND_CORRECTIONS, DIMENSION
from varve.sources.warehouse import Warehouse

BAND = CUSTOMERS.band
START = CUSTOMERS.start
END = CUSTOMERS.end


def scd2_write(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    year: int = STORED_YEAR,
) -> DataFrame:
    """Import an existing generation, checking key uniqueness and reporting unknown band labels."""
    warehouse = Warehouse(spark, output_dir)
    versions = read_generation(spark, data_dir, year, verify=True)
    checks = [VERSION_KEY_CHECK, report_unknown_bands(warehouse, f"generation_{year}")]
    return publish_generation(warehouse, versions, year, checks=checks)


def scd2_expand_to_years(
    spark: SparkSession, data_dir: str, *, years: Periods = STORED_YEARS
) -> DataFrame:
    """Return one row per customer and covered year, with the state effective in that year."""
    states = expand_to_periods(read_generation(spark, data_dir, years.last), years)
    return states.withColumnRenamed(CUSTOMERS.period, "fiscal_year")


def scd2_rollback(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    year: int = STORED_YEAR,
    to_year: int = 2018,
) -> DataFrame:
    """Reconstruct an earlier generation from a later one and publish it to undo bad loads."""
    if to_year >= year:
        raise ValueError(f"Generation {year} cannot be rolled back to {to_year}")
    versions = roll_back(read_generation(spark, data_dir, year, verify=True), to_year)
    return publish_generation(Warehouse(spark, output_dir), versions, to_year)


def scd2_repair(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    years: Periods = STORED_YEARS,
    update_dimension: bool = False,
) -> DataFrame:
    """Write a copy of the dimension with overlaps resolved and identical adjacent versions merged.

    Where versions overlap, the later start takes precedence. Versions that have the wrong
    generation year or cover no year are quarantined. With `update_dimension`, the copy is also
    published as the base generation for the next incremental load.
    """
    warehouse = Warehouse(spark, output_dir)
    versions = collapse_to_versions(load_valid_states(warehouse, data_dir, years))
    table = warehouse.table(f"{DIMENSION.name}_repaired")
    repaired_versions = table.replace(
        versions.withColumn(GENERATION_COL, F.lit(years.last))
    )
    if update_dimension:
        publish_generation(
            warehouse, repaired_versions, years.last, checks=[version_integrity_check()]
        )
    return repaired_versions


def scd2_apply_corrections(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    years: Periods = STORED_YEARS,
    update_dimension: bool = False,
) -> DataFrame:
    """Write a copy of the dimension with backdated band overrides applied.

    The latest correction for a year takes precedence, and versions are split and merged as needed.
    Corrections with missing fields, reversed ranges or unknown bands are quarantined. With
    `update_dimension`, the copy is also published as the base generation for the next incremental
    load.
    """
    warehouse = Warehouse(spark, output_dir)
    states = expand_to_periods(
        read_generation(spark, data_dir, years.last, verify=True), years
    )
    versions = collapse_to_versions(
        override_bands(states, load_valid_corrections(warehouse, data_dir), years)
    )
    corrected_versions = warehouse.table(f"{DIMENSION.name}_corrected").replace(
        versions
    )
    if update_dimension:
        publish_generation(
            warehouse,
            corrected_versions,
            years.last,
            checks=[version_integrity_check()],
        )
    return corrected_versions


def load_valid_states(warehouse: Warehouse, data_dir: str, years: Periods) -> DataFrame:
    """Expand the `years.last` generation into yearly states, quarantining invalid versions."""
    rejection_reason = (
        F.when(~F.col(GENERATION_COL).eqNullSafe(years.last), "other_stamp")
        .when(overlaps(F.col(START), F.col(END), years), None)
        .otherwise("covers_no_year")
    )
    versions = DIMENSION.read(warehouse.spark, data_dir, verify=True, as_of=years.last)
    accepted, rejected = split_rejected_rows(versions, rejection_reason)
    warehouse.set_aside(DIMENSION.name, rejected)
    return expand_to_periods(accepted, years)


def load_valid_corrections(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Return the valid band corrections as overrides, quarantining invalid ones."""
    rejection_reason = (
        F.when(any_null(["customer_id", "from_year", "to_year"]), "incomplete")
        .when(F.col("from_year") > F.col("to_year"), "reversed_range")
        .when(band_rank(F.col(BAND)).isNull(), "unknown_band")
    )
    corrections = BAND_CORRECTIONS.read(warehouse.spark, data_dir, verify=True)
    accepted, rejected = split_rejected_rows(corrections, rejection_reason)
    warehouse.set_aside(BAND_CORRECTIONS.name, rejected)
    column_mapping = {"from_year": START, "to_year": END, "correction_id": "priority"}
    return accepted.withColumnsRenamed(column_mapping)


def scd2_publish_dimension(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    years: Periods = STORED_YEARS,
) -> DataFrame:
    """Publish the dimension for reporting, with surrogate keys, date ranges and a current flag.

    The surrogate key is a hash of customer ID and start year, so it needs no central sequence and
    is stable across reruns and later loads.
    """
    window = version_window()
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_latest = F.lead(START).over(window).isNull()
    versions = read_generation(spark, data_dir, years.last, verify=True).filter(
        is_within_periods(years)
    )
    reporting_dimension = versions.select(
        F.sha2(F.concat_ws(":", START, "customer_id"), 256).alias("version_key"),
        *CUSTOMERS.version_key,
        F.row_number().over(window).alias("version_number"),
        *CUSTOMERS.tracked,
        F.lag(BAND).over(window).alias("previous_category"),
        F.last(BAND).over(unbounded_window).alias("latest_category"),
        F.make_date(START, F.lit(1), F.lit(1)).alias("valid_from"),
        F.make_date(END, F.lit(12), F.lit(31)).alias("valid_to"),
        (is_latest & (F.col(END) == years.last)).alias("is_current"),
    )
    table = Warehouse(spark, output_dir).table("customer_dimension")
    return table.replace(reporting_dimension, checks=[unique_key_check("version_key")])
