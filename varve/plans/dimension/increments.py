"""Yearly incremental loads of the SCD2 dimension."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.change import fingerprint
from varve.layout import Periods
from varve.operators.increment import apply_increment, merge_snapshot
from varve.plans.gates import report_unknown_bands
from varve.plans.years import INCOMING_YEARS, NEW_YEAR
from varve.sources.generations import (
    publish_generation,
    read_generation,
    read_new_states,
    refresh_generation,
    require_generation,
    require_year,
)
from varve.sources.tables import DIMENSION
from varve.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def scd2_incremental(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = NEW_YEAR,
    null_safe: bool = True,
    keep_missing: bool = True,
) -> DataFrame:
    """Merge the incoming snapshot into the previous year's versions without writing the result."""
    generation = read_generation(spark, data_dir, year - 1)
    snapshot = read_new_states(spark, data_dir, year)
    return apply_increment(
        generation, snapshot, year, null_safe=null_safe, keep_missing=keep_missing
    )


def scd2_increment_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    year: int = NEW_YEAR,
) -> DataFrame:
    """Publish the next generation using the SQL rules for closed, unchanged, changed and new rows.

    These rules drop the open version of a customer who is missing from the snapshot or whose state
    contains nulls. Use them to match a database that loads this way; otherwise prefer the lossless
    load. Fails if the dimension is non-empty but has no generation for the previous year.
    """
    generation = require_year(spark, data_dir, DIMENSION, year - 1, may_be_empty=True)
    snapshot = read_new_states(spark, data_dir, year, verify=True)
    versions = apply_increment(
        generation, snapshot, year, null_safe=False, keep_missing=False
    )
    return publish_generation(Warehouse(spark, output_dir), versions, year)


def scd2_increment_lossless(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    year: int = NEW_YEAR,
) -> DataFrame:
    """Publish the next generation, keeping every version with its merge outcome in `action`.

    Fails if the previous generation is missing or incomplete.
    """
    warehouse = Warehouse(spark, output_dir)
    generation = require_generation(spark, data_dir, year - 1)
    snapshot = read_new_states(spark, data_dir, year, verify=True)
    published_versions = publish_generation(
        warehouse,
        merge_snapshot(generation, snapshot, year),
        year,
        checks=[report_unknown_bands(warehouse, f"generation_{year}")],
    )
    return published_versions.select(*generation.columns, "action")


def scd2_catch_up(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    years: Periods = INCOMING_YEARS,
) -> DataFrame:
    """Merge several years of snapshots losslessly, publishing a generation for each.

    Each generation is built from the previous stored one. A rerun skips generations with unchanged
    inputs and rebuilds from the first missing or stale one, so no year is applied twice and
    late-arriving snapshots are picked up. Returns the final generation.
    """
    warehouse = Warehouse(spark, output_dir)

    def load_year(year: int, source_dir: str) -> None:
        generation = require_generation(spark, source_dir, year - 1)
        snapshot = read_new_states(spark, data_dir, year, verify=True)
        # Years may share the same files, so identify each snapshot by a checksum of its rows.
        row_hash = fingerprint(snapshot.columns)
        row_count, checksum = snapshot.agg(F.count("*"), F.bit_xor(row_hash)).first()
        if not row_count:
            log.warning(
                "There is no snapshot of %d yet, so all versions close before it", year
            )
        previous_signature = DIMENSION.signature(spark, source_dir, [year - 1])
        origin = (
            f"{previous_signature} merged with {row_count} states, checksum {checksum}"
        )
        # Versions are never dropped, so checking the final generation covers all earlier labels.
        band_check = report_unknown_bands(warehouse, f"generation_{year}")
        checks = [band_check] if year == years.last else []
        versions = merge_snapshot(generation, snapshot, year).drop("action")
        refresh_generation(warehouse, versions, year, origin, checks)

    for year in range(years.first, years.last + 1):
        load_year(year, data_dir if year == years.first else warehouse.path)
    return read_generation(spark, warehouse.path, years.last)
