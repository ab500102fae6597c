"""Entry points for resumable multi-stage pipelines.

Each stage is validated and published with its origin, the lineage of its inputs. A rerun skips
stages whose origin still matches and rebuilds the rest, so the result equals a fresh run even after
an interruption, a changed input, or another job overwriting a stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.layout import CUSTOMERS, Periods, periods_through
from varve.operators.backfill import backfill
from varve.operators.checks import version_integrity_check, unique_key_and_band_check
from varve.operators.cumulative import snapshot_at
from varve.operators.increment import apply_increment
from varve.operators.lookups import override_bands
from varve.operators.versions import collapse_to_versions
from varve.plans.cumulative.loads import load_year_snapshot, load_snapshots
from varve.plans.dimension.maintenance import load_valid_corrections, load_valid_states
from varve.plans.gates import VERSION_KEY_CHECK, report_unknown_bands
from varve.plans.years import NEW_YEAR, SERIES
from varve.sources.generations import (
    GENERATION_COL,
    publish_generation,
    read_generation,
    read_new_states,
    refresh_generation,
    require_year,
)
from varve.sources.published import Check
from varve.sources.tables import BAND_CORRECTIONS, DIMENSION, FACTS, POSTINGS, SNAPSHOTS
from varve.sources.warehouse import Warehouse


def dimension_history_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    years: Periods = SERIES,
) -> DataFrame:
    """Build the cumulative table, backfill the dimension, and load the final year incrementally.

    A rerun rebuilds only incomplete or stale stages. Returns the final generation.
    """
    warehouse = Warehouse(spark, output_dir)
    origin = f"{FACTS.signature(spark, data_dir)} for {years}"
    if not warehouse.table(SNAPSHOTS.name).is_built_from(
        origin, periods_through(years.last)
    ):
        load_snapshots(
            warehouse, FACTS.read(spark, data_dir, verify=True), years, origin
        )

    checks = [unique_key_and_band_check(CUSTOMERS.version_key)]
    _run_backfill_stage(warehouse, warehouse.path, years.last - 1, checks)
    return _run_increment_stage(warehouse, warehouse.path, years.last, checks)


def year_end_close_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    year: int = SERIES.last + 1,
) -> DataFrame:
    """Add a year's facts to the cumulative table and incrementally update the dimension.

    The previous year's generation is built from the stored snapshots unless it is up to date.
    Earlier years of the cumulative table are left in place. The output directory takes precedence
    over the input directory, so each run builds on the previous one. A rerun rebuilds only
    incomplete or stale stages. Unknown band labels are reported but do not fail the run. Returns
    the new generation.
    """
    warehouse = Warehouse(spark, output_dir)
    search_path = f"{warehouse.path},{data_dir}"

    def build_checks(generation_year: int) -> list[Check]:
        return [
            VERSION_KEY_CHECK,
            report_unknown_bands(warehouse, f"generation_{generation_year}"),
        ]

    previous_signature = SNAPSHOTS.signature(spark, search_path, [year - 1])
    origin = f"{previous_signature} advanced by {FACTS.signature(spark, search_path)}"
    if not warehouse.table(SNAPSHOTS.name).is_built_from(origin, [year]):
        load_year_snapshot(warehouse, search_path, year, origin)

    _run_backfill_stage(warehouse, search_path, year - 1, build_checks(year - 1))
    return _run_increment_stage(warehouse, search_path, year, build_checks(year))


def dimension_maintenance_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    year: int = NEW_YEAR,
) -> DataFrame:
    """Repair the previous year's generation, then merge the incoming snapshot into the result.

    The repair resolves overlaps, applies band corrections, and adds a placeholder with a null band
    and flag for years that have postings but no version. It is written to `customers_scd_mended`,
    leaving the stored generation unchanged. Invalid versions and corrections are quarantined.
    Returns the new generation.
    """
    warehouse = Warehouse(spark, output_dir)
    years = Periods(SERIES.first, year - 1)
    require_year(spark, data_dir, DIMENSION, years.last, may_be_empty=True)
    input_tables = (DIMENSION, BAND_CORRECTIONS, POSTINGS)
    signatures = (
        table.signature(spark, data_dir, [years.last]) for table in input_tables
    )
    origin = f"{', '.join(signatures)} for {years}"

    repaired_table = warehouse.table(f"{DIMENSION.name}_mended")
    if not repaired_table.is_built_from(origin):
        states = load_valid_states(warehouse, data_dir, years)
        corrected_states = override_bands(
            states, load_valid_corrections(warehouse, data_dir), years
        )
        posting_keys = (
            POSTINGS.read(spark, data_dir, verify=True)
            .select("customer_id", F.year("posted_at").alias(CUSTOMERS.period))
            .filter(F.isnotnull("customer_id") & years.contain(F.col(CUSTOMERS.period)))
            .distinct()
        )
        versions = collapse_to_versions(
            corrected_states.join(posting_keys, CUSTOMERS.fact_key, "full")
        )
        generation = versions.withColumn(GENERATION_COL, F.lit(years.last))
        repaired_table.replace(
            generation, checks=[version_integrity_check()], origin=origin
        )

    updated_versions = apply_increment(
        repaired_table.read(), read_new_states(spark, data_dir, year, verify=True), year
    )
    return publish_generation(
        warehouse, updated_versions, year, checks=[version_integrity_check()]
    )


def _run_backfill_stage(
    warehouse: Warehouse, data_dir: str, year: int, checks: list[Check]
) -> None:
    versions = backfill(SNAPSHOTS.read(warehouse.spark, data_dir, verify=True), year)
    refresh_generation(
        warehouse, versions, year, _generation_origin(warehouse, data_dir, year), checks
    )


def _run_increment_stage(
    warehouse: Warehouse, data_dir: str, year: int, checks: list[Check]
) -> DataFrame:
    spark = warehouse.spark
    snapshot = snapshot_at(warehouse.table(SNAPSHOTS.name).read([year]), year)
    versions = apply_increment(
        read_generation(spark, warehouse.path, year - 1), snapshot, year
    )
    refresh_generation(
        warehouse, versions, year, _generation_origin(warehouse, data_dir, year), checks
    )
    return read_generation(spark, warehouse.path, year)


def _generation_origin(warehouse: Warehouse, data_dir: str, year: int) -> str:
    """Derive the origin from snapshots only, as incremental loads and backfills are equivalent."""
    return f"the runs in {SNAPSHOTS.signature(warehouse.spark, data_dir, periods_through(year))}"
