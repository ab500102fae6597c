"""Full and incremental loads of the cumulative table."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.layout import CUSTOMERS, Periods
from varve.operators import cumulative
from varve.operators.checks import unique_key_check, unique_key_and_band_check
from varve.operators.facts import validate_facts, get_valid_facts
from varve.operators.ledger import (
    POSTING_ATTRIBUTES,
    validate_postings,
    aggregate_yearly_facts,
)
from varve.plans.gates import SNAPSHOT_KEY_CHECK, report_unknown_bands
from varve.plans.years import SERIES
from varve.sources.generations import require_year
from varve.sources.tables import FACTS, POSTINGS, SNAPSHOTS
from varve.sources.warehouse import Warehouse


def cumulative_snapshot(
    spark: SparkSession, data_dir: str, *, years: Periods = SERIES
) -> DataFrame:
    """Build one row per customer and year with history to date, band, recency and active flag."""
    # Each customer has few valid facts, spread across partitions, so map-side aggregation won't help.
    facts = get_valid_facts(FACTS.read(spark, data_dir)).repartition(*CUSTOMERS.keys)
    return cumulative.cumulative_snapshot(facts, years)


def ledger_cumulative_snapshot(
    spark: SparkSession, data_dir: str, *, years: Periods = SERIES
) -> DataFrame:
    """Build each customer's cumulative row for the final year directly from the raw ledger.

    The history holds each year's posting count and the maximum, total and minimum amount.
    """
    layout = replace(CUSTOMERS, attributes=POSTING_ATTRIBUTES)
    postings = validate_postings(POSTINGS.read(spark, data_dir)).accepted
    facts = aggregate_yearly_facts(postings, *layout.attributes).repartition(
        *layout.keys
    )
    return cumulative.cumulative_snapshot(facts, years, layout, since=years.last)


def latest_customer_state(
    spark: SparkSession, data_dir: str, *, years: Periods = SERIES
) -> DataFrame:
    """Compute each customer's band and active flag for the final year directly from facts."""
    scores = get_valid_facts(FACTS.read(spark, data_dir), [CUSTOMERS.score])
    return cumulative.compute_latest_state(scores, years)


def cumulative_snapshot_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    years: Periods = SERIES,
) -> DataFrame:
    """Build the cumulative table from the facts and publish it, quarantining invalid facts."""
    facts = FACTS.read(spark, data_dir, verify=True)
    return load_snapshots(Warehouse(spark, output_dir), facts, years)


def cumulative_write(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Republish a cumulative table partitioned by year; check its key and report unknown bands."""
    warehouse = Warehouse(spark, output_dir)
    return warehouse.table(SNAPSHOTS.name).replace(
        SNAPSHOTS.read(spark, data_dir, verify=True),
        partition_by=CUSTOMERS.as_of,
        interleaved=True,
        checks=[SNAPSHOT_KEY_CHECK, report_unknown_bands(warehouse, SNAPSHOTS.name)],
    )


def cumulative_snapshot_increment(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    year: int = SERIES.last + 1,
) -> DataFrame:
    """Add one year to the cumulative table from the previous year's rows and this year's facts.

    Only that year's partition is written, and a rerun overwrites it. Earlier years are not copied,
    so pass downstream jobs the output directory followed by the input directory. Fails if the table
    is non-empty but has no rows for the previous year. The year's invalid facts are quarantined,
    along with facts that have a null year, since they might belong to it.
    """
    return load_year_snapshot(Warehouse(spark, output_dir), data_dir, year)


def load_year_snapshot(
    warehouse: Warehouse, data_dir: str, year: int, origin: str | None = None
) -> DataFrame:
    """Quarantine a year's invalid facts, then validate and publish its snapshot."""
    spark = warehouse.spark
    period = F.col(CUSTOMERS.period)
    snapshots = require_year(spark, data_dir, SNAPSHOTS, year - 1, may_be_empty=True)
    facts = FACTS.read(spark, data_dir, verify=True).filter(
        (period == year) | period.isNull()
    )
    accepted, rejected = validate_facts(facts)
    warehouse.set_aside(FACTS.name, rejected)
    new_snapshot = cumulative.advance_snapshot(snapshots, accepted, year)
    checks = [
        unique_key_check(*CUSTOMERS.keys),
        report_unknown_bands(warehouse, f"snapshot_{year}"),
    ]
    return warehouse.table(SNAPSHOTS.name).replace_partition(
        new_snapshot, CUSTOMERS.as_of, year, checks=checks, origin=origin
    )


def load_snapshots(
    warehouse: Warehouse, facts: DataFrame, years: Periods, origin: str | None = None
) -> DataFrame:
    """Quarantine invalid facts and publish the cumulative table built from the valid ones."""
    accepted, rejected = validate_facts(facts)
    warehouse.set_aside(FACTS.name, rejected)
    # Map-side aggregation of the unclustered facts would sort and spill entire input splits.
    partitioned_facts = accepted.repartition(*CUSTOMERS.keys)
    return warehouse.table(SNAPSHOTS.name).replace(
        cumulative.cumulative_snapshot(partitioned_facts, years),
        partition_by=CUSTOMERS.as_of,
        interleaved=True,
        checks=[unique_key_and_band_check(CUSTOMERS.snapshot_key)],
        origin=origin,
    )
