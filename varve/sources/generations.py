"""Read and write the SCD Type 2 dimension, stored as one full generation per as-of year."""

import logging
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.layout import CUSTOMERS
from varve.sources.files import Location
from varve.sources.published import Check, NotPublishedError
from varve.sources.tables import (
    DIMENSION,
    INCOMING_SNAPSHOTS,
    SNAPSHOTS,
    InputTable,
    parse_data_folders,
)
from varve.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

GENERATION_COL = CUSTOMERS.as_of


def read_generation(
    spark: SparkSession, data_dir: str, year: int, *, verify: bool = False
) -> DataFrame:
    """Read the dimension rows whose as-of year is `year`."""
    return DIMENSION.read(spark, data_dir, verify=verify, as_of=year).filter(
        F.col(GENERATION_COL) == year
    )


def require_generation(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    """Read a generation, raising `NotPublishedError` if it is missing or partially written.

    An incremental load on such a generation would treat existing customers as new and lose their
    history.
    """
    return require_year(spark, data_dir, DIMENSION, year)


def require_year(
    spark: SparkSession,
    data_dir: str,
    table: InputTable,
    year: int,
    *,
    may_be_empty: bool = False,
) -> DataFrame:
    """Read the rows for an as-of year, raising if there are none or the write is incomplete.

    Set `may_be_empty` to accept a completely empty extract, as needed for an initial load.
    """
    table_df = table.read(spark, data_dir, verify=True, as_of=year)
    year_df = table_df.filter(F.col(GENERATION_COL) == year)
    source = table.locate(spark, data_dir, year)
    if isinstance(source, Location):
        if not source.is_file() and (source / "_temporary").exists():
            raise NotPublishedError(f"A write to {source.path} has not finished")
        if year_df.isEmpty() and not (
            may_be_empty and table.read(spark, data_dir).isEmpty()
        ):
            raise NotPublishedError(f"No row in {source.path} is stamped {year}")
    return year_df


def read_new_states(
    spark: SparkSession, data_dir: str, year: int, *, verify: bool = False
) -> DataFrame:
    """Read the customer keys and tracked attributes for `year`, used to update the dimension.

    Uses the first data folder that has incoming snapshots or a cumulative table. Within a folder,
    incoming snapshots take precedence.
    """
    for folder, table in product(
        parse_data_folders(data_dir), (INCOMING_SNAPSHOTS, SNAPSHOTS)
    ):
        if table.find(spark, folder, year):
            snapshots_df = table.read(spark, folder, verify=verify, as_of=year)
            return snapshots_df.filter(F.col(GENERATION_COL) == year).select(
                *CUSTOMERS.keys, *CUSTOMERS.tracked
            )
    raise NotPublishedError(f"No snapshots with {GENERATION_COL}={year} in {data_dir}")


def has_generation(warehouse: Warehouse, year: int) -> bool:
    """Return whether the generation for `year` has been fully published."""
    return warehouse.table(DIMENSION.name).has_partition(GENERATION_COL, year)


def publish_generation(
    warehouse: Warehouse,
    versions_df: DataFrame,
    year: int,
    *,
    checks: Sequence[Check] = (),
    origin: str | None = None,
) -> DataFrame:
    """Publish `versions_df` with as-of year `year`, replacing only that partition."""
    return warehouse.table(DIMENSION.name).replace_partition(
        versions_df.withColumn(GENERATION_COL, F.lit(year)),
        GENERATION_COL,
        year,
        checks=checks,
        origin=origin,
    )


def refresh_generation(
    warehouse: Warehouse,
    versions_df: DataFrame,
    year: int,
    origin: str,
    checks: Sequence[Check] = (),
) -> None:
    """Publish `versions_df` as a generation, unless the existing one has the same `origin`.

    `origin` must identify the transformation rules and all inputs.
    """
    table = warehouse.table(DIMENSION.name)
    if table.is_built_from(origin, [year]):
        log.info("Keeping generation %d, built from %s", year, origin)
    else:
        log.info("Building generation %d from %s", year, origin)
        publish_generation(warehouse, versions_df, year, checks=checks, origin=origin)
