"""Dry-run previews of an incremental SCD2 load, by change type. Nothing is published."""

from pyspark.sql import DataFrame, SparkSession

from varve.operators import increment
from varve.plans.years import NEW_YEAR, STORED_YEAR
from varve.sources.generations import read_generation, read_new_states
from varve.sources.scratch import materialize


def scd2_open_versions(
    spark: SparkSession, data_dir: str, *, year: int = STORED_YEAR
) -> DataFrame:
    """Return the versions that are effective in the generation's year."""
    return increment.get_open_versions(read_generation(spark, data_dir, year), year)


def scd2_closed_versions(
    spark: SparkSession, data_dir: str, *, year: int = STORED_YEAR
) -> DataFrame:
    """Return the versions that ended before the generation's year."""
    return increment.get_closed_versions(read_generation(spark, data_dir, year), year)


def scd2_compare(
    spark: SparkSession, data_dir: str, *, year: int = NEW_YEAR
) -> DataFrame:
    """Left join each customer's incoming state to the state of their open version."""
    return _build_comparison(spark, data_dir, year).drop(
        "start_fiscal_year", "end_fiscal_year"
    )


def scd2_unchanged(
    spark: SparkSession, data_dir: str, *, year: int = NEW_YEAR, null_safe: bool = True
) -> DataFrame:
    """Return the open versions that match the incoming snapshot, extended by one year."""
    return increment.extend_unchanged_versions(
        _build_comparison(spark, data_dir, year), year, null_safe=null_safe
    )


def scd2_new(spark: SparkSession, data_dir: str, *, year: int = NEW_YEAR) -> DataFrame:
    """Return initial versions for incoming customers with no open version."""
    return increment.build_initial_versions(
        _build_comparison(spark, data_dir, year, how="left_anti"), year
    )


def scd2_new_or_changed(
    spark: SparkSession, data_dir: str, *, year: int = NEW_YEAR, null_safe: bool = False
) -> DataFrame:
    """Return new or changed customers, with the start year of their previous state."""
    return increment.get_new_or_changed_states(
        _build_comparison(spark, data_dir, year), year, null_safe=null_safe
    )


def scd2_version_pairs(
    spark: SparkSession, data_dir: str, *, year: int = NEW_YEAR, null_safe: bool = True
) -> DataFrame:
    """Return each changed version and its successor as an array of two structs."""
    return increment.build_version_pairs(
        _build_comparison(spark, data_dir, year), year, null_safe=null_safe
    )


def scd2_changed_pairs(
    spark: SparkSession, data_dir: str, *, year: int = NEW_YEAR, null_safe: bool = False
) -> DataFrame:
    """Return a change feed with an 'old' and a 'new' record for each changed version."""
    pairs = scd2_version_pairs(spark, data_dir, year=year, null_safe=null_safe)
    return increment.unnest_pairs(pairs)


def scd2_unnest_versions(
    spark: SparkSession, data_dir: str, *, year: int = NEW_YEAR, null_safe: bool = True
) -> DataFrame:
    """Return changed versions and their successors, one struct per row."""
    change_feed = scd2_changed_pairs(spark, data_dir, year=year, null_safe=null_safe)
    return change_feed.select("customer_id", increment.RECORDS_COL)


def scd2_changed(
    spark: SparkSession, data_dir: str, *, year: int = NEW_YEAR, null_safe: bool = True
) -> DataFrame:
    """Return changed versions and their successors as flattened rows."""
    records = scd2_unnest_versions(spark, data_dir, year=year, null_safe=null_safe)
    return increment.flatten_records(records)


def scd2_union(
    spark: SparkSession, data_dir: str, *, year: int = NEW_YEAR, null_safe: bool = True
) -> DataFrame:
    """Return the union of the closed, unchanged, changed and new versions.

    The last three are derived from one materialized comparison. The result equals
    `scd2_incremental` with `keep_missing=False`.
    """
    comparison = materialize(_build_comparison(spark, data_dir, year))
    pairs = increment.build_version_pairs(comparison, year, null_safe=null_safe)
    return increment.union_versions(
        scd2_closed_versions(spark, data_dir, year=year - 1),
        increment.extend_unchanged_versions(comparison, year, null_safe=null_safe),
        increment.flatten_records(increment.unnest_pairs(pairs)),
        increment.build_initial_versions(
            increment.get_unmatched_entities(comparison), year
        ),
    )


def _build_comparison(
    spark: SparkSession, data_dir: str, year: int, how: str = "left"
) -> DataFrame:
    snapshot = read_new_states(spark, data_dir, year)
    return increment.join_open_versions(
        read_generation(spark, data_dir, year - 1), snapshot, year, how=how
    )
