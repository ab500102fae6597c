"""Primary key and enum constraints, implemented as violation reports and pre-publish checks."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varve.functions.bands import is_unknown_band
from varve.layout import CUSTOMERS, Layout
from varve.sources.published import Check
from varve.sources.scratch import materialize

MAX_ERROR_EXAMPLES = 5


class ConstraintError(ValueError):
    """Raised when rows violate a constraint of the target table."""


def any_null(columns: Sequence[str]) -> Column:
    """Return whether any of the columns is null."""
    return reduce(or_, map(F.isnull, columns))


def find_key_violations(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the keys that are duplicated or contain a null, with their row count `n_rows`."""
    key_counts = df.groupBy(*key_cols).agg(F.count("*").alias("n_rows"))
    return key_counts.filter((F.col("n_rows") > 1) | any_null(key_cols))


def classify_key_violations(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Classify the violations from `find_key_violations` by comparing full rows.

    `problem` is 'null_key' if the key contains a null, otherwise 'conflict' if the rows differ, or
    'repeat' for harmless exact duplicates. Violating keys are found first so that only their rows
    need to be compared.
    """
    # Join on a hash so that null keys match. Valid rows matched by a collision are dropped below.
    key_hash = F.xxhash64(*key_cols)
    violating_hashes = materialize(
        find_key_violations(df, key_cols).select(key_hash.alias("_key_hash"))
    )
    candidates = df.join(violating_hashes, key_hash == F.col("_key_hash"), "left_semi")
    distinct_rows = candidates.groupBy(*df.columns).agg(F.count("*").alias("n_copies"))
    key_counts = distinct_rows.groupBy(*key_cols).agg(
        F.sum("n_copies").alias("n_rows"), F.count("*").alias("n_distinct_rows")
    )
    violation_type = (
        F.when(any_null(key_cols), "null_key")
        .when(F.col("n_distinct_rows") > 1, "conflict")
        .when(F.col("n_rows") > 1, "repeat")
    )
    return key_counts.withColumn("problem", violation_type).dropna(subset="problem")


def unknown_bands(df: DataFrame, layout: Layout = CUSTOMERS) -> DataFrame:
    """Return each band `label` not defined in the band scheme, with its row count `n_rows`."""
    label = F.col(layout.band)
    violations = df.filter(is_unknown_band(label, layout.bands))
    return violations.groupBy(label.alias("label")).agg(F.count("*").alias("n_rows"))


def unique_key_check(*key_cols: str) -> Check:
    """Build a check that fails on null or duplicate keys."""
    return lambda df: _raise_on_violations(
        find_key_violations(df, key_cols), f"({', '.join(key_cols)}) must be a key"
    )


def unique_key_and_band_check(
    key_cols: Sequence[str], layout: Layout = CUSTOMERS
) -> Check:
    """Build a check like `unique_key_check` that also validates band labels in the same pass."""
    has_unknown_band = F.bool_or(
        is_unknown_band(F.col(layout.band), layout.bands)
    ).alias("unknown_band")
    message = f"({', '.join(key_cols)}) must be a key and the band one of {', '.join(layout.bands.labels)}"

    def check(df: DataFrame) -> None:
        key_counts = df.groupBy(*key_cols).agg(
            F.count("*").alias("n_rows"), has_unknown_band
        )
        _raise_on_violations(
            key_counts.filter(
                (F.col("n_rows") > 1) | any_null(key_cols) | F.col("unknown_band")
            ),
            message,
        )

    return check


def version_integrity_check(layout: Layout = CUSTOMERS) -> Check:
    """Build a check that fails on duplicate keys, overlaps or adjacent versions of equal state."""
    start = F.col(layout.start)
    state = F.struct(*layout.tracked)
    entity_window = Window.partitionBy(*layout.keys).orderBy(start)
    previous_end = F.lag(layout.end).over(entity_window).cast("long")
    violation_type = (
        F.when(start == F.lag(start).over(entity_window), "repeated_key")
        .when(start <= previous_end, "overlap")
        .when(
            (start == previous_end + 1) & (state == F.lag(state).over(entity_window)),
            "needless_split",
        )
    )

    def check(versions: DataFrame) -> None:
        violations = versions.select(
            *layout.keys, violation_type.alias("problem")
        ).dropna(subset="problem")
        violation_counts = violations.groupBy(*violations.columns).agg(
            F.count("*").alias("n_rows")
        )
        _raise_on_violations(
            violation_counts, "Versions must be disjoint and differ where they touch"
        )

    return check


def _raise_on_violations(violations: DataFrame, message: str) -> None:
    # orderBy scans all partitions in one pass, whereas take() alone would run incremental jobs.
    examples = violations.orderBy(F.desc("n_rows")).take(MAX_ERROR_EXAMPLES)
    if examples:
        raise ConstraintError(
            f"{message}, but found {[row.asDict() for row in examples]}"
        )
