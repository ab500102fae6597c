"""Validation, gap filling and history flattening for sparse facts."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from varve.functions.change import fingerprint
from varve.functions.periods import periods_between
from varve.layout import CUSTOMERS, Layout, Periods
from varve.operators.checks import any_null
from varve.sources.scratch import materialize

# Maximum number of rows (two longs each) in the broadcast bitmap used to prefilter facts.
SIEVE_WORDS = 1 << 21


class ValidationResult(NamedTuple):
    """Accepted and rejected rows. Rejected rows are unchanged except for an added `reason`."""

    accepted: DataFrame
    rejected: DataFrame


def split_rejected_rows(df: DataFrame, reason: Column) -> ValidationResult:
    """Reject the rows for which `reason` is not null."""
    rejected = df.withColumn("reason", reason).dropna(subset="reason")
    return ValidationResult(df.filter(reason.isNull()), rejected)


def get_valid_facts(
    facts: DataFrame, values: Sequence[str] | None = None, layout: Layout = CUSTOMERS
) -> DataFrame:
    """Return one row per entity and period, with the key and `values` columns (default: all).

    Exact duplicates are collapsed. Rows with a null key are dropped. If rows with the same key
    conflict in any column, all of them are dropped, since there is no way to tell which is correct.

    The aggregation state per key has a fixed size and is built before the shuffle, so even a
    placeholder ID on a third of the rows causes no skew.
    """
    keys = layout.fact_key
    values = (
        [name for name in facts.columns if name not in keys]
        if values is None
        else values
    )
    fingerprinted = _with_fingerprint(facts, layout)
    if all(isinstance(facts.schema[name].dataType, NumericType) for name in values):
        return _agreed(fingerprinted, keys, values)
    # Strings force sort-based aggregation, which is faster with one struct than with many columns.
    packed = fingerprinted.withColumn("_packed", F.struct(*values))
    return _agreed(packed, keys, ["_packed"]).select(*keys, "_packed.*")


def validate_facts(facts: DataFrame, layout: Layout = CUSTOMERS) -> ValidationResult:
    """Split facts by the rules of `get_valid_facts`, rejecting rows as 'null_key' or 'conflict'.

    Only keys and fingerprints are shuffled to find duplicate keys. A bitmap filter on those keys
    lets most other rows skip the join, even when there are too many duplicate keys to broadcast.
    The remaining rows are classified in one join. Both sides are plain scans, which allows adaptive
    query execution to split skewed keys. Accepted rows are deduplicated; rejected rows are not.
    """
    keys = layout.fact_key
    is_suspect = F.col("_suspect")
    by_key = _with_fingerprint(facts, layout).groupBy(*keys)
    key_stats = by_key.agg(
        _all_fingerprints_equal().alias("_agreed"), F.count("*").alias("_n_rows")
    )
    duplicate_keys = materialize(key_stats.filter(F.col("_n_rows") > 1).drop("_n_rows"))
    flagged = materialize(_flag_suspect_keys(facts, duplicate_keys, keys))

    reason = (
        F.when(any_null(keys), "null_key")
        .when(~F.col("_agreed"), "conflict")
        .alias("reason")
    )
    classified = (
        flagged.filter(is_suspect)
        .join(duplicate_keys, keys, "left")
        .select(*facts.columns, reason)
    )
    accepted, rejected = split_rejected_rows(materialize(classified), F.col("reason"))
    unique_facts = flagged.filter(~is_suspect).drop("_suspect")
    return ValidationResult(
        unique_facts.unionByName(accepted.drop("reason").distinct()), rejected
    )


def _flag_suspect_keys(
    facts: DataFrame, duplicate_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Set `_suspect` on rows whose key is null or may be in `duplicate_keys`.

    Uses a bitmap of key hashes, like a Bloom filter. The false positive rate grows as it fills up.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(key_hash, SIEVE_WORDS)
    bit_index = F.shiftrightunsigned(key_hash, 58).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    bitmap = duplicate_keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    joined = facts.join(F.broadcast(bitmap), word_index == F.col("_word"), "left")
    is_suspect = any_null(keys) | F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined.select(*facts.columns, is_suspect.alias("_suspect"))


def _with_fingerprint(facts: DataFrame, layout: Layout) -> DataFrame:
    """Drop rows with a null key and add `_fingerprint` (pairwise collision probability: 2^-64)."""
    values = [name for name in facts.columns if name not in layout.fact_key]
    return facts.filter(~any_null(layout.fact_key)).withColumn(
        "_fingerprint", fingerprint(values)
    )


def _all_fingerprints_equal() -> Column:
    return F.min("_fingerprint") == F.max("_fingerprint")


def _agreed(df: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    first_values = [F.first(name).alias(name) for name in values]
    grouped = df.groupBy(*keys).agg(
        _all_fingerprints_equal().alias("_agreed"), *first_values
    )
    return grouped.filter("_agreed").drop("_agreed")


def fill_gaps(
    facts: DataFrame,
    periods: Periods,
    carried: Sequence[str],
    layout: Layout = CUSTOMERS,
) -> DataFrame:
    """Return one row per entity and period, starting from the entity's first valid fact.

    Metrics are null where `has_fact` is false. Each column in `carried` is forward-filled into
    `known_<name>`. The window functions run on the sparse rows, before they are exploded.
    """
    period = F.col(layout.period)
    period_window = Window.partitionBy(*layout.keys).orderBy(period)
    running_window = period_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled_cols = {
        f"known_{name}": F.last(name, ignorenulls=True).over(running_window)
        for name in carried
    }
    sparse = facts.filter(period <= periods.last).withColumns(
        {
            layout.first_period: F.min(period).over(running_window),
            "_holds_until": F.coalesce(
                F.lead(period).over(period_window) - 1, F.lit(periods.last)
            ),
            **filled_cols,
        }
    )
    covered_period = F.explode(periods_between(period, F.col("_holds_until"), periods))
    has_fact = F.col("_covered") == period
    return sparse.withColumn("_covered", covered_period).select(
        *layout.keys,
        F.col("_covered").alias(layout.period),
        layout.first_period,
        has_fact.alias("has_fact"),
        *[F.when(has_fact, F.col(name)).alias(name) for name in layout.metrics],
        *filled_cols,
    )


def facts_from_histories(snapshots: DataFrame, layout: Layout = CUSTOMERS) -> DataFrame:
    """Flatten nested histories into facts, taking each from the latest snapshot that contains it.

    `first_seen` is the first snapshot containing the period, and `n_variants` is the number of
    distinct combinations of metric values recorded for it.
    """
    exploded = snapshots.select(
        *layout.snapshot_key,
        F.posexplode(layout.history).alias("_position", "_element"),
    )
    flattened = exploded.select(
        *layout.snapshot_key,
        F.col("_element")[layout.history_period].alias(layout.period),
        *[F.col("_element")[name].alias(name) for name in layout.metrics],
        # Pack the snapshot period and position into one long to keep both aggregations hash-based.
        (F.shiftleft(F.col(layout.as_of).cast("long"), 32) + F.col("_position")).alias(
            "_told_at"
        ),
    ).dropna(subset=layout.period)
    variants = flattened.groupBy(*layout.fact_key, *layout.metrics).agg(
        F.max("_told_at").alias("_told_at"), F.min(layout.as_of).alias("first_seen")
    )
    return variants.groupBy(*layout.fact_key).agg(
        *[F.max_by(name, "_told_at").alias(name) for name in layout.metrics],
        F.min("first_seen").alias("first_seen"),
        F.count("*").alias("n_variants"),
    )
