"""Sorting, ranking and rank-based sampling without moving a table into a single partition."""

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

# Each stratum is ranked in 2 ** SAMPLE_BUCKET_BITS buckets, based on the key hash's leading bits.
SAMPLE_BUCKET_BITS = 12


def sort_nulls_last(df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Sort ascending with nulls last.

    Ties are broken by input position, so a very frequent value can span several tasks. To be safe
    under task retries, `df` must therefore have a deterministic row order, as a file scan does.
    """
    sort_order = [F.asc_nulls_last(name) for name in sort_cols]
    indexed = df.withColumn("_position", F.monotonically_increasing_id())
    return indexed.orderBy(*sort_order, "_position").drop("_position")


def with_global_rank(
    df: DataFrame, sort_cols: Sequence[str], rank_col: str
) -> DataFrame:
    """Sort like `sort_nulls_last` and prepend `rank_col`: 1 plus the count of lower-sorting rows.

    A global `rank()` would run in one task. Instead, sort keys are range-partitioned into buckets
    of similar size, and a row's rank within its bucket is offset by the size of preceding buckets.
    Computing the boundaries and sizes reads only the sort columns; full rows are shuffled once.
    """
    sort_key = F.struct(
        *[field for name in sort_cols for field in (F.isnull(name), F.col(name))]
    )
    keyed = df.withColumns(
        {"_sort_value": sort_key, "_position": F.monotonically_increasing_id()}
    )
    boundaries = _compute_range_boundaries(keyed)
    keyed = _with_boundary_count(keyed, boundaries, operator.lt, "_cuts_below")
    keyed = _with_boundary_count(keyed, boundaries, operator.le, "_cuts_up_to")
    lower_idx = F.col("_cuts_below")
    upper_idx = F.col("_cuts_up_to")
    bucketed = keyed.withColumns(
        {
            # A value equal to a boundary gets its own bucket. If it is frequent enough to match
            # several, its rows are spread over the corresponding partitions and rank first in each.
            "_bucket": lower_idx + upper_idx,
            "_partition": (
                lower_idx + F.pmod("_position", upper_idx - lower_idx + 1)
            ).cast("int"),
        }
    )
    # At most two rows per partition, so they are safe to sum in one task and to broadcast.
    offsets = (
        bucketed.groupBy("_bucket")
        .count()
        .select(
            "_bucket", _preceding_row_count(Window.orderBy("_bucket")).alias("_offset")
        )
    )
    sort_order = [F.asc_nulls_last(name) for name in sort_cols]
    rank_in_bucket = F.rank().over(
        Window.partitionBy("_partition", "_bucket").orderBy(*sort_order)
    )
    return (
        bucketed.select(*df.columns, "_partition", "_bucket")
        .repartitionById(len(boundaries) + 1, "_partition")
        .withColumn(rank_col, rank_in_bucket)
        .join(F.broadcast(offsets), "_bucket")
        .sortWithinPartitions("_partition", "_bucket", *sort_order)
        .select((F.col("_offset") + F.col(rank_col)).alias(rank_col), *df.columns)
    )


def _compute_range_boundaries(df: DataFrame) -> list[str]:
    """Return JSON-encoded sort keys that split the rows evenly, at most one per partition."""
    max_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_boundaries = max(1, min(df.rdd.getNumPartitions(), max_partitions))
    upper_bounds = (
        df.repartitionByRange(n_boundaries, "_sort_value", "_position")
        .groupBy(F.spark_partition_id())
        .agg(F.to_json(F.max("_sort_value")).alias("json"))
    )
    return [row.json for row in upper_bounds.collect()]


def _with_boundary_count(
    df: DataFrame,
    boundaries: Sequence[str],
    compare: Callable[..., Column],
    output_col: str,
) -> DataFrame:
    """Add the number of boundaries satisfying `compare(boundary, sort key)`, via binary search."""
    array_type = ArrayType(df.schema["_sort_value"].dataType)
    sorted_boundaries = F.sort_array(
        F.from_json(F.lit(f"[{','.join(boundaries)}]"), array_type)
    )
    count = F.col(output_col)
    df = df.withColumn(output_col, F.lit(0))
    for power in reversed(range(len(boundaries).bit_length())):
        candidate_count = count + 2**power
        matches = compare(
            F.get(sorted_boundaries, candidate_count - 1), F.col("_sort_value")
        )
        df = df.withColumn(
            output_col, F.when(matches, candidate_count).otherwise(count)
        )
    return df


def top_k(
    df: DataFrame, keys: Sequence[str], sort_order: Sequence[Column], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with their row number in `place`.

    Spark applies the limit in every task before the shuffle, so large groups shuffle few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*sort_order))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def stratified_sample(
    entities: DataFrame,
    keys: Sequence[str],
    stratum_col: str,
    fraction: float,
    seed: int,
) -> DataFrame:
    """Sample `fraction` of the entities in each stratum, rounded to the nearest whole number.

    The entities with the lowest seeded key hashes are selected, so the sample is deterministic.
    Hashes are ranked per bucket, so a large stratum is not processed by a single task.
    """
    key_hash = F.xxhash64(F.lit(seed), *keys)
    bucketed = entities.withColumns(
        {
            # Wrap the stratum in a struct to make the join null-safe.
            "_pool": F.struct(stratum_col),
            "_lot": key_hash,
            "_bucket": F.shiftright(key_hash, 64 - SAMPLE_BUCKET_BITS),
        }
    )
    stratum_window = Window.partitionBy("_pool")
    quota = F.floor(F.sum("count").over(stratum_window) * fraction + 0.5)
    remaining_quota = quota - _preceding_row_count(stratum_window.orderBy("_bucket"))
    bucket_quotas = (
        bucketed.groupBy("_pool", "_bucket")
        .count()
        .select("_pool", "_bucket", remaining_quota.alias("_places"))
        .filter(F.col("_places") > 0)
    )
    row_number = F.row_number().over(
        Window.partitionBy("_pool", "_bucket").orderBy("_lot", *keys)
    )
    return (
        bucketed.join(bucket_quotas, ["_pool", "_bucket"])
        .withColumn("_place", row_number)
        .filter(F.col("_place") <= F.col("_places"))
        .select(*entities.columns)
    )


def _preceding_row_count(window: WindowSpec) -> Column:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum("count").over(preceding_window), F.lit(0))
