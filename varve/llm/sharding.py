"""Split a table into equal-sized shards using Hilbert curve clustering on multiple columns.

A lexicographic sort only helps filters on the leading column. The Hilbert curve preserves locality
in all clustering columns, so Parquet statistics enable file skipping for a filter on any of them.

The ordering is computed from those columns alone. Full rows are shuffled once and written once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from varve.llm.columns import bind_once, get_shuffle_partitions, unique_column_name
from varve.sources.published import Table
from varve.sources.scratch import materialize

# Limits the cell count, and so the size of the tables that are summed in one task and broadcast.
MAX_CURVE_BITS = 18
RANGES_PER_TASK = 4


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Compute the Hilbert index of a cell whose coordinates have `bits` bits each.

    Uses the method of J. Skilling, "Programming the Hilbert curve" (2004): undo the rotations and
    reflections from the coarsest level down, interleave the bits, and decode the Gray code.
    """
    axes = range(len(coordinates))
    steps = F.lit(
        [[1 << level, axis] for level in reversed(range(bits)) for axis in axes]
    )

    def undo_transform(point: Column, step: Column) -> Column:
        bit, axis = step[0], step[1]
        is_reflected = point[axis].bitwiseAND(bit) != 0
        xor_mask = (
            F.when(is_reflected, -1)
            .otherwise(point[0].bitwiseXOR(point[axis]))
            .bitwiseAND(bit - 1)
        )

        def update_coordinate(value: Column, i: Column) -> Column:
            is_affected = (i == 0) | ((i == axis) & ~is_reflected)
            return F.when(is_affected, value.bitwiseXOR(xor_mask)).otherwise(value)

        return F.transform(point, update_coordinate)

    def decode_gray_code(point: Column) -> Column:
        def append_bit(index: Column, step: Column) -> Column:
            gray_bit = (point[step[1]].bitwiseAND(step[0]) != 0).cast("long")
            return index * 2 + index.bitwiseXOR(gray_bit).bitwiseAND(1)

        return F.aggregate(steps, F.lit(0).cast("long"), append_bit)

    initial_point = F.array(*(coordinate.cast("int") for coordinate in coordinates))
    return bind_once(
        F.aggregate(steps, initial_point, undo_transform), decode_gray_code
    )


def quantise(df: DataFrame, column: str, bits: int) -> Column:
    """Map a column of any sortable primitive type to an order-preserving `bits`-bit coordinate.

    Values are bucketed by their midpoint percentile rank, so dense ranges get many cells and a
    dominant value gets its own. Nulls map to 0.
    """
    counts = (
        df.groupBy(F.col(column).alias("value")).count().filter(F.isnotnull("value"))
    )
    ranges = counts.repartitionByRange("value").withColumn(
        "range", F.spark_partition_id()
    )
    ranges = materialize(ranges)
    totals = ranges.groupBy("range").agg(F.sum("count").alias("count"))
    # There is one row per shuffle partition, so unpartitioned windows are safe.
    offsets = totals.select(
        "range",
        _count_preceding_rows(Window.orderBy("range")).alias("offset"),
        F.sum("count").over(Window.partitionBy()).alias("total"),
    )
    n_preceding = F.col("offset") + _count_preceding_rows(
        Window.partitionBy("range").orderBy("value")
    )
    cell = F.floor((n_preceding + F.col("count") / 2) / F.col("total") * 2**bits)
    lower_bounds = (
        ranges.join(F.broadcast(offsets), "range")
        .withColumn("cell", cell)
        .groupBy("cell")
        .agg(F.min("value"))
    )
    buckets = sorted(lower_bounds.collect(), reverse=True)
    return F.coalesce(
        *(F.when(F.col(column) >= low, cell_id) for cell_id, low in buckets), F.lit(0)
    )


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    id_column: str,
    n_shards: int,
    bits: int = 5,
    size_column: str | None = None,
) -> DataFrame:
    """Add `shard` and a zero-based `slot` within the shard, and sort by both.

    Each shard is a contiguous range of the curve, and shard row counts differ by at most one. Rows
    in a cell are ordered by id; cells too large for one task are first bucketed by id hash. Nulls
    sort first, and duplicate rows each get a slot. With fewer rows than shards, some shards are
    empty. Existing `shard` and `slot` columns are overwritten. `size_column` optionally names a
    column of approximate row sizes, used to balance tasks.
    """
    if not 0 < bits * len(dimensions) <= MAX_CURVE_BITS:
        raise ValueError(
            f"The dimensions together must have 1 to {MAX_CURVE_BITS} bits"
        )
    size = F.greatest(F.col(size_column) if size_column else F.lit(1), F.lit(1.0))
    n_rows, total_size = (
        total or 1 for total in df.agg(F.count("*"), F.sum(size)).first()
    )
    n_tasks = get_shuffle_partitions(df.sparkSession)
    temp_columns = [
        unique_column_name(df, prefix)
        for prefix in ("cell", "piece", "offset", "task", "position")
    ]
    cell, bucket, offset, task, position = temp_columns

    coordinates = [quantise(df, column, bits) for column in dimensions]
    cell_id = sum(
        F.shiftleft(value, bits * axis) for axis, value in enumerate(coordinates)
    )
    with_cell = df.withColumn(cell, cell_id)

    n_buckets = F.ceil(F.sum(size) / total_size * n_tasks * RANGES_PER_TASK)
    cells = materialize(with_cell.groupBy(cell).agg(n_buckets.alias(bucket)))
    bucketed = with_cell.join(F.broadcast(cells), cell).withColumn(
        bucket, F.pmod(F.xxhash64(id_column), F.col(bucket))
    )

    shifts = range(0, bits * len(dimensions), bits)
    curve_index = hilbert_index(
        [F.shiftright(cell, shift).bitwiseAND(2**bits - 1) for shift in shifts], bits
    )
    curve_window = Window.orderBy(curve_index, bucket)
    preceding_fraction = (F.sum("size").over(curve_window) - F.col("size")) / total_size
    bucket_stats = bucketed.groupBy(cell, bucket).agg(
        F.count("*").alias("count"), F.sum(size).alias("size")
    )
    assignments = {
        offset: _count_preceding_rows(curve_window),
        task: F.floor(preceding_fraction * n_tasks).cast("int"),
    }
    offsets = bucket_stats.withColumns(assignments).select(cell, bucket, *assignments)

    index_in_bucket = (
        F.row_number().over(Window.partitionBy(task, offset).orderBy(id_column)) - 1
    )
    shard = _integer_divide(F.col(position) * n_shards, n_rows)
    shard_start = _integer_divide(shard * n_rows + n_shards - 1, n_shards)
    return (
        bucketed.join(F.broadcast(materialize(offsets)), [cell, bucket])
        .repartitionById(n_tasks, task)
        .withColumn(position, F.col(offset) + index_in_bucket)
        .withColumns(
            {"shard": shard.cast("int"), "slot": F.col(position) - shard_start}
        )
        .drop(*temp_columns)
        .sortWithinPartitions("shard", "slot")
    )


def write_shards(
    df: DataFrame,
    table: Table,
    dimensions: Sequence[str],
    id_column: str,
    n_shards: int,
    size_column: str | None = None,
) -> DataFrame:
    """Publish the result of `assign_shards` partitioned by shard, and return it as read back."""
    sharded = assign_shards(
        df, dimensions, id_column, n_shards, size_column=size_column
    )
    return table.replace(sharded, partition_by="shard")


def _count_preceding_rows(window: WindowSpec) -> Column:
    return F.sum("count").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("count")


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
