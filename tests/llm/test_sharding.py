"""Tests for Hilbert curve indexing, shard balance and data skipping."""

import zlib
from collections import Counter, defaultdict
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import (
    to_multiset,
    documents,
    generate_text,
    table,
    with_edge_case_rows,
)
from varve.llm.queries import document_shards
from varve.llm.sharding import assign_shards, hilbert_index, write_shards
from varve.llm.tables import DOCUMENTS


def assert_balanced(rows, n_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert set(slots_by_shard) <= set(range(n_shards))
    sizes = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize(
    ("names", "bits"), [("x", 3), ("xy", 4), ("xyz", 3), ("wxyz", 2)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, names, bits):
    grid = list(product(range(2**bits), repeat=len(names)))
    cells = table(spark, grid, ", ".join(f"{name} int" for name in names))
    ordered_cells = sorted(
        cells.select(hilbert_index(list(map(F.col, names)), bits), *names).collect()
    )
    assert [row[0] for row in ordered_cells] == list(range(len(grid)))
    assert all(
        sum(abs(p - q) for p, q in zip(a[1:], b[1:])) == 1
        for a, b in pairwise(ordered_cells)
    )


def test_filter_on_either_dimension_skips_most_shards(spark):
    grid = spark.range(64 * 64).selectExpr(
        "id", "id % 64 as x", "chr(48 + id div 64) as y"
    )
    shards = assign_shards(grid, ["x", "y"], "id", 64).groupBy("shard")
    distinct_counts = shards.agg(F.count_distinct("x"), F.count_distinct("y")).drop(
        "shard"
    )
    assert to_multiset(distinct_counts) == {(8, 8): 64}


@pytest.mark.parametrize("n_shards", [7, 100])
def test_shards_stay_balanced_with_edge_cases_and_skew(spark, warehouse, n_shards):
    rows = with_edge_case_rows([generate_text(1, 100_000), *["same"] * 50])
    docs = documents(spark, rows)
    docs = docs.withColumns(
        {"size": F.length("text"), "unknown": F.lit(None).cast("date")}
    )
    stored = write_shards(
        docs, warehouse.table("shards"), ["size", "unknown"], "doc_id", n_shards
    )
    assert to_multiset(stored.drop("shard", "slot")) == to_multiset(docs)
    assert_balanced(stored.collect(), n_shards)


def test_partitions_are_balanced_by_size_column(spark):
    df = spark.range(2_000).selectExpr("id", "if(id < 1800, null, 50) as size")
    sharded_df = assign_shards(df, ["size"], "id", 4, size_column="size")
    rows = sharded_df.withColumn("task", F.spark_partition_id()).collect()
    assert_balanced(rows, 4)
    assert max(Counter(row.task for row in rows if row.size).values()) < 50


def test_empty_input(spark, warehouse):
    empty_df = documents(spark, [])
    assert write_shards(
        empty_df, warehouse.table("shards"), ["text"], "doc_id", 4
    ).isEmpty()


def test_document_shards_round_trips_every_document(spark, medium_dir):
    rows = document_shards(spark, medium_dir).collect()
    docs = DOCUMENTS.read(spark, medium_dir).collect()
    contents = [(doc.doc_id, doc.text.encode()) for doc in docs]
    expected = [
        (doc_id, len(data) + 16, zlib.crc32(data), "rows") for doc_id, data in contents
    ]
    assert to_multiset(row[:4] for row in rows) == to_multiset(expected)
    assert_balanced(rows, 40)
