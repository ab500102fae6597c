"""Tests for the union-find and Bloom filter utilities shared by several operators."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import to_multiset, find_components, table
from varve.llm import sieve
from varve.llm.components import connected_components


def test_connected_components_of_paths_stars_and_cycles(spark):
    shuffled_nodes = random.Random(1).sample(range(100, 130), 30)
    edges = [
        *zip(range(-20, 0), range(-19, 1)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((999, leaf) for leaf in range(200, 300)),
        *[(7, 7), (8, 9), (9, 8)],
    ]
    expected = find_components({node for edge in edges for node in edge}, edges)
    roots = connected_components(table(spark, [*edges, (None, 1)], "a long, b long"))
    assert to_multiset(roots) == to_multiset(
        (n, min(component)) for n, component in expected.items() if n != min(component)
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = sieve.BloomFilter(spark.range(0, 100_000, 100), F.col("id"))
    candidates_df, rejected_df = bloom_filter.split(spark.range(100_000), F.col("id"))
    assert rejected_df.filter("id % 100 = 0").isEmpty()
    assert candidates_df.count() == 100_000 - rejected_df.count() < 2_000


@pytest.mark.parametrize("max_words", [1, sieve.MAX_WORDS])
def test_lookup_join_matches_left_join_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, max_words
):
    monkeypatch.setattr(sieve, "MAX_WORDS", max_words)
    squares_df = spark.range(0, 900, 3).selectExpr("id as key", "id * id as value")
    joined_df = sieve.lookup_join(spark.range(900), F.col("id"), squares_df, "square")
    assert to_multiset(joined_df) == to_multiset(
        (i, None if i % 3 else i * i) for i in range(900)
    )
