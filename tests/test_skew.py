"""Tests that compare skew-handling operators with brute-force implementations."""

from collections import Counter
from datetime import datetime, timedelta
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.builders import session_settings
from tests.comparison import assert_rows
from varve.operators.chains import resolve_chains
from varve.operators.checks import classify_key_violations
from varve.operators.event_time import build_event_versions
from varve.operators.facts import validate_facts
from varve.operators.ordering import (
    stratified_sample,
    with_global_rank,
    sort_nulls_last,
)
from varve.operators.skew import HOT_KEY_THRESHOLD_SETTING, salted_join
from varve.sources.scratch import materialize

# Prevent Spark from masking skew with broadcast joins or by coalescing small partitions.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
SKEW_JOIN_CONF = {
    **LARGE_TABLE_CONF,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def has_skew_join(df):
    df.collect()
    return "skew=true" in df._jdf.queryExecution().executedPlan().toString()


def max_partition_fraction(df):
    sizes = Counter(row[0] for row in df.select(F.spark_partition_id(), "*").collect())
    return max(sizes.values()) / sizes.total()


@pytest.mark.usefixtures("heavy_keys")
@pytest.mark.parametrize("dominant", [0, None])
def test_salted_join_distributes_hot_key_across_partitions(spark, dominant):
    join_key = F.when(F.col("id") < 1000, dominant).otherwise(F.col("id"))
    skewed_df = spark.range(2000).withColumn("key", join_key)
    lookup_df = spark.range(1500).select(
        F.col("id").alias("key"), (-F.col("id")).alias("found")
    )
    with session_settings(spark, LARGE_TABLE_CONF):
        salted_df = salted_join(skewed_df, lookup_df, ["key"], spread_by=F.col("id"))
        unsalted_df = skewed_df.join(lookup_df, "key", "left")
        assert_rows(salted_df, unsalted_df)
        assert (
            max_partition_fraction(unsalted_df)
            > 0.5
            > 0.3
            > max_partition_fraction(salted_df)
        )


def test_validation_splits_hot_key_across_tasks(spark):
    skewed_key_expr = "if(id % 2 = 0, 'UNKNOWN', string(id)) as customer_id"
    facts_df = spark.range(0, 40_000, 1, 16).selectExpr(
        skewed_key_expr, "2020 as fiscal_period", "id"
    )
    with session_settings(spark, SKEW_JOIN_CONF):
        rejected_df = validate_facts(facts_df).rejected
    rows_per_task = dict(
        rejected_df.select(F.input_file_name().alias("f"))
        .groupBy("f")
        .count()
        .collect()
    )
    assert sum(rows_per_task.values()) == 20_000 > 3 * max(rows_per_task.values())


def test_validation_prefilters_join_input_when_broadcast_is_disabled(
    spark, monkeypatch
):
    join_row_counts = []

    def materialize_spy(df):
        if "SortMergeJoin" in df._jdf.queryExecution().executedPlan().toString():
            join_row_counts.append(df.count())
        return materialize(df)

    monkeypatch.setattr("varve.operators.facts.materialize", materialize_spy)
    duplicate_key_expr = "string(id % 19800) as customer_id"
    facts_df = spark.range(20_000).selectExpr(
        duplicate_key_expr, "2020 as fiscal_period", "id"
    )
    with session_settings(spark, LARGE_TABLE_CONF):
        accepted_df, rejected_df = validate_facts(facts_df)
    assert (accepted_df.count(), rejected_df.count()) == (19_600, 400)
    assert 400 <= sum(join_row_counts) < 1000


@pytest.mark.parametrize("sieve_words", [1, 1000])
def test_validation_deduplicates_regardless_of_bloom_filter_size(
    spark, monkeypatch, sieve_words
):
    monkeypatch.setattr("varve.operators.facts.SIEVE_WORDS", sieve_words)
    valid_rows = [(str(number), 2020, number) for number in range(600)]
    conflicts = [("0", 2021, 1), ("0", 2021, 1), ("0", 2021, None)]
    null_key_rows = [(None, 2020, 1), (None, 2020, 1), ("1", None, 1)]
    rows = (
        valid_rows + valid_rows[:300] + valid_rows[:1] * 500 + conflicts + null_key_rows
    )
    facts_df = spark.createDataFrame(
        rows, "customer_id string, fiscal_period int, value int"
    )
    accepted_df, rejected_df = validate_facts(facts_df)
    assert_rows(accepted_df, valid_rows)
    expected_rejected = [(*row, "conflict") for row in conflicts] + [
        (*row, "null_key") for row in null_key_rows
    ]
    assert_rows(rejected_df, expected_rejected)


def test_key_violation_check_uses_skew_join_for_hot_key(spark):
    skewed_key_expr = "if(id % 2 = 0, 'UNKNOWN', string(id)) as customer_id"
    facts_df = spark.range(0, 40_000, 1, 16).selectExpr(skewed_key_expr, "id")
    with session_settings(spark, SKEW_JOIN_CONF):
        violations_df = classify_key_violations(facts_df, ["customer_id"])
        assert has_skew_join(violations_df)
        assert violations_df.collect() == [("UNKNOWN", 20_000, 20_000, "conflict")]


def test_resolve_chains_uses_skew_join_for_shared_target(spark, monkeypatch):
    skew_join_flags = []

    def materialize_spy(df):
        skew_join_flags.append(has_skew_join(df))
        return materialize(df)

    monkeypatch.setattr("varve.operators.chains.materialize", materialize_spy)
    two_hop_exprs = "id as source", "if(id % 2 = 0, id - 1, 0) as target"
    with session_settings(spark, SKEW_JOIN_CONF):
        resolved_df = resolve_chains(
            spark.range(1, 20_001, 1, 16).selectExpr(*two_hop_exprs)
        )
    assert any(skew_join_flags)
    assert_rows(
        resolved_df.groupBy("target", "hops").count(), [(0, 1, 10_000), (0, 2, 10_000)]
    )


@pytest.mark.parametrize("heavy_from", ["1", "200", "1000000"])
def test_event_versions_are_independent_of_hot_key_threshold(spark, heavy_from):
    rng = Random(3)
    events = [
        (
            rng.choice(["busy"] * 6 + ["a", "b", "c"]),
            datetime(2020, 1, 1) + timedelta(minutes=10 * rng.randrange(400)),
            number,
            rng.choice(["x"] * 12 + ["y", None]),
        )
        for number in range(600)
    ]
    expected = []
    for key in ("busy", "a", "b", "c"):
        timeline = sorted(
            {
                time: value for event_key, time, _, value in events if event_key == key
            }.items()
        )
        runs = [
            (value, [t for t, _ in run])
            for value, run in groupby(timeline, lambda e: e[1])
        ]
        end_times = [times[0] for _, times in runs[1:]] + [None]
        non_null_runs = [
            (value, times, end) for (value, times), end in zip(runs, end_times) if value
        ]
        for number, (value, times, end) in enumerate(non_null_runs, start=1):
            expected.append((key, value, number, times[0], end, len(times)))

    df = spark.createDataFrame(
        events * 2, "key string, at timestamp_ntz, n long, value string"
    )
    with session_settings(spark, {HOT_KEY_THRESHOLD_SETTING: heavy_from}):
        assert_rows(
            build_event_versions(df, ["key"], "value", time="at", sequence="n"),
            expected,
        )


@pytest.fixture(scope="module")
def tied_rows():
    rng = Random(5)
    names = [None, "", "B", "a", "a ", "～", "\U0001f600", *map(str, range(60))]
    rows = [(rng.choice(names), rng.choice([None, -1, 3, 20])) for _ in range(1000)]
    return rng.sample(rows + [("3", 3)] * 1000 + [(None, None)] * 400, 2400)


def sort_key(row):
    name, year = row
    return (name is None, (name or "").encode(), year is None, year or 0)


def test_sort_distributes_tied_keys_across_partitions(spark, tied_rows):
    with session_settings(spark, LARGE_TABLE_CONF):
        sorted_df = sort_nulls_last(
            spark.createDataFrame(tied_rows, "name string, y int"), ["name", "y"]
        )
        assert sorted_df.collect() == sorted(tied_rows, key=sort_key)
        assert max_partition_fraction(sorted_df) < 0.25


@pytest.mark.parametrize("partitions", ["1", "8", "37"])
def test_ranks_are_global_and_output_is_sorted(spark, tied_rows, partitions):
    sorted_rows = sorted(tied_rows, key=sort_key)
    df = spark.sparkContext.parallelize(tied_rows, 40).toDF("name string, y int")
    with session_settings(
        spark, {**LARGE_TABLE_CONF, "spark.sql.shuffle.partitions": partitions}
    ):
        ranked_df = with_global_rank(df, ["name", "y"], "rank")
        assert ranked_df.collect() == [
            (sorted_rows.index(row) + 1, *row) for row in sorted_rows
        ]
        assert max_partition_fraction(ranked_df) <= 2.5 / int(partitions)


def test_global_rank_handles_empty_input(spark):
    assert with_global_rank(spark.range(0), ["id"], "rank").collect() == []


@pytest.mark.usefixtures("heavy_keys")
def test_resolves_long_chains_and_leaves_cycles_unresolved(spark):
    acyclic_edges = {n: n + 1 for n in range(70)} | {1000 + n: 30 for n in range(100)}
    cyclic_edges = {200 + n: 200 + (n + 1) % 5 for n in range(5)} | {
        300: 301,
        301: 300,
        302: 300,
    }
    edges_df = spark.createDataFrame(
        list((acyclic_edges | cyclic_edges).items()), "source int, target int"
    )
    assert_rows(
        resolve_chains(edges_df),
        [(source, 70, 71 - target, True) for source, target in acyclic_edges.items()]
        + [(source, None, None, False) for source in cyclic_edges],
    )


def test_stratified_sample_takes_exact_fraction_of_each_stratum(spark):
    sizes = {"large": 5000, None: 250, "small": 14, "tiny": 3}
    rows = [
        (f"{stratum} {n}", stratum) for stratum in sizes for n in range(sizes[stratum])
    ]
    entities_df = spark.createDataFrame(rows, "id string, stratum string")

    def collect_sample(df, seed):
        return set(stratified_sample(df, ["id"], "stratum", 0.1, seed).collect())

    sample = collect_sample(entities_df, seed=0)
    assert Counter(row.stratum for row in sample) == {
        "large": 500,
        None: 25,
        "small": 1,
    }
    assert sample == collect_sample(entities_df.repartition(3), seed=0)
    assert 25 < len(sample & collect_sample(entities_df, seed=1)) < 85
