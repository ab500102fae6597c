"""Tests for physical plan structure, which determines whether a job scales."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.builders import session_settings
from varve.catalog import discover_jobs
from varve.sources.files import Location
from varve.sources.tables import FACTS

JOBS = discover_jobs()

DENSE_STEPS = "densify_facts pack_metrics coalesce_period running_history attach_attributes".split()
EXPECTED_SHUFFLES = {
    "performance_band": 0,
    "history_trend_metrics": 0,
    "snapshot_consistency_audit": 0,
    "scd2_backfill": 1,
    "streak_numbering": 1,
    "state_change_flags": 1,
    "scd2_expand_to_years": 1,
    "scd2_integrity_audit": 1,
    "snapshot_continuity_audit": 1,
    "daily_activity_history": 1,
    "scd2_event_time_history": 1,
    "approx_fact_profile": 1,
    "scd2_incremental": 2,
    "cumulative_snapshot": 2,
    "latest_customer_state": 2,
    "facts_gap_fill": 2,
    "scd2_attribute_history": 2,
    "scd2_monthly_history": 2,
    "orders_dimension_history": 2,
    "band_mix_cube": 2,
    "scd2_new": 2,
    **dict.fromkeys(DENSE_STEPS, 2),
    "band_scheme_comparison": 3,
    "top_movers": 3,
    "facts_sorted_listing": 3,
    "postings_point_in_time_join": 3,
    "approx_year_overlap": 3,
    "growth_accounting": 4,
}


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    """Provide a function that returns a job's physical plan with auto-broadcast joins disabled."""

    def explain(job_name, data_dir=small_dir):
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            JOBS[job_name](spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_plan_has_expected_shuffles_and_no_python_udfs_or_cross_joins(plan_of, name):
    plan = plan_of(name)
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))
        == EXPECTED_SHUFFLES[name]
    )
    assert not re.search("Python|Pandas|InArrow|CartesianProduct|NestedLoop", plan)


def find_plan_nodes(plan, node_type):
    return re.findall(rf"^\(\d+\) \w*{node_type}", plan, re.MULTILINE)


@pytest.mark.parametrize("name", DENSE_STEPS)
def test_dense_step_scans_facts_once_without_joins(plan_of, name):
    plan = plan_of(name)
    assert (len(find_plan_nodes(plan, "Scan")), len(find_plan_nodes(plan, "Join"))) == (
        1,
        0,
    )


def test_new_customer_detection_uses_anti_join(plan_of):
    assert "LeftAnti" in plan_of("scd2_new")


@pytest.fixture
def written(monkeypatch):
    """Capture the physical plan of every DataFrame subsequently written to Parquet."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return plans


def test_scd2_union_joins_once(plan_of, written):
    assert not find_plan_nodes(plan_of("scd2_union"), "(?:Join|Exchange)")
    assert [plan.count("Join") for plan in written] == [1]


@pytest.mark.parametrize(
    "name",
    ["cumulative_snapshot_load", "cumulative_snapshot_increment", "fact_change_merge"],
)
def test_load_scans_raw_facts_twice(spark, plan_of, written, name):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan_of(name)
    assert "".join(written).count(f"{FACTS.name}.parquet") == 2


@pytest.fixture
def sorts_to_write(spark, small_dir, monkeypatch):
    """Provide a function that runs a job and returns one flag per partitioned write.

    A flag is true if the write reaches the concurrent file writer limit, which makes Spark sort.
    """
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_parquet = DataFrameWriter.parquet
    sort_flags = []

    def parquet_spy(writer, path, partitionBy=None):
        original_parquet(writer, path, partitionBy=partitionBy)
        if partitionBy:
            sort_flags.append(
                int(spark.conf.get(conf_key)) <= len(Location(spark, path).names())
            )

    def run_job(job_name):
        original_limit = spark.conf.get(conf_key)
        JOBS[job_name](spark, small_dir)
        assert spark.conf.get(conf_key) == original_limit
        return sort_flags

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return run_job


@pytest.mark.parametrize(
    "name",
    [
        "cumulative_snapshot_load",
        "cumulative_write",
        "cumulative_snapshot_repair",
        "dormant_customer_archive",
    ],
)
def test_snapshot_writes_avoid_sort(sorts_to_write, name):
    assert set(sorts_to_write(name)) == {False}


def test_pipeline_writes_avoid_sort(sorts_to_write):
    assert sorts_to_write("dimension_history_run") == [False]


def test_pipeline_aggregates_histories_only_after_shuffle(spark, awkward_dir, written):
    JOBS["dimension_history_run"](spark, awkward_dir)
    [plan] = [plan for plan in written if "partial_collect_set" in plan]
    assert plan.index("partial_collect_set") < plan.index("Exchange")


@pytest.mark.parametrize(("chosen", "suffix"), [(None, "zstd"), ("gzip", "gz")])
def test_snapshot_compression_is_zstd_unless_overridden(
    spark, awkward_dir, chosen, suffix
):
    conf_key = "spark.sql.parquet.compression.codec"
    if chosen:
        spark.conf.set(conf_key, chosen)
    try:
        files = JOBS["cumulative_snapshot_load"](spark, awkward_dir).inputFiles()
    finally:
        spark.conf.unset(conf_key)
    assert {name.split(".")[-2] for name in files} == {suffix}


def test_backfill_prunes_history_column_and_pushes_down_year_filter(plan_of):
    plan = plan_of("scd2_backfill")
    assert "fiscal_data" not in plan
    assert "LessThanOrEqual(current_fiscal_year,2021)" in plan


def test_unused_nested_history_fields_are_pruned(plan_of):
    assert "fiscal_data:array<struct<measure_1:decimal(20,7)>>" in plan_of(
        "performance_band"
    )


def test_unused_columns_are_not_shuffled(plan_of):
    shuffle_inputs = re.findall(r"\) Exchange\n(.*)", plan_of("latest_customer_state"))
    assert shuffle_inputs and not any(
        "country_of_origin" in columns for columns in shuffle_inputs
    )


@pytest.mark.parametrize("name", ["top_movers", "longest_star_streaks"])
def test_top_n_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


def test_single_year_read_uses_partition_pruning(spark, small_dir, warehouse, plan_of):
    JOBS["cumulative_write"](spark, small_dir, output_dir=warehouse.path)
    assert re.search(
        r"PartitionFilters: .* = 2022", plan_of("snapshot_at_period", warehouse.path)
    )
