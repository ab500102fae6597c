"""Integration tests for chained jobs sharing a warehouse, and for reruns after data changes."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import (
    make_change,
    append_file,
    exact,
    fact,
    make_posting,
    make_snapshot,
    version,
    write_tables,
)
from tests.comparison import assert_rows
from tests.stops import Stop, fail_before_publish
from varve.catalog import discover_jobs
from varve.layout import Periods
from varve.operators.checks import ConstraintError, version_integrity_check
from varve.sources.generations import read_generation
from varve.sources.published import NotPublishedError
from varve.sources.tables import (
    BAND_CORRECTIONS,
    DIMENSION,
    FACT_CHANGES,
    FACT_FILE_LINES,
    FACTS,
    INCOMING_SNAPSHOTS,
    POSTINGS,
    SNAPSHOTS,
)

JOBS = discover_jobs()
SPAN_COLUMNS = ["performance_category", "start_fiscal_year", "end_fiscal_year"]


def make_history(*years_and_scores):
    return [
        {"fiscal_year": year, "measure_1": exact(score)}
        for year, score in years_and_scores
    ]


def make_correction(correction_id, year, band):
    span = {"from_year": year, "to_year": year}
    return {
        "correction_id": correction_id,
        "customer_id": "a",
        "performance_category": band,
        **span,
    }


TABLES = {
    FACTS: [fact("a", 2021, 18), fact("a", 2023, 25), fact("a", 2024, 25)],
    FACT_CHANGES: [make_change(1, 1, "delete", fact("gone", 2020))],
    SNAPSHOTS: [
        make_snapshot(
            "a", year, "good", year == 2021, fiscal_data=make_history((2021, 18))
        )
        for year in (2021, 2022)
    ],
    DIMENSION: [
        version("a", "bad", True, 2015, 2019),
        version("a", "good", True, 2018, 2021),
    ],
    INCOMING_SNAPSHOTS: [
        make_snapshot("a", year, "good", True) for year in (2022, 2023)
    ],
    POSTINGS: [make_posting(1, "a", "2014-05-01", 3)],
    BAND_CORRECTIONS: [make_correction(1, 2016, "star")],
}


@pytest.fixture
def raw(tmp_path):
    return Path(write_tables(tmp_path / "raw", TABLES))


@pytest.fixture
def folders(raw, warehouse):
    return f"{warehouse.path},{raw}"


@pytest.fixture
def run(spark, folders, warehouse):
    return lambda name, **options: JOBS[name](
        spark, folders, output_dir=warehouse.path, **options
    )


def revision(warehouse, table_name):
    return warehouse.table(table_name).manifest().revision


def test_incremental_loads_on_raw_extracts_preserve_earlier_years(spark, run, folders):
    backfilled = JOBS["scd2_backfill"](spark, folders).collect()
    stored = read_generation(spark, folders, 2021).collect()
    run("cumulative_snapshot_increment")
    run("scd2_increment_load")
    assert backfilled and stored
    assert_rows(JOBS["scd2_backfill"](spark, folders), backfilled)
    assert_rows(read_generation(spark, folders, 2021), stored)
    years = SNAPSHOTS.read(spark, folders).select("current_fiscal_year")
    assert_rows(years, [(2021,), (2022,), (2023,)])


def test_published_year_overrides_same_year_in_extract(spark, run, raw, folders):
    write_tables(raw, {FACTS: [fact("a", 2022, 5)]})
    run("cumulative_snapshot_increment", year=2022)
    bands = SNAPSHOTS.read(spark, folders).select(
        "current_fiscal_year", "performance_category"
    )
    assert_rows(bands, [(2021, "good"), (2022, "bad")])


@pytest.mark.parametrize(
    "name", ["scd2_increment_load", "cumulative_snapshot_increment"]
)
def test_missing_previous_year_raises_unless_table_is_empty(run, raw, name):
    with pytest.raises(NotPublishedError, match="stamped 2023"):
        run(name, year=2024)
    write_tables(raw, {DIMENSION: [], SNAPSHOTS: []})
    assert run(name).count() == 1


def test_recency_overflow_yields_null_in_incremental_load(run, raw):
    inactive_row = make_snapshot(
        "idle", 2022, "bad", False, years_since_last_activity=2**31 - 1
    )
    write_tables(raw, {SNAPSHOTS: [inactive_row], FACTS: []})
    assert (
        run("cumulative_snapshot_increment").first().years_since_last_activity is None
    )


def test_pipeline_rebuilds_only_tables_overwritten_by_another_job(
    spark, run, raw, warehouse
):
    expected = run("dimension_history_run").collect()
    JOBS["scd2_increment_load"](spark, str(raw), output_dir=warehouse.path)
    assert_rows(run("dimension_history_run"), expected)
    assert (
        revision(warehouse, SNAPSHOTS.name),
        revision(warehouse, DIMENSION.name),
    ) == (1, 4)


def test_pipeline_detects_modified_part_file_with_same_size(spark, tmp_path, warehouse):
    def run_and_get_band():
        options = {"output_dir": warehouse.path, "years": Periods(2021, 2022)}
        return JOBS["dimension_history_run"](spark, str(tmp_path), **options).first()[1]

    append_file(tmp_path, FACTS, [fact("a", 2022, 25)])
    part_file = tmp_path / f"{FACTS.name}.parquet" / "0.parquet"
    original_size = part_file.stat().st_size
    original_table = pq.read_table(part_file)
    assert run_and_get_band() == "star"
    pq.write_table(
        pa.Table.from_pylist([fact("a", 2022, 12)], original_table.schema), part_file
    )
    assert (run_and_get_band(), part_file.stat().st_size) == ("average", original_size)


def test_catch_up_loads_late_arriving_years(run, raw, warehouse, caplog):
    assert_rows(
        run("scd2_catch_up").select(SPAN_COLUMNS),
        [("bad", 2015, 2019), ("good", 2018, 2023)],
    )
    assert "no snapshot of 2024" in caplog.text

    all_snapshots = [
        make_snapshot("a", year, "good", True) for year in range(2022, 2026)
    ]
    write_tables(raw, {INCOMING_SNAPSHOTS: all_snapshots})
    assert_rows(
        run("scd2_catch_up").select(SPAN_COLUMNS),
        [("bad", 2015, 2019), ("good", 2018, 2025)],
    )
    assert revision(warehouse, DIMENSION.name) == 4 + 2


def test_year_end_close_resumes_after_failure_and_processes_next_year(
    spark, run, folders, warehouse
):
    for table, nth in ((SNAPSHOTS, 1), (DIMENSION, 2)):
        with pytest.raises(Stop), fail_before_publish(table.name, nth):
            run("year_end_close_run")
    prior_versions = [("good", 2021, 2021), ("good", 2022, 2022)]
    for year in (2023, 2023, 2024):
        result = run("year_end_close_run", year=year)
        assert_rows(
            result.select(SPAN_COLUMNS), [*prior_versions, ("star", 2023, year)]
        )
    assert (
        revision(warehouse, SNAPSHOTS.name),
        revision(warehouse, DIMENSION.name),
    ) == (2, 3)
    assert SNAPSHOTS.read(spark, folders).count() == 4


REPAIRED_VERSIONS = [
    (None, 2014, 2014),
    ("bad", 2015, 2015),
    ("star", 2016, 2016),
    ("bad", 2017, 2017),
]


def test_next_incremental_load_reads_repaired_versions(spark, run, folders):
    assert not JOBS["scd2_integrity_audit"](spark, folders).isEmpty()
    for name in ("scd2_repair", "scd2_apply_corrections", "scd2_inferred_members"):
        run(name, update_dimension=True)
    assert_rows(
        run("scd2_increment_lossless").select(SPAN_COLUMNS),
        [*REPAIRED_VERSIONS, ("good", 2018, 2022)],
    )
    assert JOBS["scd2_integrity_audit"](spark, folders, year=2022).isEmpty()


def test_maintenance_applies_new_correction_without_modifying_source_versions(
    spark, run, raw, folders, warehouse
):
    with pytest.raises(Stop), fail_before_publish(DIMENSION.name, 1):
        run("dimension_maintenance_run")
    assert_rows(
        run("dimension_maintenance_run").select(SPAN_COLUMNS),
        [*REPAIRED_VERSIONS, ("good", 2018, 2022)],
    )
    assert revision(warehouse, "customers_scd_mended") == 1

    write_tables(
        raw,
        {
            BAND_CORRECTIONS: [
                *TABLES[BAND_CORRECTIONS],
                make_correction(2, 2017, "good"),
            ]
        },
    )
    assert_rows(
        run("dimension_maintenance_run").select(SPAN_COLUMNS),
        [*REPAIRED_VERSIONS[:3], ("good", 2017, 2022)],
    )
    with pytest.raises(ConstraintError, match="overlap"):
        version_integrity_check()(read_generation(spark, folders, 2021))


def write_lines(data_dir, *keys):
    rows = [
        {
            "line_id": n,
            "file_name": "one.csv",
            "line_number": n,
            "line_text": key + "," * 10,
        }
        for n, key in enumerate(keys, 1)
    ]
    write_tables(data_dir, {FACT_FILE_LINES: rows})


def test_reingesting_file_after_merge_adds_no_rows(run, raw, warehouse):
    write_lines(raw, "kept,2020", "gone,2020")
    with pytest.raises(Stop), fail_before_publish("loaded_fact_lines", 1):
        run("fact_file_ingest")
    run("fact_change_merge")
    assert_rows(
        run("fact_file_ingest").select("line_id", "status"), [(1, "ok"), (2, "ok")]
    )
    assert_rows(warehouse.table(FACTS.name).read().select("customer_id"), [("kept",)])


def test_corrected_file_has_one_status_per_line(run, raw, warehouse):
    for year, status in (("2O20", "bad_number"), ("2020", "ok")):
        write_lines(raw, f"a,{year}", "b,2020")
        assert_rows(
            run("fact_file_ingest").select("line_id", "status"),
            [(1, status), (2, "ok")],
        )
    assert_rows(
        warehouse.table(FACTS.name).read().select("customer_id"), [("a",), ("b",)]
    )


def test_cumulative_load_reads_facts_aggregated_from_postings(run, raw, warehouse):
    large_amount = 9 * 10**12
    write_tables(
        raw,
        {
            POSTINGS: [
                make_posting(n, "a", "2022-01-01", large_amount) for n in (1, 2, 2)
            ]
        },
    )
    assert (
        run("postings_to_yearly_facts").schema.simpleString()
        == FACTS.schema.simpleString()
    )
    histories = run("cumulative_snapshot_load").select("fiscal_data")
    assert_rows(histories, [([(2022, 2, large_amount, None, large_amount)],)])
    oversized = (
        warehouse.quarantine("oversized_totals").read().drop("n_copies", "row_hash")
    )
    assert_rows(oversized, [("a", 2022, 2, 2 * large_amount, "measure_2")])


def test_quarantine_stores_duplicate_rejects_as_counts(spark, warehouse):
    for n_copies in (100_000, 100_000, 300_000):
        rejected_df = spark.range(n_copies).selectExpr(
            "string(null) as id", "'null_key' as reason"
        )
        warehouse.set_aside("flood", rejected_df)
    assert_rows(
        warehouse.quarantine("flood").read().select("n_copies"),
        [(100_000,), (200_000,)],
    )


def test_cumulative_snapshot_repair_is_idempotent(spark, run, raw, warehouse):
    valid_fields = {
        "fiscal_data": make_history((2020, 25)),
        "years_since_last_activity": 0,
    }
    corrupt_fields = {
        "fiscal_data": [*make_history((2020, 1), (2020, 25), (1990, 5)), None]
    }
    rows = [
        make_snapshot("a", 2020, "star", True, **valid_fields),
        make_snapshot("a", 2021, None, None, **corrupt_fields),
    ]
    write_tables(raw, {SNAPSHOTS: rows})
    columns = ["performance_category", "years_since_last_activity", "action"]
    assert_rows(
        run("cumulative_snapshot_repair").select(columns),
        [("star", 0, "kept"), ("star", 1, "rewritten"), ("star", 2, "restored")],
    )
    rerun_df = JOBS["cumulative_snapshot_repair"](spark, f"{warehouse.path}/repaired")
    assert_rows(rerun_df.select("action"), [("kept",)] * 3)


def test_archiving_keeps_customer_rows_together_and_recovers_from_failure(
    spark, run, raw, warehouse
):
    rows = [
        make_snapshot(
            customer_id,
            year,
            "bad",
            False,
            fiscal_data=make_history((active_year, 1)) if year == 2021 else None,
        )
        for customer_id, active_year in (("old", 2012), ("recent", 2013), ("a", 2000))
        for year in (2021, 2022)
    ]
    write_tables(raw, {SNAPSHOTS: [*rows, make_snapshot("never", 2012, None, None)]})
    with pytest.raises(Stop), fail_before_publish(f"live/{SNAPSHOTS.name}", 1):
        run("dormant_customer_archive")
    assert_rows(
        run("dormant_customer_archive").groupBy("customer_id", "destination").count(),
        [
            ("old", "archive", 2),
            ("recent", "live", 2),
            ("a", "live", 2),
            ("never", "archive", 1),
        ],
    )
    with pytest.raises(ValueError, match="new folder"):
        live_input_dirs = f"{warehouse.path}/live,{raw}"
        JOBS["dormant_customer_archive"](
            spark, live_input_dirs, output_dir=warehouse.path
        )
