"""Tests for load jobs: quarantining, input validation, failure recovery and idempotency."""

from pathlib import Path

import pytest

from tests.builders import (
    make_change,
    append_file,
    fact,
    make_posting,
    make_snapshot,
    version,
    write_tables,
)
from tests.comparison import assert_rows
from tests.stops import Stop, fail_before_publish
from varve.layout import Periods
from varve.plans.cumulative.loads import (
    cumulative_snapshot_increment,
    cumulative_snapshot_load,
)
from varve.plans.dimension.backfills import scd2_backfill_load, scd2_backfill_null_safe
from varve.plans.dimension.flow import dimension_history_run
from varve.plans.dimension.increments import (
    scd2_catch_up,
    scd2_increment_load,
    scd2_increment_lossless,
)
from varve.plans.dimension.maintenance import (
    scd2_apply_corrections,
    scd2_publish_dimension,
    scd2_repair,
    scd2_rollback,
    scd2_write,
)
from varve.plans.dimension.restatement import late_fact_restatement
from varve.plans.facts.loads import fact_change_merge, postings_to_yearly_facts
from varve.plans.timelines.joins import scd2_inferred_members
from varve.sources.generations import has_generation, read_generation
from varve.sources.published import NotPublishedError
from varve.sources.tables import (
    BAND_CORRECTIONS,
    DIMENSION,
    FACT_CHANGES,
    FACTS,
    INCOMING_SNAPSHOTS,
    POSTINGS,
    SNAPSHOTS,
)

YEARS = Periods(2020, 2022)
TABLES = {
    FACTS: [
        *[fact("a", 2020, 25)] * 2,
        fact("a", 2022, 12),
        fact("a", 2023, 16),
        fact("b", 2021, 5),
        fact("quiet", 2022, 5),
        *(fact("torn", year, score) for year in (2021, 2023) for score in (1, 2)),
        fact(None, 2021),
    ],
    FACT_CHANGES: [
        make_change(1, 2, "upsert", fact("a", 2021, 25)),
        make_change(2, 1, "delete", fact("b", 2021)),
        make_change(3, 1, "touch", fact("quiet", 2022)),
        make_change(4, 1, "upsert", fact(None, 2022)),
    ],
    SNAPSHOTS: [
        make_snapshot("a", 2020, "good", True),
        make_snapshot("a", 2021, "great", True),
    ],
    DIMENSION: [
        version("a", "good", True, 2015, 2021),
        version("b", "bad", False, 2020, 2019),
        version("c", "bad", False, 2019, 2020, stamp=2020),
    ],
    INCOMING_SNAPSHOTS: [
        make_snapshot("a", 2022, "good", True),
        make_snapshot("a", 2023, "good", True),
        make_snapshot("a", 2025, "good", True),
        make_snapshot("d", 2022, "Star", True),
    ],
    POSTINGS: [
        make_posting(1, "a", "2014-05-01", 3),
        make_posting(2, None, "2020-01-01"),
        make_posting(3, "a", None),
    ],
    BAND_CORRECTIONS: [
        {
            "correction_id": n,
            "customer_id": "a",
            "from_year": start,
            "to_year": 2018,
            **label,
        }
        for n, (start, label) in enumerate(
            [
                (2018, {"performance_category": "star"}),
                (2018, {}),
                (2019, {}),
                (None, {}),
            ]
        )
    ],
}
GENERATION_2022 = [
    ("a", "star", True, 2020, 2020, 2022),
    ("a", "star", False, 2021, 2021, 2022),
    ("a", "average", True, 2022, 2022, 2022),
    ("b", "bad", True, 2021, 2021, 2022),
    ("b", "bad", False, 2022, 2022, 2022),
    ("quiet", "bad", True, 2022, 2022, 2022),
]


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(tmp_path / "input", TABLES)


@pytest.fixture
def run(spark, data_dir, warehouse):
    return lambda job, **options: job(
        spark, data_dir, output_dir=warehouse.path, **options
    )


def count_quarantine_reasons(warehouse, table_name):
    return dict(
        warehouse.quarantine(table_name)
        .read()
        .groupBy("reason")
        .sum("n_copies")
        .collect()
    )


@pytest.mark.parametrize(
    ("job", "table", "quarantined"),
    [
        (
            cumulative_snapshot_load,
            SNAPSHOTS.name,
            {FACTS.name: {"conflict": 4, "null_key": 1}},
        ),
        (scd2_backfill_load, DIMENSION.name, {}),
        (scd2_increment_load, DIMENSION.name, {}),
        (
            postings_to_yearly_facts,
            FACTS.name,
            {POSTINGS.name: {"no_customer": 1, "no_time": 1}},
        ),
        (
            fact_change_merge,
            FACTS.name,
            {
                FACTS.name: {"conflict": 4, "null_key": 1},
                FACT_CHANGES.name: {"unknown_type": 1, "null_key": 1},
            },
        ),
        (
            scd2_repair,
            "customers_scd_repaired",
            {DIMENSION.name: {"other_stamp": 1, "covers_no_year": 1}},
        ),
        (
            scd2_apply_corrections,
            "customers_scd_corrected",
            {
                BAND_CORRECTIONS.name: {
                    "unknown_band": 1,
                    "reversed_range": 1,
                    "incomplete": 1,
                }
            },
        ),
        (scd2_publish_dimension, "customer_dimension", {}),
    ],
)
def test_load_is_idempotent(run, warehouse, job, table, quarantined):
    first_run_rows = run(job).collect()
    run(job)
    assert first_run_rows
    assert_rows(
        warehouse.table(table).read().select(*first_run_rows[0].asDict()),
        first_run_rows,
    )
    assert {
        name: count_quarantine_reasons(warehouse, name) for name in quarantined
    } == quarantined


def test_cumulative_increment_adds_year_without_rewriting_other_partitions(
    spark, run, data_dir, warehouse
):
    existing_files = set(run(cumulative_snapshot_load, years=YEARS).inputFiles())
    for _ in range(2):
        cumulative_snapshot_increment(
            spark, f"{warehouse.path},{data_dir}", output_dir=warehouse.path
        )
    snapshots_df = warehouse.table(SNAPSHOTS.name).read()
    assert existing_files < set(snapshots_df.inputFiles())
    assert_rows(
        snapshots_df.filter("current_fiscal_year = 2023").select(
            "customer_id", "fiscal_data.fiscal_year"
        ),
        [("a", [2020, 2022, 2023]), ("b", [2021]), ("quiet", [2022])],
    )
    assert count_quarantine_reasons(warehouse, FACTS.name) == {
        "conflict": 4,
        "null_key": 1,
    }


def test_cumulative_increment_quarantines_only_target_year_facts(
    run, data_dir, warehouse
):
    write_tables(Path(data_dir), {SNAPSHOTS: [make_snapshot("a", 2022, "good", True)]})
    run(cumulative_snapshot_increment)
    assert count_quarantine_reasons(warehouse, FACTS.name) == {"conflict": 2}


@pytest.mark.parametrize(
    ("job", "year", "label"),
    [(scd2_backfill_null_safe, 2021, "great"), (scd2_increment_lossless, 2022, "Star")],
)
def test_unknown_labels_are_kept_and_reported(run, warehouse, job, year, label):
    assert label in {row.performance_category for row in run(job).collect()}
    assert_rows(
        warehouse.report(f"unknown_bands/generation_{year}").read(), [(label, 1)]
    )


@pytest.mark.parametrize(
    "job", [scd2_increment_load, scd2_increment_lossless, scd2_rollback]
)
def test_new_generation_preserves_existing_generation(
    spark, run, data_dir, warehouse, job
):
    original_rows = run(scd2_write).collect()
    job(spark, f"{warehouse.path},{data_dir}", output_dir=warehouse.path)
    assert_rows(read_generation(spark, warehouse.path, 2021), original_rows)


@pytest.mark.parametrize(
    ("table", "nth"), [(SNAPSHOTS, 1), (DIMENSION, 1), (DIMENSION, 2)]
)
def test_pipeline_resumes_after_failure_at_any_stage(run, warehouse, table, nth):
    with pytest.raises(Stop), fail_before_publish(table.name, nth):
        run(dimension_history_run, years=YEARS)
    assert not has_generation(warehouse, 2022)

    assert_rows(run(dimension_history_run, years=YEARS), GENERATION_2022)
    assert warehouse.table(SNAPSHOTS.name).manifest().revision == 1
    assert warehouse.table(DIMENSION.name).manifest().revision == 2


def test_incremental_load_of_next_year_matches_full_rebuild(
    spark, run, data_dir, warehouse
):
    run(dimension_history_run, years=YEARS)
    input_dirs = f"{warehouse.path},{data_dir}"
    options = {"output_dir": warehouse.path, "year": 2023}
    with pytest.raises(NotPublishedError, match="current_fiscal_year=2023"):
        scd2_increment_lossless(spark, input_dirs, **options)
    with pytest.raises(NotPublishedError, match="current_fiscal_year=2023"):
        cumulative_snapshot_increment(spark, input_dirs, year=2024)

    cumulative_snapshot_increment(spark, input_dirs, **options)
    assert_rows(
        scd2_increment_lossless(spark, input_dirs, **options).drop("action"),
        dimension_history_run(spark, data_dir, years=Periods(2020, 2023)),
    )


def test_pipeline_rebuilds_when_facts_change(run, data_dir):
    run(dimension_history_run, years=YEARS)
    write_tables(Path(data_dir), {FACTS: [fact("z", 2022, 30)]})
    assert_rows(
        run(dimension_history_run, years=YEARS), [("z", "star", True, 2022, 2022, 2022)]
    )


def test_catch_up_resumes_without_reapplying_years(run, warehouse):
    with pytest.raises(Stop), fail_before_publish(DIMENSION.name, 3):
        run(scd2_catch_up)
    assert [has_generation(warehouse, year) for year in (2022, 2023, 2024)] == [
        True,
        True,
        False,
    ]

    for _ in range(2):
        intervals_df = run(scd2_catch_up).select("start_fiscal_year", "end_fiscal_year")
        assert_rows(
            intervals_df.filter("customer_id = 'a'"), [(2015, 2023), (2025, 2025)]
        )
    assert warehouse.table(DIMENSION.name).manifest().revision == 4


def test_increment_raises_on_missing_generation(run):
    with pytest.raises(NotPublishedError, match="stamped 2022"):
        run(scd2_increment_lossless, year=2023)
    with pytest.raises(NotPublishedError, match="stamped 2022"):
        run(scd2_catch_up, years=Periods(2023, 2025))


def test_increment_raises_on_unpublished_generation(spark, run, data_dir, warehouse):
    with pytest.raises(Stop), fail_before_publish(DIMENSION.name, 1):
        run(scd2_write)
    with pytest.raises(NotPublishedError, match="No finished load"):
        scd2_increment_lossless(spark, f"{warehouse.path},{data_dir}")


def test_increment_raises_on_partially_written_extract(spark, data_dir, tmp_path):
    append_file(tmp_path / "extract", DIMENSION, TABLES[DIMENSION])
    (tmp_path / "extract" / f"{DIMENSION.name}.parquet" / "_temporary").mkdir()
    with pytest.raises(NotPublishedError, match="has not finished"):
        scd2_increment_lossless(spark, f"{tmp_path / 'extract'},{data_dir}")


def test_only_customers_with_valid_changes_are_restated(run, warehouse):
    run(late_fact_restatement)
    assert_rows(warehouse.table("restated_customers").read(), [("a",), ("b",)])
    assert_rows(
        warehouse.table("replacement_versions").read(),
        [("a", "star", True, 2020, 2021), ("a", "average", True, 2022, 2022)],
    )


def test_restated_dimension_matches_rebuild_from_merged_facts(
    spark, awkward_dir, warehouse, tmp_path
):
    dimension_history_run(spark, awkward_dir, output_dir=warehouse.path, years=YEARS)
    late_fact_restatement(
        spark,
        f"{warehouse.path},{awkward_dir}",
        output_dir=warehouse.path,
        years=YEARS,
        update_dimension=True,
    )
    merged_dir = str(tmp_path / "merged")
    fact_change_merge(spark, awkward_dir, output_dir=merged_dir)
    rebuilt_df = dimension_history_run(spark, merged_dir, years=YEARS)
    assert_rows(read_generation(spark, warehouse.path, 2022), rebuilt_df)


def test_change_log_merge_is_idempotent(spark, awkward_dir, warehouse):
    input_dirs = f"{warehouse.path},{awkward_dir}"
    first_run_df = fact_change_merge(spark, input_dirs, output_dir=warehouse.path)
    quarantine_counts = count_quarantine_reasons(warehouse, FACTS.name)
    assert_rows(
        fact_change_merge(spark, input_dirs, output_dir=warehouse.path), first_run_df
    )
    assert count_quarantine_reasons(warehouse, FACTS.name) == quarantine_counts


def test_inferred_member_versions_are_not_duplicated_on_rerun(run, warehouse):
    for _ in range(2):
        run(scd2_inferred_members)
    inferred_df = (
        warehouse.table("inferred_versions").read().select(*DIMENSION.schema.names)
    )
    assert_rows(inferred_df, [("a", None, None, 2014, 2014, 2021)])


def test_surrogate_key_is_stable_when_versions_are_added(run, data_dir):
    key = run(scd2_publish_dimension).first().version_key
    new_versions = [
        version("a", "bad", True, 2001, 2014),
        version("0", "bad", True, 2015, 2021),
    ]
    write_tables(Path(data_dir), {DIMENSION: new_versions + TABLES[DIMENSION]})
    row = run(scd2_publish_dimension).filter(f"version_key = '{key}'").first()
    assert (row.customer_id, row.start_fiscal_year, row.version_number) == (
        "a",
        2015,
        2,
    )
