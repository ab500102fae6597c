"""Tests for streaming jobs under failures, replays, duplicates and late-arriving data."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    make_change,
    append_file,
    fact,
    create_df,
    make_posting,
    session_settings,
    make_snapshot,
    version,
    write_tables,
)
from tests.comparison import assert_matches_sql, assert_rows
from tests.stops import Stop, fail_after_publish, fail_before_publish
from varve.catalog import load_sql_definitions
from varve.sources.tables import (
    DIMENSION,
    FACT_CHANGES,
    FACTS,
    INCOMING_SNAPSHOTS,
    POSTINGS,
)
from varve.streaming.facts import stream_cumulative_history
from varve.streaming.ledger import (
    stream_activity_spells,
    stream_postings_by_band,
    stream_yearly_facts,
)
from varve.streaming.runner import LAST_BATCH_PROPERTY, STATE_PROVIDER_SETTING
from varve.streaming.snapshots import stream_band_change_alerts, stream_scd2_maintenance
from varve.streaming.upserts import KeyedTable

HEAP_STORE = (
    "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
)
TABLES = {
    stream_yearly_facts: "live_yearly_facts",
    stream_activity_spells: "activity_spells",
    stream_postings_by_band: "postings_by_band",
    stream_scd2_maintenance: "live_customers_scd",
    stream_band_change_alerts: "band_change_alerts",
    stream_cumulative_history: "live_customers",
}


@pytest.fixture
def feed(spark, tmp_path, warehouse):
    """Return a helper that appends an input file and runs a job on the new data."""

    def append_and_run(job, table, rows):
        append_file(tmp_path, table, rows)
        return job(spark, str(tmp_path), output_dir=warehouse.path)

    return append_and_run


@pytest.mark.parametrize("job", TABLES)
def test_output_is_exactly_once_with_failures_before_and_after_publish(
    spark, awkward_dir, warehouse, job
):
    for failure in (
        fail_before_publish(TABLES[job], 2),
        fail_after_publish(TABLES[job], 1),
    ):
        with pytest.raises(StreamingQueryException, match="Stop"), failure:
            job(spark, awkward_dir, output_dir=warehouse.path)
    result_df = job(spark, awkward_dir, output_dir=warehouse.path)

    assert_matches_sql(result_df, load_sql_definitions()[job.__name__], awkward_dir)
    assert warehouse.table(TABLES[job]).manifest().properties[LAST_BATCH_PROPERTY] == 2
    assert not spark.streams.active
    assert spark.conf.get(STATE_PROVIDER_SETTING, None) is None


@pytest.mark.parametrize(
    "settings",
    [{"spark.sql.shuffle.partitions": None}, {STATE_PROVIDER_SETTING: HEAP_STORE}],
)
def test_stream_uses_and_preserves_session_settings(spark, feed, settings):
    rows = [
        make_snapshot("a", 2022, "good", True),
        make_snapshot("a", 2023, "good", False),
    ]
    with session_settings(spark, settings):
        assert feed(stream_band_change_alerts, INCOMING_SNAPSHOTS, rows).count() == 1
        assert {key: spark.conf.get(key, None) for key in settings} == settings


def test_existing_table_without_checkpoint_raises(spark, feed, warehouse):
    warehouse.table("band_change_alerts").append(
        spark.range(1), properties={LAST_BATCH_PROPERTY: 0}
    )
    with pytest.raises(RuntimeError, match="cannot go on without"):
        feed(
            stream_band_change_alerts,
            INCOMING_SNAPSHOTS,
            [make_snapshot("a", 2022, "good", True)],
        )


def test_late_snapshot_merges_two_versions(feed, tmp_path):
    write_tables(tmp_path, {DIMENSION: [version("a", "good", None, 2019, 2021)]})
    expected_by_year = {2023: [(2019, 2021), (2023, 2023)], 2022: [(2019, 2023)]}
    for year, expected_ranges in expected_by_year.items():
        rows = [make_snapshot("a", year, "good", None)]
        versions_df = feed(stream_scd2_maintenance, INCOMING_SNAPSHOTS, rows)
        assert_rows(
            versions_df.select("start_fiscal_year", "end_fiscal_year"), expected_ranges
        )


def test_alert_is_emitted_once_after_previous_year_arrives(feed):
    later = make_snapshot("a", 2023, "bad", False)
    earlier = make_snapshot("a", 2022, "good", True)
    assert feed(stream_band_change_alerts, INCOMING_SNAPSHOTS, [later]).isEmpty()
    for rows in ([earlier], [earlier, later]):
        assert_rows(
            feed(stream_band_change_alerts, INCOMING_SNAPSHOTS, rows),
            [("a", 2023, alert, "good", "bad") for alert in ("downgrade", "lapse")],
        )


def test_late_posting_merges_two_activity_spells(feed):
    first = make_posting(1, "a", "2020-01-01", 1)
    last = make_posting(2, "a", "2020-06-29", 2)
    assert feed(stream_activity_spells, POSTINGS, [first, last]).count() == 2
    late_posting = make_posting(
        3, "a", "2020-03-31"
    )  # 90 days from each of the other postings
    assert_rows(
        feed(stream_activity_spells, POSTINGS, [late_posting, first]),
        [("a", datetime(2020, 1, 1), datetime(2020, 6, 29), 3, 3)],
    )


def test_stale_upsert_does_not_restore_deleted_fact(feed, tmp_path):
    write_tables(tmp_path, {FACTS: [fact("a", 2020, 25), fact("b", 2022, 12)]})
    for change, expected in [
        (make_change(1, 5, "delete", fact("a", 2020)), [("b", "average")]),
        (make_change(2, 4, "upsert", fact("a", 2020, 30)), [("b", "average")]),
        (
            make_change(3, 6, "upsert", fact("a", 2020, 16)),
            [("a", "good"), ("b", "average")],
        ),
    ]:
        customers_df = feed(stream_cumulative_history, FACT_CHANGES, [change])
        assert_rows(
            customers_df.select("customer_id", "performance_category"), expected
        )


def test_extended_extract_loads_only_new_rows(spark, tmp_path, warehouse):
    postings = [
        make_posting(1, "a", "2020-01-01", 12),
        make_posting(2, None, "2020-01-01"),
    ]
    for extract in (postings, [*postings, make_posting(3, "a", "2020-05-01", 21)]):
        data_dir = write_tables(tmp_path, {POSTINGS: extract})
        facts_df = stream_yearly_facts(
            spark, data_dir, output_dir=warehouse.path, batches=1
        )
    assert_rows(facts_df, [("a", 2020, 2, 21, 33, 12, "star")])
    quarantined_df = warehouse.quarantine("live_postings").read()
    assert_rows(quarantined_df.select("posting_id", "reason"), [(2, "no_customer")])


def test_compaction_preserves_rows_and_limits_directory_count(spark, warehouse):
    def create_keyed_df(*rows):
        return spark.createDataFrame(
            list(rows), "key string, value int, removed boolean"
        )

    table = KeyedTable(warehouse.table("keyed"), ["key"], compact_after=2)
    table.seed(
        lambda: create_keyed_df(("a", 1, False), ("a", 2, False), ("b", 3, False))
    )
    steps = [
        (("a", 4, False), [("a", 4), ("b", 3)]),
        (("b", None, True), [("a", 4)]),
        (("c", 5, False), [("a", 4), ("c", 5)]),
        (("b", 6, False), [("a", 4), ("b", 6), ("c", 5)]),
    ]
    for batch_id, (change, expected) in enumerate(steps):
        table.upsert(create_keyed_df(change), {LAST_BATCH_PROPERTY: batch_id})
        assert_rows(table.read(), expected)
        assert (
            len({folder.split("/")[0] for folder in table.table.manifest().folders})
            <= 2
        )


def test_single_key_lookup_reads_only_matching_bucket(spark, warehouse):
    table = KeyedTable(warehouse.table("keyed"), ["id"], buckets=8)
    table.seed(lambda: spark.range(100).selectExpr("id", "'old' as value"))
    table.upsert(
        spark.range(50).selectExpr("id", "'new' as value"), {LAST_BATCH_PROPERTY: 0}
    )
    result_df = KeyedTable(table.table, ["id"], buckets=3).read(only=spark.range(7, 8))
    assert_rows(result_df, [(7, "new")])
    assert (len(result_df.inputFiles()), len(table.read().inputFiles())) == (2, 16)


def test_published_source_is_streamed_without_copying(spark, warehouse):
    postings_table = warehouse.table(POSTINGS.name)
    with pytest.raises(Stop), fail_before_publish(POSTINGS.name, 1):
        postings_table.append(
            create_df(spark, POSTINGS, [make_posting(9, "unpublished", "2020-01-01")])
        )
    for posting_id in (1, 2):
        postings_table.append(
            create_df(spark, POSTINGS, [make_posting(posting_id, "a", "2020-01-01")])
        )
        spells_df = stream_activity_spells(
            spark, warehouse.path, output_dir=warehouse.path, batches=1
        )
        assert_rows(spells_df.select("customer_id", "n_postings"), [("a", posting_id)])
    assert not list(Path(warehouse.path).rglob("deliveries"))


def test_dimension_lookup_is_built_once_per_generation(feed, tmp_path, warehouse):
    for posting_id, new_band in enumerate(["good", None, "star"]):
        if new_band:
            write_tables(
                tmp_path, {DIMENSION: [version("a", new_band, True, 2019, 2021)]}
            )
        totals_df = feed(
            stream_postings_by_band,
            POSTINGS,
            [make_posting(posting_id, "a", "2020-01-01")],
        )
    assert_rows(
        totals_df.select("performance_category", "n_postings"),
        [("good", 2), ("star", 1)],
    )
    assert warehouse.table("spans_in_force").manifest().revision == 2


def test_alerts_handle_max_int_year(feed):
    rows = [
        make_snapshot("a", 2**31 - 2, "good", True),
        make_snapshot("a", 2**31 - 1, "good", False),
    ]
    assert (
        feed(stream_band_change_alerts, INCOMING_SNAPSHOTS, rows).first().alert
        == "lapse"
    )
