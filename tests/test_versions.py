"""Tests for SCD2 handling of nulls, gaps and missing customers under the safe and SQL rules."""

import pytest

from tests.builders import create_df, make_snapshot, version
from tests.comparison import assert_rows
from varve.layout import CUSTOMERS, Periods
from varve.operators.backfill import backfill
from varve.operators.cumulative import snapshot_at
from varve.operators.increment import apply_increment, merge_snapshot
from varve.operators.versions import collapse_to_versions, expand_to_periods
from varve.plans.audits.dimension import scd2_rebuild_reconciliation
from varve.sources.tables import DIMENSION, SNAPSHOTS

SPAN_COLUMNS = CUSTOMERS.version_columns[1:]


@pytest.mark.parametrize(
    ("flags", "safe", "by_sql"),
    [
        pytest.param(
            {2018: True, 2019: None, 2020: True},
            [(True, 2018, 2018), (None, 2019, 2019), (True, 2020, 2020)],
            [(True, 2018, 2020), (None, 2019, 2019)],
            id="a null in between",
        ),
        pytest.param(
            {2018: True, 2020: True},
            [(True, 2018, 2018), (True, 2020, 2020)],
            [(True, 2018, 2020)],
            id="a missing year",
        ),
    ],
)
def test_backfill(spark, flags, safe, by_sql):
    snapshots_df = create_df(
        spark,
        SNAPSHOTS,
        [make_snapshot("a", year, "good", flags[year]) for year in flags],
    )
    assert_rows(backfill(snapshots_df, 2021).select(SPAN_COLUMNS[1:]), safe)
    assert_rows(
        backfill(snapshots_df, 2021, null_safe=False, split_gaps=False).select(
            SPAN_COLUMNS[1:]
        ),
        by_sql,
    )


EXISTING_VERSION = ("bad", None, 2018, 2021)


@pytest.mark.parametrize(
    ("offered", "safe", "by_sql"),
    [
        pytest.param(
            [("bad", None)], [("bad", None, 2018, 2022)], [], id="null stays null"
        ),
        pytest.param(
            [("bad", True)],
            [EXISTING_VERSION, ("bad", True, 2022, 2022)],
            [],
            id="null is filled",
        ),
        pytest.param(
            [("star", True)],
            [EXISTING_VERSION, ("star", True, 2022, 2022)],
            [EXISTING_VERSION, ("star", True, 2022, 2022)],
            id="the other attribute changes",
        ),
        pytest.param([], [EXISTING_VERSION], [], id="the customer is missing"),
    ],
)
def test_increment(spark, offered, safe, by_sql):
    dimension_df = create_df(spark, DIMENSION, [version("a", *EXISTING_VERSION)])
    incoming_df = snapshot_at(
        create_df(spark, SNAPSHOTS, [make_snapshot("a", 2022, *s) for s in offered]),
        2022,
    )
    assert_rows(
        apply_increment(dimension_df, incoming_df, 2022).select(SPAN_COLUMNS), safe
    )
    assert_rows(
        merge_snapshot(dimension_df, incoming_df, 2022).select(SPAN_COLUMNS), safe
    )
    lossy_df = apply_increment(
        dimension_df, incoming_df, 2022, null_safe=False, keep_missing=False
    )
    assert_rows(lossy_df.select(SPAN_COLUMNS), by_sql)


def test_lossless_merge_extends_only_latest_open_version(spark):
    end_years = {2001: None, 2005: 9999, 2010: 2021, 2015: 2021}
    dimension_df = create_df(
        spark,
        DIMENSION,
        [version("a", "good", True, start, end_years[start]) for start in end_years],
    )
    incoming_df = snapshot_at(
        create_df(spark, SNAPSHOTS, [make_snapshot("a", 2022, "good", True)]), 2022
    )
    assert_rows(
        merge_snapshot(dimension_df, incoming_df, 2022).select(
            *SPAN_COLUMNS[2:], "action"
        ),
        [
            (2001, None, "kept"),
            (2005, 9999, "kept"),
            (2010, 2021, "kept"),
            (2015, 2022, "extended"),
        ],
    )


def test_outer_version_resumes_after_nested_version(spark):
    rows = [
        version("a", "good", True, 2010, 9999),
        version("a", "bad", True, 2013, 2014),
    ]
    assert_rows(
        collapse_to_versions(
            expand_to_periods(create_df(spark, DIMENSION, rows), Periods(1996, 2021))
        ).select(SPAN_COLUMNS),
        [
            ("good", True, 2010, 2012),
            ("bad", True, 2013, 2014),
            ("good", True, 2015, 2021),
        ],
    )


def test_incremental_load_and_rebuild_diverge_only_under_sql_rules(spark, awkward_dir):
    assert not scd2_rebuild_reconciliation(spark, awkward_dir).isEmpty()
    assert scd2_rebuild_reconciliation(spark, awkward_dir, safe_rules=True).isEmpty()
