"""Tests for the cumulative table against hand-computed expected results."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.builders import fact, create_df, make_snapshot
from tests.comparison import assert_rows
from varve.functions.history import derived_state
from varve.layout import CUSTOMERS, BandScheme, Layout, Periods
from varve.operators import spine
from varve.operators.backfill import backfill
from varve.operators.checks import ConstraintError, unique_key_and_band_check
from varve.operators.cumulative import (
    advance_snapshot,
    cumulative_snapshot,
    snapshot_at,
)
from varve.operators.facts import validate_facts, get_valid_facts
from varve.operators.increment import apply_increment
from varve.sources.tables import FACTS, SNAPSHOTS

YEARS = Periods(2018, 2022)
SCORES = {
    "steady": {2018: 25, 2019: 22, 2020: 21, 2021: 30, 2022: 24},
    "edges": {2018: 20.01, 2019: 20, 2020: 15, 2021: 10, 2022: 10.01},
    "gap": {2018: 18, 2021: 17},
    "lapsed": {2019: 12},
    "unscored": {2020: 21, 2021: None, 2022: 5},
    "newcomer": {2022: 16},
    "future": {2023: 30},
    None: {2020: 30},
}
SUMMARY_COLUMNS = (
    "current_fiscal_year",
    "fiscal_data.fiscal_year",
    "performance_category",
    "years_since_last_activity",
    "is_currently_active",
)


@pytest.fixture(scope="module")
def facts(spark):
    rows = [
        fact(customer_id, year, score)
        for customer_id in SCORES
        for year, score in SCORES[customer_id].items()
    ]
    return get_valid_facts(create_df(spark, FACTS, rows))


@pytest.fixture(scope="module")
def snapshots(facts):
    return cumulative_snapshot(facts, YEARS)


def test_inactive_years_carry_forward_history_and_band(snapshots):
    assert snapshots.count() == 23
    assert_rows(
        snapshots.filter("customer_id = 'gap'").select(*SUMMARY_COLUMNS),
        [
            (2018, [2018], "good", 0, True),
            (2019, [2018], "good", 1, False),
            (2020, [2018], "good", 2, False),
            (2021, [2018, 2021], "good", 0, True),
            (2022, [2018, 2021], "good", 1, False),
        ],
    )


def test_backfill_and_increment(snapshots):
    backfilled_df = backfill(snapshots, 2021)
    assert backfilled_df.count() == 12
    assert_rows(
        apply_increment(backfilled_df, snapshot_at(snapshots, 2022), 2022),
        [
            ("steady", "star", True, 2018, 2022),
            ("edges", "star", True, 2018, 2018),
            ("edges", "good", True, 2019, 2019),
            ("edges", "average", True, 2020, 2020),
            ("edges", "bad", True, 2021, 2021),
            ("edges", "average", True, 2022, 2022),
            ("gap", "good", True, 2018, 2018),
            ("gap", "good", False, 2019, 2020),
            ("gap", "good", True, 2021, 2021),
            ("gap", "good", False, 2022, 2022),
            ("lapsed", "average", True, 2019, 2019),
            ("lapsed", "average", False, 2020, 2022),
            ("unscored", "star", True, 2020, 2020),
            ("unscored", "bad", True, 2021, 2022),
            ("newcomer", "good", True, 2022, 2022),
        ],
    )


def test_fact_before_period_range_yields_empty_histories(spark):
    facts = create_df(spark, FACTS, [fact("a", 2016, 25), fact("a", 2020, 11)])
    assert_rows(
        cumulative_snapshot(facts, Periods(2018, 2020)).select(*SUMMARY_COLUMNS),
        [
            (2018, [], "bad", None, None),
            (2019, [], "bad", None, None),
            (2020, [2020], "average", 0, True),
        ],
    )


def test_attributes_use_lexicographic_max_across_all_years(spark):
    numbers_by_year = {2019: "10", 2020: None, 2030: "9"}
    rows = [
        fact("a", year, registration_number=number)
        for year, number in numbers_by_year.items()
    ]
    snapshot_df = cumulative_snapshot(create_df(spark, FACTS, rows), YEARS)
    assert_rows(snapshot_df.select("registration_number").distinct(), [("9",)])


def test_composed_spine_steps_match_cumulative_snapshot(facts, snapshots):
    dense_df = spine.densify_facts(spine.attach_attributes(facts), YEARS)
    composed_df = (
        spine.running_history(dense_df)
        .withColumnRenamed(CUSTOMERS.period, CUSTOMERS.as_of)
        .withColumns(derived_state(F.col(CUSTOMERS.as_of)))
    )
    assert_rows(composed_df.select(*CUSTOMERS.snapshot_columns), snapshots)


def test_since_filter_preserves_full_history(facts, snapshots):
    recent_df = cumulative_snapshot(facts, YEARS, since=2021)
    assert_rows(recent_df, snapshots.filter("current_fiscal_year >= 2021"))


def test_incremental_snapshot_matches_full_rebuild(facts, snapshots):
    rebuilt_df = cumulative_snapshot(facts, Periods(2018, 2023), since=2023)
    assert_rows(advance_snapshot(snapshots, facts, 2023), rebuilt_df)


def test_empty_input_returns_empty_table_with_full_schema(spark):
    snapshot_df = cumulative_snapshot(create_df(spark, FACTS, []), YEARS)
    assert snapshot_df.isEmpty()
    assert snapshot_df.schema.simpleString() == SNAPSHOTS.schema.simpleString()


def test_deduplicates_identical_facts_and_rejects_conflicts(spark):
    conflicts = [
        fact("score", 2020, 1),
        fact("score", 2020, 2),
        fact("moved null", 2020, dimension_1="a"),
        fact("moved null", 2020, source_system="a"),
        fact("moved letter", 2020, dimension_1="ab", source_system=""),
        fact("moved letter", 2020, dimension_1="a", source_system="b"),
    ]
    null_key_rows = [fact(None, 2020), fact("a", None)]
    facts = create_df(spark, FACTS, [fact("", 2020, 5)] * 3 + conflicts + null_key_rows)

    assert_rows(get_valid_facts(facts, ["measure_1"]), [("", 2020, 5)])
    assert_rows(get_valid_facts(facts), validate_facts(facts).accepted.distinct())
    reason_counts = validate_facts(facts).rejected.groupBy("reason").count()
    assert_rows(reason_counts, [("conflict", 6), ("null_key", 2)])


def test_custom_layout_supports_other_entities(spark):
    sales_layout = Layout(
        keys=("store", "product"),
        period="week",
        metrics=("sold",),
        attributes=(),
        score="sold",
        bands=BandScheme({"fast": 100}, fallback="slow"),
    )
    sales = spark.createDataFrame(
        [(1, 7, 1, 150), (1, 7, 3, 20), (2, 7, 3, 101)],
        "store int, product int, week int, sold int",
    )
    snapshot_df = cumulative_snapshot(
        get_valid_facts(sales, layout=sales_layout), Periods(1, 3), sales_layout
    )
    assert_rows(
        backfill(snapshot_df, 3, replace(sales_layout, tracked=(sales_layout.band,))),
        [(1, 7, "fast", 1, 2, 3), (1, 7, "slow", 3, 3, 3), (2, 7, "fast", 3, 3, 3)],
    )


def test_check_rejects_unknown_bands_and_duplicate_keys(spark):
    rows = [
        make_snapshot("a", year, band, True)
        for year, band in enumerate(["star", None, "great"])
    ]
    check = unique_key_and_band_check(CUSTOMERS.snapshot_key)
    check(create_df(spark, SNAPSHOTS, rows[:2]))
    for invalid_rows, expected_error in (
        (rows, "'unknown_band': True"),
        (rows[:1] * 2, "'n_rows': 2"),
    ):
        with pytest.raises(ConstraintError, match=expected_error):
            check(create_df(spark, SNAPSHOTS, invalid_rows))


def test_periods_rejects_start_after_end():
    with pytest.raises(ValueError):
        Periods(2022, 2021)
