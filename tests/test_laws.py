"""Property-based tests. Each example batches many customers because query startup is slow."""

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from tests.builders import fact, create_df, make_snapshot, version
from tests.comparison import assert_rows
from varve.layout import CUSTOMERS, Periods
from varve.operators import increment
from varve.operators.backfill import backfill
from varve.operators.cumulative import cumulative_snapshot, snapshot_at
from varve.operators.facts import facts_from_histories
from varve.operators.versions import (
    collapse_to_versions,
    expand_to_periods,
    roll_back,
    splice_snapshots,
    versions_from_facts,
)
from varve.sources.tables import DIMENSION, FACTS, SNAPSHOTS

YEARS = Periods(2016, 2022)
VERSION_COLUMNS = CUSTOMERS.version_columns

law = settings(max_examples=4, deadline=None, derandomize=True, phases=[Phase.generate])
states = st.tuples(
    st.sampled_from(["good", "good", "bad", None]), st.sampled_from([True, None])
)


def customer_year_rows(values, first_year=YEARS.first, last_year=YEARS.last):
    """Return a strategy for (customer, year, value) rows, unique by customer and year."""
    timeline_strategy = st.dictionaries(
        st.integers(first_year, last_year), values, min_size=1
    )
    return st.lists(timeline_strategy, min_size=25, max_size=25).map(
        lambda timelines: [
            (str(n), *item)
            for n, timeline in enumerate(timelines)
            for item in timeline.items()
        ]
    )


snapshot_rows = customer_year_rows(states).map(
    lambda rows: [make_snapshot(c, y, *s) for c, y, s in rows]
)
fact_rows = customer_year_rows(st.sampled_from([None, 10, 15, 16, 21]), 2014, 2023).map(
    lambda rows: [fact(*row) for row in rows]
)
corrupt_version_rows = customer_year_rows(
    st.tuples(states, st.none() | st.integers(2014, 2024)), 2014
).map(lambda rows: [version(c, *state, start, end) for c, start, (state, end) in rows])


@law
@given(rows=snapshot_rows)
def test_increment_matches_full_rebuild(spark, rows):
    snapshots_df = create_df(spark, SNAPSHOTS, rows)
    increment_args = (
        backfill(snapshots_df, 2021),
        snapshot_at(snapshots_df, 2022),
        2022,
    )
    rebuilt_rows = backfill(snapshots_df, 2022).select(VERSION_COLUMNS).collect()
    assert_rows(increment.apply_increment(*increment_args), rebuilt_rows)
    assert_rows(
        increment.merge_snapshot(*increment_args).select(VERSION_COLUMNS), rebuilt_rows
    )


@law
@given(rows=snapshot_rows, null_safe=st.booleans())
def test_increment_matches_union_of_individual_steps(spark, rows, null_safe):
    snapshots_df = create_df(spark, SNAPSHOTS, rows)
    generation_df = backfill(snapshots_df, 2021)
    incoming_df = snapshot_at(snapshots_df, 2022)
    joined_df = increment.join_open_versions(generation_df, incoming_df, 2022)
    pairs_df = increment.build_version_pairs(joined_df, 2022, null_safe=null_safe)
    union_df = increment.union_versions(
        increment.get_closed_versions(generation_df, 2021),
        increment.extend_unchanged_versions(joined_df, 2022, null_safe=null_safe),
        increment.flatten_records(increment.unnest_pairs(pairs_df)),
        increment.build_initial_versions(
            increment.get_unmatched_entities(joined_df), 2022
        ),
    )
    result_df = increment.apply_increment(
        generation_df, incoming_df, 2022, null_safe=null_safe, keep_missing=False
    )
    assert_rows(result_df, union_df)


@law
@given(rows=snapshot_rows)
def test_versions_and_snapshots_round_trip(spark, rows):
    snapshots_df = create_df(spark, SNAPSHOTS, rows)
    versions_df = backfill(snapshots_df.repartition(5), YEARS.last)
    expanded_df = expand_to_periods(versions_df, YEARS)
    assert_rows(
        expanded_df.drop(CUSTOMERS.start),
        snapshots_df.selectExpr(
            *CUSTOMERS.snapshot_key, *CUSTOMERS.tracked, "1 AS n_covering"
        ),
    )
    assert_rows(collapse_to_versions(expanded_df), versions_df.select(VERSION_COLUMNS))


@law
@given(rows=snapshot_rows)
def test_rollback_matches_earlier_backfill(spark, rows):
    snapshots_df = create_df(spark, SNAPSHOTS, rows)
    assert_rows(
        roll_back(backfill(snapshots_df, 2022), 2019), backfill(snapshots_df, 2019)
    )


@law
@given(rows=snapshot_rows, order=st.permutations([2020, 2021, 2022, 2021]))
def test_splice_snapshots_is_order_independent_and_idempotent(spark, rows, order):
    snapshots_df = create_df(spark, SNAPSHOTS, rows)
    versions_df = backfill(snapshots_df, 2019)
    for year in order:
        incoming_df = snapshots_df.filter(f"current_fiscal_year = {year}")
        versions_df = splice_snapshots(versions_df, incoming_df, Periods(2020, 2022))
    assert_rows(versions_df, backfill(snapshots_df, 2022).select(VERSION_COLUMNS))


@law
@given(rows=fact_rows)
def test_versions_from_facts_match_cumulative_table_backfill(spark, rows):
    facts_df = create_df(spark, FACTS, rows)
    backfilled_df = backfill(cumulative_snapshot(facts_df, YEARS), YEARS.last)
    assert_rows(
        versions_from_facts(facts_df, YEARS), backfilled_df.select(VERSION_COLUMNS)
    )


@law
@given(rows=fact_rows)
def test_facts_round_trip_through_nested_histories(spark, rows):
    facts_df = create_df(spark, FACTS, rows)
    columns = [*CUSTOMERS.fact_key, *CUSTOMERS.metrics]
    flattened_df = facts_from_histories(cumulative_snapshot(facts_df, YEARS))
    in_range_df = facts_df.filter(YEARS.contain(facts_df.fiscal_period))
    assert_rows(flattened_df.select(columns), in_range_df.select(columns))


@law
@given(rows=corrupt_version_rows)
def test_repair_is_idempotent(spark, rows):
    repaired_df = collapse_to_versions(
        expand_to_periods(create_df(spark, DIMENSION, rows), YEARS)
    )
    assert_rows(
        collapse_to_versions(expand_to_periods(repaired_df, YEARS)), repaired_df
    )
