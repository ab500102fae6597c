"""Tests that compare approximate aggregations and samples with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.comparison import assert_rows, fetch_sql_rows
from varve.operators.facts import get_valid_facts
from varve.plans.estimates import sketches
from varve.plans.reports.dimension import customer_history_sample
from varve.sources.tables import FACTS


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request):
    """Provide an edge-case dataset and a dataset large enough for sketches to be inexact."""
    return request.getfixturevalue(request.param)


def is_within_tolerance(estimate, exact, scale=None):
    return abs(estimate - exact) <= max(2, 0.05 * (exact if scale is None else scale))


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def test_approx_active_customers(spark, data_dir):
    active = group_by_key(
        fetch_sql_rows(
            """SELECT DISTINCT year(posted_at) * 12 + month(posted_at), customer_id
               FROM customer_postings WHERE customer_id IS NOT NULL AND posted_at IS NOT NULL""",
            data_dir,
        )
    )
    rows = sorted(sketches.approx_active_customers(spark, data_dir).collect())
    assert [day.year * 12 + day.month for day, *_ in rows] == sorted(active)
    seen_ids = set()
    for month, (_, monthly, trailing, to_date) in zip(sorted(active), rows):
        seen_ids.update(active[month])
        trailing_ids = set().union(
            *(active.get(month - offset, ()) for offset in range(12))
        )
        assert monthly > 0 and is_within_tolerance(monthly, len(active[month]))
        assert is_within_tolerance(trailing, len(trailing_ids)) and is_within_tolerance(
            to_date, len(seen_ids)
        )


def test_approx_year_overlap(spark, data_dir):
    active = group_by_key(
        fetch_sql_rows(
            """SELECT fiscal_period, customer_id FROM customer_fiscal_periods
               WHERE customer_id IS NOT NULL AND fiscal_period BETWEEN 1996 AND 2022""",
            data_dir,
        )
    )
    rows = sorted(sketches.approx_year_overlap(spark, data_dir).collect())
    assert [row[:2] for row in rows] == list(combinations(sorted(active), 2))
    for earlier, later, union_count, intersection_count in rows:
        earlier_ids = set(active[earlier])
        later_ids = set(active[later])
        assert is_within_tolerance(union_count, len(earlier_ids | later_ids))
        assert is_within_tolerance(
            intersection_count,
            len(earlier_ids & later_ids),
            scale=len(earlier_ids | later_ids),
        )
        assert 0 <= intersection_count <= union_count


def test_approx_fact_profile(spark, data_dir):
    profile = {
        row[:2]: row[2:]
        for row in sketches.approx_fact_profile(spark, data_dir).collect()
    }
    for name in set(FACTS.schema.names) - {"source_system"}:
        for source, *expected_counts, distinct_count in fetch_sql_rows(
            f"""SELECT source_system, count(*), count(*) - count({name}),
                       count(*) FILTER ({name}::VARCHAR = ''), count(DISTINCT {name})
                FROM customer_fiscal_periods GROUP BY ALL""",
            data_dir,
        ):
            *actual_counts, estimate = profile.pop((source, name))
            assert actual_counts == expected_counts
            assert is_within_tolerance(estimate, distinct_count) and (
                estimate == 0
            ) == (distinct_count == 0)
    assert not profile


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    facts_df = get_valid_facts(FACTS.read(spark, data_dir), ["measure_1"]).dropna()
    in_range_df = facts_df.filter("fiscal_period BETWEEN 1996 AND 2022")
    scores = group_by_key(in_range_df.drop("customer_id").collect())
    rows = sorted(sketches.approx_measure_quantiles(spark, data_dir).collect())
    assert [row[:2] for row in rows] == [
        (y, p) for y in sorted(scores) for p in sketches.PERCENTS
    ]
    assert rows == sorted(rows, key=lambda row: (row.fiscal_period, row.estimate))
    for year, percent, n_values, estimate in rows:
        values = sorted(scores[year])
        assert n_values == len(values) and estimate in values
        assert bisect_left(values, estimate) <= (percent + 0.5) / 100 * n_values + 1
        assert bisect_right(values, estimate) >= (percent - 0.5) / 100 * n_values - 1


def test_approx_heavy_customers(spark, data_dir):
    heavy_hitters = {
        row[:2]: row[2:]
        for row in sketches.approx_heavy_customers(spark, data_dir).collect()
    }
    for year, customer, count, total in fetch_sql_rows(
        """SELECT year(posted_at) AS y, customer_id, count(DISTINCT posting_id) AS n,
                  (sum(n) OVER (PARTITION BY y))::BIGINT
           FROM customer_postings WHERE customer_id IS NOT NULL AND y IS NOT NULL
           GROUP BY y, customer_id""",
        data_dir,
    ):
        if (year, customer) in heavy_hitters:
            estimate, year_postings = heavy_hitters.pop((year, customer))
            assert count >= 0.008 * total and abs(estimate - count) <= 0.002 * total
            assert year_postings == total
        else:
            assert count < 0.01 * total
    assert not heavy_hitters


def test_stratified_sample_keeps_full_histories_for_ten_percent_of_each_band(
    spark, data_dir
):
    versions = fetch_sql_rows(
        """SELECT * EXCLUDE (current_fiscal_year) FROM customers_scd
           WHERE current_fiscal_year = 2021 ORDER BY start_fiscal_year""",
        data_dir,
    )
    strata = {customer: band for customer, band, *_ in versions}
    sample_df = customer_history_sample(spark, data_dir)
    sampled_ids = {row.customer_id for row in sample_df.collect()}
    assert_rows(
        sample_df, [(*row, strata[row[0]]) for row in versions if row[0] in sampled_ids]
    )
    n_sampled = Counter(strata[customer] for customer in sampled_ids)
    assert all(
        abs(n_sampled[band] - n / 10) <= 0.5
        for band, n in Counter(strata.values()).items()
    )
