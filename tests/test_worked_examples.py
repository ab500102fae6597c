"""Tests of jobs against hand-computed results, using small inputs with nulls and edge cases."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from tests.builders import (
    exact,
    fact,
    make_posting,
    make_snapshot,
    version,
    write_tables,
)
from tests.comparison import assert_rows
from varve.catalog import discover_jobs
from varve.sources.tables import (
    BAND_SCHEMES,
    DIMENSION,
    FACTS,
    INCOMING_SNAPSHOTS,
    MERGES,
    POSTINGS,
    SNAPSHOTS,
)


def make_history(*years_and_scores):
    return [
        {"fiscal_year": year, "measure_1": exact(score)}
        for year, score in years_and_scores
    ]


def make_snapshot_with_history(
    customer_id, year, history, band=None, active=None, years_inactive=None
):
    extra_fields = {"fiscal_data": history, "years_since_last_activity": years_inactive}
    return make_snapshot(customer_id, year, band, active, **extra_fields)


def make_band_scheme(name, *thresholds):
    threshold_cols = ("star_above", "good_above", "average_above")
    return {"scheme_name": name, **dict(zip(threshold_cols, map(exact, thresholds)))}


# A null band, followed by a missing year and a change between non-null values.
CHANGING_CUSTOMER_TABLES = {
    SNAPSHOTS: [
        make_snapshot("a", 2018, "good", True),
        make_snapshot("a", 2019, None, True),
        make_snapshot("a", 2020, "bad", True),
        make_snapshot("a", 2022, "good", False),
    ]
}
INCREMENTAL_TABLES = {
    DIMENSION: [
        *(
            version(customer_id, "good", True, 2019, 2021)
            for customer_id in ("same", "moved", "absent")
        ),
        version("unknown", None, True, 2019, 2021),
        version("closed", "good", True, 2019, 2020),
        version("endless", "good", True, 2019, None),
    ],
    INCOMING_SNAPSHOTS: [
        make_snapshot("same", 2022, "good", True, delivered_at=datetime(2024, 2, 1)),
        make_snapshot("moved", 2022, None, False),
        make_snapshot("unknown", 2022, "good", True),
        make_snapshot("closed", 2022, "Good", True),
        make_snapshot("same", 2023, "good", True, delivered_at=datetime(2024, 1, 1)),
    ],
}

# Maps each job name to its input tables and expected rows.
CASES = {
    "change_flags": (
        CHANGING_CUSTOMER_TABLES,
        [
            ("a", 2018, "good", True, None, None, 0, 0),
            ("a", 2019, None, True, "good", True, 1, 0),
            ("a", 2020, "bad", True, None, True, 1, 0),
            ("a", 2022, "good", False, "bad", True, 1, 1),
        ],
    ),
    "state_change_flags": (
        CHANGING_CUSTOMER_TABLES,
        [
            ("a", 2018, "good", True, None, None, 0, 0, 0),
            ("a", 2019, None, True, "good", True, 0, 0, 0),
            ("a", 2020, "bad", True, None, True, 0, 0, 0),
            ("a", 2022, "good", False, "bad", True, 1, 1, 1),
        ],
    ),
    "streak_numbering": (
        CHANGING_CUSTOMER_TABLES,
        [*(("a", 2017 + n, 0, 2018, n) for n in (1, 2, 3)), ("a", 2022, 1, 2022, 1)],
    ),
    "scd2_new_or_changed": (
        INCREMENTAL_TABLES,
        [("moved", None, False, 2019, 2022), ("closed", "Good", True, None, 2022)],
    ),
    "scd2_increment_losses": (
        INCREMENTAL_TABLES,
        [
            ("absent", "good", True, 2019, 2021, "missing_customer"),
            ("unknown", None, True, 2019, 2021, "undecided"),
            ("endless", "good", True, 2019, None, "bad_end"),
        ],
    ),
    "snapshot_delivery_report": (
        INCREMENTAL_TABLES,
        [
            (2022, 4, 1, 1, 1, 1, 0, datetime(2024, 2, 1)),
            (2023, 1, 0, 3, 0, 0, 1, datetime(2024, 1, 1)),
            (2024, 0, 0, 1, 0, 0, 0, None),
        ],
    ),
    "primary_key_check": (
        {
            FACTS: [
                *[fact("copied", 2020), fact("torn", 2020)] * 2,
                *(
                    fact("torn", 2020, 0),
                    fact("", 2020),
                    fact(None, 2020),
                    fact("a", None),
                ),
            ]
        },
        [
            ("copied", 2020, 2, 1, "repeat"),
            ("torn", 2020, 3, 2, "conflict"),
            (None, 2020, 1, 1, "null_key"),
            ("a", None, 1, 1, "null_key"),
        ],
    ),
    "postings_point_in_time_join": (
        {
            DIMENSION: [
                version("a", "good", True, 2018, 2021),
                version("a", "bad", None, 2019, 2019),
            ],
            POSTINGS: [
                make_posting(1, "a", "2017-12-31 23:59:59"),
                *[make_posting(2, "a", "2019-01-01", 5)] * 2,
                make_posting(3, "a", "2022-06-01"),
                make_posting(4, "a", None),
            ],
        },
        [
            (
                1,
                "a",
                datetime(2017, 12, 31, 23, 59, 59),
                None,
                None,
                None,
                None,
                "no_version",
            ),
            (2, "a", datetime(2019, 1, 1), 5, 2019, "bad", None, "matched"),
            (3, "a", datetime(2022, 6, 1), None, 2018, "good", True, "matched"),
            (4, "a", None, None, None, None, None, "no_key"),
        ],
    ),
    "scd2_timeline_join": (
        {
            DIMENSION: [version("a", "good", True, 2018, 2021)],
            POSTINGS: [
                make_posting(1, "a", "2019-12-31", country_of_origin="ZA"),
                make_posting(2, "a", "2019-12-31", country_of_origin="FR"),
                make_posting(3, "a", "2020-01-01"),
                make_posting(4, "a", "2021-01-01", country_of_origin=""),
            ],
        },
        [
            ("a", "good", True, None, 2018, 2018),
            ("a", "good", True, "FR", 2019, 2020),
            ("a", "good", True, "", 2021, 2021),
        ],
    ),
    "facts_gap_fill": (
        {
            FACTS: [
                fact("a", 2020, 7),
                fact("a", 2022, dimension_1="x"),
                fact("a", 2023, 9),
            ]
        },
        [
            ("a", 2020, 2020, True, None, 7, None, None, 7, None, None),
            ("a", 2021, 2020, False, None, None, None, None, 7, None, None),
            ("a", 2022, 2020, True, None, None, None, None, 7, "x", None),
        ],
    ),
    "scd2_attribute_history": (
        {
            FACTS: [
                fact("a", 1995, source_system="too early"),
                fact("a", 1996, dimension_1="x"),
                fact("a", 2000),
                fact("a", 2022, dimension_1="X", country_of_origin=""),
            ]
        },
        [
            ("a", "x", None, None, 1996, 2021, []),
            ("a", "X", None, "", 2022, 2022, ["dimension_1", "country_of_origin"]),
        ],
    ),
    "daily_activity_history": (
        {
            POSTINGS: [
                make_posting(n, "a", timestamp)
                for n, timestamp in enumerate(
                    [
                        None,
                        *"2022-11-29 2022-11-30 2022-12-24 2022-12-24T09:00 2023-01-01".split(),
                    ]
                )
            ]
        },
        [
            (
                "a",
                [date(2022, 11, 29), date(2022, 11, 30), date(2022, 12, 24)],
                *(7, 2**7 + 2**31, False, True),
            )
        ],
    ),
    "merged_customer_history": (
        {
            FACTS: [
                fact("a", 2020, 20),
                fact("c", 2020, 11),
                fact("b", 2022),
                fact("d", 2022, 21),
            ],
            MERGES: [
                {"merge_id": n, "customer_id": source_id, "merged_into": target_id}
                for n, (source_id, target_id) in enumerate(
                    ["ad", "ab", "bc", "de", "ed", ("c", None)]
                )
            ],
        },
        [
            ("c", "good", True, 2020, 2020),
            ("c", "good", False, 2021, 2021),
            ("c", "bad", True, 2022, 2022),
            ("d", "star", True, 2022, 2022),
        ],
    ),
    "scd2_integrity_audit": (
        {
            DIMENSION: [
                version("a", None, True, 2000, 2001),
                version("a", None, True, 2002, 2003),
                version("a", "good", True, 2005, 2021),
                version("a", "bad", True, 2021, 2021),
                version("a", "bad", True, 2010, 2022),
                version("a", "bad", True, 2011, 2012, stamp=None),
            ]
        },
        [
            ("a", 2002, "unmerged"),
            ("a", 2005, "gap"),
            ("a", 2005, "extra_open"),
            ("a", 2021, "overlap"),
            ("a", 2010, "bad_range"),
            ("a", 2011, "stale_stamp"),
        ],
    ),
    "snapshot_consistency_audit": (
        {
            SNAPSHOTS: [
                make_snapshot_with_history(
                    "sound", 2021, make_history((2020, 15)), "average", False, 1
                ),
                make_snapshot_with_history(
                    "edge", 2020, make_history((2020, 15)), "good", True, 0
                ),
                make_snapshot_with_history("empty", 2020, None, "bad", False),
            ]
        },
        [
            ("edge", 2020, "average", 0, True, True, False, False),
            ("empty", 2020, "bad", None, None, False, False, True),
        ],
    ),
    "snapshot_continuity_audit": (
        {
            SNAPSHOTS: [
                make_snapshot_with_history("a", 2017, None),
                make_snapshot_with_history("a", 2018, make_history((2018, None))),
                make_snapshot_with_history(
                    "a", 2020, make_history((2018, None), (2020, 1))
                ),
                make_snapshot_with_history(
                    "a", 2021, make_history((2018, 0), (2020, 1))
                ),
                make_snapshot_with_history("b", 2022, None),
            ]
        },
        [
            ("a", 2020, "gap_before", 1),
            ("a", 2021, "history_rewritten", 0),
            ("a", 2021, "ends_early", 1),
        ],
    ),
    "static_attribute_conflicts": (
        {
            FACTS: [
                fact(
                    "a", 2019, registration_round="9", dimension_1="", source_system="s"
                ),
                fact("a", 2020, registration_round="10", dimension_1="x"),
                fact("a", 2021),
                fact("a", None, source_system="t"),
            ]
        },
        [
            ("a", "registration_round", 2, "9", "10", True),
            ("a", "dimension_1", 2, "x", "x", False),
        ],
    ),
    "scd2_headcount_by_year": (
        {
            DIMENSION: [
                version("a", None, True, 2019, 2020),
                version("a", None, True, 2020, 2021),
                version("b", None, True, 2020, None),
            ]
        },
        [
            (2019, None, True, 1, 1, 1, 0),
            (2020, None, True, 2, 1, 1, 1),
            (2021, None, True, 1, 1, 0, 0),
        ],
    ),
    "band_survival_curve": (
        {
            DIMENSION: [
                *(
                    version("a", "good", True, *span)
                    for span in [(1995, 1999), (2000, 2000)]
                ),
                *(
                    version("b", "good", True, *span)
                    for span in [(2001, 2002), (2021, 2021)]
                ),
                version("c", "good", True, 2020, 2021),
                version("d", None, True, 2000, 2000),
            ]
        },
        [("good", True, 1, 4, 1, 1, 0.75), ("good", True, 2, 2, 1, 1, 0.375)],
    ),
    "frequent_band_paths": (
        {
            DIMENSION: [
                version(customer_id, band, True, year, None)
                for customer_id, bands in [
                    ("a", ["x", None, "x", "y", "x", "y", "x"]),
                    ("b", ["x", "y"]),
                ]
                for year, band in enumerate(bands, 2000)
            ]
        },
        [("x", "y", "x", 2, 1), ("y", "x", "y", 1, 1)],
    ),
    "growth_accounting": (
        {
            FACTS: [
                *(
                    fact("a", 2019, measure_2=exact(5)),
                    fact("a", 2022, measure_2=exact(2)),
                ),
                *(
                    fact("b", 2021, measure_2=exact(3)),
                    fact("b", 2022),
                    fact("c", 2023),
                ),
            ]
        },
        [
            (2019, "new", 1, 5, 5),
            (2020, "lapsed", 1, 0, -5),
            (2021, "dormant", 1, 0, 0),
            (2021, "new", 1, 3, 3),
            (2022, "returned", 1, 2, 2),
            (2022, "retained", 1, 0, -3),
        ],
    ),
    "cohort_retention": (
        {
            FACTS: [
                *(
                    fact("a", 2020, 1),
                    fact("a", 2020, 2),
                    fact("a", 2022),
                    fact("b", 2020),
                ),
                *(fact("old", 1995), fact("old", 2020), fact(None, 2020)),
            ]
        },
        [(2020, 2020, 2, 2, 1.0), (2020, 2021, 2, 0, 0.0), (2020, 2022, 2, 1, 0.5)],
    ),
    "top_movers": (
        {
            FACTS: [
                fact(customer_id, year, score)
                for customer_id, scores in [
                    *((f"up {n:02}", (1, 3)) for n in range(21)),
                    *(("down", (5, 4)), ("level", (2, 2)), ("unknown", (None, 9))),
                ]
                for year, score in enumerate(scores, 2021)
            ]
        },
        [
            *((2022, "rise", n + 1, f"up {n:02}", 1, 3, 2) for n in range(20)),
            (2022, "fall", 1, "down", 5, 4, -1),
        ],
    ),
    "band_scheme_comparison": (
        {
            FACTS: [fact("a", 2020, 20), fact("a", 2021, 21), fact("b", 2022)],
            BAND_SCHEMES: [
                make_band_scheme("usual", 20, 15, 10),
                make_band_scheme("easy", 5, 5, 0),
            ],
        },
        [
            ("usual", "good", 1, 1, 0),
            ("usual", "star", 2, 2, 1),
            ("usual", "bad", 1, 1, 1),
            ("easy", "star", 3, 2, 1),
            ("easy", "bad", 1, 1, 1),
        ],
    ),
    "posting_lateness_report": (
        {
            POSTINGS: [
                *[make_posting(1, "a", "2022-12-31 23:59:59", 4)] * 2,
                make_posting(2, None, "2022-12-01"),
                make_posting(3, "a", "2023-01-02", 9, source_system="s"),
                make_posting(4, "a", None),
            ]
        },
        [(None, 2022, 2, 2, 1, 4, 31, 31), ("s", 2023, 1, 0, 0, 0, -1, -1)],
    ),
    "scd2_load_statistics": (
        CHANGING_CUSTOMER_TABLES,
        [
            *((year, 0, 0, 0, 0, 0, 0) for year in range(1996, 2018)),
            (2018, 1, 0, 0, 0, 1, 0),
            (2019, 0, 0, 1, 0, 2, 1),
            (2020, 0, 0, 1, 0, 3, 2),
            (2021, 0, 0, 0, 1, 3, 3),
            (2022, 1, 0, 0, 0, 4, 3),
        ],
    ),
    "band_transition_matrix": (
        {
            SNAPSHOTS: CHANGING_CUSTOMER_TABLES[SNAPSHOTS]
            + [make_snapshot(customer_id, 2020, "good", True) for customer_id in "bcde"]
            + [
                make_snapshot(
                    customer_id, 2021, "bad" if customer_id == "b" else "good", None
                )
                for customer_id in "bcde"
            ]
        },
        [(2021, "good", "bad", 1, 0.25), (2021, "good", "good", 3, 0.75)],
    ),
    "longest_star_streaks": (
        {
            SNAPSHOTS: [
                *(
                    make_snapshot("a", year, "star", True)
                    for year in (2010, 2011, 2013, 2015, 2017)
                ),
                make_snapshot("a", 2012, "star", None),
                make_snapshot("a", 2018, "star", True, country_of_origin="FR"),
            ]
        },
        [
            (None, 1, "a", 2010, 2011, 2),
            (None, 2, "a", 2015, 2015, 1),
            (None, 3, "a", 2013, 2013, 1),
            ("FR", 1, "a", 2017, 2018, 2),
        ],
    ),
    "band_mix_cube": (
        {
            SNAPSHOTS: [
                make_snapshot_with_history("a", 2022, None, "good", True, 0),
                make_snapshot_with_history("b", 2022, None, "good", False, 3),
                make_snapshot_with_history("c", 2022, None),
            ]
        },
        [
            *((2022, level, None, None, "good", 2, 1, 1.5) for level in (0, 2, 4, 6)),
            *((2022, level, None, None, None, 1, 0, None) for level in (0, 2, 4, 6)),
            *((2022, level, None, None, None, 3, 1, 1.5) for level in (1, 3, 5, 7)),
        ],
    ),
    "history_trend_metrics": (
        {
            SNAPSHOTS: [
                make_snapshot_with_history(
                    "a",
                    2022,
                    make_history((2019, 8), (2020, 8), (2021, 2), (2022, None)),
                ),
                make_snapshot_with_history(
                    "b", 2022, make_history((2000, 0), (2001, 4))
                ),
                make_snapshot_with_history("c", 2022, None),
            ]
        },
        [
            ("a", 2022, 3, 0.25, 8, 2019, 5.0),
            ("b", 2022, 2, None, 4, 2001, None),
            ("c", 2022, 0, None, None, None, None),
        ],
    ),
}


@pytest.fixture(scope="module")
def comparisons(spark, tmp_path_factory):
    """Compare each job with its expected rows and return the completed futures by job name.

    These small jobs spend most of their time waiting, so they run concurrently.
    """
    base_dir = tmp_path_factory.mktemp("examples")
    jobs = discover_jobs()

    def compare(name, tables, expected):
        assert_rows(jobs[name](spark, write_tables(base_dir / name, tables)), expected)

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(compare, name, *case) for name, case in CASES.items()}


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(comparisons, name):
    comparisons[name].result()
