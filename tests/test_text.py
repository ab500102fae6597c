"""Tests for fact file ingestion and array literals. The malformed inputs are synthetic."""

import csv
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    exact,
    create_df,
    session_settings,
    make_snapshot,
    write_tables,
)
from tests.comparison import assert_rows
from tests.stops import Stop, fail_before_publish
from varve.functions.literals import from_literal, is_literal, to_literal
from varve.plans.cumulative.exchange import history_text_export, history_text_import
from varve.plans.cumulative.loads import latest_customer_state
from varve.plans.facts.loads import fact_file_ingest
from varve.sources.tables import (
    FACT_FILE_LINES,
    FACTS,
    HISTORY_DUMP,
    HISTORY_ELEMENT_SCHEMA,
    SNAPSHOTS,
)

EXPECTED_LINE_STATUSES = {
    ",".join(FACTS.schema.names): "header",
    '"a ""b"", c","2022","",-0.5,,, x,,,,,': "ok",
    "a,2022,,21,,,,,,,,": "ok",
    "": "malformed",
    "a,2022,,,,,,,,,": "malformed",
    "a,2022,,,,,,,,,,,": "malformed",
    'a,2022,,,,,"open,,,,,': "malformed",
    'a"b,2022,,,,,,,,,,': "malformed",
    "a,2022,1234567890,,,,,,,,,": "bad_number",
    "a,2022,,1e3,,,,,,,,": "bad_number",
    ", 2022,,,,,,,,,,": "bad_number",
    '"",2022,,,,,,,,,,': "missing_key",
    "a,,,,,,,,,,,": "missing_key",
}


def make_file_lines(file_name, lines, id_offset=0):
    return [
        {
            "line_id": id_offset + n,
            "file_name": file_name,
            "line_number": n,
            "line_text": line,
        }
        for n, line in enumerate(lines, start=1)
    ]


def test_ingest_assigns_status_to_every_line(spark, tmp_path, warehouse):
    data_dir = write_tables(
        tmp_path, {FACT_FILE_LINES: make_file_lines("one.csv", EXPECTED_LINE_STATUSES)}
    )
    statuses_df = fact_file_ingest(spark, data_dir, output_dir=warehouse.path)
    assert_rows(
        statuses_df.select("line_number", "status"),
        enumerate(EXPECTED_LINE_STATUSES.values(), start=1),
    )
    assert_rows(
        warehouse.table(FACTS.name)
        .read()
        .select("customer_id", "measure_1", "dimension_1"),
        [('a "b", c', exact(-0.5), " x"), ("a", exact(21), None)],
    )
    assert_rows(
        warehouse.quarantine(FACT_FILE_LINES.name).read().select("line_text", "reason"),
        [item for item in EXPECTED_LINE_STATUSES.items() if item[1] != "ok"],
    )
    assert latest_customer_state(spark, warehouse.path).count() == 2


def test_ingest_is_idempotent_even_after_failure(spark, tmp_path, warehouse):
    data_dir = write_tables(
        tmp_path, {FACT_FILE_LINES: make_file_lines("one.csv", EXPECTED_LINE_STATUSES)}
    )
    with pytest.raises(Stop), fail_before_publish(FACTS.name, 1):
        fact_file_ingest(spark, data_dir, output_dir=warehouse.path)
    assert fact_file_ingest(spark, data_dir, output_dir=warehouse.path).count() == len(
        EXPECTED_LINE_STATUSES
    )

    next_batch = make_file_lines(
        "one.csv", EXPECTED_LINE_STATUSES, 100
    ) + make_file_lines("two.csv", EXPECTED_LINE_STATUSES, 200)
    write_tables(tmp_path, {FACT_FILE_LINES: next_batch})
    assert fact_file_ingest(
        spark, data_dir, output_dir=warehouse.path
    ).count() == 2 * len(EXPECTED_LINE_STATUSES)


def test_malformed_literals_are_quarantined(spark, tmp_path, warehouse):
    literals = [
        '{"(2019,4,12.5,,0.3)",NULL}',
        "{}",
        None,
        '{"(2019,4)"}',
        "{NULL}\n",
        "{NULL,}",
    ]
    rows = [
        {"customer_id": "a", "current_fiscal_year": n, "history_text": literal}
        for n, literal in enumerate(literals)
    ]
    data_dir = write_tables(tmp_path, {HISTORY_DUMP: rows * 2})
    history_text_import(spark, data_dir, output_dir=warehouse.path)
    assert_rows(
        warehouse.table("imported_histories").read(),
        [
            ("a", 0, [(2019, 4, exact(12.5), None, exact(0.3))]),
            ("a", 1, []),
            ("a", 2, None),
        ],
    )
    quarantined_df = warehouse.quarantine(HISTORY_DUMP.name).read()
    assert_rows(
        quarantined_df.select("history_text"), [(literal,) for literal in literals[3:]]
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_decimals_are_serialized_without_scientific_notation(spark, ansi):
    history = [
        {"fiscal_year": 2019, "measure_1": exact(0), "measure_3": exact("-1e-7")},
        None,
    ]
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        snapshots_df = create_df(
            spark,
            SNAPSHOTS,
            [make_snapshot("a", 2020, None, None, fiscal_data=history)],
        )
        literal = snapshots_df.select(
            to_literal(F.col("fiscal_data"), HISTORY_ELEMENT_SCHEMA)
        ).first()[0]
    assert literal == '{"(2019,,0.0000000,,-0.0000001)",NULL}'


def test_history_serialization_round_trip(spark, awkward_dir):
    snapshots_df = SNAPSHOTS.read(spark, awkward_dir).dropna(subset="fiscal_data")
    literal = to_literal(F.col("fiscal_data"), HISTORY_ELEMENT_SCHEMA)
    assert_rows(
        snapshots_df.select(
            is_literal(literal, HISTORY_ELEMENT_SCHEMA),
            from_literal(literal, HISTORY_ELEMENT_SCHEMA),
        ),
        snapshots_df.select(F.lit(True), F.array_compact("fiscal_data")),
    )


def test_long_literal_is_parsed_without_truncation(spark):
    literal = F.lit("{" + ",".join(['"(1,2,3.5,,)"', "NULL"] * 20_000) + "}")
    result_cols = [
        is_literal(literal, HISTORY_ELEMENT_SCHEMA),
        F.size(from_literal(literal, HISTORY_ELEMENT_SCHEMA)),
    ]
    assert_rows(spark.range(1).select(*result_cols), [(True, 20_000)])


def test_export_writes_standard_csv_distinguishing_null_from_empty(
    spark, awkward_dir, warehouse
):
    exported_df = history_text_export(spark, awkward_dir, output_dir=warehouse.path)
    records = []
    for path in Path(warehouse.path).rglob("part-*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            records += list(csv.reader(csv_file, quoting=csv.QUOTE_NOTNULL))[1:]
    assert_rows(
        exported_df,
        [(customer_id, int(year), literal) for customer_id, year, literal in records],
    )


def test_import_enforces_int32_range_and_digit_limit(spark, tmp_path):
    counts = [
        2**31 - 1,
        -(2**31),
        "0000000012",
        1999999999,
        2**31,
        -(2**31) - 1,
        "00000000012",
    ]
    rows = [
        {
            "customer_id": "a",
            "current_fiscal_year": n,
            "history_text": f'{{"(2019,{count},,,)"}}',
        }
        for n, count in enumerate(counts)
    ]
    imported_df = history_text_import(
        spark, write_tables(tmp_path, {HISTORY_DUMP: rows})
    )
    expected = [("ok", [int(count)]) for count in counts[:4]] + [
        ("malformed", None)
    ] * 3
    assert_rows(imported_df.select("status", "fiscal_data.total_count"), expected)
