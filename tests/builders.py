"""Builders for small test inputs. Rows are dicts, and omitted columns default to null."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from varve.operators.skew import HOT_KEY_THRESHOLD_SETTING
from varve.sources.tables import InputTable

Rows = Iterable[dict]

# Lower the hot key threshold so that small tables exercise the skew-handling code paths.
LOW_SKEW_THRESHOLD_CONF = {HOT_KEY_THRESHOLD_SETTING: "30"}


def create_df(spark: SparkSession, table: InputTable, rows: Rows) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(table, rows), table.schema)


def write_tables(data_dir: Path, tables: Mapping[InputTable, Rows]) -> str:
    """Write each table as a single Parquet file and return the data directory."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(_to_arrow_table(table, rows), data_dir / f"{table.name}.parquet")
    return str(data_dir)


def append_file(data_dir: Path, table: InputTable, rows: Rows) -> None:
    """Append a Parquet file to a table stored as a directory."""
    table_dir = data_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(table, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str | None]
) -> Iterator[None]:
    """Temporarily override Spark session settings. A value of None unsets the key."""

    def apply_settings(values: Mapping[str, str | None]) -> None:
        for key, value in values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

    original_settings = {key: spark.conf.get(key, None) for key in settings}
    apply_settings(settings)
    try:
        yield
    finally:
        apply_settings(original_settings)


def exact(number: float | str | None) -> Decimal | None:
    return None if number is None else Decimal(str(number))


def fact(
    customer: str | None,
    year: int | None,
    score: float | str | None = None,
    **overrides,
) -> dict:
    return {
        "customer_id": customer,
        "fiscal_period": year,
        "measure_1": exact(score),
        **overrides,
    }


def make_change(number: int, day: int, change_type: str | None, row: dict) -> dict:
    return {
        "change_id": number,
        "changed_at": datetime(2024, 1, day),
        "change_type": change_type,
        **row,
    }


def make_snapshot(
    customer: str, year: int, band: str | None, active: bool | None, **overrides
) -> dict:
    return {
        "customer_id": customer,
        "current_fiscal_year": year,
        "performance_category": band,
        "is_currently_active": active,
        **overrides,
    }


def version(
    customer: str,
    band: str | None,
    active: bool | None,
    start: int,
    end: int | None,
    stamp=2021,
) -> dict:
    return make_snapshot(
        customer, stamp, band, active, start_fiscal_year=start, end_fiscal_year=end
    )


def make_posting(
    number: int, customer: str | None, timestamp: str | None, amount=None, **overrides
) -> dict:
    return {
        "posting_id": number,
        "customer_id": customer,
        "posted_at": timestamp and datetime.fromisoformat(timestamp),
        "received_at": datetime(2023, 1, 1),
        "amount": exact(amount),
        **overrides,
    }


def _to_arrow_table(table: InputTable, rows: Rows) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))
