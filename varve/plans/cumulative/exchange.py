"""Import and export nested histories as text, for exchange with a relational database."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.literals import from_literal, is_literal, to_literal
from varve.layout import CUSTOMERS
from varve.operators.facts import split_rejected_rows
from varve.sources.csv_files import read_csv, write_csv
from varve.sources.scratch import materialize
from varve.sources.tables import HISTORY_DUMP, HISTORY_ELEMENT_SCHEMA, SNAPSHOTS
from varve.sources.warehouse import Warehouse


def history_text_import(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Parse a text export of histories into a table with typed arrays of structs.

    Returns each row with its `status`: 'ok', 'missing' for null text, or 'malformed'. Malformed
    rows are quarantined, and the rest are written to the `imported_histories` table.
    """
    warehouse = Warehouse(spark, output_dir)
    text = F.col("history_text")
    key = CUSTOMERS.snapshot_key
    dump = HISTORY_DUMP.read(spark, data_dir, verify=True).distinct()
    accepted, rejected = split_rejected_rows(
        dump, F.when(~is_literal(text, HISTORY_ELEMENT_SCHEMA), "malformed")
    )
    malformed = materialize(rejected)
    warehouse.set_aside(HISTORY_DUMP.name, malformed)
    imported = warehouse.table("imported_histories").replace(
        accepted.select(
            *key, from_literal(text, HISTORY_ELEMENT_SCHEMA).alias(CUSTOMERS.history)
        )
    )
    status = F.when(F.isnull(CUSTOMERS.history), "missing").otherwise("ok")
    return imported.select(*key, status.alias("status"), CUSTOMERS.history).unionByName(
        malformed.select(*key, F.col("reason").alias("status")),
        allowMissingColumns=True,
    )


def history_text_export(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export the histories to CSV as array literals, then read back and return the written rows.

    Each run writes a new directory under `history_export`; a `_SUCCESS` file marks it as complete.
    """
    literal = to_literal(F.col(CUSTOMERS.history), HISTORY_ELEMENT_SCHEMA).alias(
        "history_text"
    )
    export_dir = f"{Warehouse(spark, output_dir).path}/history_export/{uuid4()}"
    snapshots = SNAPSHOTS.read(spark, data_dir, verify=True)
    write_csv(snapshots.select(*CUSTOMERS.snapshot_key, literal), export_dir)
    return read_csv(spark, export_dir, HISTORY_DUMP.schema, never_null=CUSTOMERS.keys)
