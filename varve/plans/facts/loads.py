"""Load the fact table from text files, the ledger or a change log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.delimited import line_status, split_fields
from varve.functions.text_fields import cast_fields
from varve.layout import CUSTOMERS
from varve.operators.change_log import apply_changes, validate_changes
from varve.operators.facts import split_rejected_rows, validate_facts
from varve.operators.ledger import (
    POSTING_ATTRIBUTES,
    validate_postings,
    aggregate_yearly_facts,
)
from varve.sources.published import Table
from varve.sources.scratch import materialize
from varve.sources.tables import FACT_CHANGES, FACT_FILE_LINES, FACTS, POSTINGS
from varve.sources.warehouse import Warehouse

LINE_KEY = ["file_name", "line_number"]


def fact_file_ingest(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Ingest CSV fact files and return every input line with its `status`.

    Valid lines are cast to the schema and appended to the fact table with their file name and line
    number. Invalid lines are quarantined with their raw text. The `loaded_fact_lines` table tracks
    ingested lines, so reloading a file is idempotent and a corrected file adds only previously
    rejected lines. Use the change log to restate a fact that is already loaded.
    """
    warehouse = Warehouse(spark, output_dir)
    lines = FACT_FILE_LINES.read(spark, data_dir, verify=True)
    # Highly compressed text can be slow to parse, yet too small for Spark to split on read.
    if lines.rdd.getNumPartitions() < spark.sparkContext.defaultParallelism:
        lines = lines.repartition("line_id")
    status = line_status(F.col("line_text"), FACTS.schema, required=CUSTOMERS.fact_key)

    raw_fields = [F.get("fields", index) for index in range(len(FACTS.schema))]
    is_valid = F.col("status") == "ok"
    line_text = F.col("line_text")
    # Keep parsed fields for valid lines and raw text for invalid ones.
    payload_columns = {
        "fields": F.when(is_valid, split_fields(line_text)),
        "line_text": F.when(~is_valid, line_text),
    }
    parsed_lines = materialize(
        lines.withColumn("status", status)
        .withColumns(payload_columns)
        .select(*lines.columns, "status", *cast_fields(raw_fields, FACTS.schema))
    )

    quarantine = warehouse.quarantine(FACT_FILE_LINES.name)
    invalid_lines = parsed_lines.filter(~is_valid).select(
        *lines.columns, F.col("status").alias("reason")
    )
    quarantine.append(
        _exclude_existing(quarantine, invalid_lines, [*LINE_KEY, "line_text"])
    )

    valid_lines = parsed_lines.filter(is_valid).drop("line_text", "status")
    warehouse.table(FACTS.name).append(
        _exclude_existing(_sync_loaded_lines(warehouse), valid_lines, LINE_KEY)
    )
    _sync_loaded_lines(warehouse)
    return parsed_lines.drop("line_text")


def _sync_loaded_lines(warehouse: Warehouse) -> Table:
    """Append untracked line keys from the fact table to `loaded_fact_lines` and return that table.

    A run can fail between the two writes, and republishing the fact table drops its line keys.
    """
    fact_table = warehouse.table(FACTS.name)
    tracking_table = warehouse.table("loaded_fact_lines")
    sync_marker = {"complete for": fact_table.signature()}
    if (
        "file_name" in fact_table.manifest().schema.names
        and tracking_table.manifest().properties != sync_marker
    ):
        line_keys = fact_table.read().select(*LINE_KEY).dropna()
        tracking_table.append(
            _exclude_existing(tracking_table, line_keys, LINE_KEY),
            properties=sync_marker,
        )
    return tracking_table


def _exclude_existing(
    table: Table, lines: DataFrame, join_keys: list[str]
) -> DataFrame:
    return lines.join(table.read(), join_keys, "left_anti") if table.exists() else lines


def postings_to_yearly_facts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the ledger by customer and year, and publish the result as the fact table.

    Postings are deduplicated and assigned to their posting year, regardless of arrival time. Those
    without a customer or timestamp are quarantined. A count or sum that overflows its column is
    stored as null, and its exact value is written to the `oversized_totals` quarantine.
    """
    warehouse = Warehouse(spark, output_dir)
    accepted, rejected = validate_postings(POSTINGS.read(spark, data_dir, verify=True))
    warehouse.set_aside(POSTINGS.name, rejected)
    aggregates = materialize(aggregate_yearly_facts(accepted, *POSTING_ATTRIBUTES))

    def try_cast_column(name: str) -> Column:
        value = F.col(name) if name in aggregates.columns else F.lit(None)
        return value.try_cast(FACTS.schema[name].dataType)

    total_columns = ["total_count", "measure_2"]
    overflow_reasons = [
        F.when(F.isnotnull(name) & F.isnull(try_cast_column(name)), name)
        for name in total_columns
    ]
    overflow_rows = split_rejected_rows(
        aggregates.select(*CUSTOMERS.fact_key, *total_columns),
        F.coalesce(*overflow_reasons),
    ).rejected
    warehouse.set_aside("oversized_totals", overflow_rows)
    facts = aggregates.select(
        *[try_cast_column(name).alias(name) for name in FACTS.schema.names]
    )
    return warehouse.table(FACTS.name).replace(facts)


def fact_change_merge(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge the change log's updates, late inserts and deletes into the fact table and publish it.

    The latest change to each fact takes precedence, so reapplying the same log is idempotent.
    Invalid facts and changes are quarantined.
    """
    warehouse = Warehouse(spark, output_dir)
    facts = validate_facts(FACTS.read(spark, data_dir, verify=True))
    changes = validate_changes(FACT_CHANGES.read(spark, data_dir, verify=True))
    warehouse.set_aside(FACTS.name, facts.rejected)
    warehouse.set_aside(FACT_CHANGES.name, changes.rejected)
    _sync_loaded_lines(warehouse)
    merged_facts = apply_changes(facts.accepted, changes.accepted)
    return warehouse.table(FACTS.name).replace(merged_facts)
