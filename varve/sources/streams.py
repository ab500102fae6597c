"""Read input tables as Structured Streaming file sources."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from varve.sources.files import Location
from varve.sources.published import Table
from varve.sources.tables import InputTable

# Cap the micro-batch size so that retries stay cheap regardless of the backlog.
MAX_FILES_PER_BATCH = 2_000
# By default, Spark ignores files more than a week older than the newest file it has seen.
UNLIMITED_DURATION = "36500d"


def read_stream(
    spark: SparkSession,
    data_dir: str,
    table: InputTable,
    *,
    deliveries: Table,
    batches: int,
) -> DataFrame:
    """Stream a table with its declared schema, targeting `batches` micro-batches for current data.

    Folders and published tables are streamed in place, so later runs pick up new files or loads.
    A single file cannot span micro-batches, so it is first split into files in `deliveries`,
    preserving row order, and split again whenever it is replaced. Tables can also be reloaded, so
    consumers must tolerate duplicate rows.
    """
    source = table.locate(spark, data_dir)
    df = table.read(spark, data_dir, verify=True)
    if isinstance(source, Location) and source.is_file():
        properties = {"cut from": source.signature()}
        if deliveries.manifest().properties == properties:
            df = deliveries.read()
        else:
            rows_per_file = ceil(df.count() / batches)
            df = deliveries.append(
                df, properties=properties, max_rows_per_file=rows_per_file
            )
        source = deliveries
    files_per_batch = max(
        1, min(ceil(len(df.inputFiles()) / batches), MAX_FILES_PER_BATCH)
    )
    reader = spark.readStream.schema(table.schema)
    reader = reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_DURATION
    )
    stream_df = (
        source.follow(reader)
        if isinstance(source, Table)
        else reader.parquet(source.path)
    )
    return stream_df.select(*table.schema.names)
