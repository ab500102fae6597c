"""Column expressions shared by several operators."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def null_to_empty(column_name: str) -> Column:
    """Replace nulls in a string column with empty strings."""
    return F.coalesce(F.col(column_name), F.lit(""))


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if it is reused or referenced in a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that is not already in `df`, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def document_key(id_column: str, text_column: str) -> Column:
    """Build a key that sorts by id, nulls last. A text hash disambiguates duplicate or null ids."""
    return F.struct(
        F.isnull(id_column).alias("no_id"),
        F.col(id_column).alias("id"),
        F.xxhash64(null_to_empty(text_column)).alias("text_hash"),
    )


def select_keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select each document's `key` and `text`, replacing null text with an empty string."""
    return docs.select(
        document_key(id_column, text_column).alias("key"),
        null_to_empty(text_column).alias("text"),
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], column_names: Sequence[str]
) -> DataFrame:
    """Build a DataFrame from a short, non-empty list without the Python tasks of `createDataFrame`."""
    records = [F.struct(*(F.lit(value) for value in row)) for row in rows]
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(F.array(*records)))
        .toDF(*column_names)
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
