"""Read and write CSV files in a format compatible with database bulk loaders.

Quotes are escaped by doubling and whitespace is preserved. Empty strings are written as `""` and
nulls as unquoted empty fields.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` as CSV in parallel. The output directory must not already exist."""
    df.write.options(**CSV_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, never_null: Sequence[str] = ()
) -> DataFrame:
    """Read CSV files written by `write_csv`.

    Spark reads both `""` and unquoted empty fields as null, so list non-nullable string columns in
    `never_null` to restore their empty strings.
    """
    df = (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(path)
    )
    return df.fillna("", subset=list(never_null))
