"""Synthetic texts and DataFrame helpers for the corpus tests."""

import random
from collections import Counter
from collections.abc import Hashable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ka lo mi ren tu vas é ñor üb zi po dra gel shi wen qua".split()

# Synthetic edge cases: null, blank and short texts, Unicode and control characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "Two WORDS",
    "ÉÉ İi ß 😀😀 中文字 e\u0301 \u00a0 x\u2003 y\u0085 z\x00\x1c end.",
    "a\r\nb\x0bc\x0cd\n\n\ne  ",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key _key value count root node line place hash _hash _word _bits _table_key _dropped _salt "
    "_text _cell _piece _offset _task _position _target _winner _n_leaks token blob first item"
).split() + ["dotted.name"]


def generate_text(seed: int, n_words: int) -> str:
    """Generate deterministic random text with little word overlap between seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def table(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition (doc_id, text) DataFrame with extra columns to test name conflicts."""
    return with_conflicting_columns(table(spark, rows, "doc_id long, text string"))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine"))
    ).repartition(3)


def with_edge_case_rows(texts: list[str]) -> list[tuple]:
    """Assign IDs to the texts and add edge cases, a duplicate row, a duplicate ID and null IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, generate_text(901, 30)),
        (None, generate_text(902, 30)),
        (None, texts[1]),
    ]


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def find_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
