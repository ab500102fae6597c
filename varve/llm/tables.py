"""The corpus tables and their declared schemas."""

from pyspark.sql.types import StructType

from varve.sources.tables import LONG, STRING, InputTable

DOCUMENTS = InputTable(
    "documents",
    StructType()
    .add("doc_id", LONG)
    .add("text", STRING)
    .add("lang", STRING)
    .add("source", STRING)
    .add("n_chars", LONG),
)

PAGES = InputTable(
    "pages", StructType().add("page_id", LONG).add("url", STRING).add("html", STRING)
)

BENCHMARK = InputTable(
    "benchmark", StructType().add("item_id", LONG).add("text", STRING)
)

LABELS = InputTable("labels", StructType().add("doc_id", LONG).add("toxic", LONG))
