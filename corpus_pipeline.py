"""Pipeline from raw documents to token IDs: filter, deduplicate, decontaminate and tokenize.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages
but the last return the five columns of the documents table and ignore any others. Nulls in columns
other than `text` are passed through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.llm.chunked_bpe import encode_documents
from varve.llm.decontamination import drop_contaminated
from varve.llm.line_dedup import dedup_lines
from varve.llm.quality import BASE_RULES, apply_quality_rules
from varve.llm.queries import BYTE_TOKENIZER, fitted_style_rules, with_token_digests
from varve.llm.simhash import drop_near_duplicates
from varve.llm.tables import BENCHMARK, DOCUMENTS
from varve.llm.word_encoder import tokenizer_path
from varve.sources.scratch import materialize

COLUMNS = DOCUMENTS.schema.names


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    rules = (*BASE_RULES, *fitted_style_rules(spark, sf_dir))
    return (
        apply_quality_rules(docs.select(COLUMNS), rules)
        .filter(F.isnull("rejected_by"))
        .select(COLUMNS)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that become blank.

    `n_chars` is recomputed when the text changes. Duplicate rows and texts that were already null
    or blank are preserved.
    """
    has_dropped_lines = F.col("n_dropped_lines") > 0
    return (
        dedup_lines(docs.select(COLUMNS))
        .filter(~has_dropped_lines | F.col("text").rlike(r"\S"))
        .withColumn(
            "n_chars",
            F.when(has_dropped_lines, F.length("text")).otherwise(F.col("n_chars")),
        )
        .select(COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID row per cluster of exact or near duplicates. Blank texts form one cluster."""
    return drop_near_duplicates(docs.select(COLUMNS))


def drop_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all rows of documents contaminated by a benchmark item. Null texts are preserved."""
    return drop_contaminated(docs.select(COLUMNS), BENCHMARK.read(spark, sf_dir))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and add digests of the token IDs and decoded text. Treat null as empty."""
    tokenizer = tokenizer_path(BYTE_TOKENIZER)
    return with_token_digests(encode_documents(docs, tokenizer, with_decoded=True))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_copies),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each output as Parquet for the next stage."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
