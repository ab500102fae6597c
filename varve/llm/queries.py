"""Queries that run each operator on a full table and summarise results for cross-run comparison."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.llm import quality, url_filter
from varve.llm.chunked_bpe import encode_documents
from varve.llm.columns import bind_once, null_to_empty
from varve.llm.decontamination import find_leaks
from varve.llm.line_dedup import dedup_lines
from varve.llm.main_text import extract_main_text
from varve.llm.sharding import write_shards
from varve.llm.simhash import simhash_components
from varve.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES
from varve.llm.token_files import read_token_files, write_token_files
from varve.llm.word_encoder import tokenizer_path
from varve.sources.warehouse import Warehouse

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
# Storage size per document, excluding its text.
RECORD_OVERHEAD_BYTES = 16

# DuckDB SQL equivalent of `page_verdicts`.
PAGE_VERDICTS_SQL = Path(__file__).with_name("page_verdicts.sql")


def fitted_style_rules(spark: SparkSession, data_dir: str) -> list[quality.Rule]:
    """Build the style rules, fitting abusive stems on any labelled documents in `data_dir`."""
    tables, stems = (DOCUMENTS, LABELS), []
    if all(table.find(spark, data_dir) for table in tables):
        stems = quality.fit_abusive_stems(
            *(table.read(spark, data_dir) for table in tables)
        )
    return quality.build_style_rules(stems)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and a `kept` flag for each document.

    The two base rules are derived from the metrics, so the cascade runs only the style rules.
    """
    text = null_to_empty("text")

    def compute_metrics(words: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": quality.total_length(words),
            "n_symbols": quality.count_symbols(text),
            "n_dup_lines": quality.count_duplicate_lines(text),
            "n_repeat_words": quality.count_repeated_words(words),
        }
        return F.array(
            F.struct(*(n.cast("long").alias(name) for name, n in metrics.items()))
        )

    rules = fitted_style_rules(spark, data_dir)
    evaluated = quality.apply_quality_rules(DOCUMENTS.read(spark, data_dir), rules)
    n_words = F.col("n_words")
    failed = (n_words < quality.MIN_WORDS) | quality.is_repetitive(
        F.col("n_repeat_words"), n_words
    )
    return (
        evaluated.select(
            "doc_id",
            "rejected_by",
            F.inline_outer(bind_once(quality.split_words(text), compute_metrics)),
        )
        .withColumns({"base_failed": failed, "kept": ~failed & F.isnull("rejected_by")})
        .drop("rejected_by")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    articles = extract_main_text(PAGES.read(spark, data_dir), ["page_id", "url"])
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by matching its URL to a site `rule`, or else to a `pattern`."""
    pages = PAGES.read(spark, data_dir).select("page_id", "url")
    url = null_to_empty("url")
    is_site_rule = F.col("priority") == url_filter.SITE_PRIORITY
    return url_filter.apply_url_rules(
        pages, url_filter.build_standard_rules(spark)
    ).select(
        "page_id",
        url_filter.extract_host(url).alias("host"),
        url_filter.extract_path(url).alias("path"),
        F.when(is_site_rule, F.col("rule")).alias("rule"),
        "verdict",
        F.when(~is_site_rule, F.col("rule")).alias("pattern"),
    )


def document_shards(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    n_shards: int = 40,
) -> DataFrame:
    """Write documents to shards with equal row counts, clustered by language, source and length.

    Returns each document's shard and slot, with its size and checksum as read back from the shards.
    """
    table = Warehouse(spark, output_dir).table("document_shards")
    docs = DOCUMENTS.read(spark, data_dir)
    stored = write_shards(
        docs, table, ["lang", "source", "n_chars"], "doc_id", n_shards, "n_chars"
    )
    text_bytes = null_to_empty("text").cast("binary")
    return stored.select(
        "doc_id",
        (F.length(text_bytes).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate cluster."""
    components = simhash_components(DOCUMENTS.read(spark, data_dir))
    return components.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def document_tokens(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and hash the token ids and the decoded text."""
    tokenizer = tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    encoded = encode_documents(
        DOCUMENTS.read(spark, data_dir), tokenizer, with_decoded=True
    )
    return with_token_digests(encoded).drop("token_ids")


def with_token_digests(encoded: DataFrame) -> DataFrame:
    """Add SHA-256 digests of `token_ids` and `decoded`, then drop `decoded`."""
    digests = {
        "ids_sha256": F.sha2("token_ids", 256),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return encoded.withColumns(digests).drop("decoded")


def packed_tokens(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files and return each document's token offset and checksum."""
    index = Warehouse(spark, output_dir).table("packed_tokens")
    tokenizer = tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    write_token_files(
        DOCUMENTS.read(spark, data_dir), index, tokenizer, END_OF_DOCUMENT
    )
    return (
        read_token_files(index)
        .withColumn("ids_crc32", F.crc32("token_ids"))
        .drop("token_ids")
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after line deduplication, and the number of lines removed."""
    return dedup_lines(DOCUMENTS.read(spark, data_dir).select("doc_id", "text"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find benchmark contamination, reporting each match's document, item, position and score."""
    return find_leaks(DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir))
