"""Exact and near-duplicate line removal using only DataFrame operations.

Identical lines are grouped first. Each distinct line gets a MinHash signature of its character
shingles, and lines that match in any band share an LSH bucket. Lines in the same bucket are linked
if their exact Jaccard similarity meets the threshold, and only the first occurrence in each
connected component is kept.

Lines and shingles are identified by 64-bit hashes.
"""

import json
import random
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import batched
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varve.llm.columns import (
    document_key,
    select_keyed_texts,
    bind_once,
    unique_column_name,
)
from varve.llm.components import connected_components, replace_with_roots
from varve.llm.sieve import BloomFilter, lookup_join
from varve.sources.scratch import materialize

WHITESPACE_CHARS = " \t\r\f\v"
# UTF-32 is fixed-width, so substrings are located by offset. Strings need a scan from the start.
CHAR_BYTES = 4
# Shingles per update of the bin minima, batched because updates are costly. Must be a power of two.
STRIDE = 16
# The number of hash values in each bin of a signature.
BIN_WIDTH = 1 << 52
# One column for each 64-bit word of a sketch.
SKETCH_COLUMNS = [f"sketch_{i}" for i in range(16)]
# Target lines per salt value. Salting spreads a large bucket's comparisons over many tasks.
PIECE_LINES = 500
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class LineSimilarity:
    """Similarity threshold and MinHash LSH parameters for near-duplicate lines.

    A pair with similarity `s` shares a bucket with probability `1 - (1 - s ** rows) ** bands`. By
    default that is 99.7% at the threshold, and 99.997% at 0.9. Lines of only a few words have too
    few shingles for independent bands, so their recall is about 99% at the threshold.
    """

    threshold: float = 0.8
    shingle_chars: int = 10
    bands: int = 8
    rows: int = 3


def dedup_lines(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    similarity: LineSimilarity = LineSimilarity(),
) -> DataFrame:
    """Remove duplicate lines across documents and add the number removed as `n_dropped_lines`.

    Keeps the earliest occurrence in the document with the smallest id (nulls last). Comparison
    ignores leading and trailing whitespace. Blank lines are always kept, and lines shorter than a
    shingle only match exactly. Every row is returned, even if all of its lines are removed.
    Null text stays null. Rows with the same id and text are one document and get the same result.
    Other columns are preserved, but an existing `n_dropped_lines` is overwritten.
    """
    dropped_column = unique_column_name(docs, "dropped")
    with _enable_shuffle_cleanup(docs.sparkSession):
        duplicates = _find_duplicate_lines(
            _explode_lines(select_keyed_texts(docs, id_column, text)), similarity
        )

    def rebuild_text(lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped_column
        )
        return F.array_join(F.transform(kept_indices, lambda i: lines[i]), "\n")

    deduped_text = F.when(F.isnull(dropped_column), F.col(text)).otherwise(
        bind_once(F.split(text, "\n"), rebuild_text)
    )
    n_dropped = F.coalesce(F.array_size(dropped_column), F.lit(0)).cast("long")
    return (
        lookup_join(docs, document_key(id_column, text), duplicates, dropped_column)
        .withColumns({text: deduped_text, "n_dropped_lines": n_dropped})
        .drop(dropped_column)
    )


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle cleanup so files from materialized steps do not accumulate."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Return each non-blank `line` with its `line_id` and `place` (document key and line number)."""
    trimmed = F.transform(F.split("text", "\n"), _trim_line)
    position = F.struct("key", "number").alias("place")
    return (
        texts.select("key", F.posexplode(trimmed).alias("number", "line"))
        .filter(F.col("line") != "")
        .select(position, F.xxhash64("line").alias("line_id"), "line")
    )


def _trim_line(line: Column) -> Column:
    # Check first, because trimming scans the whole line and few lines need it.
    needs_trim = reduce(
        or_, (line.startswith(char) | line.endswith(char) for char in WHITESPACE_CHARS)
    )
    return F.when(needs_trim, F.trim(line, F.lit(WHITESPACE_CHARS))).otherwise(line)


def _find_duplicate_lines(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Materialize a lookup of each affected document `key` to the line numbers to drop (`value`)."""
    line_buckets = materialize(_compute_lsh_buckets(lines, similarity))
    collisions = materialize(_find_bucket_collisions(line_buckets))
    candidate_ids = (
        line_buckets.filter(F.col("copies") > 1)
        .select("line_id")
        .union(collisions.select("line_id"))
    )
    occurrences = materialize(
        BloomFilter(candidate_ids, F.col("line_id")).keep(lines, F.col("line_id"))
    )

    colliding_lines = BloomFilter(collisions, F.col("line_id")).keep(
        occurrences, F.col("line_id")
    )
    texts = materialize(colliding_lines.select("line_id", "line").distinct())
    roots = _cluster_similar_lines(collisions, texts, similarity)

    clustered = materialize(
        replace_with_roots(occurrences.select("line_id", "place"), "line_id", roots)
    )
    first_occurrences = materialize(
        clustered.groupBy("line_id").agg(F.min("place").alias("first"))
    )
    return materialize(
        clustered.join(first_occurrences, "line_id")
        .filter(F.col("place") != F.col("first"))
        .groupBy("place.key")
        .agg(F.collect_set("place.number").alias("value"))
    )


def _compute_lsh_buckets(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return each distinct `line_id` with its count (`copies`) and its `buckets`, one per band.

    The signature is a densified one-permutation MinHash. Each empty bin takes the value of the first
    non-empty bin in its own random probe order (Shrivastava 2017), so two lines match in any given
    bin with probability equal to their similarity, however short they are.
    """
    n_bins = similarity.bands * similarity.rows
    rng = random.Random(1)
    probe_orders = [
        [bin_index, *rng.sample(range(n_bins), n_bins)] for bin_index in range(n_bins)
    ]
    bands_json = json.dumps(list(batched(probe_orders, similarity.rows)))

    def densify_bin(probe_order: Column) -> Column:
        return F.coalesce(*(F.col("minima")[probe_order[i]] for i in range(n_bins + 1)))

    buckets = F.transform(
        F.from_json(F.lit(bands_json), "array<array<array<int>>>"),
        lambda band: F.xxhash64(band[0][0], F.transform(band, densify_bin)),
    )
    minima = _compute_bin_minima(lines, similarity.shingle_chars, n_bins)
    return minima.select("line_id", "copies", buckets.alias("buckets"))


def _compute_bin_minima(lines: DataFrame, size: int, n_bins: int) -> DataFrame:
    """Return each distinct `line_id` with `copies` and `minima` (minimum hash per bin, or null).

    Exploded shingles exist only within one codegen loop and are never shuffled. The leading bits of
    a hash are its bin index. XOR with a bin's index clears them only for that bin's hashes, so all
    other hashes are at least `BIN_WIDTH`, which therefore serves as the sentinel for an empty bin.
    """
    encoded, start = F.col("wide"), F.col("start")

    def compute_binned_hash(offset: int) -> Column:
        # A stride's start has none of the offset's bits set, so bitwise OR acts as addition.
        # The last shingle may be hashed more than once, which does not affect the minima.
        position = F.least(start.bitwiseOR(offset * CHAR_BYTES), "last")
        binned = F.shiftrightunsigned(_hash_shingle(encoded, position, size), 1) % (
            n_bins * BIN_WIDTH
        )
        return F.coalesce(binned, F.lit(0))

    hash_columns = {
        f"hash_{offset}": compute_binned_hash(offset) for offset in range(STRIDE)
    }

    def compute_bin_min(bin_index: int) -> Column:
        xor_terms = ", ".join(
            f"{name} ^ {bin_index * BIN_WIDTH}L" for name in hash_columns
        )
        return F.expr(f"nullif(min(least({BIN_WIDTH}L, {xor_terms})), {BIN_WIDTH}L)")

    return (
        lines.groupBy("line_id")
        .agg(
            F.count("*").alias("copies"),
            _encode_utf32(F.any_value("line")).alias("wide"),
        )
        .withColumn("last", _last_shingle_start(encoded, size))
        .withColumn("start", F.explode(_shingle_starts(encoded, size, STRIDE)))
        .withColumns(hash_columns)
        .groupBy("line_id", "copies")
        .agg(F.array(*map(compute_bin_min, range(n_bins))).alias("minima"))
    )


def _find_bucket_collisions(line_buckets: DataFrame) -> DataFrame:
    """Return the members of each `bucket` that has multiple lines, with its size as `count`.

    Similar lines collide in several bands, so buckets with identical members are deduplicated.
    """
    members = line_buckets.select(
        "line_id", "copies", F.explode("buckets").alias("bucket")
    )
    shared_buckets = materialize(
        members.groupBy("bucket")
        .agg(F.count("*").alias("count"), F.bit_xor("line_id").alias("members_hash"))
        .filter(F.col("count") > 1)
        .dropDuplicates(["members_hash"])
        .drop("members_hash")
    )
    prefiltered = BloomFilter(shared_buckets, F.col("bucket")).keep(
        members, F.col("bucket")
    )
    return prefiltered.join(shared_buckets, "bucket")


def _cluster_similar_lines(
    members: DataFrame, texts: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Find the same connected components as an all-pairs comparison per bucket, at lower cost.

    Each line is first compared with its bucket's pivot: the line with the most collisions across
    all bands, then the most frequent, then the shortest. This connects a large cluster of variants
    with one comparison each. A second pass compares only the pairs still in different components.
    """
    line = F.struct("line_id", "n_shingles", *SKETCH_COLUMNS).alias("line")
    n_collisions = F.sum("count").over(Window.partitionBy("line_id"))
    centrality = F.struct(
        n_collisions, "copies", -F.col("n_shingles"), "line_id"
    ).alias("centrality")
    sketches = members.join(_compute_sketches(texts, similarity), "line_id")
    sketches = materialize(sketches.select("bucket", line, centrality))

    pivot_line = F.max_by("line", "centrality").alias("mate")
    pivots = materialize(sketches.groupBy("bucket").agg(pivot_line))
    roots = connected_components(
        _verify_candidate_pairs(sketches.join(pivots, "bucket"), texts, similarity)
    )

    singletons = sketches.select("bucket", "line", F.col("line.line_id").alias("root"))
    clustered = materialize(replace_with_roots(singletons, "root", roots))
    edges = _verify_candidate_pairs(
        _find_cross_component_pairs(clustered), texts, similarity
    )
    merged_roots = connected_components(
        replace_with_roots(replace_with_roots(edges, "a", roots), "b", roots)
    )
    return materialize(
        replace_with_roots(roots, "root", merged_roots).unionByName(merged_roots)
    )


def _find_cross_component_pairs(clustered: DataFrame) -> DataFrame:
    """Return the (`line`, `mate`) pairs that share a bucket but belong to different components.

    Every such pair has a line outside the bucket's largest component, so only those lines are
    needed on the probe side of the join.
    """
    multi_component_buckets = materialize(
        clustered.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.count("*").alias("n_components"),
            F.max_by("root", "count").alias("largest"),
            F.ceil(F.sum("count") / PIECE_LINES).alias("n_pieces"),
        )
        .filter(F.col("n_components") > 1)
    )
    members = clustered.join(multi_component_buckets, "bucket")
    is_probe = F.col("root") != F.col("largest")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("n_pieces") - 1)).alias("piece")
    probes = members.filter(is_probe).select("bucket", all_salts, "line", "root")
    salted_members = members.select(
        "bucket",
        F.pmod("line.line_id", "n_pieces").alias("piece"),
        F.col("line").alias("mate"),
        F.when(is_probe, F.col("root")).alias("probing_root"),
    )
    is_canonical_pair = F.isnull("probing_root") | (
        F.col("root") < F.col("probing_root")
    )
    return probes.join(salted_members, ["bucket", "piece"]).filter(is_canonical_pair)


def _compute_sketches(texts: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Compute each line's distinct shingle count and a sketch in which each shingle flips one bit.

    The Hamming distance between two sketches is a lower bound on the size of the symmetric
    difference of their shingle sets.
    """
    hashes = F.array_distinct(_shingle_hashes(F.col("line"), similarity.shingle_chars))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod("hash", 64).cast("int")
    )
    word_index = F.pmod(F.shiftright("hash", 6), len(SKETCH_COLUMNS))
    sketch_aggs = (
        F.bit_xor(F.when(F.col("word") == i, F.col("bit")).otherwise(0)).alias(name)
        for i, name in enumerate(SKETCH_COLUMNS)
    )
    return (
        texts.select("line_id", hashes.alias("hashes"))
        .select("line_id", F.explode_outer("hashes").alias("hash"))
        .withColumns({"bit": bit_mask, "word": word_index})
        .groupBy("line_id")
        .agg(F.count("*").alias("n_shingles"), *sketch_aggs)
    )


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return the ids `a` and `b` of (`line`, `mate`) pairs that meet the exact Jaccard threshold.

    Shingle counts and sketches first prune impossible pairs, within the join that generates them.
    """
    left, right = F.col("line"), F.col("mate")
    n_total = left["n_shingles"] + right["n_shingles"]
    # Jaccard similarity is (n_total - n_union) / n_union. The epsilon guards against rounding error.
    max_union = F.floor(n_total / (1 + similarity.threshold) + 1e-6)
    max_distance = 2 * max_union - n_total
    diff_bits = (left[name].bitwiseXOR(right[name]) for name in SKETCH_COLUMNS)
    ids = left["line_id"], right["line_id"]
    candidates = materialize(
        pairs.filter(ids[0] != ids[1])
        .filter(F.abs(left["n_shingles"] - right["n_shingles"]) <= max_distance)
        .filter(sum(map(F.bit_count, diff_bits)) <= max_distance)
        .select(
            F.least(*ids).alias("a"),
            F.greatest(*ids).alias("b"),
            max_union.alias("max_union"),
        )
        .distinct()
    )
    shingles = (
        _shingle_hashes(F.col(name), similarity.shingle_chars)
        for name in ("line_a", "line_b")
    )
    return (
        candidates.join(texts.toDF("a", "line_a"), "a")
        .join(texts.toDF("b", "line_b"), "b")
        .filter(F.size(F.array_union(*shingles)) <= F.col("max_union"))
        .select("a", "b")
    )


def _encode_utf32(line: Column) -> Column:
    return F.encode(line, "UTF-32")


def _last_shingle_start(encoded: Column, size: int) -> Column:
    return F.greatest(F.length(encoded) - size * CHAR_BYTES + 1, F.lit(1))


def _shingle_starts(encoded: Column, size: int, step: int = 1) -> Column:
    return F.sequence(
        F.lit(1), _last_shingle_start(encoded, size), F.lit(step * CHAR_BYTES)
    )


def _hash_shingle(encoded: Column, start: Column, size: int) -> Column:
    return F.xxhash64(F.substring(encoded, start, size * CHAR_BYTES))


def _shingle_hashes(line: Column, size: int) -> Column:
    """Return an array of the line's shingle hashes."""

    def hash_shingles(encoded: Column) -> Column:
        return F.transform(
            _shingle_starts(encoded, size),
            lambda start: _hash_shingle(encoded, start, size),
        )

    return bind_once(_encode_utf32(line), hash_shingles)
