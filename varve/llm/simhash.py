"""Near-duplicate detection using SimHash and an exact, tiled Hamming distance search.

A tile holds fingerprints with the same popcount. Tiles whose popcounts differ by more than the
radius cannot contain a matching pair and are skipped. All other tile pairs are compared
exhaustively with XOR and popcount.

Tiles are only compared within a group. Groups are keyed on bit masks, and matching fingerprints
agree under at least one mask, so no match is missed. The number of groups scales with the input to
keep the work per fingerprint constant.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.llm.batches import map_texts
from varve.llm.columns import document_key, select_keyed_texts, unique_column_name
from varve.llm.components import connected_components, replace_with_roots
from varve.llm.sieve import BloomFilter
from varve.operators.skew import salted_join
from varve.sources.scratch import materialize

HASH_SEED = 42
SHINGLE_WORDS = 3
RADIUS = 3


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash of UTF-8 text by bitwise majority vote of shingle hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than `shingle_words`
    words forms a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    votes = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return int(np.packbits(votes > len(hashes) // 2).view(np.int64)[0])


def simhash_components(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id` (the smallest id in its component).

    Documents are connected if their fingerprints are within Hamming distance `radius`. Null and
    blank texts have fingerprint zero and are matched like any other. Duplicate rows are preserved.
    Rows with a null id still connect other rows, but `component_id` is null only if all ids in the
    component are null. Other columns are ignored.
    """
    return _assign_components(
        select_keyed_texts(docs, id_column, text), shingle_words, radius
    ).select(
        F.col("key.id").alias(id_column),
        "fingerprint",
        F.coalesce("first.id", "key.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
) -> DataFrame:
    """Keep one full row with the smallest id per component, even if that id is duplicated."""
    members = _assign_components(
        select_keyed_texts(docs, id_column, text), shingle_words, radius
    )
    clustered = materialize(members.filter(F.isnotnull("first")).select("key", "first"))
    key = document_key(id_column, text)
    key_column = unique_column_name(docs, "key")
    duplicate_keys = clustered.filter(F.col("key") != F.col("first")).select(
        F.col("key").alias(key_column)
    )
    candidates, singletons = BloomFilter(clustered, F.col("key")).split(docs, key)
    representatives = candidates.withColumn(key_column, key).join(
        duplicate_keys, key_column, "left_anti"
    )
    return singletons.union(
        representatives.dropDuplicates([key_column]).drop(key_column)
    )


def link_fingerprints(
    fingerprints: DataFrame,
    radius: int = RADIUS,
    group_rows: int = 8_192,
    tile_rows: int = 1_024,
) -> DataFrame:
    """Return edges with the same connected components as the graph of all pairs within `radius`.

    `fingerprints` is a materialized table of distinct `fingerprint` values. `group_rows` and
    `tile_rows` only control how the work is partitioned.
    """
    masks = group_masks((fingerprints.count() // group_rows).bit_length(), radius)
    value = F.col("fingerprint")
    group_keys = F.array(
        *(F.xxhash64(F.lit(mask), value.bitwiseAND(mask)) for mask in masks)
    )
    popcount = F.bit_count(value).alias("ones")
    exploded = fingerprints.select(
        value, popcount, F.explode(group_keys).alias("group")
    )

    cell_key = ["group", "ones"]
    tile_key = ["group", "ones", "tile"]
    tile_counts = materialize(
        exploded.groupBy(cell_key).agg(
            F.ceil(F.count("*") / tile_rows).alias("n_tiles")
        )
    )
    tiles = materialize(
        exploded.join(tile_counts, cell_key)
        .groupBy(*cell_key, F.pmod(F.xxhash64(value), "n_tiles").alias("tile"))
        .agg(F.collect_list(value).alias("members"))
    )

    tile_ids = tiles.select(tile_key)
    candidate_tiles = tile_ids.select(
        "group",
        F.struct("ones", "tile").alias("partner"),
        F.explode(F.sequence(F.col("ones") - radius, "ones")).alias("ones"),
    )
    tile_pairs = (
        tile_ids.join(candidate_tiles, cell_key)
        .filter(F.struct("ones", "tile") <= F.col("partner"))
        .join(tiles, tile_key)
        .select("group", "partner.*", F.col("members").alias("others"))
        .join(tiles, tile_key)
    )
    compare = partial(_compare_tiles, radius=radius)
    return tile_pairs.select("members", "others").mapInArrow(compare, "a long, b long")


def group_masks(n_bits: int, radius: int) -> list[int]:
    """Build masks of about `n_bits` bits so fingerprints within `radius` agree under at least one.

    Given `radius + k` disjoint bit blocks, matching fingerprints agree on at least `k` of them, so
    one mask is generated for each combination of `k` blocks.
    """
    k = next(
        k for k in count(1) if k * (63 // (radius + k)) >= n_bits or radius + k >= 63
    )
    width = min(-(-n_bits // k), 63 // (radius + k))
    blocks = [(2**width - 1) << (width * i) for i in range(radius + k)]
    return sorted({sum(subset) for subset in combinations(blocks, k)})


def _assign_components(texts: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Return `key`, `fingerprint` and `first` (the component's minimum key; null if singleton)."""

    def compute_fingerprints(batch: pa.Array) -> list[list[int]]:
        encoded = batch.cast(pa.large_binary()).to_pylist()
        return [[fingerprint(text, shingle_words) for text in encoded]]

    fingerprints = materialize(
        map_texts(texts, ["key"], "text", compute_fingerprints, "fingerprint long")
    )
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("key").alias("key"), F.count("*").alias("rows")
        )
    )
    roots = connected_components(link_fingerprints(distinct_fingerprints, radius))
    with_roots = materialize(
        replace_with_roots(
            distinct_fingerprints.withColumn("root", F.col("fingerprint")),
            "root",
            roots,
        )
    )
    component_stats = with_roots.groupBy("root").agg(
        F.min("key").alias("first"), F.sum("rows").alias("size")
    )
    clustered = with_roots.join(
        materialize(component_stats.filter(F.col("size") > 1)), "root"
    )
    representatives = materialize(clustered.select("fingerprint", "first"))
    return salted_join(
        fingerprints, representatives, ["fingerprint"], spread_by=F.col("key")
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pair in zip(*batch.columns):
            left, right = (tile.values.to_numpy().view(np.uint64) for tile in pair)
            distances = np.bitwise_count(left[:, None] ^ right).ravel()
            matches = np.flatnonzero(distances <= radius)
            rows, columns = np.divmod(matches[distances[matches] > 0], len(right))
            if len(rows):
                nodes = np.concatenate([left, right]).view(np.int64)
                roots = nodes[_union_find_roots(len(nodes), rows, columns + len(left))]
                yield pa.record_batch(
                    {"a": nodes[nodes != roots], "b": roots[nodes != roots]}
                )


def _union_find_roots(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Run union-find within a tile pair, so a dense pair emits only one edge per fingerprint."""
    root = np.arange(n_nodes)
    while (unmerged := root[a] != root[b]).any():
        a, b = root[a[unmerged]], root[b[unmerged]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
    return root
