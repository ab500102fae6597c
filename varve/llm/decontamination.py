"""Benchmark decontamination: detect exact, edited and reworded benchmark items in a corpus.

Uses seed-and-extend matching. Every word trigram in an item is a seed. Candidate passages are
joined to items on shared seeds, and each pair is scored with a word-level Smith-Waterman alignment.
Case, punctuation and whitespace are ignored. Words are compared by 64-bit hashes.

Frequent seeds are never dropped, because the most heavily leaked items have the most frequent seeds
and words. Instead, spurious hits are pruned during the scan using an upper bound on their score, so
only likely matches are materialized and joined, and identical passages are aligned once. The result
for a document is therefore independent of the other documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from varve.llm.alignment import (
    GAP,
    MATCH,
    MISMATCH,
    WordSpans,
    best_alignment_score,
    batch_padded_pairs,
    smith_waterman,
)
from varve.llm.batches import (
    map_texts,
    broadcast_with_worker_cache,
    split_batches,
    sizes_to_offsets,
)
from varve.llm.columns import document_key, select_keyed_texts, unique_column_name
from varve.llm.sieve import lookup_join
from varve.sources.scratch import materialize

# Approximate maximum number of hashed words per seed index, which limits the data collected and
# broadcast. Larger benchmarks are sharded across several indexes, with one corpus scan per index.
SCREEN_WORDS = 1 << 21
# Number of seed hits (a seed in a text paired with the same seed in an item) processed per batch.
HITS_AT_ONCE = 1 << 18
# Maximum text words per matched word: the word itself plus the insertions its score can offset.
WORDS_PER_MATCH = 1 + MATCH // GAP

# Maps each Basic Multilingual Plane code point to lowercase, or to 0 for non-word characters.
CASE_FOLD_TABLE = np.array(
    [ord(c.lower()[0]) * (category(c)[0] in "LMN") for c in map(chr, range(2**16))],
    np.uint16,
)
# Chinese and Japanese are written without spaces, so each of their characters counts as a word.
CJK_CODE_POINTS = range(0x2E80, 0xA000)
# A fixed odd multiplier for each character position in a word.
HASH_MULTIPLIERS = (
    np.random.default_rng(1).integers(2**63, size=64, dtype=np.uint64) * 2 + 1
)

PASSAGE_SCHEMA = "struct<offset:long, text:string, seeds:array<long>>"


@dataclass(frozen=True)
class MatchThresholds:
    """Seed length and score thresholds for matching a benchmark item.

    A match must share `seed_words` consecutive words with the item and score at least as high as an
    exact match of a `share` fraction of it. That required length is clamped between `min_words` and
    `enough_words`, and never exceeds the length of the item.
    """

    seed_words: int = 3
    share: float = 0.5
    min_words: int = 8
    enough_words: int = 13

    def needed_score(self, n_words: int | np.ndarray) -> float | np.ndarray:
        required_words = np.maximum(self.share * n_words, self.min_words)
        return MATCH * np.minimum(
            required_words, np.minimum(self.enough_words, n_words)
        )

    def longest_copy(self, n_words: int) -> int:
        """Return the maximum match length: the item's words plus the insertions the threshold allows."""
        return n_words + int((MATCH * n_words - self.needed_score(n_words)) / GAP)


class TokenizedTexts(NamedTuple):
    """Flattened words for a batch of texts. Text `i` spans `bounds[i]:bounds[i + 1]`."""

    hashes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


class SeedIndex(NamedTuple):
    """Index over a shard of benchmark items, used to separate likely matches from spurious hits.

    Item `i` spans `words[bounds[i]:bounds[i + 1]]`. `seeds` is sorted, and `places` and `items` hold
    each seed's word position and item index. `marks` is a membership table keyed by `seed >> shift`.
    """

    words: np.ndarray
    bounds: np.ndarray
    seeds: np.ndarray
    places: np.ndarray
    items: np.ndarray
    marks: np.ndarray
    shift: int


def split_words(texts: list[str]) -> TokenizedTexts:
    """Tokenize texts into hashed alphanumeric words. Starts are code point offsets in each text."""
    code_points = np.frombuffer(
        " ".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
    )
    folded = CASE_FOLD_TABLE.take(code_points, mode="clip")
    is_word_char = folded != 0
    is_joinable = is_word_char & (
        folded - CJK_CODE_POINTS.start >= len(CJK_CODE_POINTS)
    )
    is_boundary = ~(is_joinable[:-1] & is_joinable[1:])
    starts = np.flatnonzero(is_word_char[1:] & is_boundary)
    lengths = np.flatnonzero(is_word_char[:-1] & is_boundary) - starts

    chars = folded[is_word_char]
    word_offsets = sizes_to_offsets(lengths)[:-1]
    positions = np.arange(len(chars)) - np.repeat(word_offsets, lengths)
    hashes = np.add.reduceat(
        HASH_MULTIPLIERS.take(positions, mode="wrap") * chars, word_offsets
    ).view(np.int64)

    text_starts = sizes_to_offsets([len(text) + 1 for text in texts])
    bounds = np.searchsorted(starts, text_starts)
    return TokenizedTexts(
        hashes, starts - np.repeat(text_starts[:-1], np.diff(bounds)), lengths, bounds
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    sensitivity: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Return one row for each matching pair of document and benchmark item.

    `items` must have `item_id` and `text` columns. The output has both ids, the alignment `score`,
    `similarity` as a fraction of a perfect score, and the match's `start` and exclusive `end` in
    code points. Only the best match per pair is reported, with ties broken by earliest start. Both
    inputs are deduplicated by id and text, and null ids are preserved. Null texts, texts shorter
    than a seed and empty inputs produce no matches. Other columns are ignored.
    """
    return _find_best_matches(
        select_keyed_texts(docs, id_column, text), items, sensitivity
    ).select(
        F.col("key.id").alias(id_column), F.col("item.id").alias("item_id"), "copy.*"
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    sensitivity: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Drop the documents flagged by `find_leaks` and return the remaining rows unchanged."""
    leaks = _find_best_matches(
        select_keyed_texts(docs, id_column, text), items, sensitivity
    )
    leak_counts = materialize(leaks.groupBy("key").agg(F.count("*").alias("value")))
    count_column = unique_column_name(docs, "n_leaks")
    docs_with_counts = lookup_join(
        docs, document_key(id_column, text), leak_counts, count_column
    )
    return docs_with_counts.filter(F.isnull(count_column)).drop(count_column)


def _find_best_matches(
    texts: DataFrame, benchmark: DataFrame, sensitivity: MatchThresholds
) -> DataFrame:
    """Return the best match, as `copy`, for each matching document `key` and `item` key."""
    distinct_items = (
        select_keyed_texts(benchmark, "item_id", "text").distinct().toDF("item", "text")
    )
    hash_batch = partial(_hash_words_and_seeds, sensitivity.seed_words)
    hash_schema = "words array<long>, seeds array<long>"
    items = materialize(
        map_texts(distinct_items, ["item"], "text", hash_batch, hash_schema)
    )
    seeds = materialize(
        items.select("item", F.explode(F.array_distinct("seeds")).alias("seed"))
    )

    max_words, total_words = items.agg(
        F.max(F.size("words")), F.sum(F.size("words"))
    ).first()
    context_words = sensitivity.longest_copy(max_words or 0)
    n_shards = (total_words or 0) // SCREEN_WORDS + 1
    shards = (
        items.filter(F.pmod(F.xxhash64("words"), n_shards) == i)
        for i in range(n_shards)
    )
    passages = reduce(
        DataFrame.union,
        (_places(texts, shard, sensitivity, context_words) for shard in shards),
    )

    candidates = materialize(
        passages.select("passage", "seeds")
        .distinct()
        .select("passage", F.explode("seeds").alias("seed"))
        .join(seeds, "seed")
        .select("passage", "item")
        .distinct()
    )
    pairs = (
        candidates.join(items, "item")
        .join(passages.select("passage", "text").dropDuplicates(["passage"]), "passage")
        .select("passage", "item", "words", "text")
    )
    match_schema = StructType.fromDDL(
        "score long, similarity double, start long, end long"
    )
    aligned = pairs.mapInArrow(
        partial(_align_batches, sensitivity),
        StructType([*pairs.schema[:2], *match_schema]),
    )
    best_match = F.max_by(
        F.struct(*match_schema.names), F.struct("score", -F.col("start"))
    )
    return (
        materialize(aligned)
        .join(passages.select("passage", "key", "offset"), "passage")
        .withColumns({name: F.col(name) + F.col("offset") for name in ("start", "end")})
        .groupBy("key", "item")
        .agg(best_match.alias("copy"))
    )


def _places(
    texts: DataFrame, items: DataFrame, sensitivity: MatchThresholds, context_words: int
) -> DataFrame:
    """Materialize the candidate passages for the given items, each with its SHA-256 digest."""
    hashed = items.select("words").distinct().toArrow()
    get_index = broadcast_with_worker_cache(
        texts.sparkSession, hashed, partial(_build_seed_index, sensitivity.seed_words)
    )

    def extract_passages(slab: pa.Array) -> list[list[list[dict]]]:
        return [
            _extract_candidate_passages(
                slab.to_pylist(), get_index(), sensitivity, context_words
            )
        ]

    candidates = map_texts(
        texts, ["key"], "text", extract_passages, f"passages array<{PASSAGE_SCHEMA}>"
    )
    digest = F.unhex(F.sha2("text", 256))
    return materialize(
        candidates.select("key", F.inline("passages")).withColumn("passage", digest)
    )


def _hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each n-gram of `size` words."""
    seeds = hashes[size - 1 :]
    for i in range(size - 1):
        seeds = seeds * HASH_MULTIPLIERS.view(np.int64)[i] + hashes[i : i + len(seeds)]
    return seeds


def _hash_words_and_seeds(seed_words: int, slab: pa.Array) -> list[list[np.ndarray]]:
    words = split_words(slab.to_pylist())
    hashes_per_text = np.split(words.hashes, words.bounds[1:-1])
    return [
        hashes_per_text,
        [_hash_ngrams(hashes, seed_words) for hashes in hashes_per_text],
    ]


def _truncate_hashes(hashes: np.ndarray) -> np.ndarray:
    """Keep the top 16 bits. Equal words stay equal, so this never lowers an alignment score."""
    return (hashes >> 48).astype(np.int16)


def _build_seed_index(seed_words: int, hashed: pa.Table) -> SeedIndex:
    word_lists = hashed["words"].combine_chunks()
    hashes = word_lists.flatten().to_numpy()
    bounds = sizes_to_offsets(word_lists.value_lengths().to_numpy())
    seeds = _hash_ngrams(hashes, seed_words)
    positions, item_ids = _filter_seeds_within_text(
        np.argsort(seeds), bounds, seed_words
    )
    n_bits = max(len(positions).bit_length() + 3, 20)
    has_prefix = np.zeros(2**n_bits, bool)
    has_prefix[seeds[positions] >> (64 - n_bits)] = True
    return SeedIndex(
        _truncate_hashes(hashes),
        bounds,
        seeds[positions],
        positions,
        item_ids,
        has_prefix,
        64 - n_bits,
    )


def _filter_seeds_within_text(
    positions: np.ndarray, bounds: np.ndarray, seed_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and text indices of the seeds that do not cross a text boundary."""
    text_ids = np.searchsorted(bounds, positions, "right") - 1
    in_bounds = positions + seed_words <= bounds[text_ids + 1]
    return positions[in_bounds], text_ids[in_bounds]


def _group_overlapping_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of the ranges and the offset of each overlapping group in that order."""
    order = np.argsort(starts)
    running_max_end = np.maximum.accumulate(np.concatenate([[0], ends[order]]))
    return order, np.flatnonzero(starts[order] >= running_max_end[:-1])


def _iter_seed_hits(
    words: TokenizedTexts, index: SeedIndex, seed_words: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield every pair of a text seed and a matching index entry, in batches of bounded size.

    Each hit consists of its word position, its text index, its entry in the seed index, and the
    number of entries for that seed.
    """
    seeds = _hash_ngrams(words.hashes, seed_words)
    prefix_hits = np.flatnonzero(index.marks[seeds >> index.shift])
    positions, text_ids = _filter_seeds_within_text(
        prefix_hits, words.bounds, seed_words
    )
    first_entries = np.searchsorted(index.seeds, seeds[positions])
    counts = np.searchsorted(index.seeds, seeds[positions], "right") - first_entries
    offsets = sizes_to_offsets(counts)
    for start in range(0, offsets[-1], HITS_AT_ONCE):
        hit_ids = np.arange(start, min(start + HITS_AT_ONCE, offsets[-1]))
        idx = np.searchsorted(offsets, hit_ids, "right") - 1
        yield positions[idx], text_ids[idx], first_entries[idx] + hit_ids - offsets[
            idx
        ], counts[idx]


def _find_candidate_matches(
    words: TokenizedTexts, index: SeedIndex, sensitivity: MatchThresholds
) -> np.ndarray:
    """Find the spans around seed hits that may reach the score threshold, with no false negatives.

    Returns one array column per span, holding its text index, the positions of its first and last
    seeds, and its most selective seed.
    """
    size = sensitivity.seed_words
    short_hashes = _truncate_hashes(words.hashes)
    item_stride = len(words.hashes)
    candidates = [np.empty((4, 0), np.int64)]
    for positions, text_ids, entries, counts in _iter_seed_hits(words, index, size):
        item_ids = index.items[entries]
        item_positions = index.places[entries]
        left_context = WORDS_PER_MATCH * (item_positions - index.bounds[item_ids])
        right_context = WORDS_PER_MATCH * (
            index.bounds[item_ids + 1] - item_positions - size
        )
        starts = np.maximum(positions - left_context, words.bounds[text_ids])
        ends = np.minimum(positions + size + right_context, words.bounds[text_ids + 1])

        # Offset the ranges by item so that ranges of different items never overlap.
        order, group_starts = _group_overlapping_ranges(
            starts + item_stride * item_ids, ends + item_stride * item_ids
        )
        first_hits = order[group_starts]
        item_starts = index.bounds[item_ids[first_hits]]
        n_words = index.bounds[item_ids[first_hits] + 1] - item_starts
        lengths = np.maximum.reduceat(ends[order], group_starts) - starts[first_hits]
        scores = np.zeros_like(first_hits)
        for pair_ids, item, passage in batch_padded_pairs(
            WordSpans(index.words, item_starts, n_words),
            WordSpans(short_hashes, starts[first_hits], lengths),
        ):
            scores[pair_ids] = best_alignment_score(item, passage)

        n_entries = len(index.seeds)
        rarest_entries = (
            np.minimum.reduceat((counts * n_entries + entries)[order], group_starts)
            % n_entries
        )
        seed_bounds = (
            ufunc.reduceat(positions[order], group_starts)
            for ufunc in (np.minimum, np.maximum)
        )
        spans = np.stack(
            [text_ids[first_hits], *seed_bounds, index.seeds[rarest_entries]]
        )
        candidates.append(spans[:, scores >= sensitivity.needed_score(n_words)])
    return np.concatenate(candidates, axis=1)


def _extract_candidate_passages(
    texts: list[str], index: SeedIndex, sensitivity: MatchThresholds, context_words: int
) -> list[list[dict]]:
    """For each text, extract the passages within `context_words` of a candidate match's seeds."""
    words = split_words(texts)
    text_ids, first_seeds, last_seeds, seeds = _find_candidate_matches(
        words, index, sensitivity
    )
    starts = np.maximum(first_seeds - context_words, words.bounds[text_ids])
    ends = np.minimum(last_seeds + context_words, words.bounds[text_ids + 1])

    passages = [[] for _ in words.bounds[1:]]
    order, group_starts = _group_overlapping_ranges(starts, ends)
    for text_id, group in zip(
        text_ids[order[group_starts]], np.split(order, group_starts[1:])
    ):
        first_word = starts[group[0]]
        last_word = ends[group].max() - 1
        start = words.starts[first_word]
        end = words.starts[last_word] + words.lengths[last_word]
        passages[text_id].append(
            {
                "offset": start,
                "text": texts[text_id][start:end],
                "seeds": np.unique(seeds[group]),
            }
        )
    return passages


def _approx_isin(hashes: np.ndarray, lookup_hashes: np.ndarray) -> np.ndarray:
    """Approximate `np.isin` using only the top 16 bits. Faster, but allows false positives."""
    has_prefix = np.zeros(2**16, bool)
    has_prefix[lookup_hashes >> 48] = True
    return has_prefix[hashes >> 48]


def _score_upper_bound(item: np.ndarray, passage: np.ndarray, seed_words: int) -> int:
    """Return an upper bound on the score of any alignment through a seed, ignoring word order."""
    prefix_sums = sizes_to_offsets(
        np.where(_approx_isin(passage, item), MATCH, -min(MISMATCH, GAP))
    )
    max_scores = np.maximum.accumulate(prefix_sums[::-1])[::-1] - np.minimum.accumulate(
        prefix_sums
    )
    hits = np.flatnonzero(
        _approx_isin(_hash_ngrams(passage, seed_words), _hash_ngrams(item, seed_words))
    )
    return int(max_scores[hits].max(initial=0))


def _best_alignments(items: WordSpans, passages: WordSpans) -> np.ndarray:
    """Run `smith_waterman` on each (item, passage) pair."""
    alignments = np.zeros((3, len(items.firsts)), np.int64)
    for pair_ids, item, passage in batch_padded_pairs(items, passages):
        alignments[:, pair_ids] = smith_waterman(item, passage)
    return alignments


def _align_batches(
    sensitivity: MatchThresholds, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    column_names = ["passage", "item", "score", "similarity", "start", "end"]
    for batch in split_batches(batches, "text"):
        texts = batch["text"].dictionary_encode()
        words, text_ids = (
            split_words(texts.dictionary.to_pylist()),
            texts.indices.to_numpy(),
        )
        passage_starts, lengths = (
            words.bounds[text_ids],
            np.diff(words.bounds)[text_ids],
        )
        item_hashes = batch["words"].flatten().to_numpy()
        n_words = batch["words"].value_lengths().to_numpy()
        item_starts, min_scores = sizes_to_offsets(n_words)[
            :-1
        ], sensitivity.needed_score(n_words)

        # The join also returns other items that share a candidate's seed, so prune before aligning.
        upper_bounds = [
            _score_upper_bound(
                item, words.hashes[start : start + length], sensitivity.seed_words
            )
            for item, start, length in zip(
                np.split(item_hashes, item_starts[1:]), passage_starts, lengths
            )
        ]
        rows = np.flatnonzero(upper_bounds >= min_scores)
        alignments = _best_alignments(
            WordSpans(item_hashes, item_starts[rows], n_words[rows]),
            WordSpans(words.hashes, passage_starts[rows], lengths[rows]),
        )
        is_match = alignments[0] >= min_scores[rows]
        rows, (scores, item_ends, passage_ends) = (
            rows[is_match],
            alignments[:, is_match],
        )

        # Align in reverse from the end of each match to find its start.
        last_words = passage_starts[rows] + passage_ends - 1
        reverse_alignments = _best_alignments(
            WordSpans(item_hashes, item_starts[rows] + item_ends - 1, item_ends, -1),
            WordSpans(words.hashes, last_words, passage_ends, -1),
        )
        spans = (
            words.starts[last_words + 1 - reverse_alignments[2]],
            words.starts[last_words] + words.lengths[last_words],
        )
        if len(rows):
            match_columns = map(
                pa.array, (scores, scores / (MATCH * n_words[rows]), *spans)
            )
            yield pa.record_batch(
                [*batch.select([0, 1]).take(rows).columns, *match_columns], column_names
            )
