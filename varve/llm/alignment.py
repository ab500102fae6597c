"""Batched Smith-Waterman local alignment of word sequences."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, 1, 1
# Passage words aligned per batch, sized so that a row of scores fits in the CPU cache.
BATCH_WORDS = 1 << 17


class WordSpans(NamedTuple):
    """Spans of `words`, given by start index and length. A `step` of -1 reads backwards."""

    words: np.ndarray
    firsts: np.ndarray
    lengths: np.ndarray
    step: int = 1

    def columns(self, indices: np.ndarray, pad_value: int) -> np.ndarray:
        """Return the spans at `indices` as the columns of a padded matrix."""
        lengths = self.lengths[indices]
        positions = np.arange(lengths.max())[:, None]
        words = self.words.take(
            self.firsts[indices] + self.step * positions, mode="clip"
        )
        return np.where(positions < lengths, words, pad_value)


def batch_padded_pairs(
    items: WordSpans, passages: WordSpans
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bucket pairs by length and yield batches of (pair indices, item matrix, passage matrix).

    Each column is one sequence. The two sides use different pad values, so padding never
    increases a score.
    """
    bucket_keys = np.frexp(items.lengths)[1] * 64 + np.frexp(passages.lengths)[1]
    for bucket_key in np.unique(bucket_keys):
        bucket = np.flatnonzero(bucket_keys == bucket_key)
        bucket = bucket[np.argsort(items.lengths[bucket])]
        batch_size = BATCH_WORDS // passages.lengths[bucket].max(initial=1) + 1
        for indices in np.split(bucket, range(batch_size, len(bucket), batch_size)):
            yield indices, items.columns(indices, 0), passages.columns(indices, 1)


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> np.ndarray:
    """Return the best local alignment's score and its end positions in `item` and `passage`.

    Ties resolve to the first alignment. Matrix inputs are aligned column by column, returning
    these three values for each column.
    """
    best = np.zeros((3, *passage.shape[1:]), np.int64)
    for item_end, row in enumerate(_score_rows(item, passage), 1):
        score = row.max(axis=0)
        if (improved := score > best[0]).any():
            best = np.where(
                improved, np.broadcast_arrays(score, item_end, row.argmax(axis=0)), best
            )
    return best


def best_alignment_score(item: np.ndarray, passage: np.ndarray) -> np.ndarray:
    """Return only the `smith_waterman` score, which is much cheaper than tracking end positions."""
    best = np.zeros((len(passage) + 1, *passage.shape[1:]), np.int8)
    for row in _score_rows(item, passage):
        best = np.maximum(best, row)
    return best.max(axis=0)


def _score_rows(item: np.ndarray, passage: np.ndarray) -> Iterator[np.ndarray]:
    """Yield one row of the scoring matrix per word of `item`. The array is reused between rows."""
    score_dtype = np.min_scalar_type(-MATCH * (len(item) + 1))
    row = np.zeros((len(passage) + 1, *passage.shape[1:]), score_dtype)
    zeros = np.zeros_like(row[1:])
    for word in item:
        match_scores = (passage == word).view(np.int8) * (MATCH + MISMATCH) - MISMATCH
        np.maximum(
            np.maximum(row[:-1] + match_scores, row[1:] - GAP), zeros, out=row[1:]
        )
        # Propagate gaps along the row, doubling their length until the penalty reaches the max score.
        gap_length, max_score = 1, int(row.max())
        while GAP * gap_length < max_score:
            np.maximum(
                row[gap_length:],
                row[:-gap_length] - GAP * gap_length,
                out=row[gap_length:],
            )
            gap_length *= 2
        yield row
