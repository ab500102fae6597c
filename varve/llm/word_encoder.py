"""A caching wrapper around the `tokenizers` library that avoids re-encoding repeated words."""

import os
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from varve.llm.batches import (
    MEGABYTE,
    from_flat_buffer,
    broadcast_with_worker_cache,
    split_batches,
    sizes_to_offsets,
    to_flat_buffer,
)
from varve.sources.files import Location

# Cache size limit and recommended maximum input batch size, per Python worker.
MEMORY_BYTES = 48 * MEGABYTE
MAX_BATCH_BYTES = 4 * MEGABYTE
# Keep calls small: the tokenizer uses a few hundred bytes of memory per input byte.
TOKENIZER_CALL_BYTES = 16 * 1024

PROBE_TEXT = "One, two.\n\nIt's  3.14 km ...\tÉté ,x.y \n  中文。 The end."


def word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets where splitting does not affect tokenization.

    These are both ends of the buffer, a space or newline after a visible character, and a period or
    comma after an ASCII letter.
    """
    previous, current = data[:-1], data[1:]
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = ((current == ord(" ")) | (current == ord("\n"))) & (
        previous > ord(" ")
    )
    starts[1:-1] |= ((current == ord(".")) | (current == ord(","))) & (
        (previous | 32) - ord("a") < 26
    )
    # Avoid splitting after non-ASCII whitespace, whose lead byte is 0xC2 or 0xE1-0xE3.
    starts[2:] &= data[:-1] != 0xC2
    starts[3:] &= data[:-2] - 0xE1 > 2
    starts[[0, -1]] = True
    return starts


class WordEncoder:
    """Encode text with a per-word cache, without special tokens, truncation or padding.

    The token IDs match the underlying tokenizer's as long as it already splits text at
    `word_starts`. Tokenizers that fail a check on sample text raise `ValueError`.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.n_ids = max(self.tokenizer.get_vocab().values()) + 1
        self.dtype = "<u2" if self.n_ids <= 2**16 else "<u4"
        self._words = self._ids = pa.array([], pa.large_binary())
        added_tokens = (
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        probe = " ".join([PROBE_TEXT, *added_tokens, PROBE_TEXT])
        if self.encode(pa.array([probe]))[0].tolist() != self.encode_whole(probe):
            raise ValueError("This tokenizer does not encode word by word")

    def encode_whole(self, text: str) -> list[int]:
        """Encode one text with the underlying tokenizer, bypassing the cache."""
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token IDs for all texts, and each text's offsets into it."""
        # Arrow would otherwise retain the memory allocated by the previous call.
        pa.default_memory_pool().release_unused()
        data, text_offsets = to_flat_buffer(texts)
        starts = word_starts(data)
        starts[text_offsets] = True
        word_offsets = np.flatnonzero(starts)

        dict_encoded = from_flat_buffer(data, word_offsets).dictionary_encode()
        ids_per_word = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        ids, token_offsets = to_flat_buffer(ids_per_word, self.dtype)
        return ids, token_offsets[np.searchsorted(word_offsets, text_offsets)]

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        """Return each word's token IDs from the cache, encoding and caching any misses."""
        # Build the hash table on the requested words and probe it with the cache, to keep it small.
        request_indices = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[request_indices.drop_null().to_numpy()] = np.flatnonzero(
            np.asarray(request_indices.is_valid())
        )
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, *self._ask_library(new_words)])
        ids = self._ids.take(cache_indices)

        # Frequent words tend to be cached first, so evict the newer half.
        while self._words.nbytes + self._ids.nbytes > MEMORY_BYTES:
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        return ids

    def _ask_library(self, words: pa.Array) -> list[pa.Array]:
        encoded_batches = []
        for batch in split_batches(
            [pa.record_batch({"word": words})], "word", TOKENIZER_CALL_BYTES
        ):
            texts = (
                batch["word"]
                .cast(pa.large_string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            ids = [
                e.ids
                for e in self.tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]
            flat_ids = np.fromiter(chain.from_iterable(ids), self.dtype)
            encoded_batches.append(
                from_flat_buffer(flat_ids, sizes_to_offsets(list(map(len, ids))))
            )
        return encoded_batches


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], WordEncoder]:
    """Broadcast a tokenizer and return a getter for the per-worker encoder and its word cache."""

    def build_encoder(tokenizer_json: str) -> WordEncoder:
        # Disable tokenizer parallelism by default, since each task has only one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return WordEncoder(tokenizer_json)

    return broadcast_with_worker_cache(
        spark, Location(spark, path).read_text(), build_encoder
    )


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return f"{directory or os.environ['TOKENIZER_DIR']}/{name}"
