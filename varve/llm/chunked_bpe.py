"""Byte-level BPE that deduplicates passages shared across documents before encoding them.

Content-defined chunking splits texts wherever a rolling hash of the last 32 bytes is below a
threshold, so a passage produces the same chunks in any document. Identical chunks are shuffled
together and encoded once. Chunk boundaries ignore token boundaries, so the text around them is then
re-encoded until the token ids converge.

A first pass over the chunk digests finds the documents with shared chunks. The rest would not
benefit from the shuffle, so they skip it and are each encoded as a single chunk.
"""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from varve.llm.batches import (
    from_flat_buffer,
    map_texts,
    sizes_to_offsets,
    to_flat_buffer,
)
from varve.llm.columns import select_keyed_texts
from varve.llm.sieve import BloomFilter
from varve.llm.word_encoder import (
    PROBE_TEXT,
    MAX_BATCH_BYTES,
    WordEncoder,
    broadcast_encoder,
    word_starts,
)
from varve.sources.scratch import materialize

CHUNK_BYTES = 1_024
# A deterministic pseudorandom number for each byte value.
GEAR_HASH_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([value])) for value in range(256)], np.uint32
)


def split_chunks(text: bytes, chunk_bytes: int = CHUNK_BYTES) -> list[bytes]:
    """Split UTF-8 text at character boundaries into one or more chunks of about `chunk_bytes`."""
    data = np.frombuffer(text, np.uint8)
    # Vectorized gear hash, h = (h << 1) + GEAR_HASH_TABLE[byte], computed by doubling the window.
    hashes = GEAR_HASH_TABLE[data]
    for span in (1, 2, 4, 8, 16):
        hashes[span:] += hashes[:-span] << span
    boundaries = [0]
    for offset in np.flatnonzero(hashes <= (2**32 - 1) // chunk_bytes).tolist():
        if offset - boundaries[-1] > chunk_bytes // 4 and text[offset] & 0xC0 != 0x80:
            boundaries.append(offset)
    return [text[start:end] for start, end in pairwise([*boundaries, len(text)])]


class ByteCodec:
    """Decodes token ids and merges separately encoded chunks for a lossless byte-level tokenizer."""

    def __init__(self, encoder: WordEncoder) -> None:
        self.encoder = encoder
        # Byte-level vocabularies map printable bytes to themselves and the rest to code points 256+.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        unicode_to_byte = dict(enumerate(sorted(set(range(256)) - set(printable)), 256))
        added_tokens = encoder.tokenizer.get_added_tokens_decoder()
        token_bytes = [b""] * encoder.n_ids
        for token, token_id in encoder.tokenizer.get_vocab().items():
            raw_bytes = token.translate(unicode_to_byte).encode("latin-1", "replace")
            token_bytes[token_id] = (
                token.encode() if token_id in added_tokens else raw_bytes
            )
        self._spellings = pa.array(token_bytes, pa.large_binary())
        if self.decode(np.array(encoder.encode_whole(PROBE_TEXT))) != PROBE_TEXT:
            raise ValueError("This tokenizer does not keep every byte of a text")

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text, including special tokens. Invalid UTF-8 becomes U+FFFD."""
        return (
            to_flat_buffer(self._spellings.take(ids))[0]
            .tobytes()
            .decode(errors="replace")
        )

    def join(self, chunks: Sequence[np.ndarray]) -> np.ndarray:
        """Merge per-chunk token ids into the token ids of the full text.

        Re-encode the word at each chunk boundary, expanding the window by one word on each side
        until the ids stop changing. Windows end at `word_starts`, beyond which no id is affected.
        """
        ids = np.concatenate(chunks)
        data, token_starts = to_flat_buffer(self._spellings.take(ids))
        word_byte_offsets = np.flatnonzero(word_starts(data))
        word_token_offsets = np.searchsorted(token_starts, word_byte_offsets)
        chunk_boundaries = sizes_to_offsets([len(chunk) for chunk in chunks])[1:-1]

        def get_original_ids(start: int, end: int) -> np.ndarray:
            return ids[word_token_offsets[start] : word_token_offsets[end]]

        def reencode(start: int, end: int) -> list[int]:
            window = data[word_byte_offsets[start] : word_byte_offsets[end]]
            return self.encoder.encode_whole(window.tobytes().decode())

        parts = []
        cursor = 0
        n_words = len(word_byte_offsets) - 1
        for word_index in (
            np.searchsorted(word_token_offsets, chunk_boundaries, "right") - 1
        ).tolist():
            if not cursor <= word_index < n_words:
                continue
            start, end = word_index, word_index + 1
            window = get_original_ids(start, end).tolist()
            while (new_ids := reencode(start, end)) != window:
                expanded = max(start - 1, cursor), min(end + 1, n_words)
                window = (
                    get_original_ids(expanded[0], start).tolist()
                    + new_ids
                    + get_original_ids(end, expanded[1]).tolist()
                )
                start, end = expanded
            parts += [get_original_ids(cursor, start), np.array(window, ids.dtype)]
            cursor = end
        return np.concatenate([*parts, get_original_ids(cursor, n_words)])


def encode_documents(
    docs: DataFrame,
    tokenizer_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each row and return its id, `n_tokens`, and `token_ids` as little-endian uint32.

    The token ids match the `tokenizers` library's output for the full text. `with_decoded` adds a
    `decoded` column, which is cheaper than calling `decode_documents`. Null text is treated as empty
    and has no tokens. Null document ids and duplicate rows are preserved. Other columns are ignored.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)
    get_codec = _codec_per_task(get_encoder)
    texts = select_keyed_texts(docs, id_column, text_column)
    bloom_filter = BloomFilter(
        _find_texts_with_shared_chunks(texts, chunk_bytes), F.col("text_hash")
    )
    candidate_texts, unique_texts = bloom_filter.split(texts, F.col("key.text_hash"))

    def encode_chunks(chunks: pa.Array) -> list[pa.Array]:
        dict_encoded = chunks.dictionary_encode()
        ids = from_flat_buffer(*get_encoder().encode(dict_encoded.dictionary))
        return [ids.take(dict_encoded.indices).cast(pa.binary())]

    def build_output_columns(documents: list[np.ndarray]) -> list[list]:
        columns = [
            list(map(len, documents)),
            [ids.astype("<u4").tobytes() for ids in documents],
        ]
        return (
            [*columns, list(map(get_codec().decode, documents))]
            if with_decoded
            else columns
        )

    def encode_unchunked(slab: pa.Array) -> list[list]:
        ids, offsets = get_encoder().encode(slab)
        return build_output_columns(np.split(ids, offsets[1:-1]))

    def merge_chunks(slab: pa.Array) -> list[list]:
        unpack_ids = partial(np.frombuffer, dtype=get_encoder().dtype)
        return build_output_columns(
            [
                get_codec().join(list(map(unpack_ids, chunks)))
                for chunks in slab.to_pylist()
            ]
        )

    chunked_texts = map_texts(
        candidate_texts,
        ["key"],
        "text",
        partial(_chunk_batch, chunk_bytes),
        "chunks array<binary>",
    )
    # Unlike a repartition, a rebalance splits skewed partitions caused by very common chunks.
    shuffled_chunks = (
        chunked_texts.select("key", F.posexplode("chunks").alias("place", "chunk"))
        .hint("rebalance", "chunk")
        .sortWithinPartitions("chunk")
    )
    ordered_ids = F.sort_array(F.collect_set(F.struct("place", "ids")))["ids"]
    chunks_by_document = (
        map_texts(
            shuffled_chunks,
            ["key", "place"],
            "chunk",
            encode_chunks,
            "ids binary",
            MAX_BATCH_BYTES,
        )
        .groupBy("key")
        .agg(
            ordered_ids.alias("chunks"), F.count_if(F.col("place") == 0).alias("copies")
        )
    )

    added_ddl = "n_tokens long, token_ids binary" + (
        ", decoded string" if with_decoded else ""
    )
    merged = map_texts(
        chunks_by_document, ["key", "copies"], "chunks", merge_chunks, added_ddl
    )
    encoded = (
        merged.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies")))
        .drop("copies")
        .union(
            map_texts(
                unique_texts,
                ["key"],
                "text",
                encode_unchunked,
                added_ddl,
                MAX_BATCH_BYTES,
            )
        )
    )
    return encoded.select(
        F.col("key.id").alias(id_column), *StructType.fromDDL(added_ddl).names
    )


def decode_documents(
    encoded: DataFrame,
    tokenizer_file: str,
    passthrough_columns: Sequence[str],
    token_ids_column: str = "token_ids",
) -> DataFrame:
    """Return `passthrough_columns` and the decoded `text`.

    Token ids must be in the `encode_documents` format. Null decodes to an empty string.
    """
    get_encoder = broadcast_encoder(encoded.sparkSession, tokenizer_file)
    get_codec = _codec_per_task(get_encoder)

    def decode_batch(slab: pa.Array) -> list[list[str]]:
        return [
            [get_codec().decode(np.frombuffer(ids, "<u4")) for ids in slab.to_pylist()]
        ]

    filled = encoded.withColumn(
        token_ids_column, F.coalesce(token_ids_column, F.lit(b""))
    )
    return map_texts(
        filled, passthrough_columns, token_ids_column, decode_batch, "text string"
    )


def _chunk_batch(chunk_bytes: int, slab: pa.Array) -> list[list[list[bytes]]]:
    return [
        [
            split_chunks(text, chunk_bytes)
            for text in slab.cast(pa.large_binary()).to_pylist()
        ]
    ]


def _find_texts_with_shared_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Return the `text_hash` of every text with a chunk that occurs more than once in the corpus."""
    chunked_texts = map_texts(
        texts,
        ["key"],
        "text",
        partial(_chunk_batch, chunk_bytes),
        "chunks array<binary>",
    )
    chunks = chunked_texts.select("key.text_hash", F.explode("chunks").alias("chunk"))
    digests = materialize(
        chunks.select("text_hash", F.xxhash64("chunk").alias("digest"))
    )
    duplicate_digests = materialize(
        digests.groupBy("digest").count().filter(F.col("count") > 1)
    )
    return materialize(
        digests.join(duplicate_digests, "digest", "left_semi")
        .select("text_hash")
        .distinct()
    )


def _codec_per_task(get_encoder: Callable[[], WordEncoder]) -> Callable[[], ByteCodec]:
    cache = []

    def get_codec() -> ByteCodec:
        if not cache:
            cache.append(ByteCodec(get_encoder()))
        return cache[0]

    return get_codec
