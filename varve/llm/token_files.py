"""Bit-packed token files that use the minimum bit width for the vocabulary.

A file is a sequence of little-endian 64-bit words::

    blocks       token ids of `width` bits each, LSB first, each block padded to a multiple of 64 ids
    block index  token offset and byte offset per block, plus a sentinel entry marking the end
    documents    document id, validity flag, token count
    footer       width, block index entry count, document count, MAGIC

Each task writes one uniquely named file. A published index lists the files of successful tasks in
order, so a failed or retried task leaves at worst an orphan file that is never read.
"""

from collections.abc import Iterator
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varve.llm.batches import from_flat_buffer, split_batches, sizes_to_offsets
from varve.llm.columns import null_to_empty
from varve.llm.word_encoder import MAX_BATCH_BYTES, broadcast_encoder
from varve.sources.files import Location
from varve.sources.published import Table

MAGIC = int.from_bytes(b"VARVTOK1", "little")
# A group of 64 ids is word-aligned at any bit width.
LANES = 64
BLOCK_TOKENS = 1 << 18
READ_TOKENS = 1 << 21


def pack_ids(ids: np.ndarray, width: int) -> bytes:
    """Bit-pack ids below `2 ** width` into 64-bit words, zero-padded to a multiple of 64 ids."""
    lanes = (
        np.pad(ids, (0, -len(ids) % LANES))
        .reshape(-1, LANES)
        .T.astype("<u8", order="C")
    )
    words = np.zeros((width, lanes.shape[1]), "<u8")
    for lane, values in enumerate(lanes):
        word, shift = divmod(lane * width, 64)
        words[word] |= values << shift
        if shift + width > 64:
            words[word + 1] |= values >> (64 - shift)
    return words.T.tobytes()


def unpack_ids(data: bytes, width: int) -> np.ndarray:
    """Unpack the output of `pack_ids`, including the padding."""
    words = np.frombuffer(data, "<u8").reshape(-1, width).T.copy()
    lanes = np.empty((LANES, words.shape[1]), "<u4")
    for lane in range(LANES):
        word, shift = divmod(lane * width, 64)
        values = words[word] >> shift
        if shift + width > 64:
            values |= words[word + 1] << (64 - shift)
        lanes[lane] = values & (2**width - 1)
    return lanes.T.ravel()


class TokenWriter:
    """Writes a token file to a stream, one batch of documents at a time."""

    def __init__(self, stream: pa.NativeFile, width: int) -> None:
        self._stream, self._width = stream, width
        self._blocks, self._documents = [(0, 0)], []

    @property
    def n_tokens(self) -> int:
        return self._blocks[-1][0]

    def add(self, doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> None:
        """Append documents whose token ids are concatenated in `ids`."""
        has_id = doc_ids.is_valid().to_numpy(zero_copy_only=False)
        self._documents.append(
            np.column_stack([doc_ids.fill_null(0).to_numpy(), has_id, lengths])
        )
        for start in range(0, len(ids), BLOCK_TOKENS):
            block = ids[start : start + BLOCK_TOKENS]
            self._stream.write(pack_ids(block, self._width))
            self._blocks.append((self.n_tokens + len(block), self._stream.tell()))

    def finish(self) -> None:
        """Write the block index, document table and footer."""
        footer = [self._width, len(self._blocks), sum(map(len, self._documents)), MAGIC]
        for part in (self._blocks, *self._documents, footer):
            self._stream.write(np.asarray(part, "<i8").tobytes())


class TokenReader:
    """Random-access token file reader. Document `i` spans tokens `[bounds[i], bounds[i + 1])`."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self.width, n_blocks, n_docs, magic = self._last_words(4).tolist()
        if magic != MAGIC:
            raise ValueError("Not a complete token file")
        metadata = self._last_words(2 * n_blocks + 3 * n_docs + 4)[:-4]
        self._block_starts, self._block_offsets = (
            metadata[: 2 * n_blocks].reshape(-1, 2).T
        )
        doc_ids, has_id, lengths = metadata[2 * n_blocks :].reshape(-1, 3).T
        self.doc_ids = pa.array(doc_ids, mask=has_id == 0)
        self.bounds = sizes_to_offsets(lengths)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at offsets `[start, stop)`, fetching only the words that hold them."""
        parts = [np.empty(0, "<u4")]
        while start < stop:
            block = np.searchsorted(self._block_starts, start, "right") - 1
            n_ids = min(stop, self._block_starts[block + 1]) - start
            n_skipped_groups, skip = divmod(start - self._block_starts[block], LANES)
            n_bytes = -(-(skip + n_ids) // LANES) * 8 * self.width
            offset = self._block_offsets[block] + n_skipped_groups * 8 * self.width
            parts.append(
                unpack_ids(self._file.read_at(n_bytes, offset), self.width)[skip:][
                    :n_ids
                ]
            )
            start += n_ids
        return np.concatenate(parts)

    def _last_words(self, n: int) -> np.ndarray:
        return np.frombuffer(
            self._file.read_at(8 * n, self._file.size() - 8 * n), "<i8"
        )


def write_token_files(
    docs: DataFrame,
    index: Table,
    tokenizer_file: str,
    eos_token_id: int,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize documents, append `eos_token_id` to each, and write them under the `index` path.

    Publishes and returns the index: one row per `file` with its `n_tokens`, global token offset
    `start`, `first_id` and `last_id`. Documents are sorted by ascending id, nulls last, with ties
    broken by text hash. Duplicate rows are preserved. Null text is treated as empty and produces
    only the EOS token. Empty input writes no token files. Other columns are ignored.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)
    directory_uri = _files_uri(index)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sub_batches = split_batches(batches, "text", MAX_BATCH_BYTES)
        if (first_batch := next(sub_batches, None)) is None:
            return
        encoder = get_encoder()
        partition_id = TaskContext.get().partitionId()
        min_max_ids = []
        fs, directory = FileSystem.from_uri(directory_uri)
        fs.create_dir(directory)
        filename = f"{partition_id:06d}-{uuid4().hex}.tok"
        with fs.open_output_stream(f"{directory}/{filename}") as stream:
            writer = TokenWriter(
                stream, max(encoder.n_ids - 1, eos_token_id, 1).bit_length()
            )
            for batch in chain([first_batch], sub_batches):
                ids, bounds = encoder.encode(batch["text"])
                writer.add(
                    batch["id"],
                    np.diff(bounds) + 1,
                    np.insert(ids, bounds[1:], eos_token_id),
                )
                min_max_ids += pc.min_max(batch["id"]).as_py().values()
            writer.finish()
        ids = pa.array([min_max_ids], pa.list_(pa.int64()))
        yield pa.record_batch(
            {
                "task": [partition_id],
                "file": [filename],
                "n": [writer.n_tokens],
                "ids": ids,
            }
        )

    written_files = (
        docs.select(
            F.col(id_column).cast("long").alias("id"), null_to_empty(text).alias("text")
        )
        .orderBy(F.asc_nulls_last("id"), F.xxhash64("text"))
        .mapInArrow(write_partition, "task long, file string, n long, ids array<long>")
    )
    # There is one row per task, so an unpartitioned window is safe.
    start = F.sum("n").over(Window.orderBy("task")) - F.col("n")
    file_stats = {
        "start": start,
        "n_tokens": F.col("n"),
        "first_id": F.array_min("ids"),
        "last_id": F.array_max("ids"),
    }
    return index.replace(
        written_files.withColumns(file_stats).select("file", *file_stats)
    )


def read_token_files(index: Table, between: tuple[int, int] | None = None) -> DataFrame:
    """Read each document's `doc_id`, `start`, `n_tokens` and `token_ids` (as 32-bit integers).

    `between` restricts the read to an inclusive range of document ids.
    """
    directory_uri = _files_uri(index)
    entries = index.read()
    if between:
        min_id, max_id = between
        entries = entries.filter(
            (F.col("last_id") >= min_id) & (F.col("first_id") <= max_id)
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, directory = FileSystem.from_uri(directory_uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{directory}/{entry['file']}") as file:
                yield from _documents(TokenReader(file), entry["start"], between)

    schema = "doc_id long, start long, n_tokens long, token_ids binary"
    return entries.repartition(max(entries.count(), 1)).mapInArrow(
        read_partition, schema
    )


def _files_uri(index: Table) -> str:
    return (Location(index.spark, index.path) / "tokens").uri()


def _documents(
    reader: TokenReader, file_start: int, between: tuple[int, int] | None
) -> Iterator[pa.RecordBatch]:
    start, stop = 0, len(reader.doc_ids)
    if between:
        non_null_ids = reader.doc_ids.drop_null().to_numpy()
        start = non_null_ids.searchsorted(between[0])
        stop = non_null_ids.searchsorted(between[1], "right")
    while start < stop:
        batch_end = min(
            np.searchsorted(reader.bounds, reader.bounds[start] + READ_TOKENS), stop
        )
        bounds = reader.bounds[start : batch_end + 1]
        ids = from_flat_buffer(reader.read(bounds[0], bounds[-1]), bounds - bounds[0])
        yield pa.record_batch(
            {
                "doc_id": reader.doc_ids[start:batch_end],
                "start": file_start + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "token_ids": ids.cast(pa.binary()),
            }
        )
        start = batch_end
