"""Tests for chunked BPE and token files, using the tokenizers library as the reference."""

import hashlib
import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.builders import session_settings
from tests.llm.texts import (
    to_multiset,
    documents,
    generate_text,
    table,
    with_edge_case_rows,
)
from varve.llm import token_files
from varve.llm.chunked_bpe import (
    ByteCodec,
    decode_documents,
    encode_documents,
    split_chunks,
)
from varve.llm.queries import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    document_tokens,
    packed_tokens,
)
from varve.llm.tables import DOCUMENTS
from varve.llm.word_encoder import WordEncoder, tokenizer_path

TEXT_FRAGMENTS = [
    *"aZ9é中あΣİ😀\u0301.,'!<| \n\t\r\x00\x1c\x7f\x85\u00a0\u1680\u2003\u2028\u3000",
    *[
        "the",
        " the",
        "ing",
        "'s",
        "'ll",
        "  ",
        "...",
        "<|endoftext|>",
        "<|startoftext|>",
    ],
]
edge_case_texts = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)


@pytest.fixture(scope="module")
def encoders():
    names = (BYTE_TOKENIZER, WORD_TOKENIZER)
    return {
        name: WordEncoder(Path(tokenizer_path(name)).read_text("utf-8"))
        for name in names
    }


@pytest.fixture(scope="module")
def codec(encoders):
    return ByteCodec(encoders[BYTE_TOKENIZER])


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


@settings(max_examples=500, deadline=None)
@given(st.lists(edge_case_texts, min_size=1, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    for encoder in encoders.values():
        ids, offsets = encoder.encode(pa.array(texts))
        actual = [ids[start:end].tolist() for start, end in pairwise(offsets)]
        assert actual == list(map(encoder.encode_whole, texts))


def test_cache_eviction_does_not_change_encoding(encoders, monkeypatch):
    monkeypatch.setattr("varve.llm.word_encoder.MEMORY_BYTES", 2_000)
    encoder = encoders[WORD_TOKENIZER]
    for text in (generate_text(1, 500), generate_text(2, 500), generate_text(1, 500)):
        assert encoder.encode(pa.array([text]))[0].tolist() == encoder.encode_whole(
            text
        )


def test_rejects_unsupported_tokenizers(encoders):
    prefix_space_tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    prefix_space_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True
    )
    with pytest.raises(ValueError, match="word by word"):
        WordEncoder(prefix_space_tokenizer.to_str())
    with pytest.raises(ValueError, match="every byte"):
        ByteCodec(encoders[WORD_TOKENIZER])


@settings(max_examples=500, deadline=None)
@given(edge_case_texts, st.sets(st.integers(0, 40), max_size=8))
def test_join_repairs_tokens_at_any_chunk_boundary(codec, text, split_points):
    chunks = [
        text[start:end] for start, end in pairwise([0, *sorted(split_points), None])
    ]
    joined = codec.join(
        [np.array(codec.encoder.encode_whole(chunk), "<u2") for chunk in chunks]
    )
    assert joined.tolist() == codec.encoder.encode_whole(text)


@settings(deadline=None)
@given(st.lists(st.integers(0, 50_256) | st.integers(94, 187)))
def test_decoding_arbitrary_ids_matches_reference(codec, ids):
    expected = codec.encoder.tokenizer.decode(ids, skip_special_tokens=False)
    assert codec.decode(np.array(ids, "<u4")) == expected


def test_chunk_boundaries_are_content_defined():
    passage = generate_text(1, 3_000)
    chunks_a, chunks_b = (
        split_chunks(f"{generate_text(n, n)} {passage}".encode(), 128) for n in (7, 40)
    )
    assert len(set(chunks_a) & set(chunks_b)) > 0.9 * len(chunks_a) > 50


def test_documents_with_shared_passages_are_encoded_exactly(spark, codec):
    passage = generate_text(1, 200)
    overlapping_texts = [
        f"{generate_text(n, n)} {passage}<|endoftext|> {n}" for n in range(2, 9)
    ]
    rows = with_edge_case_rows(
        [*overlapping_texts, generate_text(9, 40_000), *["中文字é😀" * 500] * 2]
    )
    path = tokenizer_path(BYTE_TOKENIZER)
    encoded = encode_documents(
        documents(spark, rows), path, chunk_bytes=16, with_decoded=True
    )

    expected = [
        (doc_id, codec.encoder.encode_whole(text or ""), text or "")
        for doc_id, text in rows
    ]
    assert to_multiset(encoded) == to_multiset(
        (i, len(ids), as_bytes(ids), text) for i, ids, text in expected
    )


def test_decodes_stored_ids(spark):
    stored = table(
        spark, [(1, as_bytes([31373, 995])), (2, None)], "n long, token_ids binary"
    )
    decoded = decode_documents(stored, tokenizer_path(BYTE_TOKENIZER), ["n"])
    assert to_multiset(decoded) == to_multiset([(1, "hello world"), (2, "")])


def test_document_tokens_round_trip_matches_reference(spark, small_dir, codec):
    def build_expected_row(doc):
        ids = codec.encoder.encode_whole(doc.text)
        decoded = codec.encoder.tokenizer.decode(
            ids, skip_special_tokens=False
        ).encode()
        hashes = (hashlib.sha256(data).hexdigest() for data in (as_bytes(ids), decoded))
        return doc.doc_id, len(ids), *hashes

    expected = map(build_expected_row, DOCUMENTS.read(spark, small_dir).collect())
    assert to_multiset(document_tokens(spark, small_dir)) == to_multiset(expected)


@pytest.mark.parametrize("width", [1, 7, 15, 16, 17, 31, 32])
def test_packing_uses_exact_bit_width(width):
    ids = np.random.default_rng(width).integers(2**width, size=130, dtype=np.uint32)
    packed = token_files.pack_ids(ids, width)
    assert len(packed) == 192 * width // 8
    assert int.from_bytes(packed, "little") == sum(
        int(v) << width * i for i, v in enumerate(ids)
    )
    assert token_files.unpack_ids(packed, width)[:130].tolist() == ids.tolist()


def test_token_reader_supports_random_access(monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 200)
    rng = np.random.default_rng(1)
    stream = pa.BufferOutputStream()
    ids = rng.integers(2**17, size=1_000, dtype=np.uint32)
    writer = token_files.TokenWriter(stream, 17)
    writer.add(pa.array([5, 6]), np.array([1, 449]), ids[:450])
    writer.add(pa.array([None], pa.int64()), np.array([550]), ids[450:])
    writer.finish()
    content = stream.getvalue()

    reader = token_files.TokenReader(pa.BufferReader(content))
    assert reader.doc_ids.to_pylist() == [5, 6, None]
    assert reader.bounds.tolist() == [0, 1, 450, 1_000]
    for start, stop in np.sort(rng.integers(1_001, size=(100, 2))):
        assert reader.read(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(ValueError, match="complete"):
        token_files.TokenReader(pa.BufferReader(content[:-8]))


def test_token_files_store_edge_case_rows_in_id_order(spark, warehouse, encoders):
    rows = with_edge_case_rows(
        [generate_text(n, 20) for n in range(20)] + [generate_text(20, 90_000)]
    )
    index = warehouse.table("token files")
    token_files.write_token_files(
        documents(spark, rows), index, tokenizer_path(WORD_TOKENIZER), 2
    )

    stored = token_files.read_token_files(index).orderBy("start").collect()
    encode = encoders[WORD_TOKENIZER].encode_whole
    expected = [(doc_id, as_bytes([*encode(text or ""), 2])) for doc_id, text in rows]
    assert to_multiset((row.doc_id, row.token_ids) for row in stored) == to_multiset(
        expected
    )
    non_null_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in stored] == [*non_null_ids, None, None]
    assert [row.start for row in stored] == [
        0,
        *accumulate(row.n_tokens for row in stored[:-1]),
    ]
    filtered_df = token_files.read_token_files(index, between=(1, 5))
    assert to_multiset(filtered_df) == to_multiset(
        row for row in stored if row.doc_id in range(1, 6)
    )


def test_packed_tokens_matches_reference(spark, medium_dir, encoders):
    expected, start = [], 0
    for doc in DOCUMENTS.read(spark, medium_dir).orderBy("doc_id").collect():
        ids = [*encoders[WORD_TOKENIZER].encode_whole(doc.text), 2]
        expected.append((doc.doc_id, start, len(ids), zlib.crc32(as_bytes(ids))))
        start += len(ids)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert to_multiset(packed_tokens(spark, medium_dir)) == to_multiset(expected)


def test_empty_input(spark, warehouse):
    empty_df = documents(spark, [])
    index = warehouse.table("tokens")
    assert encode_documents(empty_df, tokenizer_path(BYTE_TOKENIZER)).isEmpty()
    token_files.write_token_files(empty_df, index, tokenizer_path(WORD_TOKENIZER), 2)
    assert index.read().isEmpty()
    assert token_files.read_token_files(index).isEmpty()
