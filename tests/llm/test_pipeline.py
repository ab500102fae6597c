"""End-to-end and per-stage tests for the corpus pipeline on a small synthetic corpus."""

import hashlib

import pytest

import corpus_pipeline
from tests.llm.texts import (
    to_multiset,
    generate_text,
    table,
    with_conflicting_columns,
    with_edge_case_rows,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text(100, 20)
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture
def data_dir(spark, tmp_path):
    items = table(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string")
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_pipeline_removes_low_quality_duplicate_and_contaminated_text(spark, data_dir):
    footer = generate_text(1, 12)
    texts = {
        1: f"{generate_text(2, 60)}\n{footer}",
        2: "too short",
        3: f"{generate_text(3, 60)}\n{footer}",
        4: f"{generate_text(2, 60)}\n{footer}",
        5: generate_text(4, 60),
        6: generate_text(4, 60).replace(" ", "\t"),
        7: f"{generate_text(5, 60)} {BENCHMARK_ITEM}",
    }
    rows = [(doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()]
    table(spark, rows, SCHEMA).write.parquet(f"{data_dir}/documents.parquet")

    expected_texts = {1: texts[1], 3: generate_text(3, 60), 5: texts[5]}
    expected = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in expected_texts.items()
    ]
    encoded = corpus_pipeline.run(spark, data_dir)
    assert to_multiset(encoded.select("doc_id", "decoded_sha256")) == to_multiset(
        expected
    )


# Of the 13 input rows, 7 have at least ten words. One duplicates another document's text, one is
# an exact duplicate row, and three are blank.
@pytest.mark.parametrize(("name", "n_rows"), list(zip(STAGES, [7, 12, 9, 13, 13])))
def test_stage_handles_edge_case_rows_and_empty_input(spark, data_dir, name, n_rows):
    rows = [
        (*row, None, None, None)
        for row in with_edge_case_rows([generate_text(1, 20_000), generate_text(2, 30)])
    ]
    docs = with_conflicting_columns(table(spark, rows, SCHEMA))
    result = STAGES[name](spark, docs, data_dir)
    assert len(result.collect()) == n_rows
    assert name == "bpe_encoding" or result.dtypes == docs.dtypes[:5]
    assert STAGES[name](spark, docs.limit(0), data_dir).isEmpty()
