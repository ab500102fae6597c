"""Tests for decontamination, using synthetic benchmark items injected into documents."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.texts import (
    to_multiset,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
    with_edge_case_rows,
)
from varve.llm import decontamination
from varve.llm.alignment import WordSpans, best_alignment_score, batch_padded_pairs
from varve.llm.batches import sizes_to_offsets
from varve.llm.decontamination import drop_contaminated, find_leaks, smith_waterman
from varve.llm.queries import benchmark_leaks
from varve.llm.tables import BENCHMARK, DOCUMENTS
from varve.sources.scratch import materialize

BENCHMARK_ITEM = generate_text(100, 20)


def reference_alignment_score(item, passage):
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for j, passage_word in enumerate(passage):
            diagonal = prev_row[j] + (2 if item_word == passage_word else -1)
            row.append(max(0, diagonal, prev_row[j + 1] - 1, row[j] - 1))
        best_score, prev_row = max(best_score, *row), row
    return best_score


def benchmark(spark, rows):
    return with_conflicting_columns(table(spark, rows, "item_id long, text string"))


@given(*[st.lists(st.integers(0, 3), max_size=12)] * 2)
def test_smith_waterman_matches_reference_implementation(item, passage):
    score = smith_waterman(np.array(item), np.array(passage))[0]
    assert score == reference_alignment_score(item, passage)


@given(st.lists(st.text(st.sampled_from("aAbéÉ7中文 .’😀")), min_size=1, max_size=3))
def test_split_words_returns_spans_and_case_insensitive_hashes(texts):
    words = decontamination.split_words(texts)
    expected = [
        match for text in texts for match in re.finditer("[aAbéÉ7]+|[中文]", text)
    ]
    assert list(zip(words.starts, words.starts + words.lengths)) == [
        m.span() for m in expected
    ]
    lowercased = [match[0].lower() for match in expected]
    assert (
        len(set(lowercased))
        == len(set(words.hashes))
        == len(set(zip(lowercased, words.hashes)))
    )


def test_detects_exact_and_edited_copies(spark):
    words = BENCHMARK_ITEM.split()
    copies = [
        (BENCHMARK_ITEM, 40),
        (",\n".join(words).upper(), 40),
        (" ".join("other" if i % 5 == 3 else word for i, word in enumerate(words)), 28),
        (" ".join([*words[:6], "two", "more", *words[6:12], *words[13:]]), 35),
        (" ".join(words[5:15]), 20),
        (" ".join(words[5:14]), None),
        (" ".join(reversed(words)), None),
    ]
    prefixes = [
        f"😀 {generate_text(n, 50_000 if n == 3 else 100)} " for n in range(len(copies))
    ]
    rows = with_edge_case_rows(
        [f"{prefix}{copy}. The end" for prefix, (copy, _) in zip(prefixes, copies)]
    )
    docs = documents(spark, rows)
    items = benchmark(
        spark,
        [
            (7, BENCHMARK_ITEM),
            (7, BENCHMARK_ITEM),
            (8, None),
            (9, "one"),
            (None, generate_text(101, 30)),
        ],
    )

    def make_expected_leak(n):
        (copy, score), start = copies[n], len(prefixes[n])
        return 7, score, score / 40, start, start + len(copy)

    expected = [
        *((n, *make_expected_leak(n)) for n in range(5)),
        (None, *make_expected_leak(1)),
    ]
    assert to_multiset(find_leaks(docs, items)) == to_multiset(expected)

    clean_docs = drop_contaminated(docs, items)
    assert clean_docs.columns == docs.columns
    contaminated_texts = {text for _, text in rows[:5]}
    assert to_multiset(clean_docs.select("doc_id", "text")) == to_multiset(
        row for row in rows if row[1] not in contaminated_texts
    )


def test_detects_high_frequency_item(spark):
    docs = documents(spark, [(n, f"{n} {BENCHMARK_ITEM}") for n in range(1_500)])
    assert find_leaks(docs, benchmark(spark, [(1, BENCHMARK_ITEM)])).count() == 1_500


def test_edited_and_partial_copies_of_high_frequency_items_match_brute_force(spark):
    items = [generate_text(200, 40).split(), generate_text(201, 5).split()]
    words = items[0]
    # Synthetic copies, deliberately truncated and corrupted.
    copies = [
        words[start : start + n]
        for n in (12, 13)
        for start in range(len(words) - n + 1)
    ]
    for step in (4, 5):
        for offset in range(step):
            copies.append(
                ["other" if i % step == offset else w for i, w in enumerate(words)]
            )
            copies.append([w for i, w in enumerate(words) if i % step != offset])
    # Each of these copies has only one intact word trigram.
    for start in range(len(words) - 2):
        edit_positions = {*range(start - 1, -1, -3), *range(start + 3, len(words), 3)}
        copies.append(
            ["other" if i in edit_positions else w for i, w in enumerate(words)]
        )
    texts = [
        f"{generate_text(n, 5)} {' '.join(copy)} {generate_text(n, 3)}"
        for n, copy in enumerate(copies)
    ]
    texts += [" ".join(items[0] + items[1])] * 1_500

    scores = {
        text: [reference_alignment_score(item, text.split()) for item in items]
        for text in set(texts)
    }
    expected = [
        (doc_id, item_id, score)
        for doc_id, text in enumerate(texts)
        for item_id, score in enumerate(scores[text])
        if score >= decontamination.MatchThresholds().needed_score(len(items[item_id]))
    ]
    docs = documents(spark, enumerate(texts))
    leaks = find_leaks(docs, benchmark(spark, enumerate(map(" ".join, items))))
    assert to_multiset(leaks.select("doc_id", "item_id", "score")) == to_multiset(
        expected
    )


def test_gapped_match_in_shared_passage_has_per_document_offsets(spark):
    words = generate_text(202, 60).split()
    # A synthetic copy, deliberately padded with filler words. Its only seed match is at the start.
    padded = [
        f"{'other ' * (1 if i >= 40 else 2)}{word}" for i, word in enumerate(words)
    ]
    copy = " ".join(words[:3] + padded[3:])
    prefixes = [
        f"{generate_text(n, 10 * n)} 😀 {generate_text(203, 200)} " for n in range(3)
    ]
    docs = documents(spark, enumerate(prefix + copy for prefix in prefixes))
    leaks = find_leaks(docs, benchmark(spark, [(1, " ".join(words))]))
    expected = [
        (n, 26, len(prefix), len(prefix + copy)) for n, prefix in enumerate(prefixes)
    ]
    assert to_multiset(leaks.select("doc_id", "score", "start", "end")) == to_multiset(
        expected
    )


@given(*[st.lists(st.integers(-4, 4), min_size=1, max_size=20)] * 2)
def test_upper_bound_is_at_least_alignment_score(item, passage):
    upper_bound = decontamination._score_upper_bound(
        np.array(item) << 48, np.array(passage) << 48, 1
    )
    assert upper_bound >= reference_alignment_score(item, passage)


@given(st.lists(st.tuples(*[st.lists(st.integers(2, 5), min_size=1)] * 2), min_size=1))
def test_batched_alignment_matches_unbatched(pairs):
    def to_word_spans(sequences):
        lengths = np.array([len(sequence) for sequence in sequences])
        return WordSpans(
            np.concatenate(sequences), sizes_to_offsets(lengths)[:-1], lengths
        )

    batched = {}
    for pair_indices, items, passages in batch_padded_pairs(
        *map(to_word_spans, zip(*pairs))
    ):
        results = zip(
            best_alignment_score(items, passages), *smith_waterman(items, passages)
        )
        batched.update(zip(pair_indices, results))
    unbatched = [
        (reference_alignment_score(*pair), *smith_waterman(*map(np.array, pair)))
        for pair in pairs
    ]
    assert batched == dict(enumerate(unbatched))


def test_long_item_scores_do_not_overflow():
    for n in (63, 64, 300):
        item = np.arange(n)
        assert best_alignment_score(item, item) == 2 * n
        assert list(smith_waterman(item, item)) == [2 * n, n, n]


def test_false_positive_seed_hits_are_not_materialized_or_joined(spark, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    items = [
        f"{generate_text(300 + n, 8)} one of the {generate_text(400 + n, 9)}"
        for n in range(5)
    ]
    texts = [items[3], *(f"{generate_text(n, 20)} one of the {n}" for n in range(200))]
    leaks = find_leaks(
        documents(spark, enumerate(texts)), benchmark(spark, enumerate(items))
    )
    assert to_multiset(leaks.select("doc_id", "item_id", "score")) == to_multiset(
        [(0, 3, 40)]
    )
    assert {df.count() for df in materialized_dfs if "passage" in df.columns} == {1}


def test_finds_all_leaks_when_benchmark_exceeds_one_seed_index(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "SCREEN_WORDS", 100)
    items = [generate_text(500 + n, 20) for n in range(12)]
    docs = documents(spark, [(n, f"{items[n]} {items[n + 1]}") for n in range(11)])
    leaks = find_leaks(docs, benchmark(spark, enumerate(items)))
    expected = [(n, n + offset, 40) for n in range(11) for offset in (0, 1)]
    assert to_multiset(leaks.select("doc_id", "item_id", "score")) == to_multiset(
        expected
    )


def test_candidate_passages_are_independent_of_hit_batch_size(monkeypatch):
    hashes = decontamination.split_words([BENCHMARK_ITEM]).hashes
    seed_index = decontamination._build_seed_index(
        3, pa.table({"words": [hashes, hashes[4:]]})
    )
    texts = [
        f"{generate_text(n, 90)} {BENCHMARK_ITEM} {generate_text(n, 200 * n)} {BENCHMARK_ITEM}"
        for n in range(2)
    ]

    def extract_passages():
        candidates = decontamination._extract_candidate_passages(
            texts, seed_index, decontamination.MatchThresholds(), 40
        )
        return [
            [(passage["offset"], passage["text"]) for passage in passages]
            for passages in candidates
        ]

    single_batch_result = extract_passages()
    assert [len(passages) for passages in single_batch_result] == [1, 2]
    monkeypatch.setattr(decontamination, "HITS_AT_ONCE", 5)
    assert extract_passages() == single_batch_result


def test_empty_tables(spark):
    assert find_leaks(
        documents(spark, []), benchmark(spark, [(1, BENCHMARK_ITEM)])
    ).isEmpty()
    assert (
        drop_contaminated(
            documents(spark, [(1, BENCHMARK_ITEM)]), benchmark(spark, [])
        ).count()
        == 1
    )


def test_benchmark_leaks_query_matches_brute_force(spark, small_dir):
    def read_words_by_id(source):
        rows = source.read(spark, small_dir).collect()
        return {row[0]: re.findall(r"[^\W_]+", row.text.lower()) for row in rows}

    docs, expected = read_words_by_id(DOCUMENTS), []
    for item_id, item in read_words_by_id(BENCHMARK).items():
        min_score = decontamination.MatchThresholds().needed_score(len(item))
        for doc_id, doc in docs.items():
            if 2 * sum(map(set(doc).__contains__, item)) < min_score:
                continue
            if (score := smith_waterman(np.array(item), np.array(doc))[0]) >= min_score:
                expected.append((doc_id, item_id, score))
    assert expected
    leaks = benchmark_leaks(spark, small_dir)
    assert to_multiset(leaks.select("doc_id", "item_id", "score")) == to_multiset(
        expected
    )
