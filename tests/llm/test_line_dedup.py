"""Tests for line deduplication against a brute-force, all-pairs reference implementation."""

import random
from itertools import combinations
from string import ascii_letters

from pyspark.sql import functions as F

from tests.llm.texts import (
    to_multiset,
    find_components,
    documents,
    generate_text,
    with_edge_case_rows,
)
from varve.llm import line_dedup
from varve.llm.line_dedup import LineSimilarity, dedup_lines


def get_shingles(line, size=10):
    return {line[i : i + size] for i in range(max(len(line) - size + 1, 1))}


def similarity(a, b):
    return len(a & b) / len(a | b)


def reference_dedup(rows):
    def trim(line):
        return line.strip(" \t\r\f\v")

    distinct_lines = {
        trim(line) for _, text in rows for line in (text or "").split("\n")
    }
    shingles = {line: get_shingles(line) for line in distinct_lines}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if similarity(shingles[a], shingles[b]) >= 0.8
    ]
    components = find_components(shingles, edges)
    seen = set()
    results = {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines = (text or "").split("\n")
        retained_lines = []
        for line in lines:
            if not trim(line) or trim(line) not in seen:
                retained_lines.append(line)
            seen |= components[trim(line)]
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(retained_lines),
            len(lines) - len(retained_lines),
        )
    return [results[row] for row in rows]


def generate_near_duplicate_lines(seed, n_lines):
    """Generate chains of near-duplicate lines, each changing up to three words of an earlier one."""
    rng = random.Random(seed)
    lines = [generate_text(seed, 40).split()]
    for _ in range(n_lines):
        words = rng.choice(lines)[:]
        for pos in rng.sample(range(len(words)), rng.randint(1, 3)):
            words[pos] = generate_text(rng.getrandbits(30), 1)
        lines.append(words)
    return [" ".join(words) for words in lines]


def test_keeps_first_line_of_each_connected_component(spark):
    boilerplate = generate_text(1, 40)
    rows = with_edge_case_rows(
        [
            f"{generate_text(2, 9)}\n\n{boilerplate}\nOK\n\nOK",
            f"{generate_text(3, 9)}\n  {boilerplate}!\r\nok",
            f"{boilerplate} again\n😀{boilerplate}",
            f"{'ab' * 4_000}\n{'ab' * 9}",
            "\n".join([generate_text(4, 20_000), *["yes"] * 30_000]),
        ]
    )
    docs = documents(spark, rows)
    result = dedup_lines(docs)
    assert result.columns == [*docs.columns, "n_dropped_lines"]
    actual = to_multiset(result.select("doc_id", "text", "n_dropped_lines"))
    assert actual == to_multiset(reference_dedup(rows))
    assert actual[0, f"{generate_text(2, 9)}\n\n{boilerplate}\nOK\n", 1] == 2
    assert actual[2, "", 2] == 1


def test_finds_all_duplicates_in_oversized_lsh_buckets(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "PIECE_LINES", 20)
    lines = generate_near_duplicate_lines(1, 150) + generate_near_duplicate_lines(2, 30)
    random.Random(1).shuffle(lines)
    rows = list(enumerate(lines))
    result = dedup_lines(
        documents(spark, rows), similarity=LineSimilarity(bands=8, rows=1)
    )
    expected = reference_dedup(rows)
    assert 20 < sum(n_dropped for *_, n_dropped in expected) < 160
    assert to_multiset(
        result.select("doc_id", "text", "n_dropped_lines")
    ) == to_multiset(expected)


def test_recall_just_above_threshold(spark):
    texts = (generate_text(seed, 40) for seed in range(1_300))
    pairs = [(text[:190].strip(), text[20:210].strip()) for text in texts]
    pairs = [
        (a, b)
        for a, b in pairs
        if 0.8 <= similarity(get_shingles(a), get_shingles(b)) < 0.81
    ]
    result = dedup_lines(documents(spark, enumerate(map("\n".join, pairs))))
    assert result.agg(F.sum("n_dropped_lines")).first()[0] >= 0.99 * len(pairs) > 900


def test_recall_at_threshold_with_empty_minhash_bins(spark):
    rng = random.Random(1)
    offsets = [1, 2, 4, 8] * 500
    lines = [
        "".join(rng.choices(ascii_letters, k=5 * offset + 9)) for offset in offsets
    ]
    texts = [f"{line}\n{line[offset:]}" for line, offset in zip(lines, offsets)]
    result = dedup_lines(documents(spark, enumerate(texts)))
    assert result.agg(F.sum("n_dropped_lines")).first()[0] >= 0.985 * len(texts)


def test_threshold_is_inclusive_and_uses_character_shingles(spark):
    def make_line(first_code_point, n_shingles):
        return "".join(
            map(chr, range(first_code_point, first_code_point + n_shingles + 9))
        )

    texts = [
        f"{make_line(0x1F400, 100)}\n{make_line(0x1F400, 80)}",
        f"{make_line(200, 100)}\n{make_line(200, 79)}",
    ]
    result = dedup_lines(documents(spark, enumerate(texts, 1)))
    assert to_multiset(result.select("doc_id", "n_dropped_lines")) == to_multiset(
        [(1, 1), (2, 0)]
    )


def test_empty_input(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()
