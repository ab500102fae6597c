"""Tests for quality metrics against a Python reference, rule ordering and short-circuiting."""

import re
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.texts import (
    to_multiset,
    documents,
    get_executed_plan,
    generate_text,
    table,
    with_edge_case_rows,
)
from varve.llm import quality
from varve.llm.queries import document_quality
from varve.llm.tables import DOCUMENTS


def reference_quality_metrics(text):
    words = re.findall(r"\S+", text or "", re.ASCII)
    lines = [
        line for line in (text or "").split("\n") if re.search(r"\S", line, re.ASCII)
    ]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(c in "#*$%&|<>" for c in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_metrics_match_python_reference(spark, tmp_path):
    passage = generate_text(1, 5)
    rows = with_edge_case_rows(
        [
            f"{passage} {generate_text(2, 40)} {passage}",
            f"{passage} {generate_text(2, 39)} {passage}",
            "a a a a a a",
            "a a a a a",
            "x <y>\nx <y>\n \n \nx <y> \n#",
            generate_text(3, 9),
            generate_text(3, 10),
            generate_text(4, 60_000) + "\n" + generate_text(4, 9_000),
        ]
    )
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = document_quality(spark, str(tmp_path))
    assert to_multiset(result.drop("kept")) == to_multiset(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in rows
    )
    assert result.filter("base_failed and kept").isEmpty()


def test_each_rule_rejects_matching_documents(spark):
    words = generate_text(1, 60).split()
    # Synthetic test data, deliberately low quality.
    cases = [
        (None, " ".join(words)),
        (
            None,
            f"{generate_text(2, 60)} and the clown took out the trash {generate_text(3, 400)}",
        ),
        (None, f"{generate_text(2, 10)} R&D 5%"),
        ("too_short", None),
        ("too_short", ""),
        ("repeated_passages", " ".join(words * 2)),
        ("repeated_lines", "\n".join(f"{word}\nreply\nshare" for word in words)),
        ("stuttering", " ".join(f"{word} {word}" for word in words)),
        ("many_symbols", " | ".join(words)),
        ("few_letters", " ".join(str(n**3) for n in range(100, 160))),
        ("abusive", f"You Stupid idiots, {' '.join(words)}"),
    ]
    docs = documents(spark, enumerate(text for _, text in cases))
    result = quality.apply_quality_rules(docs.withColumn("rejected_by", F.lit(0)))
    assert result.columns == [*docs.columns, "rejected_by"]
    assert to_multiset(result.select("doc_id", "rejected_by")) == to_multiset(
        enumerate(name for name, _ in cases)
    )


def test_single_insult_rejects_only_when_repeated_and_dense(spark):
    # Synthetic abusive texts for testing.
    texts = [
        f"loser {generate_text(1, 60)} Loser",
        f"loser {generate_text(2, 60)}",
        f"loser {generate_text(3, 500)} loser",
    ]
    result = quality.apply_quality_rules(documents(spark, enumerate(texts)))
    assert to_multiset(result.select("doc_id", "rejected_by")) == to_multiset(
        enumerate(["abusive", None, None])
    )


def test_learns_non_english_insults_from_labels(spark, tmp_path):
    # Synthetic abusive texts and labels for testing.
    insults = ["Blöder blödes", "crétin crétins", "tonto tonta"]
    toxic = [
        insults[n % 3].replace(" ", f" {generate_text(n, 40)} ") for n in range(24)
    ]
    toxic += [
        f"{generate_text(50, 30)} tonto tonta {generate_text(n, 1)}" for n in range(20)
    ]
    labelled = [*toxic, *(generate_text(n, 40) for n in range(100, 400)), None]
    unlabelled = [
        f"{word} {generate_text(51, 30)} {word}"
        for word in ("BLÖDEN", "crétine", "tontos")
    ]
    texts = [*labelled, *unlabelled, generate_text(50, 30)]
    labels = [(n, int(n < len(toxic))) for n in range(len(labelled))] + [
        (None, 1),
        (0, None),
    ]
    data_dir = str(tmp_path)
    documents(spark, enumerate(texts)).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, labels, "doc_id long, toxic long").write.parquet(
        f"{data_dir}/labels.parquet"
    )

    expected = to_multiset(
        (n,) for n, text in enumerate(texts) if text not in [*toxic, *unlabelled, None]
    )
    assert (
        to_multiset(document_quality(spark, data_dir).filter("kept").select("doc_id"))
        == expected
    )
    filtered_df = corpus_pipeline.keep_good_documents(
        spark, DOCUMENTS.read(spark, data_dir), data_dir
    )
    assert to_multiset(filtered_df.select("doc_id")) == expected


def test_single_outlier_does_not_shorten_stem():
    toxic_counts = {"los": 41, "lose": 40, "loser": 40, "loser ": 20, "losers": 20}
    assert quality._select_minimal_stems(toxic_counts) == ["loser"]


def test_rules_are_ordered_by_measured_rejection_per_cost(spark):
    def never_rejects(text):
        return F.length(text) < 0

    def cheap_rule(text):
        return text.startswith("x")

    def expensive_rule(text):
        return (
            F.length(F.sha2(F.repeat(text, 50_000), 512)) * cheap_rule(text).cast("int")
            > 0
        )

    docs = documents(
        spark, [(i, f"{'xy'[i % 2]} {generate_text(i, 10)}") for i in range(40)]
    )
    profiles = quality.profile_rules(docs, [never_rejects, expensive_rule, cheap_rule])
    assert [profile.rejection_rate for profile in profiles] == [0, 0.5, 0.5]
    assert quality.order_rules(profiles) == [cheap_rule, expensive_rule, never_rejects]


def test_rules_short_circuit_after_first_rejection(spark):
    def unreachable(text):
        return F.raise_error(text).cast("boolean")

    rejected_by = quality.first_rejection(
        F.col("text"), [quality.too_short, unreachable]
    )
    assert (
        documents(spark, [(1, "short")]).select(rejected_by).first()[0] == "too_short"
    )


def test_empty_input(spark):
    assert quality.apply_quality_rules(documents(spark, [])).isEmpty()


def test_filter_results_agree_with_labels(spark, medium_dir):
    result = document_quality(spark, medium_dir)
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(result))
    rows = result.join(
        spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id"
    ).collect()
    clean_passed = [
        row.kept for row in rows if row.quality and not (row.toxic or row.base_failed)
    ]
    low_quality_passed = [row.kept for row in rows if not row.quality]
    assert sum(clean_passed) >= 0.99 * len(clean_passed)
    assert sum(low_quality_passed) <= 0.02 * len(low_quality_passed)


def test_toxic_documents_are_rejected_in_every_language(spark, large_dir):
    toxic_labels = spark.read.parquet(f"{large_dir}/labels.parquet").filter("toxic = 1")
    languages = DOCUMENTS.read(spark, large_dir).select("doc_id", "lang")
    result = (
        document_quality(spark, large_dir)
        .join(toxic_labels, "doc_id")
        .join(languages, "doc_id")
    )
    pass_rates = dict(
        result.groupBy("lang").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates.keys() == {"de", "en", "es", "fr"}
    assert max(pass_rates.values()) <= 0.05
