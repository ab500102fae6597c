"""Text quality filters, applied as a cascade that short-circuits on the first rejection.

A rule maps a text column to a predicate that is true for rejected texts. Rule order affects cost
but not whether a text is rejected, so rules are profiled on a sample and run in descending order
of rejection rate per unit cost.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, update_wrapper
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.llm.columns import bind_once, null_to_empty
from varve.sources.scratch import materialize

Rule = Callable[[Column], Column]

MIN_WORDS = 10
WINDOW_WORDS = 5
# Common English insults. Some have benign uses, so a single match never rejects a text.
INSULTS = (
    "asshole bastard bitch clown cretin disgusting dumb idiot imbecile jerk loser moron pathetic "
    "scum stupid trash worthless"
).split()
LETTER = r"[\p{L}\p{M}]"
# A stem is a word prefix, so it also matches inflected forms. A stem with a trailing space matches
# only the whole word.
STEM_LENGTHS = range(3, 25)
# Thresholds for an abusive stem: minimum share of occurrences in toxic texts, and maximum p-value.
MIN_TOXIC_SHARE, MAX_CHANCE = 0.8, 1e-4


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return _extract_matches(text, r"\S+")


def total_length(strings: Column) -> Column:
    """Return the total number of code points in an array of strings."""
    return F.length(F.array_join(strings, ""))


def count_symbols(text: Column) -> Column:
    """Count characters that are typical of markup and tables."""
    return F.regexp_count(text, F.lit("[#*$%&|<>]"))


def count_duplicate_lines(text: Column) -> Column:
    """Count non-blank lines that duplicate an earlier line."""
    return bind_once(_non_blank_lines(text), _surplus)


def count_repeated_words(words: Column) -> Column:
    """Count words covered by 5-grams that occur more than once, compared by 64-bit hash.

    `words` is referenced in a loop, so bind it with `bind_once` to avoid re-evaluation.
    """
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)
    hashes = F.transform(
        starts, lambda i: F.xxhash64(*(words[i + k] for k in range(WINDOW_WORDS)))
    )

    def count_covered_words(ngrams: Column) -> Column:
        return F.when(
            _surplus(ngrams) > 0, bind_once(_duplicate_positions(ngrams), _covered)
        ).otherwise(0)

    return F.when(
        F.size(words) > WINDOW_WORDS, bind_once(hashes, count_covered_words)
    ).otherwise(0)


def is_repetitive(n_repeated: Column, n_words: Column) -> Column:
    """Return whether more than 20% of the words are in repeated n-grams."""
    return n_repeated.cast("long") * 5 > n_words


def too_short(text: Column) -> Column:
    """Reject texts with fewer than ten words."""
    return ~text.rlike(rf"\A\s*+(?:\S++\s++){{{MIN_WORDS - 1}}}\S")


def repeated_passages(text: Column) -> Column:
    """Reject texts where more than 20% of the words are in repeated n-grams."""
    return bind_once(
        split_words(text),
        lambda words: is_repetitive(count_repeated_words(words), F.size(words)),
    )


def repeated_lines(text: Column) -> Column:
    """Reject texts where more than half of the non-blank lines duplicate an earlier line."""
    return bind_once(
        _non_blank_lines(text), lambda lines: _surplus(lines) > F.size(lines) / 2
    )


def stuttering(text: Column) -> Column:
    """Reject texts where more than 40% of the words are immediately repeated."""
    return _exceeds_word_ratio(
        F.regexp_count(text, F.lit(r"(?<!\S)(\S++)(?=\s++\1(?!\S))")), 0.4, text
    )


def many_symbols(text: Column) -> Column:
    """Reject texts with a symbol-to-word ratio above 0.2."""
    return _exceeds_word_ratio(count_symbols(text), 0.2, text)


def few_letters(text: Column) -> Column:
    """Reject texts where more than half of the characters are neither letters nor whitespace."""
    return (
        total_length(_extract_matches(text, r"[^\p{L}\s\p{M}]+")) > F.length(text) / 2
    )


def abusive(text: Column, stems: Sequence[str] = ()) -> Column:
    """Reject texts with at least two insults, counting repeats, and more than one per 200 words.

    Words matching any of the `stems` from `fit_abusive_stems` also count as insults.
    """
    patterns = [rf"(?:{'|'.join(INSULTS)})(?=s?(?!\p{{L}}))"]
    if stems:
        patterns.append(
            f"(?<!{LETTER})(?:{'|'.join(stems)})".replace(" ", f"(?!{LETTER})")
        )
    n_insults = F.regexp_count(
        F.lower(text), F.lit(f"(?<![a-z])(?:{'|'.join(patterns)})")
    )
    return bind_once(n_insults, lambda n: (n > 1) & _exceeds_word_ratio(n, 0.005, text))


BASE_RULES = (too_short, repeated_passages)
STYLE_RULES = (repeated_lines, stuttering, many_symbols, few_letters, abusive)


def build_style_rules(stems: Sequence[str]) -> list[Rule]:
    """Return `STYLE_RULES` with `abusive` configured to also match the given stems."""
    fitted_rule = update_wrapper(partial(abusive, stems=stems), abusive)
    return [fitted_rule if rule is abusive else rule for rule in STYLE_RULES]


def fit_abusive_stems(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    max_labels: int = 10_000,
) -> list[str]:
    """Learn the stems associated with toxic documents, in any language the labels cover.

    `labels` contains the id column and `toxic` (0 or 1). At most `max_labels` labels are sampled by
    id hash, and their texts are read in full. Labels with nulls or no matching document are
    ignored. Returns an empty list unless the sample has both toxic and non-toxic texts.
    """
    valid_labels = labels.select(id_column, F.col("toxic").cast("int")).dropna()
    sample = valid_labels.orderBy(F.xxhash64(id_column), "toxic").limit(max_labels)
    texts = docs.select(id_column, null_to_empty(text).alias("text"))
    word_counts = materialize(
        _count_word_occurrences(texts.join(F.broadcast(sample), id_column))
    )
    base_rate = word_counts.agg(F.sum("n_toxic") / F.sum("n")).first()[0]
    if base_rate in (None, 0, 1):
        return []

    n, n_toxic = F.col("n"), F.col("n_toxic")
    # Negative log of the Chernoff bound on the probability of this many toxic occurrences.
    neg_log_p = sum(
        F.when(observed > 0, observed * F.log(observed / (n * rate))).otherwise(0)
        for observed, rate in [(n_toxic, base_rate), (n - n_toxic, 1 - base_rate)]
    )
    candidate_stems = (
        word_counts.withColumn("word", F.concat("word", F.lit(" ")))
        .withColumn("length", F.explode(F.lit(list(STEM_LENGTHS))))
        .filter(F.col("length") <= F.length("word"))
        .groupBy(F.left("word", "length").alias("stem"))
        .agg(F.sum(n).alias("n"), F.sum(n_toxic).alias("n_toxic"))
        .filter(
            (n_toxic >= max(MIN_TOXIC_SHARE, base_rate) * n)
            & (neg_log_p >= -log(MAX_CHANCE))
        )
    )
    return _select_minimal_stems(
        dict(candidate_stems.select("stem", "n_toxic").collect())
    )


@dataclass(frozen=True)
class RuleProfile:
    """A rule's rejection rate and mean evaluation time per text, measured on a sample."""

    rule: Rule
    rejection_rate: float
    nanoseconds: float

    @property
    def rejection_per_cost(self) -> float:
        return self.rejection_rate / max(self.nanoseconds, 1.0)


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule], text: str = "text", sample_rows: int = 2_000
) -> list[RuleProfile]:
    """Profile each rule on about `sample_rows` random texts. An empty sample gives zero metrics."""
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    sample = docs.select(null_to_empty(text).alias("text")).sample(fraction, seed=1)
    trials = F.array(*(_time_condition(rule(F.col("text"))) for rule in rules))
    means = (
        sample.select(trials.alias("trials"))
        .select(F.posexplode("trials").alias("rule", "trial"))
        .groupBy("rule")
        .agg(F.avg("trial.rejected"), F.avg("trial.nanoseconds"))
    )
    metrics = {i: values for i, *values in means.collect()}
    return [
        RuleProfile(rule, *metrics.get(i, (0.0, 0.0))) for i, rule in enumerate(rules)
    ]


def order_rules(profiles: Sequence[RuleProfile]) -> list[Rule]:
    """Sort rules by descending rejection rate per unit cost, breaking ties by lower cost."""
    ranked = sorted(profiles, key=lambda p: (-p.rejection_per_cost, p.nanoseconds))
    return [profile.rule for profile in ranked]


def first_rejection(text: Column, rules: Sequence[Rule]) -> Column:
    """Return the name of the first rejecting rule, or null. Later rules are not evaluated."""
    names = (F.when(rule(text), rule.__name__) for rule in rules)
    return F.coalesce(*names, F.lit(None).cast("string"))


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = (*BASE_RULES, *STYLE_RULES),
    text: str = "text",
    sample_rows: int = 2_000,
) -> DataFrame:
    """Add `rejected_by`: the name of a rule that rejects the document, or null if it passes.

    If several rules reject it, the one reported depends on the profiled order. Rows are evaluated
    independently without a shuffle, so duplicate rows get the same result and empty input gives
    empty output. Null text is treated as empty, which is too short. An existing `rejected_by`
    column is overwritten.
    """
    ordered_rules = order_rules(profile_rules(docs, rules, text, sample_rows))
    return docs.withColumn(
        "rejected_by", first_rejection(null_to_empty(text), ordered_rules)
    )


def _count_word_occurrences(texts: DataFrame) -> DataFrame:
    """Count each `word`'s occurrences overall (`n`) and in `toxic` texts (`n_toxic`).

    Occurrences are deduplicated per text, then per context (previous and next word). Otherwise
    every word of a toxic text with many near-duplicates would look abusive.
    """

    def add_context(words: Column) -> Column:
        def build_occurrence(word: Column, i: Column) -> Column:
            context_hash = F.xxhash64(F.get(words, i - 1), F.get(words, i + 1))
            return F.struct(word.alias("word"), context_hash.alias("neighbours"))

        return F.transform(words, build_occurrence)

    occurrences = bind_once(
        _extract_matches(F.lower("text"), f"{LETTER}+"), add_context
    )
    return (
        texts.withColumn("text_hash", F.xxhash64("text"))
        .select("text_hash", "toxic", F.inline(occurrences))
        .groupBy("text_hash", "word", "toxic")
        .agg(F.min("neighbours"))
        .drop("text_hash")
        .distinct()
        .groupBy("word")
        .agg(F.count("*").alias("n"), F.sum("toxic").alias("n_toxic"))
    )


def _select_minimal_stems(n_toxic: dict[str, int]) -> list[str]:
    """Extend stems while they retain 95% of toxic matches, then drop those prefixed by another."""
    too_broad = {
        stem[:-1]
        for stem, n in n_toxic.items()
        if n >= 0.95 * n_toxic.get(stem[:-1], 0)
    }
    stems = n_toxic.keys() - too_broad
    return sorted(
        stem for stem in stems if stems.isdisjoint(stem[:i] for i in range(len(stem)))
    )


def _time_condition(condition: Column) -> Column:
    """Evaluate a condition and measure its elapsed time on the executor."""

    def nano_time() -> Column:
        return F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")

    timed_result = F.array(nano_time(), F.when(condition, 1).otherwise(0), nano_time())
    return bind_once(
        timed_result,
        lambda r: F.struct(r[1].alias("rejected"), (r[2] - r[0]).alias("nanoseconds")),
    )


def _extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))


def _surplus(values: Column) -> Column:
    """Count array elements that duplicate an earlier element."""
    return F.size(values) - F.size(F.array_distinct(values))


def _exceeds_word_ratio(count: Column, ratio: float, text: Column) -> Column:
    """Return whether `count` exceeds `ratio` times the larger of the word count and `MIN_WORDS`.

    Most texts fall below the `MIN_WORDS` threshold, so checking it first skips the word count.
    """
    return bind_once(
        count,
        lambda n: (n > ratio * MIN_WORDS) & (n > ratio * F.size(split_words(text))),
    )


def _duplicate_positions(values: Column) -> Column:
    """Return the sorted positions of all values that occur more than once."""
    indexed = F.transform(
        values, lambda value, i: F.struct(value.alias("value"), i.alias("place"))
    )

    def find_adjacent_duplicates(entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["value"].isin(
                F.get(entries, i - 1)["value"], F.get(entries, i + 1)["value"]
            )

        return F.sort_array(F.filter(entries, is_duplicate)["place"])

    return bind_once(F.sort_array(indexed), find_adjacent_duplicates)


def _covered(starts: Column) -> Column:
    """Count the words covered by n-grams at the given sorted start positions."""
    lengths = F.transform(
        starts, lambda pos, i: F.least(F.get(starts, i + 1) - pos, F.lit(WINDOW_WORDS))
    )
    return F.aggregate(lengths, F.lit(0), lambda total, n: total + n)
