"""Rule-based quality signals: text metrics are computed once, and failed rules are recorded in a bitmask.

Once the signals are stored, applying another policy or running rule ablations needs only bitwise operations and
never rescans the text.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    bit_and,
    bit_or,
    col,
    concat,
    concat_ws,
    count,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    right,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from yieldgap.llm.frames import bind_once, expand_struct, text_or_empty
from yieldgap.sources.files import qualify_path, read_bytes, write_if_absent

REPEAT_WINDOW = 8
SYMBOLS = "[#*$%&|<>]"

# Failure predicates over the text metrics. A rule's position determines its bit, so append new rules at the end.
RULES: dict[str, Callable[[Column], Column]] = {
    "few_words": lambda m: m.n_words < 20,
    "repeated_passages": lambda m: 100 * m.n_repeat_words > 30 * m.n_words,
    "repeated_lines": lambda m: (m.n_dup_lines > 2)
    & (100 * m.n_dup_lines > 30 * m.n_lines),
    "many_symbols": lambda m: 100 * m.n_symbols > 10 * m.n_words,
    "odd_word_length": lambda m: ~m.word_chars.between(2 * m.n_words, 12 * m.n_words),
    "letterless_words": lambda m: 100 * m.n_letterless_words > 30 * m.n_words,
    "shouting": lambda m: 100 * m.n_capitals > 40 * m.word_chars,
    # Prose vocabulary grows faster than the square root of its length, so this works for short and long documents.
    "small_vocabulary": lambda m: m.n_distinct_words * m.n_distinct_words
    < 4 * m.n_words,
    "unfinished_lines": lambda m: 100 * m.n_finished_lines < 50 * m.n_lines,
}
RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """The rules a document must pass. Published versions are immutable; any change requires a new version."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[name] for name in set(self.rules))

    def failures(self, failed_bits: Column) -> Column:
        return failed_bits.bitwiseAND(self.mask)

    def keeps(self, failed_bits: Column) -> Column:
        return self.failures(failed_bits) == 0


BASE_POLICY = QualityPolicy(1, ("few_words", "repeated_passages"))
JUNK_RULES = (
    "repeated_lines",
    "many_symbols",
    "odd_word_length",
    "letterless_words",
    "shouting",
    "small_vocabulary",
)
PRODUCTION_POLICY = QualityPolicy(2, (*BASE_POLICY.rules, *JUNK_RULES))
PROSE_ONLY_POLICY = QualityPolicy(3, (*PRODUCTION_POLICY.rules, "unfinished_lines"))
POLICIES = (BASE_POLICY, PRODUCTION_POLICY, PROSE_ONLY_POLICY)


def evaluate_rules(text: Column) -> Column:
    """Return a struct of the metrics (``measured``) and failure bitmask (``failed_bits``) for non-null text."""

    def apply_rules(metrics: Column) -> Column:
        bits = (
            when(fails(metrics), RULE_BITS[name]).otherwise(0).cast("long")
            for name, fails in RULES.items()
        )
        failed_bits = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
        return struct(metrics.alias("measured"), failed_bits.alias("failed_bits"))

    return bind_once(_compute_text_metrics(text), apply_rules)


def compute_quality_signals(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, all metrics and ``failed_bits`` for every row, including duplicates and rows with null IDs.

    Words are split on ASCII whitespace, and blank lines are ignored. Null or empty text yields 0 for every metric
    and fails ``few_words``. Text is never truncated, and no shuffle is required.
    """
    signals = documents.select("doc_id", expand_struct(evaluate_rules(text_or_empty())))
    return signals.select("doc_id", "measured.*", "failed_bits")


def write_quality_signals(documents: DataFrame, path: str) -> None:
    """Write quality signals to a new directory. The rule-to-bit mapping is written last as a completion marker."""
    path = qualify_path(documents.sparkSession, path)
    compute_quality_signals(documents).write.parquet(f"{path}/entries")
    write_if_absent(f"{path}/bits.json", json.dumps(RULE_BITS, indent=2).encode())


def read_quality_signals(
    spark: SparkSession, path: str, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """Read stored quality signals. Raise ``ValueError`` if a rule in ``policies`` has a missing or mismatched bit."""
    path = qualify_path(spark, path)
    stored_bits = json.loads(read_bytes(f"{path}/bits.json"))
    if missing_rules := sorted(
        {
            name
            for policy in policies
            for name in policy.rules
            if stored_bits.get(name) != RULE_BITS[name]
        }
    ):
        raise ValueError(
            f"the ledger at {path} has no bit for {', '.join(missing_rules)}; write a new one"
        )
    return spark.read.parquet(f"{path}/entries")


def apply_policy(
    signals: DataFrame, policy: QualityPolicy = PRODUCTION_POLICY
) -> DataFrame:
    """Add ``policy_version`` and a ``kept`` flag indicating whether each document passes the policy."""
    return signals.withColumns(
        {
            "kept": policy.keeps(col("failed_bits")),
            "policy_version": lit(policy.version),
        }
    )


def filter_by_policy(
    documents: DataFrame, policy: QualityPolicy = PRODUCTION_POLICY
) -> DataFrame:
    """Return the rows that pass a policy, with all their columns, for jobs that do not need stored signals."""
    return documents.filter(policy.keeps(evaluate_rules(text_or_empty()).failed_bits))


def compute_rule_ablations(
    signals: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """For each policy and rule, count rejections and the documents and words recovered by removing only that rule.

    ``always_with`` and ``ever_with`` are the bitwise AND and OR of ``failed_bits`` over documents that fail the rule;
    both are null if none fail. The signals are pre-aggregated to one row per distinct bitmask.
    """
    bitmask_counts = signals.groupBy("failed_bits").agg(
        count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    failed_bits = col("failed_bits")
    rule_results = [
        struct(
            lit(policy.version).alias("policy_version"),
            lit(name).alias("rule"),
            (failed_bits.bitwiseAND(RULE_BITS[name]) != 0).alias("fails"),
            (policy.failures(failed_bits) == RULE_BITS[name]).alias("alone"),
        )
        for policy in policies
        for name in policy.rules
    ]
    fails_rule = col("fails")
    is_only_failure = col("alone")
    return (
        bitmask_counts.select("*", inline(array(*rule_results)))
        .groupBy("policy_version", "rule")
        .agg(
            F.sum(fails_rule.cast("long") * col("n_docs")).alias("n_failed"),
            F.sum(is_only_failure.cast("long") * col("n_docs")).alias("n_regained"),
            F.sum(is_only_failure.cast("long") * col("n_words")).alias(
                "words_regained"
            ),
            bit_and(when(fails_rule, failed_bits)).alias("always_with"),
            bit_or(when(fails_rule, failed_bits)).alias("ever_with"),
        )
    )


def _compute_text_metrics(text: Column) -> Column:
    def count_characters(pattern: str) -> Column:
        return length(text) - length(regexp_replace(text, pattern + "+", ""))

    def build_metrics(parts: Column) -> Column:
        words, lines = parts.words, parts.lines
        metrics = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": count_characters(SYMBOLS),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(words) > REPEAT_WINDOW, _count_repeated_words(words)
            ).otherwise(0),
            "n_lines": size(lines),
            "n_finished_lines": size(F.filter(lines, _has_terminal_punctuation)),
            "n_capitals": count_characters(r"\p{Lu}"),
            "n_letterless_words": regexp_count(
                concat(lit(" "), text), lit(r"\s[^\s\p{L}]++(?!\S)")
            ),
            "n_distinct_words": size(array_distinct(words)),
        }
        return struct(
            *(metric.cast("long").alias(name) for name, metric in metrics.items())
        )

    words = array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    return bind_once(struct(words.alias("words"), lines.alias("lines")), build_metrics)


def _has_terminal_punctuation(line: Column) -> Column:
    return right(rtrim(line, lit(" \t\r\"')”»")), lit(1)).isin(*".!?…。")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams, found by sorting the n-grams and comparing adjacent ones."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram.phrase == get(sorted_ngrams, i - 1).phrase) | (
                ngram.phrase == get(sorted_ngrams, i + 1).phrase
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        strides = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(strides, lit(0), lambda total, stride: total + stride)

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed_ngrams = transform(
            ngrams,
            lambda ngram, start: struct(ngram.alias("phrase"), start.alias("start")),
        )
        n_repeated = bind_once(
            bind_once(sort_array(indexed_ngrams), find_duplicate_starts),
            count_covered_words,
        )
        return when(size(array_distinct(ngrams)) < size(ngrams), n_repeated).otherwise(
            0
        )

    ngram_starts = sequence(lit(1), size(words) - (REPEAT_WINDOW - 1))
    return bind_once(
        transform(
            ngram_starts,
            lambda start: array_join(F.slice(words, start, REPEAT_WINDOW), " "),
        ),
        count_from_ngrams,
    )
