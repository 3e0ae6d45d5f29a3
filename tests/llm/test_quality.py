import random
from collections import Counter

import pytest

from tests.llm.corpus import DOCUMENT_SCHEMA, documents, prose, uses_python_udf, table
from tests.support.comparing import assert_same_rows, run_sql
from yieldgap.llm import quality, queries
from yieldgap.llm.quality import RULE_BITS

CLEAN_TEXT = prose(1, 120)
# One text per quality rule, built to fail only that rule.
LOW_QUALITY_TEXTS = {
    "few_words": prose(2, 19),
    "repeated_passages": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "repeated_lines": "\n".join(f"{prose(n, 30)}\nRead on." for n in range(6)),
    "many_symbols": CLEAN_TEXT.replace(". ", "###. "),
    "odd_word_length": " ".join(word * 4 for word in CLEAN_TEXT.split()),
    "letterless_words": " ".join(
        f"{n} {word}" for n, word in enumerate(CLEAN_TEXT.split())
    ),
    "shouting": CLEAN_TEXT.upper(),
    "small_vocabulary": " ".join(
        random.Random(0).choices(CLEAN_TEXT.split()[:20], k=150)
    )
    + ".",
    "unfinished_lines": CLEAN_TEXT.replace(". ", "\n"),
}


def reference_quality_metrics(text):
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.split()]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(map(data.count, b"#*$%&|<>"))
    return (
        len(words),
        len(b"".join(words).decode()),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_query_matches_sql_and_uses_no_python_udf(spark, sample_dir):
    result_df = queries.quality_rules(spark, sample_dir)
    assert_same_rows(
        result_df, run_sql(queries.load_duckdb_sql("quality_rules"), sample_dir)
    )
    assert not uses_python_udf(result_df)


def test_metrics_match_reference_on_edge_cases(spark):
    rng = random.Random(5)
    texts = [
        None,
        "",
        " \n\t",
        "a " * 8,
        "a " * 9,
        "x\u00a0y 😀\x1c\u2028",
        "a\r\na\r\n \n \na",
        prose(3, 50_000) * 2,
    ]
    texts += [
        "".join(rng.choices(["a ", "a ", "a\n", "#\x0b", " "], k=150))
        for _ in range(30)
    ]
    rows = [*enumerate(texts), (None, CLEAN_TEXT), (None, CLEAN_TEXT)]
    signals_df = quality.compute_quality_signals(table(spark, DOCUMENT_SCHEMA, rows))
    assert_same_rows(
        signals_df.select(signals_df.columns[:6]),
        [(doc_id, *reference_quality_metrics(text)) for doc_id, text in rows],
    )


def test_each_rule_sets_its_own_bit(spark):
    signals_df = quality.compute_quality_signals(
        documents(spark, [CLEAN_TEXT, *LOW_QUALITY_TEXTS.values()])
    )
    assert_same_rows(
        signals_df.select("doc_id", "failed_bits"),
        enumerate([0, *(RULE_BITS[name] for name in LOW_QUALITY_TEXTS)]),
    )
    pass_counts = [
        quality.apply_policy(signals_df, policy).filter("kept").count()
        for policy in quality.POLICIES
    ]
    assert pass_counts == [8, 2, 1]


def test_ablations_report_documents_recovered_by_dropping_each_rule(spark):
    short_bit = RULE_BITS["few_words"]
    caps_bit = RULE_BITS["shouting"]
    signals_df = table(
        spark,
        "failed_bits long, n_words long",
        [(0, 50), (short_bit, 3), (short_bit, 4), (short_bit | caps_bit, 5)],
    )
    ablations = {
        (row.policy_version, row.rule): row[2:]
        for row in quality.compute_rule_ablations(signals_df).collect()
    }
    assert ablations[1, "few_words"] == (3, 3, 12, short_bit, short_bit | caps_bit)
    assert ablations[2, "few_words"] == (3, 2, 7, short_bit, short_bit | caps_bit)
    assert ablations[2, "shouting"] == (
        1,
        0,
        0,
        short_bit | caps_bit,
        short_bit | caps_bit,
    )
    assert ablations[2, "many_symbols"] == (0, 0, 0, None, None)


def test_production_policy_agrees_with_labels(spark, sample_dir):
    labelled_df = queries.quality_rules(spark, sample_dir).join(
        queries.read(spark, sample_dir, "labels"), "doc_id"
    )
    predictions = (
        labelled_df.filter("NOT base_failed").select("kept", "quality").collect()
    )
    assert sum(kept == bool(label) for kept, label in predictions) >= 0.99 * len(
        predictions
    )


def test_empty_input_returns_no_ablations(spark):
    assert (
        quality.compute_rule_ablations(
            quality.compute_quality_signals(documents(spark, []))
        ).collect()
        == []
    )


def test_ablations_from_stored_signals_match_sql(spark, sample_dir):
    expected = run_sql(queries.load_duckdb_sql("quality_ablations"), sample_dir)
    assert_same_rows(queries.quality_ablations(spark, sample_dir), expected)


def test_reading_stored_signals_raises_for_unevaluated_rule(
    spark, tmp_path, monkeypatch
):
    quality.write_quality_signals(documents(spark, []), str(tmp_path))
    monkeypatch.setitem(RULE_BITS, "later_rule", 1 << len(RULE_BITS))
    assert quality.read_quality_signals(spark, str(tmp_path)).isEmpty()
    with pytest.raises(ValueError, match="later_rule"):
        quality.read_quality_signals(
            spark,
            str(tmp_path),
            [quality.QualityPolicy(4, ("few_words", "later_rule"))],
        )
