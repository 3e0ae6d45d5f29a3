import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, struct

from tests.llm.corpus import DOCUMENT_SCHEMA, documents, prose, read_sample_rows, table
from tests.support.comparing import assert_same_rows, run_sql
from tests.support.settings import LARGE_SCALE_CONF, configured
from yieldgap.llm import queries
from yieldgap.llm.resampling import HashedNgrams, resample
from yieldgap.llm.selection import kth_smallest


def reference_resampling(
    rows, targets, percent=10, min_words=20, max_ngram_size=1, n_buckets=10_000
):
    def split_words(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    def hash_ngrams(text):
        words = split_words(text)
        ngrams = (
            words[i : i + n]
            for n in range(1, max_ngram_size + 1)
            for i in range(len(words) - n + 1)
        )
        return [zlib.crc32(b" ".join(ngram)) % n_buckets for ngram in ngrams]

    corpus_counts = Counter(bucket for _, text in rows for bucket in hash_ngrams(text))
    target_counts = Counter(bucket for text in targets for bucket in hash_ngrams(text))
    corpus_total = corpus_counts.total() + n_buckets
    target_total = target_counts.total() + n_buckets
    log_ratio_by_bucket = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * corpus_total
                / ((corpus_counts[b] + 1) * target_total)
            )
        )
        for b in corpus_counts
    }
    eligible, ineligible = [], []
    for doc_id, text in rows:
        log_ratios = [log_ratio_by_bucket[bucket] for bucket in hash_ngrams(text)]
        weight = sum(log_ratios) // max(len(log_ratios), 1)
        id_hash = int(
            sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8],
            16,
        )
        score = weight + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )
        (eligible if len(split_words(text)) >= min_words else ineligible).append(
            (doc_id, len(log_ratios), weight, score)
        )
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0], row[1]))
    sample_size = percent * len(eligible) // 100
    return [
        (*row, rank if rank <= sample_size else None)
        for rank, row in enumerate(eligible + ineligible, 1)
    ]


def test_query_matches_brute_force_and_sql(spark, sample_dir):
    actual = queries.importance_resampling(spark, sample_dir).toArrow()
    targets = [text for (text,) in read_sample_rows(sample_dir, "benchmark", "text")]
    assert_same_rows(
        actual,
        reference_resampling(
            read_sample_rows(sample_dir, "documents", "doc_id", "text"), targets
        ),
    )
    assert_same_rows(
        actual, run_sql(queries.load_duckdb_sql("importance_resampling"), sample_dir)
    )


@pytest.mark.parametrize("percent", [50, 100])
def test_edge_cases_with_trigrams_and_duplicates_at_cutoff(spark, percent):
    rows = [
        (None, "No id, TWO Émigrés"),
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "one"),
        (4, "\x00_a_ b\x7fc"),
    ]
    rows += [
        (5, prose(1, 50_000)),
        *[(6, "the same row again")] * 60,
        *((n, prose(n, 5)) for n in range(7, 40)),
    ]
    targets = ["the same", None, prose(8, 5), "émigrés"]
    input_dfs = table(spark, DOCUMENT_SCHEMA, rows), documents(spark, targets)
    with configured(spark, LARGE_SCALE_CONF):
        result_df = resample(
            *input_dfs, percent, min_words=2, features=HashedNgrams(3, 97)
        )
        assert_same_rows(
            result_df, reference_resampling(rows, targets, percent, 2, 3, 97)
        )


def test_score_ties_are_broken_by_lowest_id(spark):
    rows = [(n, "same text") for n in range(3000)]
    expected = reference_resampling(rows, [], min_words=1)
    assert len({row[3] for row in expected if row[4]}) < 300
    assert_same_rows(
        resample(
            table(spark, DOCUMENT_SCHEMA, rows), documents(spark, []), min_words=1
        ),
        expected,
    )


def test_sample_is_weighted_towards_target_distribution(spark):
    rng = random.Random(0)
    topics = [prose(seed, 50).split() for seed in range(5)]
    documents_df = documents(
        spark, (" ".join(rng.choices(topics[n % 5], k=30)) for n in range(1000))
    )
    sampled_rows = (
        resample(documents_df, documents(spark, [" ".join(topics[0])] * 200))
        .filter("rank IS NOT NULL")
        .collect()
    )
    assert (
        len(sampled_rows) == 100
        and sum(row.doc_id % 5 == 0 for row in sampled_rows) > 90
    )


@pytest.mark.parametrize("texts", [[], ["too short"] * 30], ids=["empty", "short"])
def test_sample_is_empty_without_eligible_documents(spark, texts):
    result_df = resample(documents(spark, texts), documents(spark, ["short"]))
    assert_same_rows(result_df, reference_resampling(list(enumerate(texts)), ["short"]))


@pytest.mark.parametrize("k, n_pivots", [(1, 31), (120, 1), (777, 7), (1000, 31)])
def test_quickselect_matches_full_sort(spark, k, n_pivots):
    keys = [(0, "") if n % 3 == 0 else (n % 17, prose(n, 1)) for n in range(1000)]
    kth_key = kth_smallest(
        table(spark, "a long, b string", keys), struct("a", "b"), k, n_pivots
    )
    assert tuple(spark.range(1).select(kth_key).first()[0]) == sorted(keys)[k - 1]


@pytest.mark.parametrize("k", [0, 3])
def test_quickselect_rejects_out_of_range_k(spark, k):
    with pytest.raises(ValueError, match="no key"):
        kth_smallest(table(spark, "a long", [(1,), (None,), (2,)]), col("a"), k)
