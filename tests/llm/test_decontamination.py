import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm.corpus import DOCUMENT_SCHEMA, documents, prose, table
from tests.support.comparing import assert_same_rows, run_sql
from yieldgap.llm import queries, spans
from yieldgap.llm.decontamination import find_contamination
from yieldgap.llm.fm_index import FMIndex
from yieldgap.llm.frames import utf8_bytes

BENCHMARK_SCHEMA = "item_id long, text string"


def split_words(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def reference_contamination(text, items, ngram_size):
    words = split_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        size = min(ngram_size, len(item_words := split_words(item_text)))
        ngrams = {
            item_words[i : i + size] for i in range(len(item_words) - size + 1) if size
        }
        for start in (i for i in range(len(words)) if words[i : i + size] in ngrams):
            matched_positions.update(range(start, start + size))
            matched_item_ids.add("" if item_id is None else str(item_id))
    return len(words), len(matched_positions), sorted(matched_item_ids)


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 3), max_size=200),
    st.lists(st.integers(1, 3), min_size=1, max_size=4),
)
def test_fm_index_locates_all_occurrences(text, pattern):
    text = [*text, 3, 0]
    index = FMIndex(np.array(text))
    (first_row,), (count,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [i for i in range(len(text)) if text[i : i + len(pattern)] == pattern]
    assert sorted(index.locate(np.arange(first_row, first_row + count))) == expected


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(queries.load_duckdb_sql("benchmark_decontamination"), sample_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_decontamination(spark, sample_dir), expected)


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 1, "block_bytes": 150}])
def test_edge_cases_match_brute_force_across_shard_and_block_sizes(spark, sizes):
    rng = random.Random(2)

    def generate_text(n_words):
        return "".join(rng.choices(["a ", "B,", "é-", "É\n", "c\x00", "7_"], k=n_words))

    items = [(n, generate_text(n % 7 + 3)) for n in range(5, 20)]
    items += [(None, "Solo"), (1, None), (2, "?!"), (5, "a a"), (5, "a a")]
    rows = [
        *enumerate(
            [
                None,
                "",
                "...",
                "solo",
                generate_text(30_000),
                *map(generate_text, range(40)),
            ]
        ),
        (None, "a a"),
    ]
    result_df = find_contamination(
        table(spark, DOCUMENT_SCHEMA, rows + rows[-3:]),
        table(spark, BENCHMARK_SCHEMA, items),
        4,
        **sizes,
    )
    assert_same_rows(
        result_df.drop("spans"),
        [(doc_id, *reference_contamination(text, items, 4)) for doc_id, text in rows],
    )


def test_spans_cover_contaminated_passages_and_ngrams_do_not_cross_documents(spark):
    item = prose(1, 14)
    halves = [" ".join(item.split()[:7]), " ".join(item.split()[7:])]
    docs = table(
        spark,
        DOCUMENT_SCHEMA,
        enumerate([f"Début: {item} {item} Middle. {item}", *halves]),
        partitions=1,
    )
    result_df = find_contamination(
        docs, table(spark, BENCHMARK_SCHEMA, [(1, item)])
    ).join(docs.select("doc_id", "text"), "doc_id")
    cleaned_df = result_df.select(
        "doc_id", F.size("spans"), spans.cut(utf8_bytes(), col("spans")).cast("string")
    )
    assert_same_rows(
        cleaned_df.collect(),
        [(0, 2, "Début: Middle. "), (1, 0, halves[0]), (2, 0, halves[1])],
    )


def test_handles_empty_inputs(spark):
    assert (
        find_contamination(
            documents(spark, []), table(spark, BENCHMARK_SCHEMA, [(1, "a")])
        ).collect()
        == []
    )
    assert_same_rows(
        find_contamination(
            documents(spark, ["a b"]), table(spark, BENCHMARK_SCHEMA, [])
        ),
        [(0, 2, 0, [], [])],
    )
