import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpus import prose, table
from tests.llm.test_packing import ids_of
from tests.support.comparing import assert_same_rows
from yieldgap.llm import packing
from yieldgap.sources.scratch import materialize

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# A synthetic benchmark item and synthetic PII.
ITEM = prose(9, 15)
PRIVATE = "Born May 1, 1980, call 202-555-0143."
TEXTS = [
    (1, prose(1, 60)),
    (1, prose(1, 60)),
    (2, None),
    (3, ""),
    (4, prose(4, 60).upper()),
    (5, prose(5, 20_000)),
    (6, prose(5, 20_000) + " One more."),
    (7, f"{prose(7, 60)} {ITEM}"),
    (8, f"{prose(8, 60)} {PRIVATE}"),
    (None, prose(10, 60)),
    (None, f"{ITEM} {prose(11, 60)}"),
]


@pytest.fixture
def dataset(spark, tmp_path):
    table(spark, "item_id long, text string", [(1, ITEM)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, dataset):
    outputs = [
        table(
            spark,
            DOCUMENT_SCHEMA,
            [(doc_id, text, None, "web", None) for doc_id, text in TEXTS],
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], dataset)))
    input_df, *filtered_dfs, chunks = outputs
    assert all(docs.dtypes == input_df.dtypes for docs in filtered_dfs)
    doc_ids_by_stage = [
        [row.doc_id for row in docs.orderBy("doc_id").collect()]
        for docs in filtered_dfs
    ]
    assert doc_ids_by_stage == [
        [None, None, 1, 1, 5, 6, 7, 8],
        [None, None, 1, 5, 7, 8],
        [None, 1, 5, 8],
        [None, 1, 5, 8],
    ]

    chunks = chunks.orderBy("start").collect()
    for row in filtered_dfs[-1].collect():
        assert row.n_chars == len(row.text) and ((row.doc_id, row.text) in TEXTS) == (
            row.doc_id != 8
        )
        packed_ids = b"".join(
            chunk.ids for chunk in chunks if chunk.doc_id == row.doc_id
        )
        assert np.frombuffer(packed_ids, "<u4").tolist() == ids_of(row.text)


def test_intermediate_stages_handle_edge_cases_without_quality_filter(spark, dataset):
    rows = [(1, None), (2, ""), (3, prose(3, 30)), (3, prose(3, 30)), (None, ITEM)]
    docs = table(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, text, None, None, None) for doc_id, text in rows],
    )
    expected_by_stage = [[rows[0], rows[2], rows[4]], rows[:4], rows]
    for (_, stage), expected_rows in zip(corpus_pipeline.STAGES[1:], expected_by_stage):
        assert_same_rows(
            stage(spark, docs, dataset).select("doc_id", "text"), expected_rows
        )


def test_handles_empty_input(spark, dataset):
    table(spark, DOCUMENT_SCHEMA, []).write.parquet(f"{dataset}/documents.parquet")
    assert corpus_pipeline.run(spark, dataset).collect() == []


def test_packing_retrieves_all_candidates_sharing_frequent_terms_with_seed(
    spark, dataset, monkeypatch
):
    original_search = packing.search
    search_counts = []

    def spy_search(seeds_df, candidates_df, *args):
        hits_df = original_search(seeds_df, candidates_df, *args)
        search_counts.append(
            (hits_df.count(), seeds_df.count() * candidates_df.count())
        )
        return hits_df

    monkeypatch.setattr(packing, "search", spy_search)
    rows = [(n, "cat dog horse cow sheep " * 8, "en", "web", 192) for n in range(300)]
    corpus_pipeline.pack(
        spark, table(spark, DOCUMENT_SCHEMA, rows).coalesce(1), dataset
    )
    assert search_counts[0][0] == search_counts[0][1] > 0


def test_packing_retrieves_documents_without_rarest_seed_terms(spark, dataset):
    # Each long text shares its 40 rarest (synthetic) terms with one stub, and only topic terms with other documents.
    topics = ["cat dog horse cow ", "red blue green pink ", "one two six ten "]
    stubs = [
        " ".join(f"q{topic_tag}{a}{b}" for a in "abcde" for b in "stuvwxyz")
        for topic_tag in "xyz"
    ]
    texts = (
        [topic * 20 + stub for topic, stub in zip(topics, stubs)]
        + stubs
        + [topic * 10 for topic in topics] * 156
    )
    rows = [(n, text, "en", "web", len(text)) for n, text in enumerate(texts)]
    chunks = corpus_pipeline.pack(
        spark, table(spark, DOCUMENT_SCHEMA, rows).coalesce(1), dataset
    ).collect()
    for seed in (chunk for chunk in chunks if chunk.doc_id < 3):
        sequence_chunks = [
            chunk for chunk in chunks if chunk.sequence_id == seed.sequence_id
        ]
        assert {chunk.doc_id % 3 for chunk in sequence_chunks} == {seed.doc_id}
        assert sum(chunk.length for chunk in sequence_chunks) == 4096
