import math
import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import DOCUMENT_SCHEMA, documents, prose, read_sample_rows, table
from yieldgap.llm import index_scan, neighbours, packing, queries, tokenizing
from yieldgap.llm.arrays import take_values
from yieldgap.llm.bm25 import BUCKET_BITS, Collection, TermCounts
from yieldgap.llm.bundles import bundle, unbundle
from yieldgap.llm.neighbours import search
from yieldgap.llm.tokenizing import Encoder, tokenize
from yieldgap.sources.scratch import materialize

WORDS, BYTES = (
    os.path.join(os.environ["TOKENIZER_DIR"], name)
    for name in (queries.VOCABULARY, "byte_bpe_50k.json")
)
TOKENIZERS = {
    path: (Tokenizer.from_file(path), Encoder(path, 2)) for path in (WORDS, BYTES)
}
FRAGMENTS = [
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\u00a0",
    "A",
    "s",
    "'",
    ".",
    "!,",
    "é",
    "\u0301",
    "Σ",
    "İ",
]
FRAGMENTS += ["7", "😀", "<|endoftext|>", "ß", "×", "=", "\u0338", "##", "re", "½"]
TOPICS = [
    "cat dog horse cow sheep goat pig duck",
    "red blue green pink black white grey brown",
    "one two six ten four five",
]


def ids_of(text, path=WORDS):
    return [*TOKENIZERS[path][0].encode(text or "", add_special_tokens=False).ids, 2]


def get_sequence_lengths(chunks):
    """Return the token count of each sequence, asserting that its chunks are contiguous and non-empty."""
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id] and chunk.length > 0
        sequence_lengths[chunk.sequence_id] += chunk.length
    return sequence_lengths


@pytest.mark.parametrize("path", TOKENIZERS, ids=os.path.basename)
@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
    )
)
def test_encoder_matches_reference_tokenizer(path, texts):
    encoder = TOKENIZERS[path][1]
    assert encoder.by_words == (path == WORDS)
    encoded = encoder.encode(pa.array(texts, pa.binary())).to_pylist()
    assert [np.frombuffer(ids, encoder.dtype).tolist() for ids in encoded] == [
        ids_of(text, path) for text in texts
    ]


def test_encoder_matches_reference_tokenizer_on_all_fragment_triples():
    texts = list(map("".join, product(FRAGMENTS, repeat=3)))
    encoded = TOKENIZERS[WORDS][1].encode(pa.array(texts, pa.binary())).to_pylist()
    assert [np.frombuffer(ids, "<u2").tolist() for ids in encoded] == list(
        map(ids_of, texts)
    )


def test_word_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHED_WORDS", 50)
    encoder = Encoder(WORDS, 2)
    for text in [prose(seed % 3, 40) for seed in range(8)]:
        assert np.frombuffer(
            encoder.encode(pa.array([text.encode()]))[0].as_py(), "<u2"
        ).tolist() == ids_of(text)
        assert len(encoder.words) < 100


def test_hash_collisions_preserve_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "HASH_FACTORS", np.zeros(64, np.uint32))
    encoder = Encoder(WORDS, 2)
    assert encoder.by_words
    for text in [prose(seed % 3, 40) for seed in range(8)]:
        assert np.frombuffer(
            encoder.encode(pa.array([text.encode()]))[0].as_py(), "<u2"
        ).tolist() == ids_of(text)


def encode_text(encoder, text):
    return np.frombuffer(
        encoder.encode(pa.array([text.encode()]))[0].as_py(), "<u2"
    ).tolist()


def test_cached_short_words_skip_entry_lookup(monkeypatch):
    encoder = Encoder(WORDS, 2)
    text = "the cat, the dog and 7 wörds"
    lookup_counts = []
    encode_text(encoder, text)
    original_entries = encoder._entries
    monkeypatch.setattr(
        encoder,
        "_entries",
        lambda words: lookup_counts.append(len(words)) or original_entries(words),
    )
    assert encode_text(encoder, text) == ids_of(text) and sum(lookup_counts) == 0


def test_slot_collisions_and_shared_prefixes_preserve_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "SLOT_BITS", 1)
    encoder = Encoder(WORDS, 2)
    word = "internationalizations"
    texts = [
        *(word[:n] + suffix for n in range(6, 20) for suffix in ("", " ", "\0")),
        "\0",
        "\0\0",
        " ",
        "",
        prose(1, 40),
    ]
    for text in [*texts, *reversed(texts)]:
        assert encode_text(encoder, text) == ids_of(text)


def test_cache_growth_preserves_token_ids_for_words_of_any_token_count():
    encoder = Encoder(WORDS, 2)
    text = " ".join(("qzxj" * 8)[:n] for n in range(1, 33))
    assert {len(ids_of(word)) - 1 for word in text.split()[:15]} >= {1, 6, 7}
    for seed in range(4):
        assert encode_text(encoder, f"{prose(seed, 300)} {text}") == ids_of(
            f"{prose(seed, 300)} {text}"
        )


@settings(deadline=None)
@given(
    st.lists(
        st.text(tokenizing.PLAIN_LETTERS, min_size=1)
        | st.sampled_from(["in", "to", "get", "her", "s"])
    )
)
def test_plain_word_fast_path_does_not_merge_across_words(words):
    encoder = TOKENIZERS[WORDS][1]
    ids, offsets = encoder._encode_plain(pa.array(words, pa.binary()))
    assert encoder.has_shortcut
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == [
        ids_of(word)[:-1] for word in words
    ]


@pytest.mark.parametrize("kind", [np.uint8, np.uint32, np.int64])
def test_take_values_raises_on_out_of_bounds_index(kind):
    assert take_values(np.arange(5, 8), np.array([2, 0], kind)).tolist() == [7, 5]
    with pytest.raises(IndexError):
        take_values(np.arange(5, 8), np.array([0, 3], kind))


def test_uncased_vocabulary_caches_words_case_insensitively():
    encoder = Encoder(WORDS, 2)
    encode_text(encoder, "zebra")
    cache_size = len(encoder.words)
    assert (
        encode_text(encoder, "Zebra ZEBRA") == ids_of("Zebra ZEBRA")
        and len(encoder.words) == cache_size
    )
    assert encode_text(encoder, "<|endoftext|> <|ENDOFTEXT|>") == ids_of(
        "<|endoftext|> <|ENDOFTEXT|>"
    )


@pytest.mark.parametrize("n_terms", [1, 5, 32])
def test_rarest_terms_match_reference_sort(n_terms):
    encoder = TOKENIZERS[WORDS][1]
    texts = ["", *(prose(n, 3 * n) for n in range(1, 30)), "", "a", "a"]
    term_counts = TermCounts(
        encoder.encode(pa.array(texts, pa.binary())), encoder.word_edges()
    )
    levels = np.zeros(1 << BUCKET_BITS, np.uint8)
    levels[term_counts.buckets] = np.random.default_rng(0).choice(
        [0, 1, 2, 9, 255], len(term_counts.buckets)
    )
    sorted_indices = sorted(
        np.flatnonzero(levels[term_counts.buckets]),
        key=lambda i: levels[term_counts.buckets[i]],
    )
    expected = [
        [i for i in sorted_indices if term_counts.docs[i] == doc][:n_terms]
        for doc in range(len(texts))
    ]
    assert Collection(len(texts), 1, levels).rarest(
        term_counts, n_terms
    ).tolist() == sum(expected, [])


def reference_bm25(texts):
    """Return a brute-force BM25 scorer, ``score(query_id, doc_id)``, that uses all terms of the query text."""
    docs = [Counter(text.split()) for text in texts]
    doc_freqs = Counter(word for doc in docs for word in doc)
    mean_length = sum(doc.total() for doc in docs) / len(docs)

    def score(query_id, doc_id):
        length_norm = 1.2 * (0.25 + 0.75 * docs[doc_id].total() / mean_length)
        term_stats = [(doc_freqs[word], docs[doc_id][word]) for word in docs[query_id]]
        return sum(
            math.log(1 + (len(docs) - df + 0.5) / (df + 0.5))
            * tf
            * 2.2
            / (tf + length_norm)
            for df, tf in term_stats
        )

    return score


def run_search(spark, texts, top_k, path=WORDS, **options):
    """Search all texts using every 20th text as a query, and collect the hits."""
    encoder = TOKENIZERS[path][1]
    tokens_df = materialize(
        tokenize(documents(spark, texts), encoder).withColumnRenamed("doc_id", "key")
    )
    return search(
        tokens_df.filter("key % 20 = 0"),
        tokens_df,
        encoder.word_edges(),
        top_k,
        materialize,
        **options,
    ).collect()


def test_sharded_index_top_k_approximates_brute_force_bm25(spark):
    rng = random.Random(0)
    words = sorted(set(prose(0, 500).replace(".", "").split()))
    texts = [" ".join(rng.choices(words, k=rng.randint(2, 30))) for _ in range(1000)]
    score = reference_bm25(texts)
    hits = run_search(spark, texts, 8)
    assert [hit.score for hit in hits] == pytest.approx(
        [score(hit.seed, hit.key) for hit in hits], rel=0.02
    )
    top_k_cutoffs = {
        seed: sorted(score(seed, doc_id) for doc_id in range(1000))[-8]
        for seed in range(0, 1000, 20)
    }
    assert (
        len(hits) == 8 * 50
        and np.mean(
            [score(hit.seed, hit.key) >= top_k_cutoffs[hit.seed] for hit in hits]
        )
        >= 0.97
    )


def test_all_term_queries_on_long_texts_approximate_brute_force_bm25(spark):
    rng = random.Random(0)
    words = list(map("".join, product("bdklmnst", "aeiou", "bdklmnst")))
    texts = [" ".join(rng.choices(words, k=rng.randint(60, 200))) for _ in range(400)]
    score = reference_bm25(texts)
    hits = run_search(spark, texts, 8, query_terms=None)
    assert [hit.score for hit in hits] == pytest.approx(
        [score(hit.seed, hit.key) for hit in hits], rel=0.02
    )
    top_k_cutoffs = {
        seed: sorted(score(seed, doc_id) for doc_id in range(400))[-8]
        for seed in range(0, 400, 20)
    }
    assert (
        len(hits) == 8 * 20
        and np.mean(
            [score(hit.seed, hit.key) >= top_k_cutoffs[hit.seed] for hit in hits]
        )
        >= 0.95
    )


def test_seed_with_many_duplicates_gets_top_k_hits_with_equal_scores(spark):
    texts = ["the same few words"] * 2000
    hits = run_search(spark, texts, 2000, BYTES, shard_postings=32)
    hit_counts = Counter(hit.seed for hit in hits)
    assert (
        len(hit_counts) == 100
        and set(hit_counts.values()) == {2000}
        and len({hit.key for hit in hits}) == 2000
    )
    assert len({hit.score for hit in hits}) == 1


def test_frequent_terms_do_not_drop_top_k_hits(spark):
    rng = random.Random(0)
    words = " ".join(TOPICS).split()
    texts = [" ".join(rng.choices(words, k=rng.randint(2, 12))) for _ in range(1000)]
    score = reference_bm25(texts)
    hits = run_search(spark, texts, 8)
    assert [hit.score for hit in hits] == pytest.approx(
        [score(hit.seed, hit.key) for hit in hits], rel=0.05
    )
    assert len(hits) == 8 * 50 and sorted(hits) == sorted(
        run_search(spark, texts, 8, shard_postings=2000)
    )


def test_scan_with_many_blocks_segments_and_ranges_matches_sharded_search(
    spark, monkeypatch
):
    texts = [
        ("copy", f"copy {prose(n % 50, 3)}", prose(n, 5))[n % 3] for n in range(900)
    ]
    sharded_hits = run_search(spark, texts, 5, shard_postings=1000)
    monkeypatch.setattr(neighbours, "BLOCK_BYTES", 2000)
    for name, value in {
        "SEGMENT_BYTES": 8000,
        "RANGE_ENTRIES": 30,
        "CELLS": 100,
        "DENSE_SHARE": 0.2,
    }.items():
        monkeypatch.setattr(index_scan, name, value)
    for shard_postings in (0, 64):
        assert sorted(
            run_search(spark, texts, 5, shard_postings=shard_postings)
        ) == sorted(sharded_hits)


def test_scan_reads_only_required_terms_at_two_bytes_per_posting(spark, monkeypatch):
    byte_counts, original_scan = [], neighbours.scan

    def spy_scan(queries_df, index_df, *args):
        byte_counts.append(index_df.groupBy().sum("n_bytes").first()[0])
        return original_scan(queries_df, index_df, *args)

    monkeypatch.setattr(neighbours, "scan", spy_scan)
    words = list(map("".join, product("bdklmnst", "aeiou", "bdklmnst")))
    encoder = TOKENIZERS[WORDS][1]
    docs = documents(
        spark, [" ".join(words[:30])] * 200 + [" ".join(words[30:60])] * 50
    ).coalesce(1)
    tokens_df = materialize(tokenize(docs, encoder).withColumnRenamed("doc_id", "key"))
    assert (
        search(
            tokens_df.filter("key IN (0, 200)"),
            tokens_df,
            encoder.word_edges(),
            250,
            materialize,
        ).count()
        == 250
    )
    assert byte_counts == [200 * 30 * 2 + (250 + 30) * 16]


@pytest.mark.parametrize("rarity", [0.5, 9000.0])
@pytest.mark.parametrize("shares", list(product([0.2, 1], [0, 99])), ids=str)
def test_all_block_scoring_strategies_return_exact_scores(monkeypatch, shares, rarity):
    for name, value in zip(("DENSE_SHARE", "CROWDED_SHARE", "CELLS"), (*shares, 700)):
        monkeypatch.setattr(index_scan, name, value)
    rng = np.random.default_rng(0)
    term_probs = np.linspace(0.05, 0.6, 40)
    term_doc_mask = rng.random((40, 200)) < term_probs[:, None]
    query_term_mask = rng.random((20, 40)) < rng.permutation(term_probs)
    (terms, docs), weights = np.nonzero(term_doc_mask), np.zeros(
        term_doc_mask.shape, np.int64
    )
    posting_lists = term_doc_mask.sum(1), docs, rng.integers(1, 9, len(docs))
    block = index_scan.Block(
        np.arange(200),
        rng.random(200) + 1,
        np.arange(40),
        np.full(40, rarity),
        *posting_lists,
    )
    weights[terms, docs] = block.lists(np.arange(40))[1]
    query_batch = index_scan._QueryBatch(*np.nonzero(query_term_mask), 5)
    query_batch.go_through(block)
    expected = np.sort(query_term_mask @ weights)[:, :-6:-1] / index_scan.SCORE_SCALE
    assert query_batch.leaders.hits()["score"].to_pylist() == expected.ravel().tolist()


def test_scan_matches_sharded_search_for_term_counts_exceeding_uint8_and_uint16(spark):
    texts = ["cat", "cat " * 256, "cat " * 65_536, "dog"]
    scan_hits = sorted(run_search(spark, texts, 4, shard_postings=0))
    assert [hit.score for hit in scan_hits] == pytest.approx(
        [reference_bm25(texts)(0, key) for key in range(3)], rel=0.001
    )
    assert scan_hits == sorted(run_search(spark, texts, 4))


def test_term_in_every_document_of_large_corpus_still_matches(spark):
    encoder = TOKENIZERS[WORDS][1]
    docs = spark.range(100_000).selectExpr("id AS doc_id", "'same' AS text")
    tokens_df = materialize(tokenize(docs, encoder).withColumnRenamed("doc_id", "key"))
    hits = search(
        tokens_df.filter("key < 3"), tokens_df, encoder.word_edges(), 4, materialize
    ).collect()
    assert len({hit.key for hit in hits}) == 3 * 4


@given(
    st.lists(
        st.tuples(
            st.integers(0, 5),
            st.integers(-(2**63), 2**63 - 1),
            st.integers(0, 2**31 - 1),
        )
    )
)
def test_bundle_round_trips_records_grouped_by_range(rows):
    records = np.array(rows, neighbours.POSTING_DTYPE)
    bundles = pa.table(bundle(records, records["shard"]))
    assert bundles["range"].to_pylist() == sorted({row[0] for row in rows})
    assert unbundle(bundles, neighbours.POSTING_DTYPE).tolist() == sorted(
        rows, key=lambda row: row[0]
    )


def test_hits_are_independent_of_range_count_and_skew(spark, monkeypatch):
    texts = ["copy" if n % 3 else f"copy {prose(n % 50, 3)}" for n in range(900)]
    single_range_hits = run_search(spark, texts, 5, shard_postings=1000)
    monkeypatch.setattr(neighbours, "QUERIES_PER_RANGE", 4)
    assert len(single_range_hits) == 5 * 45
    assert sorted(run_search(spark, texts, 5, shard_postings=1000)) == sorted(
        single_range_hits
    )


def test_shard_without_postings_returns_no_matches(spark):
    queries_df = table(spark, "shard long, seed long", [(5, 1)])
    postings_df = spark.createDataFrame([], neighbours.BUNDLE_SCHEMA)
    assert (
        neighbours._match_postings(queries_df, postings_df, 3, materialize).collect()
        == []
    )


def test_query_packs_every_token_once_with_minimal_padding(spark, sample_dir):
    chunks = queries.retrieval_packing(spark, sample_dir).collect()
    ids_by_doc = {
        doc_id: ids_of(text)
        for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    }
    packed_counts = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert (chunk.start, chunk.doc_tokens) == (
            packed_counts[chunk.doc_id],
            len(ids_by_doc[chunk.doc_id]),
        )
        packed_counts[chunk.doc_id] += chunk.length
        assert chunk.ids_crc32 == zlib.crc32(
            np.array(
                ids_by_doc[chunk.doc_id][chunk.start : packed_counts[chunk.doc_id]],
                "<u4",
            )
        )
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    sequence_lengths = get_sequence_lengths(chunks)
    assert max(
        sequence_lengths.values()
    ) == 4096 and sequence_lengths.total() > 0.99 * 4096 * len(sequence_lengths)
    assert sum(
        sequence_id % packing.KINDS == packing.LOOSE for sequence_id in sequence_lengths
    ) < 0.1 * len(sequence_lengths)


def test_sequences_group_documents_by_topic(spark):
    rng = random.Random(0)
    texts = [" ".join(rng.sample(TOPICS[n % 3].split(), 4)) for n in range(300)]
    topics_by_sequence = defaultdict(set)
    for chunk in packing.pack_documents(
        documents(spark, texts), Encoder(WORDS, 2), window=24
    ).collect():
        topics_by_sequence[chunk.sequence_id].add(chunk.doc_id % 3)
    assert sum(len(topics) == 1 for topics in topics_by_sequence.values()) > 0.9 * len(
        topics_by_sequence
    )


def test_bid_assigns_documents_to_highest_scoring_seed_in_rank_order(spark):
    seeds = [(1, 4, 6, True), (2, 3, 7, True)]
    candidates = [(key, 9, 4, False) for key in (10, 11, 12, 13)]
    pool_df = table(
        spark,
        "key long, doc_tokens long, left long, is_seed boolean",
        seeds + candidates,
    )
    hit_rows = [
        (1, 10, 5.0, 1),
        (1, 11, 4.0, 2),
        (1, 12, 3.5, 3),
        (2, 11, 3.0, 1),
        (2, 12, 2.0, 2),
        (2, 13, 1.0, 3),
    ]
    hits_df = spark.createDataFrame(
        hit_rows, "seed long, key long, score double, place int"
    )
    assert sorted(packing._bid(hits_df, pool_df, 10).collect()) == [
        (10, 5, 4, 1, 4),
        (11, 5, 2, 1, 8),
        (13, 5, 4, 2, 3),
    ]


def test_bid_reads_single_file_regardless_of_token_file_count(spark, monkeypatch):
    file_counts, original_bid = [], packing._bid

    def spy_bid(hits_df, pool_df, *args):
        file_counts.append(len(pool_df.inputFiles()))
        return original_bid(hits_df, pool_df, *args)

    monkeypatch.setattr(packing, "_bid", spy_bid)
    packing.pack_documents(
        documents(spark, ["cat dog horse cow"] * 12).repartition(6),
        Encoder(WORDS, 2),
        window=24,
    )
    assert file_counts[0] == 1


def capture_first_search_inputs(docs, monkeypatch):
    """Return the seed and candidate DataFrames that packing passes to its first ``search`` call."""

    def intercept_search(seeds_df, candidates_df, *args):
        raise InterruptedError([seeds_df, candidates_df])

    monkeypatch.setattr(packing, "search", intercept_search)
    with pytest.raises(InterruptedError) as exc_info:
        packing.pack_documents(docs, TOKENIZERS[WORDS][1])
    return exc_info.value.args[0]


def test_seed_and_candidate_scans_skip_most_irrelevant_rows(spark, monkeypatch):
    text_expr = "array_join(transform(sequence(0, id % 40), n -> sha2(concat(id, ' ', n), 256)), ' ') AS text"
    keys, n_rows_read = [], 0
    for df in capture_first_search_inputs(
        spark.range(0, 6000, 1, 1).selectExpr("id AS doc_id", text_expr), monkeypatch
    ):
        keys += [row.key for row in df.collect()]
        scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
        n_rows_read += scan.metrics().apply("numOutputRows").value()
    assert sorted(keys) == list(range(6000)) and n_rows_read < 1.5 * 6000


def test_small_pool_in_many_files_is_searched_with_one_partition_per_core(
    spark, monkeypatch
):
    n_cores = spark.sparkContext.defaultParallelism
    conf_key = "spark.sql.files.maxPartitionBytes"
    docs = spark.range(0, 30 * n_cores, 1, 3 * n_cores).selectExpr(
        "id AS doc_id", "repeat('cat dog ', 200) AS text"
    )
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "1m")
    try:
        assert [
            df.rdd.getNumPartitions()
            for df in capture_first_search_inputs(docs, monkeypatch)
        ] == [n_cores, n_cores]
    finally:
        spark.conf.set(conf_key, original_value)


@pytest.mark.parametrize(
    "lengths",
    [range(2, 30), range(24, 70)],
    ids=["mostly short", "all beyond a window"],
)
def test_every_iteration_searches_entire_pool(spark, monkeypatch, lengths):
    covers_pool = []
    original_split = packing._PoolStats.split

    def spy_split(pool_stats, pool_df):
        seeds_df, candidates_df = original_split(pool_stats, pool_df)
        covers_pool.append(
            sorted(seeds_df.union(candidates_df).collect()) == sorted(pool_df.collect())
        )
        return seeds_df, candidates_df

    monkeypatch.setattr(packing._PoolStats, "split", spy_split)
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(TOPICS[n % 3].split(), k=rng.choice(lengths)))
        for n in range(40)
    ]
    packing.pack_documents(
        documents(spark, texts).coalesce(1), TOKENIZERS[WORDS][1], window=24
    )
    assert len(covers_pool) > 1 and all(covers_pool)


def test_output_is_unchanged_when_pool_exceeds_broadcast_threshold(spark, monkeypatch):
    rng = random.Random(0)
    encoder = TOKENIZERS[WORDS][1]
    docs = documents(
        spark, [" ".join(rng.sample(TOPICS[n % 3].split(), 4)) for n in range(90)]
    ).coalesce(2)
    broadcast_result = sorted(
        packing.pack_documents(docs, encoder, window=24).collect()
    )
    monkeypatch.setattr(packing, "BROADCAST_BYTES", 0)
    assert (
        sorted(packing.pack_documents(docs, encoder, window=24).collect())
        == broadcast_result
    )


def test_packs_edge_cases_and_many_duplicates_across_shards(spark):
    rows = [(None, "no id"), (1, None), (2, ""), (2, ""), (3, prose(1, 2000))]
    rows += [(n, prose(2, 9)) for n in range(4, 600)]
    packed_df = packing.pack_documents(
        table(spark, DOCUMENT_SCHEMA, rows), Encoder(WORDS, 2), window=50
    )
    chunks = packed_df.collect()
    actual = defaultdict(list)
    expected = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        actual[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    for doc_id, text in rows:
        expected[doc_id] += ids_of(text)
    assert actual == expected
    assert sum(length < 50 for length in get_sequence_lengths(chunks).values()) <= 1

    sequence_lengths = get_sequence_lengths(chunks)
    sequences = {
        row[0]: row
        for row in packing.build_sequences(packed_df, 50, pad_id=9).collect()
    }
    assert all(
        sequences[chunk.sequence_id].ids[4 * chunk.offset :].startswith(chunk.ids)
        for chunk in chunks
    )
    for sequence_id, (_, ids, lengths) in sequences.items():
        assert sum(lengths) == sequence_lengths[sequence_id] and ids[
            4 * sum(lengths) :
        ] == b"\x09\0\0\0" * (50 - sum(lengths))


def test_handles_empty_input(spark):
    assert (
        packing.pack_documents(documents(spark, []), Encoder(WORDS, 2)).collect() == []
    )
