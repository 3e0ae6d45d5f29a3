import random
from itertools import combinations

import pytest
import xxhash

from tests.llm.corpus import DOCUMENT_SCHEMA, documents, prose, read_sample_rows, table
from tests.support.comparing import assert_same_rows
from yieldgap.llm import queries, simhash
from yieldgap.llm.components import connected_components
from yieldgap.sources.scratch import materialize


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def reference_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(roots[node] for node in edge)
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


def reference_duplicate_groups(rows):
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    return [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in reference_component_roots(fingerprints, edges).items()
    ]


def test_query_matches_brute_force(spark, sample_dir):
    expected = reference_duplicate_groups(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert_same_rows(queries.simhash_near_dedup(spark, sample_dir), expected)


def test_groups_sliding_window_texts_with_different_fingerprints(spark):
    words = prose(1, 700).split()
    texts = [" ".join(words[start : start + 600]) for start in range(60)] + [
        prose(2, 600)
    ]
    doc_ids, fingerprints, roots = zip(*reference_duplicate_groups(enumerate(texts)))
    assert 1 < len(set(roots)) < len(set(fingerprints))
    assert_same_rows(
        simhash.find_near_duplicates(documents(spark, texts)).drop("fingerprint"),
        zip(doc_ids, roots),
    )


@pytest.mark.parametrize(
    "text",
    ["", " \n", "One", "É\u00a0b TWO", "a b c d", "a\x0bb\x1cc d e", prose(1, 70_000)],
    ids=len,
)
def test_fingerprint_matches_reference_on_edge_cases(text):
    assert simhash.fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize("distance, bucket_size", [(0, 4), (2, 4), (3, 200)])
def test_splitting_oversized_buckets_preserves_all_pairs(spark, distance, bucket_size):
    rng = random.Random(distance)
    fingerprints = sorted(
        {
            sum(1 << bit for bit in rng.sample(range(3, 64, 4), 4)) - 2**63
            for _ in range(400)
        }
    )
    pairs_df = simhash.find_similar_pairs(
        table(spark, "fingerprint long", zip(fingerprints)),
        distance,
        bucket_size,
        materialize,
    )
    assert_same_rows(
        pairs_df,
        [
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if ((a ^ b) % 2**64).bit_count() <= distance
        ],
    )


def test_connected_components_of_path_and_star_graphs(spark):
    path_nodes = random.Random(1).sample(range(-20, 20), 40)
    edges = [sorted(pair) for pair in zip(path_nodes, path_nodes[1:])] + [
        (leaf, 500) for leaf in range(100, 300)
    ]
    roots = reference_component_roots({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        table(spark, "low long, high long", edges), materialize
    )
    assert_same_rows(
        components_df, [pair for pair in roots.items() if pair[0] != pair[1]]
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    a, b, c = (prose(seed, 50) for seed in range(3))
    rows = [
        (5, None),
        (6, ""),
        (None, a),
        (7, a),
        (7, a),
        (8, a.replace(" ", "\n")),
        (None, b),
        (7, c),
    ]
    input_df = table(spark, DOCUMENT_SCHEMA, rows)
    deduplicated_df = simhash.keep_one_per_group(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), [(5, None), (7, a), (None, b), (7, c)]
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_near_duplicates(documents(spark, [])).collect() == []
