import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import DOCUMENT_SCHEMA, documents, prose, read_sample_rows, table
from tests.support.comparing import assert_same_rows
from yieldgap.llm import queries, suffix_array
from yieldgap.llm.packed_blocks import (
    SHUFFLE_CLEANUP_KEY,
    LookupRequests,
    lookup_by_range,
    pack,
    unpack,
)
from yieldgap.llm.repeats import remove_duplicate_substrings
from yieldgap.sources.scratch import materialize


def reference_repeat_removal(rows, width):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        hash(data[i : i + width])
        for _, data in texts
        for i in range(len(data) - width + 1)
    )
    for doc_id, data in texts:
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - width + 1):
            if counts[hash(data[i : i + width])] > 1:
                duplicate_mask[i : i + width] = b"\1" * width
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(data), [
            {"start": run[0], "end": run[-1] + 1} for run in runs
        ], deduplicated


def test_query_matches_brute_force(spark, sample_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in reference_repeat_removal(
            read_sample_rows(sample_dir, "documents", "doc_id", "text"), 200
        )
    ]
    assert any(0 < row[2] < row[1] for row in expected)
    assert_same_rows(queries.suffix_array_dedup(spark, sample_dir), expected)
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == "false"


@pytest.mark.parametrize(
    "width, alphabet", [(3, "abcdefghijklmnopqrstuvwxyzé"), (9, "ab\0"), (23, "aé")]
)
def test_edge_cases_match_brute_force_with_small_blocks(spark, width, alphabet):
    rng, passage = random.Random(width), prose(1, 40)
    texts = [
        None,
        "",
        "Q" * (width - 1),
        "R" * width,
        "S" * (width + 1),
        "\0" * 99,
        "xyz" * 700,
    ]
    texts += [prose(2, 900) + passage]
    texts += [f"{n}{passage[n : n + width + n % 3 - 1]}{n}" for n in range(60)]
    texts += ["".join(rng.choices(alphabet, k=rng.randrange(400))) for _ in range(60)]
    rows = [
        *enumerate(texts),
        (None, prose(4, 19)),
        (999, prose(4, 9)),
        (999, prose(4, 9)),
    ]
    assert_same_rows(
        remove_duplicate_substrings(
            table(spark, DOCUMENT_SCHEMA, rows), width, block_bytes=500
        ),
        reference_repeat_removal(rows, width),
    )


@pytest.mark.parametrize("texts", [[], [None, prose(1, 200)]], ids=len)
def test_handles_input_without_duplicate_substrings(spark, texts):
    assert_same_rows(
        remove_duplicate_substrings(documents(spark, texts)),
        reference_repeat_removal(list(enumerate(texts)), 200),
    )


def test_range_lookup_maps_results_to_every_duplicate_position(spark):
    values_by_block = {0: [50, 7, 50, 50, 31], 1 << 32: [31, 900], 5: [7] * 4}

    def build_requests(packed):
        distinct, first_indices, inverse_indices, _ = np.unique_all(unpack(packed)[0])
        return LookupRequests(
            [distinct], distinct % 3, first_indices, inverse_indices, [packed]
        )

    rows = [
        (block, pack(np.array(values))) for block, values in values_by_block.items()
    ]
    blocks_df = spark.createDataFrame(rows, "block long, asked binary")
    result_rows = lookup_by_range(
        blocks_df,
        build_requests,
        lambda columns: columns[0] + 1,
        materialize,
        carried=["asked"],
    ).collect()
    actual = {
        block: [unpack(bytes(packed))[0].tolist() for packed in packed_columns]
        for block, *packed_columns in result_rows
    }
    assert actual == {
        block: [[value + 1 for value in values], values]
        for block, values in values_by_block.items()
    }


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-(2**63), 2**63 - 1), st.integers(0, 300), st.just(0))
    )
)
def test_pack_unpack_round_trip(rows):
    columns = np.array(rows, np.int64).reshape(-1, 3).T
    assert np.array_equal(unpack(pack(*columns[:, :2]), pack(*columns[:, 2:])), columns)


@settings(deadline=None)
@given(*[st.lists(st.tuples(*[st.sampled_from([0, 1, 5, 2**40, 2**40 + 1])] * 3))] * 2)
def test_orders_rows_whose_values_overflow_a_single_sort_key(rows, probes):
    columns, probe_columns = (
        list(np.array(records, np.int64).reshape(-1, 3).T) for records in (rows, probes)
    )
    assert suffix_array._searchsorted_rows(columns, probe_columns).tolist() == [
        sum(row < probe for row in rows) for probe in probes
    ]
    assert [
        rows[i] for i in np.argsort(suffix_array._encode_sort_keys(columns))
    ] == sorted(rows)


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([0, 1, 2**62, 2**62 + 1, 2**62 + 2, 2**63 - 1])
        | st.integers(0, 9)
    )
)
def test_sorts_keys_that_differ_only_in_low_bits(keys):
    order, sorted_keys = suffix_array._sort_with_indices(np.array(keys, np.int64))
    assert order.tolist() == sorted(range(len(keys)), key=keys.__getitem__)
    assert sorted_keys.tolist() == sorted(keys)


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 2), max_size=60), st.sampled_from([1, 3, 60]), st.randoms()
)
def test_merged_suffixes_are_sorted_regardless_of_tie_breaking(symbols, depth, rng):
    positions = rng.sample(range(len(symbols)), len(symbols))
    prefixes = [symbols[i : i + depth] for i in range(len(symbols))]
    sample_positions = sorted((i for i in positions if i % 3), key=prefixes.__getitem__)
    padded_symbols = np.array([*symbols, 0, 0])
    ranks = np.zeros(len(symbols) + 2, np.int64)
    ranks[sample_positions] = 1 + np.arange(len(sample_positions))
    order = suffix_array._argsort_suffixes(
        suffix_array._build_suffix_records(
            np.arange(len(symbols)), padded_symbols, ranks
        )
    )
    assert sorted(order) == sorted(positions)
    assert [prefixes[i] for i in order] == sorted(prefixes)
