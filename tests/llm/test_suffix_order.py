"""Compare the full distributed suffix array recursion with an in-memory sort, using unfiltered text."""

from random import Random

import numpy as np

from tests.llm.corpus import prose
from yieldgap.llm import suffix_array
from yieldgap.llm.packed_blocks import pack, unpack
from yieldgap.sources.scratch import workspace

DEPTH = suffix_array.period(200)


def test_suffix_ranks_across_blocks_match_in_memory_sort(spark):
    shared_text = prose(0, 120)
    margin = suffix_array.MARGIN * DEPTH
    two_letter_text = "".join(Random(1).choices("ab", k=900))
    texts = [
        prose(1, 300) + shared_text,
        shared_text + prose(2, 300),
        shared_text,
        "ab" * 400,
        two_letter_text,
    ]
    padded_texts = []
    rows = []
    sizes = [len(text.encode()) for text in texts]
    for block, (text, size) in enumerate(zip(texts, sizes)):
        padded_texts.append(
            bytes(margin) + text.encode() + bytes(-size % DEPTH + margin)
        )
        symbols = np.frombuffer(padded_texts[-1], np.uint8)
        rows.append((block, pack(symbols), pack(symbols > 0)))

    blocks_df = spark.createDataFrame(rows, "block long, symbols binary, wanted binary")
    total_bytes = sum(map(len, padded_texts))
    with workspace(spark) as materialize:
        sample_ranks = suffix_array._rank_samples(
            blocks_df, total_bytes, 1, DEPTH, materialize
        )
        rank_rows = suffix_array._merge_suffixes(
            sample_ranks, total_bytes, materialize
        ).collect()

    ranked_suffixes = [
        (rank, padded_texts[block][offset : offset + DEPTH])
        for block, ranks in rank_rows
        for offset, rank in enumerate(unpack(bytes(ranks))[0].tolist(), margin)
    ]
    ordered_prefixes = [
        prefix for _, prefix in sorted(ranked_suffixes, key=lambda suffix: suffix[0])
    ]
    assert len(ordered_prefixes) == sum(sizes) and ordered_prefixes == sorted(
        ordered_prefixes
    )
