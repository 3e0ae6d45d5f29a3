"""Compute exact token counts for full texts without generating token ids.

The subword pieces of each distinct pre-token in the corpus are counted once. A document's token count is the sum of
frequency times piece count over its distinct pre-tokens. That join is split in two to avoid skew. The most frequent
pre-tokens, which would be hot keys, are broadcast and summed map-side. The rest go through a shuffle join.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    inline,
    length,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)
from pyspark.sql.types import StructType

from yieldgap.llm.arrays import rebatch_by_size, lengths_to_offsets
from yieldgap.llm.frames import share, text_or_empty
from yieldgap.llm.pre_tokens import Vocabulary
from yieldgap.sources.scratch import materialize

CHUNK_BYTES = 8 << 20
# Limits on pre-token count and byte length, which together bound the broadcast size.
COMMON_PRE_TOKENS, LONGEST_COMMON = 500_000, 48
FREQUENCIES_SCHEMA = (
    "n_bytes long, n_tokens long, rare array<struct<pre_token string, times long>>"
)


def count_pre_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each distinct ``pre_token`` with its frequency (``times``) and subword token count (``pieces``)."""
    broadcast = share(documents.sparkSession, vocabulary)

    def count_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_size(batches, "text", CHUNK_BYTES):
            pre_tokens, _ = broadcast.value.split(chunk["text"])
            yield pa.record_batch(
                pre_tokens.value_counts().flatten(), ["pre_token", "times"]
            )

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            piece_counts = broadcast.value.count(batch["pre_token"].to_pylist())
            yield batch.append_column("pieces", pa.array(piece_counts, pa.int64()))

    partial_counts = documents.select(_text_as_utf8()).mapInArrow(
        count_occurrences, "pre_token string, times long"
    )
    frequencies = partial_counts.groupBy("pre_token").agg(F.sum("times").alias("times"))
    return frequencies.mapInArrow(
        count_pieces, "pre_token string, times long, pieces long"
    )


def count_tokens(
    documents: DataFrame, vocabulary: Vocabulary, n_common: int = COMMON_PRE_TOKENS
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8 length) and ``n_tokens`` (excluding BOS and EOS) for each row.

    Null and empty texts count as zero, and texts are never truncated. Rows with null or duplicate ids are counted
    separately. Invalid UTF-8 bytes count as replacement characters. Up to ``n_common`` pre-tokens are broadcast,
    which affects performance but not the result.
    """
    spark = documents.sparkSession
    counts = materialize(count_pre_tokens(documents, vocabulary))
    candidates = counts.filter(octet_length("pre_token") <= LONGEST_COMMON)
    broadcast = share(
        spark,
        (
            vocabulary,
            _select_most_frequent(candidates, n_common)
            .drop("times")
            .toArrow()
            .combine_chunks(),
        ),
    )
    texts = documents.select("doc_id", _text_as_utf8())
    schema = StructType(
        [texts.schema["doc_id"], *StructType.fromDDL(FREQUENCIES_SCHEMA)]
    )

    def sum_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_size(batches, "text", CHUNK_BYTES):
            n_bytes = pc.binary_length(chunk["text"]).cast(pa.int64())
            yield pa.record_batch(
                [
                    chunk["doc_id"],
                    n_bytes,
                    *_count_common_and_rare(chunk["text"], *broadcast.value),
                ],
                schema.names,
            )

    partial_counts = materialize(
        texts.mapInArrow(sum_common, schema).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    rare = partial_counts.select("row", inline("rare")).join(
        counts.drop("times").hint("shuffle_hash"), "pre_token"
    )
    rare_totals = rare.groupBy("row").agg(
        F.sum(col("times") * col("pieces")).alias("rest")
    )
    total = (col("n_tokens") + zeroifnull("rest")).alias("n_tokens")
    return partial_counts.join(rare_totals, "row", "left").select(
        "doc_id", "n_bytes", total
    )


def _text_as_utf8() -> Column:
    return make_valid_utf8(text_or_empty()).cast("binary").alias("text")


def _select_most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Filter pre-tokens by the lowest power-of-two frequency threshold that keeps at most ``limit`` of them."""
    bit_length = length(F.bin("times"))
    histogram = dict(counts.groupBy(bit_length).count().collect())
    cutoffs = (
        cutoff
        for cutoff in histogram
        if sum(n for bits, n in histogram.items() if bits >= cutoff) <= limit
    )
    return counts.filter(bit_length >= min(cutoffs, default=65))


def _count_common_and_rare(
    texts: pa.Array, vocabulary: Vocabulary, common: pa.Table
) -> tuple[np.ndarray, pa.Array]:
    """Return each text's token count from common pre-tokens, and a list of its rare pre-tokens with frequencies."""
    pre_tokens, offsets = vocabulary.split(texts)
    encoded = pre_tokens.dictionary_encode()
    dictionary = encoded.dictionary
    common_codes = pc.index_in(common["pre_token"], dictionary).fill_null(-1).to_numpy()
    pieces_by_code = np.full(len(dictionary), -1)
    pieces_by_code[common_codes[common_codes >= 0]] = common["pieces"].to_numpy()[
        common_codes >= 0
    ]

    bounds = np.arange(len(offsets)) << 32
    pairs, counts = np.unique(
        np.repeat(bounds[:-1], np.diff(offsets)) | encoded.indices.to_numpy(),
        return_counts=True,
    )
    pair_offsets = np.searchsorted(pairs, bounds)
    codes = pairs.astype(np.int32)
    piece_counts = pieces_by_code[codes]
    is_rare = piece_counts < 0
    rare = pa.StructArray.from_arrays(
        [dictionary.take(codes[is_rare]), counts[is_rare]], ["pre_token", "times"]
    )
    common_totals = np.diff(
        lengths_to_offsets(counts * piece_counts.clip(0))[pair_offsets]
    )
    return common_totals, pa.ListArray.from_arrays(
        lengths_to_offsets(is_rare)[pair_offsets], rare
    )
