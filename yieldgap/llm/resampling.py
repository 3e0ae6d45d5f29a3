"""Select documents similar to a target dataset by importance resampling on hashed n-grams (Xie et al., 2023).

The texts are scanned twice and only bucket totals are shuffled. The first pass counts features. The second looks up
each feature's log ratio of target to corpus frequency. Adding Gumbel noise to the resulting weights turns top-k
selection into sampling without replacement. Quickselect finds the cutoff, so only the selected rows are sorted.

Log ratios, weights and scores are fixed-point integers (thousandths), so results do not depend on summation order.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    expr,
    floor,
    left,
    lit,
    ln,
    monotonically_increasing_id,
    sha2,
)
from pyspark.sql.types import StructType

from yieldgap.llm.arrays import (
    to_binary_array,
    rebatch_by_size,
    to_bytes_and_offsets,
    lengths_to_offsets,
    expand_ranges,
)
from yieldgap.llm.frames import utf8_bytes
from yieldgap.llm.numbering import add_group_positions
from yieldgap.llm.selection import kth_smallest
from yieldgap.sources.scratch import materialize

CHUNK_BYTES = 8 << 20
SCALE = 1000
# Byte translation table that lowercases A-Z and maps word separators to 0.
WORD_BYTE_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()
WEIGHTS_SCHEMA = "n_words long, n_features long, weight long"


@dataclass(frozen=True)
class HashedNgrams:
    """Feature hasher that maps space-joined n-grams of 1 to ``longest`` words into ``buckets`` using CRC-32.

    A word is a run of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased.
    """

    longest: int = 1
    buckets: int = 10_000

    def of(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length, yield the bucket of every n-gram and the per-text offsets into that array."""
        words, word_offsets = _tokenize_words(texts)
        yield self._buckets(words), word_offsets
        for length in range(2, self.longest + 1):
            ngram_counts = (np.diff(word_offsets) - length + 1).clip(0)
            starts = expand_ranges(word_offsets[:-1], ngram_counts)
            ngrams = pc.binary_join_element_wise(
                *(words.take(starts + i) for i in range(length)), b" "
            )
            yield self._buckets(ngrams), lengths_to_offsets(ngram_counts)

    def _buckets(self, features: pa.Array) -> np.ndarray:
        encoded = features.dictionary_encode()
        hashes = np.fromiter(
            map(zlib.crc32, encoded.dictionary.to_numpy(zero_copy_only=False)), np.int64
        )
        return (hashes % self.buckets)[encoded.indices.to_numpy()]


def count_features_by_bucket(texts: DataFrame, features: HashedNgrams) -> np.ndarray:
    """Return the feature count per hash bucket across all texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(features.buckets, np.int64)
        for chunk in rebatch_by_size(batches, "text", CHUNK_BYTES):
            for buckets, _ in features.of(chunk["text"]):
                totals += np.bincount(buckets, minlength=len(totals))
        yield pa.record_batch(
            {"bucket": np.flatnonzero(totals), "total": totals[totals > 0]}
        )

    totals_df = (
        texts.select(utf8_bytes())
        .mapInArrow(count_partition, "bucket long, total long")
        .groupBy("bucket")
        .sum("total")
    )
    buckets, totals = (column.to_numpy() for column in totals_df.toArrow())
    counts = np.zeros(features.buckets, np.int64)
    counts[buckets] = totals
    return counts


def compute_log_ratios(
    corpus_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's fixed-point log ratio of target to corpus relative frequency, with add-one smoothing."""
    corpus = corpus_counts + 1
    target = target_counts + 1
    ratios = target * float(corpus.sum()) / (corpus * float(target.sum()))
    return np.floor(SCALE * np.log(ratios)).astype(np.int64)


def weigh(
    documents: DataFrame, log_ratios: np.ndarray, features: HashedNgrams
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_features`` and the importance ``weight`` of each row.

    The weight is the floored mean log ratio of the row's features, or 0 if it has none.
    """
    texts = documents.select("doc_id", utf8_bytes())
    schema = StructType([texts.schema["doc_id"], *StructType.fromDDL(WEIGHTS_SCHEMA)])

    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_size(batches, "text", CHUNK_BYTES):
            counts, sums = [], 0
            for buckets, offsets in features.of(chunk["text"]):
                counts.append(np.diff(offsets))
                sums += np.diff(lengths_to_offsets(log_ratios[buckets])[offsets])
            n_features = sum(counts)
            yield pa.record_batch(
                [chunk["doc_id"], counts[0], n_features, sums // n_features.clip(1)],
                schema.names,
            )

    return texts.mapInArrow(compute_weights, schema)


def resample(
    documents: DataFrame,
    target: DataFrame,
    percent: float = 10,
    min_words: int = 20,
    seed: int = 2024,
    features: HashedNgrams = HashedNgrams(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_features``, ``weight``, ``score`` and 1-based ``rank`` (null if not sampled).

    Samples the top ``percent`` by score of the rows with at least ``min_words`` words, rounding the count down. Ties
    are broken by ascending id, nulls last. Texts are not truncated, and a null text has no words. Duplicate rows get
    the same score but are selected individually, so the sample size is exact. An empty target is treated as a uniform
    distribution over the buckets.
    """
    log_ratios = compute_log_ratios(
        count_features_by_bucket(documents, features),
        count_features_by_bucket(target, features),
    )
    extra_columns = {
        "score": col("weight") + _gumbel_noise(seed),
        "row": monotonically_increasing_id(),
    }
    scored = materialize(
        weigh(documents, log_ratios, features).withColumns(extra_columns)
    )
    columns = ["doc_id", "n_features", "weight", "score"]
    null_rank = lit(None).cast("long").alias("rank")

    is_eligible = col("n_words") >= min_words
    sample_size = int(scored.filter(is_eligible).count() * percent // 100)
    if sample_size == 0:
        return scored.select(*columns, null_rank)
    sort_key = expr(
        "struct(-score AS merit, doc_id IS NULL AS unnamed, doc_id, n_features, row)"
    )
    is_selected = is_eligible & (
        sort_key <= kth_smallest(scored.filter(is_eligible), sort_key, sample_size)
    )
    selected = scored.filter(is_selected).select(
        *columns, sort_key.alias("key"), lit(0).alias("draw")
    )
    ranked = add_group_positions(selected, "draw", ["key"], materialize).select(
        *columns, (col("position") + 1).alias("rank")
    )
    return ranked.union(scored.filter(~is_selected).select(*columns, null_rank))


def _gumbel_noise(seed: int) -> Column:
    """Derive Gumbel noise from the seed and ``doc_id`` only, so retries and repartitioning give the same sample."""
    digest = sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    uniform = (conv(left(digest, lit(8)), 16, 10).cast("double") + 0.5) / 2.0**32
    return floor(-SCALE * ln(-ln(uniform)))


def _tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the words in all texts and the per-text offsets into it."""
    data, offsets = to_bytes_and_offsets(texts)
    normalized = np.frombuffer(data.tobytes().translate(WORD_BYTE_TABLE), np.uint8)
    in_word = normalized != 0
    prev_in_word = np.insert(in_word, 0, False)
    prev_in_word[offsets] = False
    is_word_start = in_word & ~prev_in_word[:-1]
    word_bytes = normalized[in_word]
    words = to_binary_array(
        word_bytes, np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    )
    return words, np.searchsorted(np.flatnonzero(is_word_start), offsets)
