"""Word-level BM25 for tokenized text: per-document term counts and collection statistics."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, spark_partition_id

from yieldgap.llm.arrays import (
    rebatch_by_size,
    to_bytes_and_offsets,
    lengths_to_offsets,
    take_values,
    run_start_mask,
)
from yieldgap.llm.bundles import BUNDLE_SCHEMA, bundle, unbundle
from yieldgap.llm.hits import SCORE_SCALE

K1, B = 1.2, 0.75
CHUNK_BYTES = 1 << 19
# Document frequencies are bucketed by term hash prefix to bound their size. Tasks aggregate them by bucket range.
BUCKET_BITS, RANGE_BITS = 24, 6
# Counts are quantized to one byte on a log scale, with this many levels per doubling.
STEPS_PER_DOUBLING = 7
QUANTIZED_FREQUENCIES = np.append(
    0, np.exp2(np.arange(255) / STEPS_PER_DOUBLING).round()
)
TALLY_BYTES, TASKS_PER_SUM = 8 << 20, 1000
# Bucket ids are delta-encoded within each range, because small integers compress well in a shuffle.
COUNT_DTYPE = np.dtype([("gap", "<u4"), ("count", "<i8")])
COUNTS_SCHEMA = f"{BUNDLE_SCHEMA}, n_docs long, n_words long"


@dataclass(frozen=True)
class WordBoundaries:
    """Masks, indexed by token id, of the tokens that start (``opens``) or end (``closes``) a word."""

    opens: np.ndarray
    closes: np.ndarray
    dtype: np.dtype

    def terms(self, documents: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a 32-bit hash of each word's token ids and each document's word count, excluding its end token."""
        data, offsets = to_bytes_and_offsets(documents)
        token_ids = data.view(self.dtype)
        offsets = offsets // self.dtype.itemsize
        is_boundary = np.zeros(len(token_ids) + 1, bool)
        for flags, boundary_view in (
            (self.opens, is_boundary[:-1]),
            (self.closes, is_boundary[1:]),
        ):
            if flags.any():
                boundary_view |= take_values(flags.view(np.uint8), token_ids).view(bool)
        is_boundary[offsets] = is_boundary[offsets[1:] - 1] = True
        # Mix each token id with the previous one in its word so that the summed hash depends on token order.
        hashes = token_ids + np.uint32(1)
        scratch = hashes * np.uint32(0x9E3779B1)
        scratch *= ~is_boundary[1:]
        hashes[1:] += scratch[:-1]
        for multiplier in (0x85EBCA6B, 0xC2B2AE35):
            hashes *= np.uint32(multiplier)
            hashes ^= np.right_shift(hashes, 15, out=scratch)
        hashes[offsets[1:] - 1] = is_boundary[offsets] = 0
        word_ends = np.flatnonzero(is_boundary[1:])
        prefix_sums = take_values(np.cumsum(hashes, out=scratch), word_ends)
        return np.diff(prefix_sums, prepend=np.uint32(0)), np.diff(
            np.searchsorted(word_ends, offsets)
        )


class TermCounts:
    """The sorted, distinct ``terms`` of each document. ``sizes`` holds the number of distinct terms per document."""

    def __init__(self, documents: pa.Array, boundaries: WordBoundaries):
        terms, self.lengths = boundaries.terms(documents)
        offsets = lengths_to_offsets(self.lengths)
        for start, stop in pairwise(offsets.tolist()):
            terms[start:stop].sort()
        is_run_start = np.append(run_start_mask(terms), True)
        is_run_start[offsets] = True
        self.bounds = np.flatnonzero(is_run_start)
        self.terms, self.sizes = take_values(terms, self.bounds[:-1]), np.diff(
            np.searchsorted(self.bounds, offsets)
        )
        self.buckets = self.terms >> (32 - BUCKET_BITS)

    @property
    def docs(self) -> np.ndarray:
        return np.arange(len(self.sizes)).repeat(self.sizes)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


@dataclass(frozen=True)
class Collection:
    """BM25 collection statistics (16 MB). ``levels`` maps each bucket to an index in :data:`QUANTIZED_FREQUENCIES`."""

    n_docs: int
    n_words: int
    levels: np.ndarray

    @classmethod
    def measure(cls, documents: DataFrame, boundaries: WordBoundaries) -> "Collection":
        def count_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in rebatch_by_size(batches, "ids", TALLY_BYTES):
                parts = (
                    TermCounts(part["ids"], boundaries)
                    for part in rebatch_by_size([chunk], "ids", CHUNK_BYTES)
                )
                buckets, lengths = map(
                    np.concatenate,
                    zip(*((part.buckets, part.lengths) for part in parts)),
                )
                yield _bundle_counts(
                    len(chunk), lengths.sum(), *np.unique(buckets, return_counts=True)
                )

        counts = documents.select("ids").mapInArrow(count_buckets, COUNTS_SCHEMA)
        for n_salts in dict.fromkeys(
            (len(documents.inputFiles()) // TASKS_PER_SUM + 1, 1)
        ):
            salted = counts.withColumn("sum", pmod(spark_partition_id(), n_salts))
            counts = salted.groupBy("range", "sum").applyInArrow(
                _sum_counts, COUNTS_SCHEMA
            )
        totals = counts.toArrow()
        levels = np.zeros(1 << BUCKET_BITS, np.uint8)
        for row in range(len(totals)):
            records = unbundle(totals.slice(row, 1), COUNT_DTYPE)
            first_bucket = totals["range"][row].as_py() << (BUCKET_BITS - RANGE_BITS)
            levels[first_bucket + records["gap"].cumsum()] = (
                (1 + STEPS_PER_DOUBLING * np.log2(records["count"]))
                .round()
                .clip(max=255)
            )
        return cls(
            *(sum(totals[name].to_pylist()) for name in ("n_docs", "n_words")), levels
        )

    def frequencies(self, terms: np.ndarray) -> np.ndarray:
        """Return the approximate document frequency of each term."""
        return take_values(
            QUANTIZED_FREQUENCIES, take_values(self.levels, terms >> (32 - BUCKET_BITS))
        )

    def rarities(self, terms: np.ndarray) -> np.ndarray:
        """Return the inverse document frequency (IDF) of each term, for use in :func:`weights`."""
        return np.log(
            (self.n_docs + 1) / (self.frequencies(terms).clip(max=self.n_docs) + 0.5)
        )

    def dampings(self, doc_lengths: np.ndarray) -> np.ndarray:
        """Return the length normalization factors for :func:`weights`, given document lengths in words."""
        return K1 * (1 - B + B * doc_lengths * self.n_docs / max(self.n_words, 1))

    def rarest(self, term_counts: TermCounts, n_terms: int | None) -> np.ndarray:
        """Return the indices of each document's ``n_terms`` rarest terms, or of all its terms if ``n_terms`` is None.

        Rare terms can contribute the most to a score. Terms absent from the collection are excluded.
        """
        levels = take_values(self.levels, term_counts.buckets)
        if n_terms is None:
            return np.flatnonzero(levels)
        # Only sort the terms up to the frequency level at which a document reaches n_terms.
        docs = term_counts.docs
        n_docs = len(term_counts.sizes)
        n_levels = int(levels.max(initial=0)) + 1
        histogram = np.bincount(
            docs * n_levels + levels, minlength=n_docs * n_levels
        ).reshape(n_docs, n_levels)
        cutoff_levels = (histogram[:, 1:-1].cumsum(1) < n_terms).sum(1, np.uint8) + 1
        candidates = np.flatnonzero(
            (levels > 0) & (levels <= cutoff_levels.repeat(term_counts.sizes))
        )
        sorted_indices = np.sort(
            (docs[candidates] << 8 | levels[candidates]) << 32 | candidates
        ).astype(np.uint32)
        docs = docs[sorted_indices]
        return sorted_indices[
            np.arange(len(docs)) - np.searchsorted(docs, np.arange(n_docs))[docs]
            < n_terms
        ]


def weights(
    idf: np.ndarray, term_frequencies: np.ndarray, length_norms: np.ndarray
) -> np.ndarray:
    """Compute each posting's BM25 score contribution as a fixed-point integer."""
    raw_weights = idf * term_frequencies * (K1 + 1) / (term_frequencies + length_norms)
    # Clip to 1, or a term that occurs in every document could round to zero and match none of them.
    return (SCORE_SCALE * raw_weights).astype(np.int32).clip(min=1)


def _bundle_counts(
    n_docs: int, n_words: int, buckets: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    """Pack counts into one bundle per range, preceded by an empty bundle carrying the document and word totals."""
    ranges, bucket_offsets = np.divmod(buckets, 1 << (BUCKET_BITS - RANGE_BITS))
    gaps = np.where(
        run_start_mask(ranges), bucket_offsets, np.diff(bucket_offsets, prepend=0)
    )
    bundles = bundle(
        np.rec.fromarrays([gaps, counts], COUNT_DTYPE), ranges.astype(np.int64)
    )
    rows = pa.concat_batches(
        [pa.record_batch({"range": [0], "records": [b""]}), bundles]
    )
    is_first = np.arange(len(rows)) == 0
    return rows.append_column("n_docs", is_first * n_docs).append_column(
        "n_words", is_first * n_words
    )


def _sum_counts(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    range_id = key[0].as_py()
    range_size = 1 << (BUCKET_BITS - RANGE_BITS)
    sums, n_docs, n_words = np.zeros(range_size), 0, 0
    for batch in batches:
        records = unbundle(pa.table(batch), COUNT_DTYPE)
        offsets = to_bytes_and_offsets(batch["records"])[1] // COUNT_DTYPE.itemsize
        gap_cumsum = lengths_to_offsets(records["gap"])
        sums += np.bincount(
            gap_cumsum[1:] - gap_cumsum[offsets[:-1]].repeat(np.diff(offsets)),
            records["count"],
            range_size,
        )
        n_docs = n_docs + batch["n_docs"].sum().as_py()
        n_words = n_words + batch["n_words"].sum().as_py()
    yield _bundle_counts(
        n_docs, n_words, range_id * range_size + np.flatnonzero(sums), sums[sums > 0]
    )
