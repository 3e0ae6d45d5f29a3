"""Exact top-k retrieval for seeds that query frequent terms, without shuffling their many matches.

The inverted index is partitioned by document into *blocks*, so each block can fully score its documents. A task scores
a range of seeds against a *segment* of blocks, keeping a running top-k. Ranges and segments are bounded in size, and
hits are merged one segment at a time, so only the runtime grows with the number of matches.
"""

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_list,
    count,
    isnotnull,
    monotonically_increasing_id,
    octet_length,
    pmod,
    when,
)

from yieldgap.llm.arrays import (
    to_binary_array,
    downcast_unsigned,
    lengths_to_offsets,
    take_values,
    run_start_mask,
    expand_ranges,
)
from yieldgap.llm.bm25 import Collection, weights
from yieldgap.llm.hits import HIT_SCHEMA, SCORE_SCALE, TopKCandidates, ranked
from yieldgap.sources.scratch import Materialize

BLOCK_BYTES, SEGMENT_BYTES = 4 << 20, 256 << 20
# Target number of query terms plus hits per range of seeds.
RANGE_ENTRIES = 1 << 19
# Every range reads the whole index, so it takes this many query terms to justify another core.
QUERIES_PER_CORE = 1 << 16
# Number of (seed, document) scores accumulated at a time.
CELLS = 1 << 19
# A term that occurs in more than this fraction of a block's documents is faster to add as a dense row.
DENSE_SHARE = 1 / 32
# Once more than this fraction of the scores is updated, a full scan is faster than indexing the updated cells.
CROWDED_SHARE = 1 / 16
BLOCK_DTYPES = {
    "keys": "<i8",
    "dampings": "<f8",
    "terms": "<u4",
    "rarities": "<f8",
    "sizes": "<i4",
}
# Postings dominate block size, so each block stores them in the narrowest dtype that fits its values.
BLOCK_FIELDS = [*BLOCK_DTYPES, "docs", "counts"]
BLOCK_SCHEMA = ", ".join(f"{name} binary" for name in BLOCK_FIELDS)


class Block(NamedTuple):
    """An inverted index over a block of documents.

    ``terms`` is sorted ascending. ``rarities`` holds each term's IDF, and ``sizes`` the length of its posting list in
    ``docs`` and ``counts``. ``docs`` indexes into ``keys`` and ``dampings``, the BM25 length normalization factors.
    """

    keys: np.ndarray
    dampings: np.ndarray
    terms: np.ndarray
    rarities: np.ndarray
    sizes: np.ndarray
    docs: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls,
        keys: np.ndarray,
        doc_lengths: np.ndarray,
        postings: list[np.ndarray],
        collection: Collection,
    ) -> "Block":
        """Build a block from unsorted postings, given as parallel arrays of terms, docs and counts."""
        terms, docs, counts = postings
        packed = np.sort(
            terms.astype(np.uint64) << 32 | np.arange(len(terms), dtype=np.uint64)
        )
        order = packed.astype(np.uint32)
        terms = (packed >> 32).astype(np.uint32)
        starts = np.flatnonzero(run_start_mask(terms))
        posting_lists = (
            np.diff(starts, append=len(order)),
            take_values(downcast_unsigned(docs), order),
            take_values(downcast_unsigned(counts), order),
        )
        return cls(
            keys,
            collection.dampings(doc_lengths),
            terms[starts],
            collection.rarities(terms[starts]),
            *posting_lists,
        )

    @classmethod
    def all_in(cls, batch: pa.RecordBatch) -> Iterator["Block"]:
        for row in range(len(batch)):
            *buffers, docs, counts = (
                batch[name][row].as_buffer() for name in BLOCK_FIELDS
            )
            *arrays, sizes = map(np.frombuffer, buffers, BLOCK_DTYPES.values())
            yield cls(
                *arrays,
                sizes,
                *(
                    np.frombuffer(buf, f"<u{len(buf) // sizes.sum()}")
                    for buf in (docs, counts)
                ),
            )

    def as_row(self) -> pa.RecordBatch:
        arrays = [
            *map(np.ascontiguousarray, self, BLOCK_DTYPES.values()),
            self.docs,
            self.counts,
        ]
        return pa.record_batch(
            [to_binary_array(array, np.array([0, len(array)])) for array in arrays],
            BLOCK_FIELDS,
        )

    def lists(self, term_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated posting lists for ``term_indices``, as document indices and BM25 weights."""
        sizes = self.sizes[term_indices]
        posting_indices = expand_ranges(
            lengths_to_offsets(self.sizes)[term_indices], sizes
        )
        docs = take_values(self.docs, posting_indices)
        counts = take_values(self.counts, posting_indices)
        return docs, weights(
            self.rarities[term_indices].repeat(sizes),
            counts,
            take_values(self.dampings, docs),
        )


def materialize_blocks(blocks: DataFrame, materialize_fn: Materialize) -> DataFrame:
    """Materialize :data:`BLOCK_SCHEMA` rows as an index that :func:`scan` splits into segments, skipping null blocks."""
    n_bytes = sum(octet_length(name) for name in BLOCK_FIELDS)
    numbered = blocks.withColumns(
        {"number": monotonically_increasing_id(), "n_bytes": n_bytes}
    )
    return materialize_fn(
        numbered.withColumn("number", when(isnotnull("n_bytes"), col("number")))
    )


def scan(
    queries: DataFrame, index: DataFrame, n_best: int, renew: Materialize
) -> DataFrame:
    """Return the top hits of each ``seed`` for its terms in ``queries``. ``renew`` materializes intermediate hits."""
    spark = index.sparkSession
    n_queries, n_seeds = queries.agg(count("*"), approx_count_distinct("seed")).first()
    segments = _split_into_segments(index) if n_queries else []
    if not segments:
        return spark.createDataFrame([], HIT_SCHEMA).limit(0)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            query_batch = _QueryBatch(
                *(
                    first_batch[name][0].values.to_numpy()
                    for name in ("seeds", "asked")
                ),
                n_best,
            )
            for block in chain.from_iterable(
                map(Block.all_in, chain([first_batch], batches))
            ):
                query_batch.go_through(block)
            yield from query_batch.leaders.hits().to_batches()

    def merge_hits(hits: pa.Table) -> pa.Table:
        seeds, keys, scores = (
            hits[name].to_numpy() for name in ("seed", "key", "score")
        )
        return ranked(seeds, keys, scores * SCORE_SCALE, n_best)

    n_cores = min(
        spark.sparkContext.defaultParallelism,
        n_seeds,
        n_queries // QUERIES_PER_CORE + 1,
    )
    n_ranges = max((n_queries + n_seeds * n_best) // RANGE_ENTRIES, n_cores)
    range_id = pmod(F.hash("seed"), n_ranges)
    ranges = (
        queries.withColumn("range", range_id)
        .repartitionById(n_ranges, "range")
        .groupBy("range")
    )
    ranges = ranges.agg(
        collect_list("seed").alias("seeds"), collect_list("term").alias("asked")
    )
    # This hint creates one task per partition of the ranges and streams the blocks through it.
    joined_segments = (
        segment.crossJoin(ranges.hint("shuffle_replicate_nl")) for segment in segments
    )
    # A range can be as large as a block, so send it to Python only in the first row of each task.
    is_first_row = monotonically_increasing_id() % (1 << 33) == 0
    first_row_cols = {
        name: when(is_first_row, col(name)) for name in ("seeds", "asked")
    }
    top_hits, *remaining = (
        df.withColumns(first_row_cols).mapInArrow(score_partition, HIT_SCHEMA)
        for df in joined_segments
    )
    for segment_hits in remaining:
        top_hits = (
            renew(top_hits)
            .union(segment_hits)
            .withColumn("range", range_id)
            .groupBy("range")
            .applyInArrow(merge_hits, HIT_SCHEMA)
        )
    return top_hits


def _split_into_segments(index: DataFrame) -> list[DataFrame]:
    """Group consecutive blocks into single-partition segments of about :data:`SEGMENT_BYTES`."""
    block_sizes = index.select("number", "n_bytes").dropna().toArrow().sort_by("number")
    block_ids, sizes = (column.to_numpy() for column in block_sizes)
    is_segment_start = run_start_mask(lengths_to_offsets(sizes)[:-1] // SEGMENT_BYTES)
    segment_bounds = zip(
        block_ids[is_segment_start].tolist(),
        block_ids[np.roll(is_segment_start, -1)].tolist(),
    )
    return [
        index.filter(col("number").between(*bounds)).select(*BLOCK_FIELDS).coalesce(1)
        for bounds in segment_bounds
    ]


class _QueryBatch:
    """Query terms for a batch of seeds, sorted by seed index (``owners``). ``asked`` indexes the distinct ``terms``."""

    def __init__(self, seeds: np.ndarray, terms: np.ndarray, n_best: int):
        order = np.argsort(seeds)
        seeds, self.owners, counts = np.unique(
            seeds[order], return_inverse=True, return_counts=True
        )
        self.terms, self.asked = np.unique(
            terms[order].astype(np.uint32), return_inverse=True
        )
        self.bounds = lengths_to_offsets(counts)
        self.most_terms = int(counts.max())
        self.leaders = TopKCandidates(seeds, n_best)

    def go_through(self, block: Block) -> None:
        """Score a block's documents for one chunk of seeds at a time, and add those that reach the top-k threshold."""
        n_docs = len(block.keys)
        n_seeds = len(self.bounds) - 1
        term_indices = np.searchsorted(block.terms, self.terms).clip(
            max=len(block.terms) - 1
        )
        sizes = block.sizes[term_indices] * (block.terms[term_indices] == self.terms)
        is_dense = sizes > DENSE_SHARE * n_docs
        dense_docs, dense_weights = block.lists(term_indices[is_dense])
        sparse_docs, sparse_weights = block.lists(term_indices[~is_dense & (sizes > 0)])
        max_score = self.most_terms * int(
            max(sparse_weights.max(initial=0), dense_weights.max(initial=0))
        )
        dtype = np.int32 if max_score + 1 < 1 << 31 else np.int64

        dense_rows = np.zeros((is_dense.sum(), n_docs), dtype)
        sparse_weights = sparse_weights.astype(dtype)
        dense_rows.reshape(-1)[
            np.arange(0, dense_rows.size, n_docs).repeat(sizes[is_dense]) + dense_docs
        ] = dense_weights
        row_indices = (np.cumsum(is_dense) - 1)[self.asked[is_dense[self.asked]]]
        row_offsets = lengths_to_offsets(is_dense[self.asked])[self.bounds]
        sizes[is_dense] = 0
        posting_starts = lengths_to_offsets(sizes)[self.asked]
        sizes = sizes[self.asked]
        dense_rows = list(dense_rows)

        chunk_size = max(CELLS // n_docs, 1)
        scores = np.zeros(min(chunk_size, n_seeds) * n_docs, dtype)
        for start in range(0, n_seeds, chunk_size):
            stop = min(start + chunk_size, n_seeds)
            chunk = slice(self.bounds[start], self.bounds[stop])
            score_matrix = scores.reshape(-1, n_docs)[: stop - start]
            posting_indices = expand_ranges(posting_starts[chunk], sizes[chunk])
            cells = ((self.owners[chunk] - start) * n_docs).repeat(
                sizes[chunk]
            ) + take_values(sparse_docs, posting_indices)
            np.add.at(scores, cells, take_values(sparse_weights, posting_indices))
            dense_seeds = np.flatnonzero(np.diff(row_offsets[start : stop + 1]))
            for seed_idx in dense_seeds.tolist():
                seed_scores = score_matrix[seed_idx]
                for row in row_indices[
                    row_offsets[start + seed_idx] : row_offsets[start + seed_idx + 1]
                ].tolist():
                    seed_scores += dense_rows[row]

            thresholds = (
                self.leaders.least_scores(slice(start, stop))
                .clip(max=max_score + 1)
                .astype(dtype)
            )
            if (
                len(cells) + len(dense_seeds) * n_docs
                > CROWDED_SHARE * score_matrix.size
            ):
                cells = slice(None)
                candidates = np.flatnonzero(score_matrix >= thresholds[:, None])
            else:
                cells = np.append(
                    cells, dense_seeds[:, None] * n_docs + np.arange(n_docs)
                )
                candidates = np.sort(
                    cells[scores.take(cells) >= thresholds.take(cells // n_docs)]
                )
                candidates = candidates[run_start_mask(candidates)]
            self.leaders.offer(
                start + candidates // n_docs,
                block.keys[candidates % n_docs],
                scores[candidates],
            )
            scores[cells] = 0
