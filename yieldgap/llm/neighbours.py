"""Find the BM25 neighbours of many seed documents with an inverted index. Every posting of a query's terms is scored.

Postings are built only for queried terms. A seed whose terms are all rare is routed to the *shards* of those terms.
Postings are joined to queries by shard range, and the matches are then aggregated by seed range. Both kinds of range
are bounded by query count, and the records for each range are shuffled as packed bundles.

A seed that queries a frequent term, as in a large cluster of duplicates, has too many matches to shuffle. It is scored
by scanning the index instead, in :mod:`yieldgap.llm.index_scan`. Both strategies return the same hits.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count, shiftright

from yieldgap.llm.arrays import (
    rebatch_by_size,
    lengths_to_offsets,
    take_values,
    run_start_mask,
    expand_ranges,
    stable_argsort,
)
from yieldgap.llm.bm25 import (
    BUCKET_BITS,
    CHUNK_BYTES,
    Collection,
    TermCounts,
    WordBoundaries,
    weights,
)
from yieldgap.llm.bundles import BUNDLE_SCHEMA, bundle, unbundle
from yieldgap.llm.frames import share
from yieldgap.llm.hits import HIT_SCHEMA, TopKCandidates, scrambled
from yieldgap.llm.index_scan import (
    BLOCK_BYTES,
    BLOCK_FIELDS,
    BLOCK_SCHEMA,
    Block,
    scan,
    materialize_blocks,
)
from yieldgap.sources.scratch import Materialize, succession, workspace

QUERY_TERMS = 32
POSTINGS_PER_SHARD = 64
# Each term bucket has two flags in a 4 MB bitmap filter: queried by a shard lookup, and queried by an index scan.
SHARDED, SCANNED = 1, 2
FILTER_BITS = 2 << BUCKET_BITS
BITS_PER_RANGE = 1 << 20
QUERIES_PER_RANGE = 1 << 14
POSTINGS_BYTES = 16 << 20
QUERY_DTYPE = np.dtype([("shard", "<i8"), ("seed", "<i8")])
POSTING_DTYPE = np.dtype([("shard", "<i8"), ("key", "<i8"), ("weight", "<i4")])
MATCH_DTYPE = np.dtype([("seed", "<i8"), ("key", "<i8"), ("weight", "<i4")])
# Each index row is either a block to scan or a bundle of postings for shard lookups.
INDEX_SCHEMA = pa.schema(
    dict.fromkeys(BLOCK_FIELDS, pa.binary())
    | {"range": pa.int64(), "records": pa.binary()}
)


def search(
    seeds: DataFrame,
    documents: DataFrame,
    words: WordBoundaries,
    n_best: int,
    keep: Materialize,
    query_terms: int | None = QUERY_TERMS,
    shard_postings: int = POSTINGS_PER_SHARD,
) -> DataFrame:
    """Return the top ``n_best`` documents per ``seed``, with their ``key``, ``score`` and 1-based rank (``place``).

    Both inputs have a unique ``key`` and binary ``ids``. Each seed queries its ``query_terms`` rarest terms by document
    frequency. ``None`` queries all its terms, which takes O(seeds * documents) time. Tie-breaking differs per seed, so
    duplicate seeds do not all select the same few documents. A term with more than ``shard_postings`` postings is
    treated as frequent, which affects performance but not the results.
    """
    spark = documents.sparkSession
    collection = share(spark, Collection.measure(documents, words))

    def build_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_size(batches, "ids", CHUNK_BYTES):
            term_counts = TermCounts(chunk["ids"], words)
            selected = collection.value.rarest(term_counts, query_terms)
            docs = term_counts.docs[selected]
            terms = term_counts.terms[selected].astype(np.int64)
            needs_scan = np.isin(
                docs, docs[collection.value.frequencies(terms) > shard_postings]
            )
            yield pa.record_batch(
                {
                    "shard": terms,
                    "seed": chunk["key"].to_numpy()[docs],
                    "scans": needs_scan,
                }
            )

    queries = keep(
        seeds.select("key", "ids").mapInArrow(
            build_queries, "shard long, seed long, scans boolean"
        )
    )
    query_filter = share(spark, _build_query_filter(queries))
    shard_queries = queries.filter("NOT scans")
    scan_queries = queries.filter("scans").selectExpr("seed", "shard AS term")
    n_ranges = shard_queries.count() // QUERIES_PER_RANGE + 1

    def extract_postings(
        chunk: pa.RecordBatch, doc_offset: int
    ) -> tuple[np.ndarray, ...]:
        term_counts = TermCounts(chunk["ids"], words)
        flags = (
            take_values(query_filter.value, term_counts.buckets >> 2)
            >> (term_counts.buckets.astype(np.uint8) & 3) * 2
        )
        shard_indices, scan_indices = (
            np.flatnonzero(flags & flag > 0) for flag in (SHARDED, SCANNED)
        )
        fields = (term_counts.terms, term_counts.docs, term_counts.counts)
        length_norms = collection.value.dampings(term_counts.lengths)
        terms, docs, counts = (take_values(field, shard_indices) for field in fields)
        term_weights = weights(
            collection.value.rarities(terms), counts, length_norms[docs]
        )
        shard_records = np.rec.fromarrays(
            [terms, chunk["key"].to_numpy()[docs], term_weights], POSTING_DTYPE
        )
        terms, docs, counts = (take_values(field, scan_indices) for field in fields)
        return shard_records, term_counts.lengths, terms, docs + doc_offset, counts

    def bundle_postings(buffer: list[np.ndarray]) -> pa.RecordBatch:
        postings = np.concatenate(buffer)
        return _pad_to_index_schema(
            bundle(postings, postings["shard"] * n_ranges >> 32)
        )

    def build_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk in rebatch_by_size(batches, "ids", BLOCK_BYTES):
            parts = list(rebatch_by_size([chunk], "ids", CHUNK_BYTES))
            extracted = map(
                extract_postings,
                parts,
                lengths_to_offsets([len(part) for part in parts]),
            )
            shard_records, doc_lengths, *scan_postings = map(
                np.concatenate, zip(*extracted)
            )
            if len(scan_postings[0]):
                yield _pad_to_index_schema(
                    Block.of(
                        chunk["key"].to_numpy(),
                        doc_lengths,
                        scan_postings,
                        collection.value,
                    ).as_row()
                )
            buffer.append(shard_records)
            if sum(records.nbytes for records in buffer) > POSTINGS_BYTES:
                yield bundle_postings(buffer)
                buffer = []
        if buffer:
            yield bundle_postings(buffer)

    def rank_matches(matches: pa.Table) -> pa.Table:
        return _select_top_matches(unbundle(matches, MATCH_DTYPE), n_best)

    with workspace(spark, "zstd") as materialize_temp, succession(
        spark
    ) as materialize_latest:
        index = materialize_blocks(
            documents.select("key", "ids").mapInArrow(
                build_index, f"{BLOCK_SCHEMA}, {BUNDLE_SCHEMA}"
            ),
            materialize_temp,
        )
        matches = _match_postings(
            shard_queries,
            index.select("range", "records").filter("range IS NOT NULL"),
            n_ranges,
            materialize_temp,
        )
        hits = keep(
            matches.groupBy("range")
            .applyInArrow(rank_matches, HIT_SCHEMA)
            .union(scan(scan_queries, index, n_best, materialize_latest))
        )
    for broadcast in (collection, query_filter):
        broadcast.destroy()
    return hits


def _match_postings(
    queries: DataFrame, postings: DataFrame, n_ranges: int, keep: Materialize
) -> DataFrame:
    """Join queries to postings on shard, returning :data:`MATCH_DTYPE` records bundled by seed range.

    Skewed shard ranges are salted: their queries are split into parts, and the postings are replicated to each part.
    """

    def bundle_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *fields, range_ids = (column.to_numpy() for column in batch.columns)
            yield bundle(np.rec.fromarrays(fields, QUERY_DTYPE), range_ids)

    def join_on_shard(query_bundles: pa.Table, posting_bundles: pa.Table) -> pa.Table:
        query_records = unbundle(query_bundles, QUERY_DTYPE)
        shards = query_records["shard"]
        seeds = query_records["seed"]
        index = unbundle(posting_bundles, POSTING_DTYPE)
        index = index.take(np.argsort(index["shard"]))
        starts, stops = (
            np.searchsorted(index["shard"], shards, side) for side in ("left", "right")
        )
        matches = index.take(expand_ranges(starts, stops - starts)).view(MATCH_DTYPE)
        matches["seed"] = seeds.repeat(stops - starts)
        return pa.table(
            bundle(matches, (scrambled(seeds) % n_ranges).repeat(stops - starts))
        )

    range_queries = queries.select(
        "shard", "seed", shiftright(col("shard") * n_ranges, 32).alias("range")
    )
    salt_counts = keep(
        range_queries.groupBy("range").agg(
            ceil(count("*") / (2 * QUERIES_PER_RANGE)).alias("n_parts")
        )
    )
    bundled = range_queries.mapInArrow(bundle_queries, BUNDLE_SCHEMA).join(
        salt_counts, "range"
    )
    salted_queries = bundled.selectExpr(
        "range", "pmod(xxhash64(records), n_parts) AS part", "records"
    )
    salted_postings = postings.join(salt_counts, "range").selectExpr(
        "range", "explode(sequence(0L, n_parts - 1)) AS part", "records"
    )
    return (
        salted_queries.groupBy("range", "part")
        .cogroup(salted_postings.groupBy("range", "part"))
        .applyInArrow(join_on_shard, BUNDLE_SCHEMA)
    )


def _select_top_matches(matches: np.ndarray, n_best: int) -> pa.Table:
    """Given all matches for a set of seeds, sum weights by seed and document and keep the top ``n_best`` per seed."""
    seeds, seed_indices = np.unique(matches["seed"], return_inverse=True)
    order = np.argsort(matches["key"])
    order = order[stable_argsort(seed_indices[order])]
    seed_indices = seed_indices[order]
    keys = matches["key"][order]
    starts = np.flatnonzero(run_start_mask(seed_indices) | run_start_mask(keys))
    top_k = TopKCandidates(seeds, n_best)
    top_k.offer(
        seed_indices[starts],
        keys[starts],
        np.add.reduceat(matches["weight"][order], starts, dtype=np.int64),
    )
    return top_k.hits()


def _pad_to_index_schema(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Conform a batch of blocks or bundles to :data:`INDEX_SCHEMA`, filling missing columns with nulls."""
    columns = [
        (
            rows[field.name]
            if field.name in rows.column_names
            else pa.nulls(len(rows), field.type)
        )
        for field in INDEX_SCHEMA
    ]
    return pa.record_batch(columns, INDEX_SCHEMA)


def _build_query_filter(queries: DataFrame) -> np.ndarray:
    """Build the bitmap filter of all queried term buckets, distributing the work across tasks by bit range."""

    def bundle_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.sort(batch["bit"].to_numpy())
            bits = bits[run_start_mask(bits)]
            yield bundle((bits % BITS_PER_RANGE).astype("<u4"), bits // BITS_PER_RANGE)

    def merge_bits(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(BITS_PER_RANGE, bool)
        for batch in batches:
            bits[unbundle(pa.table(batch), np.dtype("<u4"))] = True
        yield pa.record_batch(
            {
                "range": [key[0].as_py()],
                "bits": [np.packbits(bits, bitorder="little").tobytes()],
            }
        )

    bits = queries.selectExpr(
        f"shiftright(shard, {32 - BUCKET_BITS}) * 2 + int(scans) AS bit"
    )
    range_bitmaps = (
        bits.mapInArrow(bundle_bits, BUNDLE_SCHEMA)
        .groupBy("range")
        .applyInArrow(merge_bits, "range long, bits binary")
    )
    bitmap = np.zeros((FILTER_BITS // BITS_PER_RANGE, BITS_PER_RANGE // 8), np.uint8)
    for range_id, packed in range_bitmaps.collect():
        bitmap[range_id] = np.frombuffer(packed, np.uint8)
    return bitmap.ravel()
