"""Detect benchmark contamination in training documents, using one FM-index per document shard.

Documents are never shuffled. Each task splits its rows into shards, indexes each shard's words and searches the
index for every benchmark n-gram. Only the matched spans are shuffled.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    flatten,
    length,
    lit,
    pmod,
    sort_array,
    xxhash64,
)
from pyspark.sql.types import StructType

from yieldgap.llm import spans
from yieldgap.llm.arrays import (
    to_binary_array,
    rebatch_by_size,
    to_bytes_and_offsets,
    merge_spans,
    lengths_to_offsets,
    expand_ranges,
)
from yieldgap.llm.fm_index import FMIndex
from yieldgap.llm.frames import with_unique_doc_id, filter_by_doc_ids, share, utf8_bytes
from yieldgap.sources.scratch import materialize

SHARD_BYTES = 4 << 20
BENCHMARK_BLOCK_BYTES = 16 << 20
END_OF_SHARD = 0
END_OF_DOCUMENT = 1
FIRST_WORD = 2
# Lowercases A-Z and maps non-alphanumeric ASCII characters to 0, the word delimiter.
NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()
MATCH_SCHEMA = f"n_words long, item_ids array<string>, word_spans {spans.SPANS_TYPE}, spans {spans.SPANS_TYPE}"


class TokenizedTexts:
    """Texts split into words: the normalized ``values``, their byte spans, and the index of each text's first word."""

    def __init__(self, texts: pa.Array):
        data, offsets = to_bytes_and_offsets(texts)
        normalized = np.insert(
            np.frombuffer(data.tobytes().translate(NORMALIZATION_TABLE), np.uint8),
            offsets,
            0,
        )
        in_word = normalized != 0
        self.starts, self.ends = (
            np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
        )
        self.text_starts = offsets + np.arange(len(offsets))
        self.firsts = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.firsts)
        self.values = to_binary_array(
            normalized[in_word], lengths_to_offsets(self.ends - self.starts)
        ).dictionary_encode()


class BenchmarkNgrams:
    """The word n-grams to search for. An item shorter than ``ngram_size`` is used whole, as a single n-gram."""

    def __init__(self, items: pa.Table, ngram_size: int):
        words = TokenizedTexts(items["text"].combine_chunks())
        ngrams_per_item = np.minimum(
            words.counts, np.maximum(words.counts - ngram_size + 1, 1)
        )
        self.item_ids = items["item_id"].combine_chunks()
        self.words = words.values
        self.items = np.repeat(np.arange(len(items), dtype=np.int32), ngrams_per_item)
        self.starts = expand_ranges(words.firsts[:-1], ngrams_per_item).astype(np.int32)
        self.lengths = np.minimum(words.counts, ngram_size).astype(np.int32)[self.items]


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words``, ``n_hit``, sorted matching ``item_ids`` and ``spans`` to remove.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. It counts as a hit if it
    is part of a matched n-gram. Spans are zero-based UTF-8 byte offsets that extend from a matched word to the next
    unmatched word; :func:`yieldgap.llm.spans.cut` removes them. Null text has no words, item ids are cast to strings
    (null becomes the empty string), and rows are deduplicated on ``doc_id`` and text. A document larger than
    ``shard_bytes`` gets its own shard.

    The benchmark is measured and broadcast in blocks of about ``block_bytes``, with one document scan per block.
    """
    items = benchmark.select(
        coalesce(col("item_id").cast("string"), lit("")).alias("item_id"), utf8_bytes()
    ).distinct()
    benchmark_bytes = (
        items.agg(F.sum(length("text") + length("item_id"))).first()[0] or 1
    )
    n_blocks = math.ceil(benchmark_bytes / block_bytes)
    texts = documents.select(
        "doc_id", xxhash64("text").alias("text_hash"), utf8_bytes()
    )
    blocks = (
        items.filter(pmod(xxhash64("item_id", "text"), n_blocks) == block)
        for block in range(n_blocks)
    )
    block_matches = [
        _search_shards(texts, BenchmarkNgrams(block.toArrow(), ngram_size), shard_bytes)
        for block in blocks
    ]
    doc_matches = (
        reduce(DataFrame.union, block_matches)
        .groupBy("doc_id", "text_hash", "n_words")
        .agg(
            *(
                flatten(collect_set(name)).alias(name)
                for name in ("item_ids", "word_spans", "spans")
            )
        )
    )
    return doc_matches.select(
        "doc_id",
        "n_words",
        spans.total_length(spans.merged(col("word_spans"))).alias("n_hit"),
        sort_array(array_distinct("item_ids")).alias("item_ids"),
        spans.merged(col("spans")).alias("spans"),
    )


def filter_uncontaminated(
    documents: DataFrame, benchmark: DataFrame, ngram_size: int = 10
) -> DataFrame:
    """Return the rows for which :func:`find_contamination` finds no match, preserving all columns."""
    contamination = find_contamination(
        with_unique_doc_id(documents), benchmark, ngram_size
    )
    return filter_by_doc_ids(
        documents,
        materialize(contamination.filter("n_hit > 0").select("doc_id")),
        "anti",
    )


def _search_shards(
    texts: DataFrame, ngrams: BenchmarkNgrams, shard_bytes: int
) -> DataFrame:
    broadcast_ngrams = share(texts.sparkSession, ngrams)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in rebatch_by_size(batches, "text", shard_bytes):
            keys = {name: shard[name] for name in ("doc_id", "text_hash")}
            yield pa.record_batch(
                keys
                | _find_shard_matches(
                    TokenizedTexts(shard["text"]), broadcast_ngrams.value
                )
            )

    schema = StructType([*texts.drop("text").schema, *StructType.fromDDL(MATCH_SCHEMA)])
    matches = materialize(texts.mapInArrow(search_partition, schema))
    broadcast_ngrams.destroy()
    return matches


def _find_shard_matches(
    words: TokenizedTexts, ngrams: BenchmarkNgrams
) -> dict[str, pa.Array]:
    """Index a shard, search it for the benchmark n-grams, and return the matches per document."""
    n_docs = len(words.counts)
    symbols = np.insert(
        words.values.indices.to_numpy() + FIRST_WORD, words.firsts[1:], END_OF_DOCUMENT
    )
    index = FMIndex(np.insert(symbols, len(symbols), END_OF_SHARD))
    doc_starts = words.firsts + np.arange(n_docs + 1)

    vocab_ids = pc.index_in(ngrams.words.dictionary, words.values.dictionary).fill_null(
        END_OF_SHARD - FIRST_WORD
    )
    query_symbols = (vocab_ids.to_numpy() + FIRST_WORD)[ngrams.words.indices.to_numpy()]
    unknown_cumsum = lengths_to_offsets(query_symbols == END_OF_SHARD)
    candidates = np.flatnonzero(
        unknown_cumsum[ngrams.starts + ngrams.lengths] == unknown_cumsum[ngrams.starts]
    )
    rows, counts = index.search(
        query_symbols, ngrams.starts[candidates], ngrams.lengths[candidates]
    )

    # Duplicate n-grams (e.g. from items with shared instructions) match the same rows, so locate them only once.
    matches = np.stack([rows, counts, ngrams.lengths[candidates]], axis=1)[counts > 0]
    items = ngrams.items[candidates[counts > 0]]
    matches, match_ids = np.unique(matches, axis=0, return_inverse=True)
    rows, counts, lengths = matches.T
    positions = index.locate(expand_ranges(rows, counts))

    starts, ends = merge_spans(positions, positions + np.repeat(lengths, counts))
    docs = np.searchsorted(doc_starts, starts, "right") - 1
    text_start = words.text_starts[docs]
    text_end = words.text_starts[docs + 1] - 1
    next_word = np.where(
        ends + 1 == doc_starts[docs + 1],
        text_end,
        words.starts.take(ends - docs, mode="clip"),
    )

    occurrence_docs = np.searchsorted(doc_starts, positions, "right") - 1
    match_doc_pairs = np.unique(
        np.repeat(np.arange(len(rows)), counts) * n_docs + occurrence_docs
    )
    match_offsets = np.searchsorted(match_doc_pairs, np.arange(len(rows) + 1) * n_docs)
    doc_counts = np.diff(match_offsets)[match_ids]
    doc_item_pairs = np.unique(
        match_doc_pairs[expand_ranges(match_offsets[match_ids], doc_counts)] % n_docs
        << 32
        | np.repeat(items, doc_counts)
    )
    return {
        "n_words": pa.array(words.counts),
        "item_ids": _group_by_document(
            doc_item_pairs >> 32,
            n_docs,
            ngrams.item_ids.take(doc_item_pairs & 0xFFFFFFFF),
        ),
        "word_spans": _group_by_document(
            docs,
            n_docs,
            _to_span_array(starts - doc_starts[docs], ends - doc_starts[docs]),
        ),
        "spans": _group_by_document(
            docs,
            n_docs,
            _to_span_array(
                words.starts[starts - docs] - text_start, next_word - text_start
            ),
        ),
    }


def _to_span_array(starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays([starts, ends], ["start", "end"])


def _group_by_document(
    sorted_docs: np.ndarray, n_docs: int, values: pa.Array
) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.searchsorted(sorted_docs, np.arange(n_docs + 1)), values
    )
