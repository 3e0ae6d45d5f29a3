"""Exact substring deduplication using a distributed suffix array (Lee et al., 2022).

Sorting costs tens of bytes per suffix, so text that cannot repeat is filtered out first. Each minimum-length window
has an *anchor* (minimizer), its substring with the smallest hash. Equal windows have equal anchors, so a window whose
anchor occurs once is unique. Runs of the remaining windows form candidate *passages*, and a suffix array over those
passages identifies the duplicates.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    length,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    struct,
    substr,
    transform,
    unhex,
)

from yieldgap.llm import spans
from yieldgap.llm.arrays import (
    rebatch_by_size,
    to_bytes_and_offsets,
    merge_spans,
    run_start_mask,
    expand_ranges,
)
from yieldgap.llm.frames import broadcast_if_small, utf8_bytes
from yieldgap.llm.packed_blocks import (
    LookupRequests,
    lookup_by_range,
    map_blocks,
    pack,
    prompt_shuffle_cleanup,
    compute_num_ranges,
    unpack,
)
from yieldgap.llm.suffix_array import MARGIN, period, find_shared_prefixes
from yieldgap.llm.window_hashes import find_minimizer_positions, compute_rolling_hashes
from yieldgap.sources import scratch
from yieldgap.sources.scratch import Materialize, workspace

BLOCK_BYTES = 1 << 19
LOCATION_BYTES = 64


def remove_duplicate_substrings(
    documents: DataFrame, min_bytes: int = 200, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the maximal byte ``spans`` removed and the bytes ``kept`` for every row.

    A byte of the UTF-8 text is removed if it is part of a substring of length ``min_bytes`` that also occurs elsewhere
    in the same or another document. All occurrences are removed, and a span may split a character. Null text is treated
    as empty, and repeated rows count as duplicates. ``block_bytes`` bounds memory use and does not affect the result.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    spark = documents.sparkSession
    texts = documents.select("doc_id", utf8_bytes()).withColumn(
        "owner", unhex(sha2("text", 256))
    )
    segments = _split_with_overlap(texts, min_bytes, block_bytes)
    with prompt_shuffle_cleanup(spark), workspace(spark) as materialize:
        with workspace(spark) as materialize_temp:
            locations = broadcast_if_small(
                _locate_candidate_passages(
                    segments, min_bytes, 4 * block_bytes, materialize_temp
                ),
                LOCATION_BYTES,
            )
            content = substr("piece", col("start") + 1, col("length")).alias("content")
            passages = segments.join(locations, ["owner", "offset"]).select(
                "owner",
                (col("offset") + col("start")).alias("place"),
                "anchor",
                "anchor_at",
                "most",
                content,
            )
            passages = materialize_temp(
                passages.withColumn("passage", unhex(sha2("content", 256)))
            )
            occurrences = materialize(
                passages.select("passage", "owner", "place").distinct()
            )
            passage_counts = materialize_temp(
                passages.groupBy(
                    "anchor", "passage", "anchor_at", "most", "content"
                ).count()
            )
            exact_duplicates = materialize(
                passage_counts.filter("count > 1").selectExpr(
                    "passage", "0L start", "length(content) end"
                )
            )
            # Skip passages whose anchors occur only in their own exact duplicates, as they cannot match anything else.
            blocks = materialize(
                _pack_into_blocks(
                    passage_counts.filter("most > count"), min_bytes, block_bytes
                )
            )
        duplicate_spans = _find_duplicate_spans(
            blocks, find_shared_prefixes(blocks, min_bytes, materialize), min_bytes
        ).union(exact_duplicates)
        span = struct(
            *((col("place") + col(bound)).alias(bound) for bound in ("start", "end"))
        )
        spans_by_text = (
            occurrences.join(duplicate_spans, "passage")
            .groupBy("owner")
            .agg(collect_list(span).alias("spans"))
        )
        removals = scratch.materialize(
            spans_by_text.withColumn("spans", spans.merged(col("spans")))
        )
    texts_with_spans = texts.join(
        broadcast_if_small(removals, LOCATION_BYTES + 32 * size("spans")),
        "owner",
        "left",
    )
    removed_spans = coalesce("spans", array().cast(spans.SPANS_TYPE))
    n_bytes = length("text").cast("long").alias("n_bytes")
    return texts_with_spans.select(
        "doc_id",
        n_bytes,
        removed_spans.alias("spans"),
        spans.cut(col("text"), removed_spans).alias("kept"),
    )


def _split_with_overlap(texts: DataFrame, min_bytes: int, stride: int) -> DataFrame:
    """Split long texts into overlapping segments so that each window is fully contained in exactly one."""
    offsets = sequence(lit(0), length("text") - min_bytes, lit(stride))
    segments = transform(
        offsets, lambda offset: substr("text", offset + 1, lit(stride + min_bytes - 1))
    )
    exploded = texts.filter(length("text") >= min_bytes).select(
        "owner", posexplode(segments).alias("number", "piece")
    )
    return exploded.select(
        "owner", (col("number").cast("long") * stride).alias("offset"), "piece"
    )


def _locate_candidate_passages(
    segments: DataFrame,
    min_bytes: int,
    block_bytes: int,
    materialize_result: Materialize,
) -> DataFrame:
    """Locate the candidate passages in each segment. Each row includes the passage's smallest anchor hash, that
    anchor's offset in the passage, and the maximum occurrence count of any of its anchors (``most``).
    """
    hashes_per_window = max(min_bytes // 4, 1)

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, chunk in _assign_chunk_ids(
            rebatch_by_size(batches, "piece", block_bytes)
        ):
            data, offsets = to_bytes_and_offsets(chunk["piece"])
            hashes = compute_rolling_hashes(data, min_bytes - hashes_per_window + 1)
            minimizer_positions = find_minimizer_positions(hashes, hashes_per_window)
            # Exclude windows that cross a segment boundary.
            minimizer_positions[offsets[1:-1, None] - np.arange(1, min_bytes)] = -1
            run_starts = np.flatnonzero(run_start_mask(minimizer_positions))
            runs = (
                run_starts,
                np.diff(run_starts, append=len(minimizer_positions)),
                minimizer_positions[run_starts],
            )
            run_starts, run_lengths, anchor_positions = [
                column[minimizer_positions[run_starts] >= 0] for column in runs
            ]
            row = {
                "block": block_id,
                "size": len(anchor_positions),
                "hashes": pack(hashes[anchor_positions] >> 16 & (1 << 48) - 1),
                "windows": pack(
                    np.diff(run_starts, prepend=0),
                    run_lengths,
                    anchor_positions - run_starts,
                ),
                "pieces": pack(offsets[:-1], chunk["offset"].to_numpy()),
                "owners": chunk["owner"].to_pylist(),
            }
            yield pa.RecordBatch.from_pylist([row])

    def build_requests(hashes: bytes) -> LookupRequests:
        unique_hashes, first_indices, inverse_indices, counts = np.unique_all(
            unpack(hashes)[0]
        )
        return LookupRequests(
            [unique_hashes, counts],
            unique_hashes % n_ranges,
            first_indices,
            inverse_indices,
        )

    def sum_anchor_counts(columns: list[np.ndarray]) -> np.ndarray:
        _, inverse_indices = np.unique(columns[0], return_inverse=True)
        return np.bincount(inverse_indices, columns[1])[inverse_indices]

    def merge_windows(
        packed_counts: bytes,
        hashes: bytes,
        windows: bytes,
        packed_segments: bytes,
        text_hashes: list,
    ) -> Iterator[tuple]:
        (
            (anchor_counts,),
            (start_deltas, run_lengths, anchor_offsets),
            (segment_starts, offsets),
        ) = (unpack(packed_counts), unpack(windows), unpack(packed_segments))
        runs = (
            np.cumsum(start_deltas),
            run_lengths,
            anchor_offsets,
            *unpack(hashes),
            anchor_counts,
        )
        run_starts, run_lengths, anchor_offsets, anchor_hashes, anchor_counts = [
            column[anchor_counts > 1] for column in runs
        ]
        for start, end in zip(*merge_spans(run_starts, run_starts + run_lengths)):
            low, high = np.searchsorted(run_starts, [start, end])
            min_index = low + anchor_hashes[low:high].argmin()
            segment_index = np.searchsorted(segment_starts, start, "right") - 1
            location = (
                text_hashes[segment_index],
                offsets[segment_index],
                start - segment_starts[segment_index],
                end - start + min_bytes - 1,
            )
            yield *location, anchor_hashes[min_index], run_starts[
                min_index
            ] + anchor_offsets[min_index] - start, anchor_counts[low:high].max()

    with workspace(segments.sparkSession) as materialize:
        schema = "block long, size long, hashes binary, windows binary, pieces binary, owners array<binary>"
        blocks = materialize(segments.mapInArrow(find_anchors, schema))
        n_ranges = compute_num_ranges(blocks.agg(F.sum("size")).first()[0] or 0)
        lookup_results = materialize(
            lookup_by_range(
                blocks.select("block", "hashes"),
                build_requests,
                sum_anchor_counts,
                materialize,
            )
        )
        blocks_with_counts = lookup_results.join(blocks.hint("merge"), "block").drop(
            "block", "size"
        )
        schema = "owner binary, offset long, start int, length int, anchor long, anchor_at long, most long"
        # Identical texts yield the same locations, so deduplicate to avoid fan-out when joining back to them.
        return materialize_result(
            map_blocks(blocks_with_counts, merge_windows, schema).distinct()
        )


def _pack_into_blocks(
    passages: DataFrame, min_bytes: int, block_bytes: int
) -> DataFrame:
    """Pack passages into blocks for suffix sorting.

    Passages with the same anchor are stored adjacently, each with its anchor aligned to a multiple of the period.
    Shared substrings are then sampled identically at every level, so each block shuffles them only once.
    """
    alignment = period(min_bytes)

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, chunk in _assign_chunk_ids(
            rebatch_by_size(batches, "content", block_bytes)
        ):
            data, offsets = to_bytes_and_offsets(chunk["content"])
            lengths = np.diff(offsets)
            anchor_offsets = chunk["anchor_at"].to_numpy()
            padding = -np.diff(offsets[:-1] + anchor_offsets, prepend=0) % alignment
            starts = MARGIN * alignment + offsets[:-1] + np.cumsum(padding)
            symbols, window_mask = np.zeros(
                (2, ((starts[-1] + lengths[-1]) // alignment + 1 + MARGIN) * alignment),
                np.uint8,
            )
            symbols[expand_ranges(starts, lengths)] = data
            window_mask[expand_ranges(starts, lengths - min_bytes + 1)] = 1
            row = {
                "block": block_id,
                "size": len(symbols),
                "symbols": pack(symbols),
                "wanted": pack(window_mask),
            }
            yield pa.RecordBatch.from_pylist(
                [
                    row
                    | {"starts": pack(starts), "passages": chunk["passage"].to_pylist()}
                ]
            )

    sorted_passages = passages.repartitionByRange(
        "anchor", "passage"
    ).sortWithinPartitions("anchor", "passage")
    schema = "block long, size long, symbols binary, wanted binary, starts binary, passages array<binary>"
    return sorted_passages.mapInArrow(build_blocks, schema)


def _find_duplicate_spans(
    blocks: DataFrame, duplicate_flags: DataFrame, min_bytes: int
) -> DataFrame:
    """Return the byte spans in each passage that are covered by runs of duplicate windows."""

    def extract_spans(
        flags: bytes,
        window_mask: bytes,
        packed_starts: bytes,
        passage_hashes: list[bytes],
    ) -> Iterator[tuple]:
        (passage_starts,), windows = (
            unpack(packed_starts),
            np.flatnonzero(unpack(window_mask)[0])[unpack(flags)[0] > 0],
        )
        starts, ends = merge_spans(windows, windows + 1)
        passage_indices = np.searchsorted(passage_starts, starts, "right") - 1
        base_offsets = passage_starts[passage_indices]
        return zip(
            (passage_hashes[i] for i in passage_indices),
            starts - base_offsets,
            ends + min_bytes - 1 - base_offsets,
        )

    blocks_with_flags = blocks.join(duplicate_flags.hint("merge"), "block").select(
        "answers", "wanted", "starts", "passages"
    )
    return map_blocks(
        blocks_with_flags, extract_spans, "passage binary, start long, end long"
    )


def _assign_chunk_ids(
    chunks: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Assign each chunk an ID that is unique across partitions."""
    return enumerate(chunks, TaskContext.get().partitionId() << 32)
