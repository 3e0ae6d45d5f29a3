"""Pack related documents into training sequences using lexical retrieval (Staniszewski et al., 2023).

Windows are filled over a few iterations, entirely on the executors. The longest unused documents become seeds, each
opening a window. Every seed retrieves its BM25 neighbours from an index of the other unused documents. Each neighbour
is assigned to the seed that scores it highest, and each seed adds its assigned documents in rank order until its
window is full. A document that overflows is split, and its remainder stays unused. Seeds of unfilled windows search
again in the next iteration, against an index of the remaining documents.

Seeds initially query only their rarest terms. Once those match too few documents, later iterations query all terms,
so every unused document that shares any term with a seed is scored against it.

The few leftovers, including unfilled windows, are concatenated and chunked, so only one sequence needs padding.
"""

import logging
import math
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    collect_list,
    concat_ws,
    desc,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from yieldgap.llm.arrays import to_binary_array, rebatch_by_size, to_bytes_and_offsets
from yieldgap.llm.bm25 import WordBoundaries
from yieldgap.llm.frames import BROADCAST_BYTES, broadcast_if_small
from yieldgap.llm.neighbours import QUERY_TERMS, search
from yieldgap.llm.packed_blocks import prompt_shuffle_cleanup
from yieldgap.llm.tokenizing import Encoder, tokenize
from yieldgap.operators.skew import ChunkedWindow
from yieldgap.parallel import BYTES_PER_BATCH, few_files_at_a_time
from yieldgap.sources.scratch import Materialize, materialize, succession, workspace

log = logging.getLogger(__name__)

# Each iteration opens windows with capacity for this fraction of the unused tokens, so seeds have spare candidates.
DEMAND_RATIO = 0.6
# Over-fetch factor on the neighbours needed to fill an average open window, and bidding rounds per iteration.
SURPLUS, BIDDING_ROUNDS = 8, 3
# Stop when only UNUSED_SHARE of the tokens remain, or an all-terms iteration places under LEAST_PROGRESS of the rest.
UNUSED_SHARE, LEAST_PROGRESS = 0.05, 0.25
# Rewrite a small pool's token IDs once less than this fraction of the stored documents is still active.
ACTIVE_FRACTION = 1 / 3
# Token IDs rarely repeat in runs, so they only compress with a codec that also uses entropy coding.
CODEC = "zstd"
# Token IDs are sorted by document length and stored in small row groups, so scans can skip irrelevant lengths.
PARQUET_OPTIONS = {
    "parquet.block.size": 1 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}
# Task startup costs as much as searching a few MB of token IDs, so each task covers up to this many bytes of them.
TASK_BYTES = 64 << 20
PLACEMENT_COLUMNS = ["key", "start", "length", "sequence_id", "offset"]
# The low bits of a sequence ID encode its type: opened by a seed, filled by one long document, or built from leftovers.
SEEDED, WHOLE, LOOSE, KINDS = 0, 1, 2, 4


def pack_documents(
    documents_df: DataFrame,
    encoder: Encoder,
    window: int = 4096,
    query_terms: int | None = QUERY_TERMS,
) -> DataFrame:
    """Return one row per document piece: ``doc_id``, its ``start`` and ``length`` within the ``doc_tokens``, its
    ``ids`` (32-bit little-endian), and its ``offset`` in the sequence ``sequence_id``.

    Every token belongs to exactly one piece. Long texts fill whole windows first, and the remainder is packed with the
    other documents. A null or empty text yields only the EOS token, and duplicate rows are each packed. Ties are broken
    by row position within the partition, so the output is deterministic for identical input partitions.
    """
    spark = documents_df.sparkSession
    dtype = encoder.dtype
    doc_cols = {
        "key": monotonically_increasing_id(),
        "doc_tokens": expr(f"octet_length(ids) DIV {dtype.itemsize}"),
    }
    with (
        few_files_at_a_time(spark),
        prompt_shuffle_cleanup(spark),
        workspace(spark, CODEC) as checkpoint,
        succession(spark, CODEC, **PARQUET_OPTIONS) as rewrite_pool,
    ):
        tokens_df = _sort_longest_first(
            tokenize(documents_df, encoder).withColumns(doc_cols), window
        )
        tokens_df = materialize(tokens_df, compression=CODEC, **PARQUET_OPTIONS)
        seeded_df, leftover_df = _fill_windows(
            tokens_df.drop("doc_id"),
            encoder.word_edges(),
            window,
            query_terms,
            checkpoint,
            rewrite_pool,
        )
        placements_df = materialize(
            seeded_df.union(_concat_and_chunk(leftover_df, window)).union(
                checkpoint(_split_full_windows(tokens_df, window))
            )
        )

    def cast_ids_to_uint32(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "ids", BYTES_PER_BATCH):
            data, offsets = to_bytes_and_offsets(batch["ids"])
            yield batch.set_column(
                3,
                "ids",
                to_binary_array(
                    data.view(dtype).astype("<u4"), offsets // dtype.itemsize
                ),
            )

    ids_expr = f"substring(ids, int(start * {dtype.itemsize} + 1), int(length * {dtype.itemsize})) AS ids"
    placed_df = tokens_df.join(broadcast_if_small(placements_df, 48), "key")
    pieces = placed_df.selectExpr(
        "doc_id", "start", "length", ids_expr, "doc_tokens", "sequence_id", "offset"
    )
    return pieces.mapInArrow(cast_ids_to_uint32, pieces.schema)


def build_sequences(
    pieces: DataFrame, window: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Assemble training rows: ``sequence_id``, padded ``ids``, and ``piece_lengths`` for attention masking."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    # Casting between binary and string preserves the bytes.
    ids = concat_ws("", sorted_pieces.ids.cast("array<string>")).cast("binary")
    padded_ids = call_function(
        "rpad", ids, lit(4 * window), lit(pad_id.to_bytes(4, "little"))
    )
    return pieces.groupBy("sequence_id").agg(
        padded_ids.alias("ids"), sorted_pieces.length.alias("piece_lengths")
    )


class _PoolStats:
    """Pool totals grouped by document length. Lengths are capped at the window size to bound the number of groups."""

    def __init__(self, pool: DataFrame, window: int):
        self.window = window
        self.size = _capped_length(window)
        self.cut = window
        totals = (
            pool.groupBy("is_seed", self.size)
            .agg(F.count("*"), F.sum("left"), F.sum("doc_tokens"))
            .collect()
        )
        self.classes = sorted(
            (row[1:4] for row in totals if not row.is_seed), reverse=True
        )
        self.n_unused, self.unused = (
            sum(row[i] for row in self.classes) for i in (1, 2)
        )
        self.n_open, self.room = (
            sum(row[i] for row in totals if row.is_seed) for i in (2, 3)
        )
        self.n_docs = self.n_open + self.n_unused
        self.n_ids = sum(row[4] for row in totals)
        self.is_small = self.n_docs * 24 <= BROADCAST_BYTES

    def open_windows(self) -> Column:
        """Return a predicate selecting new seeds, longest first up to the target capacity, and update the totals."""
        is_selected = lit(False)
        for size, count, n_tokens in self.classes:
            capacity = count * self.window - n_tokens
            fraction = min(
                max(
                    (DEMAND_RATIO * self.unused - self.room)
                    / (capacity + DEMAND_RATIO * n_tokens),
                    0,
                ),
                1,
            )
            self.n_unused, self.unused = (
                self.n_unused - fraction * count,
                self.unused - fraction * n_tokens,
            )
            self.n_open, self.room = (
                self.n_open + fraction * count,
                self.room + fraction * capacity,
            )
            if fraction < 1:
                is_sampled = pmod(xxhash64("key", lit(count)), 1 << 32) < fraction * (
                    1 << 32
                )
                is_selected, self.cut = (self.size > size) | (
                    self.size == size
                ) & is_sampled, size
                break
        return is_selected & ~col("is_seed")

    def split(self, pool: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the pool into seeds (capped length >= ``cut``) and unused documents (capped length <= ``cut``)."""
        n_tokens = col("doc_tokens")
        short_docs_df = (
            pool.filter(n_tokens <= self.cut) if self.cut < self.window else pool
        )
        return pool.filter(n_tokens >= self.cut).filter(
            "is_seed"
        ), short_docs_df.filter("NOT is_seed")

    def documents_per_room(self) -> int:
        return math.ceil(self.room / self.n_open * self.n_unused / self.unused)


def _fill_windows(
    tokens_df: DataFrame,
    word_boundaries: WordBoundaries,
    window: int,
    query_terms: int | None,
    checkpoint: Materialize,
    rewrite_pool: Materialize,
) -> tuple[DataFrame, DataFrame]:
    """Fill windows iteratively and return the placements in full windows and the leftover pieces.

    The *pool* holds unused documents, where ``left`` is the remaining token count, and the seeds of open windows,
    where ``left`` is the remaining capacity. ``rewrite_pool`` retains only the latest pool. Every step except the
    search reads ``state_df``, which omits the token IDs and so needs far fewer tasks. If the state is small enough to
    broadcast, it is joined to an older copy of the pool, which is cheaper than rewriting the documents.
    """
    pool = tokens_df.withColumns(
        {"left": col("doc_tokens") % window, "is_seed": lit(False)}
    ).filter("left > 0")
    state_df = checkpoint(pool.drop("ids").hint("rebalance"))
    placed_dfs, stats = [_remainder_pieces(state_df).limit(0)], _PoolStats(
        state_df, window
    )
    stop_threshold = max(UNUSED_SHARE * stats.unused, window)
    stored_df = pool
    n_stored = stats.n_docs
    n_cores = tokens_df.sparkSession.sparkContext.defaultParallelism
    while stats.unused > stop_threshold:
        unused_before = stats.unused
        is_small = stats.is_small
        n_tasks = n_cores * (
            stats.n_ids * word_boundaries.dtype.itemsize // (n_cores * TASK_BYTES) + 1
        )
        if len(placed_dfs) > 1:
            active_df = state_df.drop("doc_tokens").hint(
                "broadcast" if is_small else "shuffle_hash"
            )
            pool = stored_df.select("key", "doc_tokens", "ids").join(active_df, "key")
            if not is_small or stats.n_docs < ACTIVE_FRACTION * n_stored:
                pool = rewrite_pool(
                    _sort_longest_first(
                        pool.coalesce(n_tasks) if is_small else pool, window
                    )
                )
                stored_df, n_stored = pool, stats.n_docs
        is_new_seed = stats.open_windows()
        placed_dfs.append(_remainder_pieces(state_df.filter(is_new_seed)))
        remaining = when(is_new_seed, window - col("left")).otherwise(col("left"))
        seed_updates = {"left": remaining, "is_seed": is_new_seed | col("is_seed")}
        pool, state_df = pool.withColumns(seed_updates), state_df.withColumns(
            seed_updates
        )
        top_k = SURPLUS * stats.documents_per_room()
        seeds_df, unused_df = (df.coalesce(n_tasks) for df in stats.split(pool))
        hits = search(
            seeds_df, unused_df, word_boundaries, top_k, checkpoint, query_terms
        )

        assigned_df = checkpoint(_bid(hits, state_df, window, is_small, True))
        for _ in range(BIDDING_ROUNDS - 1):
            assigned_df = assigned_df.union(
                checkpoint(
                    _bid(
                        hits,
                        _update_pool(state_df, assigned_df, is_small),
                        window,
                        is_small,
                    )
                )
            )
        placed_dfs.append(assigned_df)
        state_df = checkpoint(
            _update_pool(state_df, assigned_df, is_small).hint("rebalance")
        )
        stats = _PoolStats(state_df, window)
        log.info(
            "%d unused documents have %d tokens for %d open windows",
            stats.n_unused,
            stats.unused,
            stats.n_open,
        )
        if stats.unused >= (1 - LEAST_PROGRESS) * unused_before:
            if query_terms is None:
                break
            query_terms = None

    open_seeds_df = state_df.filter("is_seed").selectExpr(
        "key AS seed", "is_seed AS is_open"
    )
    open_seeds_df = open_seeds_df.hint(
        "broadcast" if stats.is_small else "shuffle_hash"
    )
    pieces = checkpoint(
        reduce(DataFrame.union, placed_dfs).join(open_seeds_df, "seed", "left")
    )
    full_df = pieces.filter("is_open IS NULL").withColumn(
        "sequence_id", col("seed") * KINDS + SEEDED
    )
    return full_df.select(PLACEMENT_COLUMNS), pieces.filter("is_open").drop(
        "is_open"
    ).unionByName(_remainder_pieces(state_df.filter("NOT is_seed")))


def _capped_length(window: int) -> Column:
    return least("doc_tokens", lit(window))


def _sort_longest_first(documents_df: DataFrame, window: int) -> DataFrame:
    """Sort each partition in seed selection order, longest documents first."""
    return documents_df.sortWithinPartitions(_capped_length(window).desc(), "key")


def _remainder_pieces(unused_df: DataFrame) -> DataFrame:
    """Return each document's remaining tokens as the first piece of its own window."""
    return unused_df.selectExpr(
        "key",
        "doc_tokens - left AS start",
        "left AS length",
        "key AS seed",
        "0L AS offset",
    )


def _bid(
    hits: DataFrame,
    pool: DataFrame,
    window: int,
    is_small: bool = False,
    is_first: bool = False,
) -> DataFrame:
    """Assign pieces to seeds in one bidding round. Anything a seed wins but cannot fit is available in the next round.

    After the first round, most hits refer to full windows or used documents. The joins drop them before the sort.
    """
    join_hint = "broadcast" if is_small else "shuffle_hash"
    capacity_df = (
        pool.filter("is_seed").selectExpr("key AS seed", "left AS room").hint(join_hint)
    )
    unused_df = (
        pool.filter("NOT is_seed").select("key", "doc_tokens", "left").hint(join_hint)
    )
    preceding_tokens = F.sum("left").over(
        Window.partitionBy("seed").orderBy("place")
    ) - col("left")
    if is_first:
        winning_bids_df = (
            _select_best_bids(hits).join(unused_df, "key").join(capacity_df, "seed")
        )
    elif is_small:
        winning_bids_df = _select_best_bids(
            hits.join(capacity_df, "seed").join(unused_df, "key")
        )
    else:
        winning_bids_df = _select_best_bids(hits.join(capacity_df, "seed")).join(
            unused_df, "key"
        )
    accepted_df = winning_bids_df.withColumn("ahead", preceding_tokens).filter(
        "ahead < room"
    )
    length_expr = "least(left, room - ahead) AS length"
    offset_expr = f"{window} - room + ahead AS offset"
    return accepted_df.selectExpr(
        "key", "doc_tokens - left AS start", length_expr, "seed", offset_expr
    )


def _select_best_bids(bids_df: DataFrame) -> DataFrame:
    """Return the best bid per document. Spark also applies the limit map-side, so popular documents cause no skew."""
    rank_window = Window.partitionBy("key").orderBy(
        desc("score"), "place", xxhash64("seed", "key").desc()
    )
    return (
        bids_df.withColumn("rank", row_number().over(rank_window))
        .filter("rank = 1")
        .drop("rank")
    )


def _update_pool(pool: DataFrame, assigned_df: DataFrame, is_small: bool) -> DataFrame:
    """Subtract assigned pieces from document remainders and window capacities, and drop exhausted rows."""
    consumed_df = assigned_df.selectExpr("explode(array(key, seed)) AS key", "length")
    consumed_df = consumed_df.groupBy("key").agg(F.sum("length").alias("n"))
    joined_df = pool.join(
        broadcast(consumed_df) if is_small else consumed_df, "key", "left"
    )
    return (
        joined_df.withColumn("left", col("left") - zeroifnull("n"))
        .drop("n")
        .filter("left > 0")
    )


def _split_full_windows(tokens_df: DataFrame, window: int) -> DataFrame:
    starts_df = tokens_df.filter(col("doc_tokens") >= window).selectExpr(
        "key",
        f"explode(sequence(0L, doc_tokens - {window}, {window}L)) AS start",
        f"{window}L AS length",
    )
    return starts_df.selectExpr(
        "*",
        f"monotonically_increasing_id() * {KINDS} + {WHOLE} AS sequence_id",
        "0L AS offset",
    )


def _concat_and_chunk(pieces: DataFrame, window: int) -> DataFrame:
    """Concatenate pieces using a running sum, keeping each seed's pieces adjacent, and chunk them into windows."""
    chunked_window = ChunkedWindow(["line"], ["seed", "offset"])
    concat_df = chunked_window.split(pieces.withColumn("line", lit(0)))
    concat_df = chunked_window.carry(
        concat_df, ahead=F.sum(F.sum("length")).over(chunked_window.earlier)
    )
    return (
        concat_df.withColumn(
            "first",
            zeroifnull("ahead")
            + F.sum("length").over(chunked_window.within)
            - col("length"),
        )
        .selectExpr(
            "*",
            f"explode(sequence(first DIV {window}, (first + length - 1) DIV {window})) AS number",
        )
        .selectExpr("*", f"greatest(first, number * {window}) AS cut")
        .selectExpr(
            "key",
            "start + cut - first AS start",
            f"least(first + length, (number + 1) * {window}) - cut AS length",
            f"number * {KINDS} + {LOOSE} AS sequence_id",
            f"cut % {window} AS offset",
        )
    )
