"""Approximate nearest-neighbor search over sector mixes, avoiding an all-pairs comparison.

Similar mixes share their largest sectors, so each index is added to an inverted list for each of its top sectors.
Each list is partitioned into bounded-size cells by its own random projections, and distances are computed within
cells. For mixes with no sector in common, distance depends only on their norms, so the smallest-norm mixes are
candidates in every cell. A split can separate true peers, so each index also checks its two-hop peers. The search
repeats with new projections until it reaches the target recall on a random sample, whose ground truth is computed
by brute force. The cell size limit never increases, and all returned distances are exact.
"""

import logging
import warnings
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    expr,
    percentile_approx,
    row_number,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from yieldgap.models.mixes import sector_mixes
from yieldgap.operators.skew import skew_aware_join
from yieldgap.sources.scratch import Materialize, materialize, succession, workspace

log = logging.getLogger(__name__)

LISTS, MOST_LISTS = 10, 160
MAX_PASSES = 24
CELL_SIZE = 2048
FAN_OUT = 3
QUERIES_PER_BLOCK = 128
# This sample size estimates recall to within 0.01, which keeps overall recall safely above 0.9.
RECALL_SAMPLE_SIZE = 512
MAX_MISS_RATE = 0.05
# Double the number of lists after a pass that finds less than this fraction of the missing peers.
MIN_GAIN = 0.5
# Squared distances within this tolerance are treated as tied.
EPSILON = 1e-12
PEERS_SCHEMA = pa.schema(
    [("index_id", pa.string()), ("peer_id", pa.string()), ("distance", pa.float64())]
)


def find_nearest_peers(
    sectors: DataFrame,
    k: int = 5,
    lists: int = LISTS,
    cell_size: int = CELL_SIZE,
    most_passes: int = MAX_PASSES,
) -> DataFrame:
    """Find each index's ``k`` nearest peers by Euclidean ``distance`` between mixes, ranked in ``peer_rank``.

    Each pass compares an index with the members of at most ``lists`` cells of ``cell_size``, and with its two-hop
    peers. If the target recall is not reached within ``most_passes``, warn and return the best peers found.
    """
    spark = sectors.sparkSession
    with workspace(spark) as checkpoint, succession(spark) as replace_checkpoint:
        mixes = checkpoint(sector_mixes(sectors))
        squared_norm = expr(
            "aggregate(map_values(mix), 0D, (sum, share) -> sum + share * share)"
        )
        min_norm_mixes = mixes.orderBy(squared_norm, "index_id").limit(k + 1).toArrow()
        recall_sample = (
            mixes.orderBy(xxhash64("index_id"), "index_id")
            .limit(RECALL_SAMPLE_SIZE)
            .toArrow()
        )
        ground_truth = checkpoint(_search_brute_force(mixes, recall_sample, k))

        def merge_and_evaluate(
            current: DataFrame, candidates: DataFrame
        ) -> tuple[DataFrame, float]:
            merged = replace_checkpoint(
                _select_top_k(candidates.unionByName(current.drop("peer_rank")), k)
            )
            return merged, _compute_miss_rate(merged, ground_truth)

        top_k, miss_rate = ground_truth.limit(0), 1.0
        for draw in range(most_passes):
            prev_miss_rate = miss_rate
            with workspace(spark) as checkpoint_splits:
                members = cells(mixes, lists, cell_size, checkpoint_splits, draw)
                top_k, miss_rate = merge_and_evaluate(
                    top_k, _search_cells(members, min_norm_mixes, k)
                )
            if miss_rate > MAX_MISS_RATE:
                top_k, miss_rate = merge_and_evaluate(
                    top_k, find_two_hop_peers(top_k, mixes)
                )
            log.info(
                "recall is %.3f after pass %d, with %d lists",
                1 - miss_rate,
                draw + 1,
                lists,
            )
            if miss_rate <= MAX_MISS_RATE:
                break
            if miss_rate > (1 - MIN_GAIN) * prev_miss_rate and 2 * lists <= MOST_LISTS:
                lists *= 2
        else:
            warnings.warn(
                f"the search for peers ended with a recall of {1 - miss_rate:.2f}",
                stacklevel=2,
            )
        return materialize(top_k)


def find_two_hop_peers(top_k: DataFrame, mixes: DataFrame) -> DataFrame:
    """Compute each index's ``distance`` to the two-hop peers that are not already its direct peers.

    Only outgoing edges are followed, so an index with a high in-degree gets no more candidates than any other.
    """
    adjacency = top_k.groupBy(col("index_id").alias("peer_id")).agg(
        collect_list("peer_id").alias("further")
    )
    new_sql = "array_except(flatten(collect_list(further)), array_append(collect_list(peer_id), index_id)) AS new"
    two_hop = (
        skew_aware_join(top_k, adjacency, ["peer_id"])
        .groupBy("index_id")
        .agg(expr(new_sql))
        .join(mixes, "index_id")
    )
    pairs = two_hop.selectExpr("index_id", "mix", "explode(new) AS peer_id")
    diffs_sql = "map_values(map_zip_with(mix, other, (sector, ours, theirs) -> zeroifnull(ours) - zeroifnull(theirs)))"
    distance_sql = (
        f"sqrt(aggregate({diffs_sql}, 0D, (sum, gap) -> sum + gap * gap)) AS distance"
    )
    peer_mixes = mixes.selectExpr("index_id AS peer_id", "mix AS other")
    return pairs.join(peer_mixes, "peer_id").selectExpr(
        "index_id", "peer_id", distance_sql
    )


def cells(
    mixes: DataFrame, lists: int, cell_size: int, keep: Materialize, draw: int = 0
) -> DataFrame:
    """Assign mixes to cells, returning one row per mix and ``cell``. ``draw`` seeds the random projections."""
    by_share = "sort_array(transform(map_entries(mix), part -> struct(part.value, part.key)), false)"
    postings = mixes.selectExpr(
        "index_id", "mix", f"explode(slice({by_share}.key, 1, {lists})) AS sector"
    )
    pending = postings.select(
        "index_id", "mix", xxhash64("sector").bitwiseXOR(draw).alias("cell")
    )
    finalized = []
    while True:
        projected = pending.withColumn("place", _random_projection())
        quantiles = percentile_approx(
            "place", [n / (2 * FAN_OUT) for n in range(1, 2 * FAN_OUT)], 1000
        )
        cell_stats = keep(
            projected.groupBy("cell").agg(
                count("*").alias("size"), quantiles.alias("quantiles")
            )
        )
        if cell_stats.where(f"size > {cell_size}").isEmpty():
            return reduce(DataFrame.union, finalized, pending)
        num_buckets_sql = f"least({FAN_OUT}, ceil(size / {cell_size}))"
        bucket_sql = f"size(filter(quantiles, quantile -> place > quantile)) * {num_buckets_sql} DIV {2 * FAN_OUT}"
        with_stats = skew_aware_join(projected, cell_stats, ["cell"])
        split_df = keep(
            with_stats.selectExpr(
                "index_id", "mix", "size", f"xxhash64(cell, {bucket_sql}) AS cell"
            )
        )
        finalized.append(split_df.where(f"size <= {cell_size}").drop("size"))
        pending = split_df.where(f"size > {cell_size}").drop("size")


def _search_cells(members: DataFrame, min_norm_mixes: pa.Table, k: int) -> DataFrame:
    """For each cell, find every member's nearest peers among the other members and ``min_norm_mixes``."""

    def search_cell(cell: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _find_nearest_with_candidates(
                cell.select(min_norm_mixes.column_names), min_norm_mixes, k
            ),
            PEERS_SCHEMA,
        )

    return members.groupBy("cell").applyInArrow(
        search_cell, from_arrow_schema(PEERS_SCHEMA)
    )


def _search_brute_force(mixes: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """Find the exact nearest peers of a small set of ``queries`` by comparing them with every mix."""

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), CELL_SIZE):
                yield from _find_nearest_with_candidates(
                    queries, pa.table(batch.slice(start, CELL_SIZE)), k
                )

    return _select_top_k(
        mixes.mapInArrow(search_batches, from_arrow_schema(PEERS_SCHEMA)), k
    )


def _select_top_k(pairs: DataFrame, k: int) -> DataFrame:
    deduped = (
        pairs.repartition("index_id")
        .groupBy("index_id", "peer_id")
        .agg(F.min("distance").alias("distance"))
    )
    rank = (
        row_number()
        .over(Window.partitionBy("index_id").orderBy("distance", "peer_id"))
        .alias("peer_rank")
    )
    return deduped.select("index_id", rank, "peer_id", "distance").where(
        f"peer_rank <= {k}"
    )


def _compute_miss_rate(top_k: DataFrame, ground_truth: DataFrame) -> float:
    """Return 1 - recall against ``ground_truth``. A peer tied with the farthest true peer counts as a hit."""
    thresholds = ground_truth.groupBy("index_id").agg(
        (F.max("distance") ** 2 + 4 * EPSILON).alias("reach")
    )
    hits = (
        top_k.join(broadcast(thresholds), "index_id")
        .where("distance * distance <= reach")
        .count()
    )
    expected = ground_truth.count()
    return (expected - hits) / max(expected, 1)


def _random_projection() -> Column:
    """Project a mix onto a random direction seeded by its cell. Jitter allows identical mixes to be split."""
    dot_product = "aggregate(map_entries(mix), 0D, (sum, part) -> sum + part.value * xxhash64(cell, part.key))"
    return expr(f"{dot_product} + xxhash64(cell, index_id) * 1e-6")


def _find_nearest_with_candidates(
    queries: pa.Table, candidates: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    """Find each query's nearest peers in the union of ``queries`` and ``candidates``."""
    extra = candidates.filter(
        pc.invert(pc.is_in(candidates["index_id"], queries["index_id"]))
    )
    return _find_nearest_in_cell(
        pa.concat_tables([queries.cast(extra.schema), extra]), len(queries), k
    )


def _find_nearest_in_cell(
    cell: pa.Table, num_queries: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Find the nearest peers of a cell's first ``num_queries`` rows.

    Select the top ``k`` with one matrix product per block, then compute their exact distances directly.
    """
    by_id = pc.sort_indices(cell["index_id"]).to_numpy()
    ids, mixes = (column.combine_chunks() for column in cell.take(by_id).columns)
    shared, unshared = _build_share_matrix(mixes)
    squared_norms = (shared**2).sum(axis=1) + unshared
    num_peers = min(k, len(ids) - 1)
    query_rows = np.flatnonzero(by_id < num_queries)
    for start in range(0, num_queries if num_peers else 0, QUERIES_PER_BLOCK):
        rows = query_rows[start : start + QUERIES_PER_BLOCK]
        # Pack the quantized score and the candidate's position into one integer so that the smallest ID wins ties.
        scores = np.rint(
            (squared_norms - 2 * shared[rows] @ shared.T) / EPSILON
        ).astype(np.int64)
        sort_keys = scores * len(ids) + np.arange(len(ids))
        sort_keys[np.arange(len(rows)), rows] = np.iinfo(np.int64).max
        rows = np.repeat(rows, num_peers)
        peer_rows = np.partition(sort_keys, num_peers - 1)[:, :num_peers].ravel() % len(
            ids
        )
        distance = np.sqrt(
            ((shared[rows] - shared[peer_rows]) ** 2).sum(axis=1)
            + unshared[rows]
            + unshared[peer_rows]
        )
        yield pa.RecordBatch.from_arrays(
            [ids.take(rows), ids.take(peer_rows), distance], schema=PEERS_SCHEMA
        )


def _build_share_matrix(mixes: pa.MapArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a dense matrix of the sectors in at least two mixes, and each mix's sum of squares over the rest."""
    offsets = mixes.offsets.to_numpy()
    entries = slice(offsets[0], offsets[-1])
    rows = np.repeat(np.arange(len(mixes)), np.diff(offsets))
    shares = mixes.items[entries].to_numpy()
    sector_codes = mixes.keys[entries].dictionary_encode().indices.to_numpy()
    is_shared_sector = np.bincount(sector_codes) > 1
    shared_mask = is_shared_sector[sector_codes]
    matrix = np.zeros((len(mixes), is_shared_sector.sum()))
    matrix[
        rows[shared_mask], np.cumsum(is_shared_sector)[sector_codes[shared_mask]] - 1
    ] = shares[shared_mask]
    return matrix, np.bincount(
        rows[~shared_mask], shares[~shared_mask] ** 2, len(mixes)
    )
