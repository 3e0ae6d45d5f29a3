"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking (Manku et al., 2007).

The bits are split into ``d + 2`` blocks. Fingerprints within Hamming distance ``d`` differ in at most ``d`` blocks,
so they share a bucket keyed by two matching blocks. Oversized buckets are split the same way on their remaining bits
before any pairs are compared. This bounds the number of comparisons per fingerprint without missing a match.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_count,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    lit,
)

from yieldgap.llm.components import connected_components
from yieldgap.llm.frames import with_unique_doc_id, filter_by_doc_ids, utf8_bytes
from yieldgap.operators.skew import skew_aware_join
from yieldgap.sources import scratch
from yieldgap.sources.scratch import Materialize

SEED = 42
SHINGLE_BATCH_SIZE = 1 << 16
ALL_BITS = -1


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Return a text's SimHash as a signed integer: the bits set in more than half of its shingles' XXH64 hashes.

    A-Z are lowercased and words are split on ASCII whitespace. A text with fewer than ``shingle_words`` words forms
    a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(SEED))
    votes = np.zeros(64, np.int64)
    while hash_batch := b"".join(islice(hashes, SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(hash_batch, np.uint8)).reshape(-1, 64)
        votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(bits)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), signed=True)


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket_size: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a long) and ``component_id``, the minimum id in the connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Every input row is returned,
    including duplicates. Null and empty texts share fingerprint 0. Ids may be of any orderable type, and
    ``component_id`` is null only if all ids in the component are null. ``max_bucket_size`` bounds the work per task
    and does not affect the result.
    """

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = pa.array(
                (fingerprint(text.as_py(), shingle_words) for text in batch["text"]),
                pa.int64(),
            )
            yield batch.select(["doc_id"]).append_column("fingerprint", hashes)

    texts = documents.select("doc_id", utf8_bytes())
    schema = texts.select("doc_id", lit(None).cast("long").alias("fingerprint")).schema
    fingerprints = scratch.materialize(texts.mapInArrow(compute_fingerprints, schema))
    with scratch.workspace(documents.sparkSession) as materialize:
        distinct = materialize(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
        )
        edges = find_similar_pairs(distinct, max_distance, max_bucket_size, materialize)
        roots = connected_components(edges, materialize).withColumnRenamed(
            "node", "fingerprint"
        )
        with_roots = distinct.join(roots, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
        component_ids = with_roots.groupBy("root").agg(
            F.min("first_id").alias("component_id")
        )
        components = scratch.materialize(
            skew_aware_join(with_roots, component_ids, ["root"]).select(
                "fingerprint", "component_id"
            )
        )
    return fingerprints.join(components, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def keep_one_per_group(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate documents, keeping the full row with the smallest id in each :func:`find_near_duplicates` group.

    Null ids sort last. Among rows with the same id and text, an arbitrary one is kept. Only ids with rows to remove
    are joined back, so texts are not shuffled as long as that set is small.
    """
    groups = find_near_duplicates(
        with_unique_doc_id(documents), shingle_words, max_distance
    )
    id_counts = groups.groupBy(
        "doc_id", (col("doc_id") == col("component_id")).alias("stays")
    ).count()
    duplicate_ids = scratch.materialize(id_counts.filter("count > 1 OR NOT stays"))
    deduplicated = filter_by_doc_ids(
        documents, duplicate_ids.filter("stays"), "semi"
    ).dropDuplicates(["doc_id", "text"])
    return filter_by_doc_ids(documents, duplicate_ids, "anti").union(deduplicated)


def find_similar_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    max_bucket_size: int,
    materialize: Materialize,
) -> DataFrame:
    """Given distinct ``fingerprint`` values, return each pair ``low < high`` within ``max_distance`` bits once."""
    # A bucket with at most max_distance free bits cannot be split, and holds at most 2**max_distance fingerprints.
    max_bucket_size = max(max_bucket_size, 2**max_distance)
    bucket_keys = ["free_bits", "fixed_bits"]
    oversized = fingerprints.select(
        "fingerprint", lit(ALL_BITS).cast("long").alias("free_bits")
    )
    masks, small_buckets = [ALL_BITS], []
    while masks:
        bucketed = _split_buckets(oversized, masks, max_distance)
        sizes = (
            bucketed.groupBy(*bucket_keys)
            .agg(count("*").alias("size"))
            .filter("size > 1")
        )
        candidates = materialize(skew_aware_join(bucketed, sizes, bucket_keys, "inner"))
        small_buckets.append(candidates.filter(col("size") <= max_bucket_size))
        oversized = candidates.filter(col("size") > max_bucket_size)
        masks = oversized.agg(collect_set("free_bits")).first()[0]

    def is_lower_neighbour(other: Column) -> Column:
        return (other < col("high")) & (
            bit_count(other.bitwiseXOR(col("high"))) <= max_distance
        )

    buckets = (
        reduce(DataFrame.union, small_buckets)
        .groupBy(*bucket_keys)
        .agg(collect_set("fingerprint").alias("members"))
    )
    members = buckets.select("members", explode("members").alias("high"))
    matches = members.select(
        "high", F.filter("members", is_lower_neighbour).alias("lows")
    ).filter("size(lows) > 0")
    # collect_list is safe here: each fingerprint has a bounded number of buckets and of neighbours within max_distance.
    neighbours = matches.groupBy("high").agg(
        array_distinct(flatten(collect_list("lows"))).alias("lows")
    )
    return neighbours.select(explode("lows").alias("low"), "high")


def split_mask(free_bits: int, max_distance: int) -> list[int]:
    """Return submasks of a signed 64-bit mask such that any ``max_distance`` of its bits fall within one submask."""
    bits = [-(1 << i) if i == 63 else 1 << i for i in range(64) if free_bits >> i & 1]
    n_blocks = min(max_distance + 2, len(bits))
    blocks = [sum(bits[i::n_blocks]) for i in range(n_blocks)]
    return [sum(subset) for subset in combinations(blocks, max_distance)]


def _split_buckets(df: DataFrame, masks: list[int], max_distance: int) -> DataFrame:
    """Explode each row into its sub-buckets. Members of a bucket differ only in its ``free_bits``."""
    map_entries = (
        f"{mask}L, array({'L, '.join(map(str, split_mask(mask, max_distance)))}L)"
        for mask in masks
    )
    sub_buckets = df.selectExpr(
        "fingerprint", f"explode(map({', '.join(map_entries)})[free_bits]) AS free_bits"
    )
    # A fingerprint's buckets overlap and may produce the same sub-bucket, so deduplicate.
    sub_buckets = sub_buckets.distinct() if len(masks) > 1 else sub_buckets
    return sub_buckets.withColumn("fixed_bits", expr("fingerprint & ~free_bits"))
