"""A Merkle manifest of a dataset: one root hash that covers every row, and a short inclusion proof for each row.

Each group of rows, such as a language, has its own tree, and the group roots are the leaves of a top-level tree. Trees
are stored in blocks of bounded height (:mod:`yieldgap.llm.tree_blocks`). The roots of one tier of blocks are the leaves
of the next, so no task holds more than one block, regardless of group size. A manifest is a folder of Parquet tables::

    manifest.json                       the root hash and tree spec, written last
    rows/leaves, rows/tier-0, ...       the per-group trees
    groups/leaves, groups/tier-0, ...   the top-level tree of group roots
"""

import json
from binascii import hexlify
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    least,
    lit,
    lower,
    octet_length,
    sequence,
    sha2,
    shiftright,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from yieldgap.llm.arrays import to_binary_array, to_bytes_and_offsets
from yieldgap.llm.numbering import add_group_positions
from yieldgap.llm.tree_blocks import DIGEST_DTYPE, HEX_DIGITS, Block
from yieldgap.operators.skew import skew_aware_join
from yieldgap.sources.files import qualify_path, read_bytes, write_if_absent
from yieldgap.sources.scratch import Materialize, materialize, workspace

BLOCK_SCHEMA = "tree string, block long, n_blocks long, height int, width int, nodes binary, digest binary"
PATH_TYPE = "array<struct<sibling string, on_left boolean>>"
PROOF_SCHEMA = f"leaf string, path {PATH_TYPE}, subroot string, above {PATH_TYPE}"


@dataclass(frozen=True)
class TreeSpec:
    """The ``columns`` hashed into each leaf, the leaf sort ``key``, and the ``group`` column (one tree per value)."""

    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    key: str = "doc_id"
    group: str = "lang"
    block_height: int = 10

    def leaf(self) -> Column:
        """Return a row's SHA-256 digest, encoding each value as ``<byte length>:<text>`` and null as ``-``."""
        values = (col(name).cast("string") for name in self.columns)
        fields = (
            coalesce(concat(octet_length(value), lit(":"), value), lit("-"))
            for value in values
        )
        return unhex(sha2(concat(*fields), 256))


@dataclass(frozen=True)
class Manifest:
    """A stored manifest. ``tiers`` holds the tier counts of its two parts. ``root`` is None for an empty dataset."""

    spark: SparkSession
    folder: str
    recipe: TreeSpec
    root: str | None
    tiers: dict[str, int]

    def table(self, part: str, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{part}/{name}")


def write_manifest(
    rows: DataFrame, folder: str, spec: TreeSpec = TreeSpec()
) -> Manifest:
    """Hash every row, regardless of length, and write the Merkle trees to a new folder. Only digests are shuffled.

    Leaves are sorted by key (nulls first), then digest, so the root is independent of row order and partitioning.
    Duplicate rows produce duplicate leaves. Groups are sorted bytewise, null first. Null and empty values are distinct.
    """
    if spec.block_height < 1:
        raise ValueError("a block needs a height of at least 1")
    spark = rows.sparkSession
    folder = qualify_path(spark, folder)
    tree_id = coalesce(concat(lit("="), col(spec.group).cast("string")), lit("")).alias(
        "tree"
    )
    with workspace(spark) as materialize_fn:
        leaves = materialize_fn(
            rows.select(
                tree_id, col(spec.key).alias("key"), spec.leaf().alias("digest")
            )
        )
        subroots, row_tiers = _write_trees(
            leaves, f"{folder}/rows", spec.block_height, materialize_fn
        )
        subroots = subroots.selectExpr("'' AS tree", "tree AS key", "digest")
        top_tier, group_tiers = _write_trees(
            subroots, f"{folder}/groups", spec.block_height, materialize_fn
        )
    root = next((row.digest.hex() for row in top_tier.select("digest").take(1)), None)
    metadata = {
        "root": root,
        "recipe": asdict(spec),
        "tiers": {"rows": row_tiers, "groups": group_tiers},
    }
    write_if_absent(f"{folder}/manifest.json", json.dumps(metadata, indent=2).encode())
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> Manifest:
    folder = qualify_path(spark, folder)
    metadata = json.loads(read_bytes(f"{folder}/manifest.json"))
    return Manifest(spark, folder, TreeSpec(**metadata.pop("recipe")), **metadata)


def verify(rows: DataFrame, manifest: Manifest) -> DataFrame:
    """Verify arbitrary rows, such as a full or partial copy of the dataset, against a manifest.

    Returns each row's key, the recorded ``leaf``, its ``subroot`` and the ``root``, the sibling ``path`` from leaf to
    root, the ``folded_root`` recomputed from the row's current values along that path, and a ``verified`` flag.
    A row is matched to the first leaf with the same digest, falling back to the first with the same key. An unmatched
    row gets the root but no proof, and fails verification. Duplicate rows produce duplicate results.
    """
    spec = manifest.recipe
    leaves = manifest.table("rows", "leaves")
    first_location = F.min(struct("tree", "position"))
    # Wrap the key in a struct to make the join null-safe.
    join_key = struct("key").alias("keyed")
    hashed = rows.select(col(spec.key).alias("key"), spec.leaf().alias("digest"))
    digests = hashed.groupBy("key", "digest").agg(count("*").alias("times"))
    digests = skew_aware_join(
        digests, leaves.groupBy("digest").agg(first_location.alias("equal")), ["digest"]
    )
    digests = skew_aware_join(
        digests.select("*", join_key),
        leaves.groupBy(join_key).agg(first_location.alias("namesake")),
        ["keyed"],
    )
    digests = materialize(
        digests.select(
            "key", "digest", "times", coalesce("equal", "namesake").alias("place")
        )
    )

    proofs = _build_proofs(
        digests.where("place IS NOT NULL").select("key", "digest", "times", "place.*"),
        manifest,
    )
    results = proofs.unionByName(
        digests.where("place IS NULL").drop("place"), allowMissingColumns=True
    )
    return (
        results.withColumn("root", lit(manifest.root).cast("string"))
        .withColumn(
            "folded_root", compute_root_from_path(lower(F.hex("digest")), col("path"))
        )
        .withColumn("verified", expr("(folded_root = root) IS TRUE"))
        .transform(_repeat_rows)
        .select(
            col("key").alias(spec.key),
            "leaf",
            "subroot",
            "root",
            "path",
            "folded_root",
            "verified",
        )
    )


def find_discrepancies(rows: DataFrame, manifest: Manifest) -> DataFrame:
    """Reconcile a full copy of the dataset against the recorded leaves. Proofs alone cannot detect a missing row.

    Returns each key that differs, the number of recorded rows that are ``missing``, the number of unrecorded
    ``surplus`` rows, and the ``change``: ``lost``, ``added``, or ``altered`` if there are both. Duplicates are counted
    individually, null is treated as a regular key, and an identical copy returns no rows. Only digests are shuffled.
    """
    spec = manifest.recipe
    actual = rows.select(
        col(spec.key).alias("key"), spec.leaf().alias("digest"), lit(1).alias("sign")
    )
    combined = actual.union(
        manifest.table("rows", "leaves").select("key", "digest", lit(-1))
    )
    unmatched = (
        combined.groupBy("key", "digest")
        .agg(F.sum("sign").alias("excess"))
        .where("excess != 0")
    )
    totals = expr("sum(greatest(-excess, 0)) AS missing"), expr(
        "sum(greatest(excess, 0)) AS surplus"
    )
    change = expr(
        "CASE WHEN surplus = 0 THEN 'lost' WHEN missing = 0 THEN 'added' ELSE 'altered' END AS change"
    )
    return (
        unmatched.groupBy("key")
        .agg(*totals)
        .select(col("key").alias(spec.key), "missing", "surplus", change)
    )


def compute_root_from_path(leaf: Column, path: Column) -> Column:
    """Compute the root hash from a leaf and its sibling path. A missing sibling is represented by an empty string."""

    def hash_parent(node: Column, step: Column) -> Column:
        return sha2(
            when(step.on_left, concat(step.sibling, node)).otherwise(
                concat(node, step.sibling)
            ),
            256,
        )

    return aggregate(path, leaf, hash_parent)


def _write_trees(
    leaves: DataFrame, folder: str, block_height: int, materialize_fn: Materialize
) -> tuple[DataFrame, int]:
    """Write the numbered leaves and the tiers above them. Returns the top tier and the number of tiers.

    Shorter trees are carried up as blocks of height 0, so every tree has exactly one block in the top tier.
    """

    def write_and_reload(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/{name}")

    def build_block(key: tuple[pa.Scalar, ...], nodes: pa.Table) -> pa.Table:
        tree_id, block_id, size = (part.as_py() for part in key)
        digests = to_bytes_and_offsets(
            nodes.sort_by("position")["digest"].combine_chunks()
        )[0].view(DIGEST_DTYPE)
        block = Block.build(digests, min(block_height, (size - 1).bit_length()))
        n_blocks = ((size - 1) >> block_height) + 1
        row = (
            tree_id,
            block_id,
            n_blocks,
            block.height,
            block.width,
            block.nodes.tobytes(),
            block.root,
        )
        return pa.table([[value] for value in row], schema=schema)

    schema = to_arrow_schema(StructType.fromDDL(BLOCK_SCHEMA))
    nodes = write_and_reload(
        add_group_positions(leaves, "tree", ["key", "digest"], materialize_fn), "leaves"
    ).drop("key")
    max_height = ((nodes.agg(F.max("size")).first()[0] or 1) - 1).bit_length()
    n_tiers = max(1, -(-max_height // block_height))
    for tier_idx in range(n_tiers):
        grouped = nodes.withColumn(
            "block", shiftright("position", block_height)
        ).groupBy("tree", "block", "size")
        tier = write_and_reload(
            grouped.applyInArrow(build_block, BLOCK_SCHEMA), f"tier-{tier_idx}"
        )
        nodes = tier.selectExpr(
            "tree", "block AS position", "n_blocks AS size", "digest"
        )
    return tier, n_tiers


def _build_proofs(requests: DataFrame, manifest: Manifest) -> DataFrame:
    """Add the ``leaf``, ``subroot`` and full proof ``path`` to rows that specify a ``tree`` and a ``position`` in it.

    Tiers are traversed top-down, resolving each block's path to the root from its parent. Path segments shared by many
    proofs are therefore computed and shuffled once per block, and a full path is assembled only in the task that emits it.
    """
    block_height = manifest.recipe.block_height
    parents = None
    for part in ("groups", "rows"):
        for tier_idx in reversed(range(manifest.tiers[part])):
            tier = manifest.table(part, f"tier-{tier_idx}")
            if parents is None:
                parents = tier.withColumns(
                    {
                        "above": array().cast(PATH_TYPE),
                        "subroot": lit(None).cast("string"),
                    }
                )
                continue
            is_subroot_tier = part == "rows" and tier_idx == manifest.tiers[part] - 1
            if is_subroot_tier:
                links = manifest.table("groups", "leaves").selectExpr(
                    "tree", "position", "key AS child", "0L AS nth"
                )
            else:
                links = tier.selectExpr(
                    "tree", "block AS position", "tree AS child", "block AS nth"
                )
            block_paths = _resolve_block_proofs(
                links, parents, block_height
            ).selectExpr(
                "child AS tree",
                "nth AS block",
                "path AS above",
                f"{'leaf' if is_subroot_tier else 'subroot'} AS subroot",
            )
            parents = tier.join(block_paths, ["tree", "block"])
    return _resolve_block_proofs(requests, parents, block_height)


def _resolve_block_proofs(
    requests: DataFrame, blocks: DataFrame, block_height: int
) -> DataFrame:
    """Resolve proof requests against blocks that carry their path to the root in ``above``.

    Requests are streamed, so a block can serve any number of them.
    """
    passthrough_cols = [
        name for name in requests.columns if name not in ("tree", "position")
    ]
    schema = StructType(
        [*requests.select(passthrough_cols).schema, *StructType.fromDDL(PROOF_SCHEMA)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_starts = np.flatnonzero(batch["nodes"].is_valid()).tolist()
            for start, stop in pairwise([-1, *block_starts, len(batch)]):
                if start >= 0:
                    nodes, height, width = (
                        batch[name][start].as_py()
                        for name in ("nodes", "height", "width")
                    )
                    block = Block(np.frombuffer(nodes, DIGEST_DTYPE), height, width)
                    subroot = batch["subroot"][start]
                    path_to_root = batch["above"][start]
                if request_batch := batch[start + 1 : stop]:
                    leaf_indices = request_batch["position"].to_numpy() % (
                        1 << block_height
                    )
                    proof_cols = _to_hex(
                        block.at(0, leaf_indices)
                    ), _build_sibling_paths(block, leaf_indices)
                    shared_cols = pa.repeat(subroot, len(request_batch)), pa.repeat(
                        path_to_root, len(request_batch)
                    )
                    yield pa.record_batch(
                        [
                            *request_batch.select(passthrough_cols).columns,
                            *proof_cols,
                            *shared_cols,
                        ],
                        schema=arrow_schema,
                    )

    block_requests = requests.withColumn("block", shiftright("position", block_height))
    combined = block_requests.unionByName(
        blocks.drop("n_blocks", "digest"), allowMissingColumns=True
    )
    # A block row has a null position, so it sorts before its requests.
    sorted_df = combined.repartition("tree", "block").sortWithinPartitions(
        "tree", "block", "position"
    )
    return (
        sorted_df.mapInArrow(resolve_partition, schema)
        .withColumn("path", concat("path", "above"))
        .drop("above")
    )


def _build_sibling_paths(block: Block, leaf_indices: np.ndarray) -> pa.Array:
    digests, has_sibling, on_left = (
        part.ravel() for part in block.siblings(leaf_indices)
    )
    steps = pa.StructArray.from_arrays(
        [pc.if_else(has_sibling, _to_hex(digests), ""), on_left], ["sibling", "on_left"]
    )
    return pa.ListArray.from_arrays(
        np.arange(len(leaf_indices) + 1) * block.height, steps
    )


def _to_hex(digests: np.ndarray) -> pa.Array:
    hex_bytes = np.frombuffer(hexlify(digests.tobytes()), np.uint8)
    return to_binary_array(hex_bytes, np.arange(len(digests) + 1) * HEX_DIGITS).cast(
        pa.string()
    )


def _repeat_rows(rows: DataFrame, step: int = 1 << 16) -> DataFrame:
    """Repeat each row by the count in its ``times`` column, exploding in two stages to avoid large arrays."""
    chunks = rows.withColumn("left", explode(sequence("times", lit(1), lit(-step))))
    return chunks.withColumn(
        "left", explode(sequence(lit(1), least("left", lit(step))))
    )
