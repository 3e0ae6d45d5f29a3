from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from tests.llm.corpus import prose, read_sample_rows, table
from tests.support.comparing import assert_same_rows
from tests.support.settings import LARGE_SCALE_CONF, configured
from yieldgap.llm import merkle, queries
from yieldgap.llm.merkle import TreeSpec
from yieldgap.llm.tree_blocks import DIGEST_DTYPE, Block, address

DOCUMENT_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_tree(nodes):
    """Return the Merkle root and the sibling hashes on each leaf's proof path."""
    paths, level = [[] for _ in nodes], 0
    while len(nodes) > 1:
        for leaf_index, path in enumerate(paths):
            sibling_index = leaf_index >> level ^ 1
            path += nodes[sibling_index : sibling_index + 1] or [""]
        nodes, level = [
            digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)
        ], level + 1
    return nodes[0], paths


def reference_proofs(rows):
    """Map each distinct row to ``(doc_id, leaf, subroot, root, siblings)``, using the first leaf for duplicates."""
    groups, proofs = defaultdict(list), {}
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0], leaf_of(row))):
        groups[b"" if row[2] is None else b"\0" + row[2].encode()].append(row)
    sorted_groups = [groups[key] for key in sorted(groups)]
    subtrees = [reference_tree(list(map(leaf_of, group))) for group in sorted_groups]
    root, upper_paths = reference_tree([subroot for subroot, _ in subtrees])
    for group, (subroot, paths), upper_path in zip(
        sorted_groups, subtrees, upper_paths
    ):
        for row, path in zip(group, paths):
            proofs.setdefault(
                row, (row[0], leaf_of(row), subroot, root, path + upper_path)
            )
    return proofs


def assert_all_verified(docs, rows, manifest):
    proofs = reference_proofs(rows)
    result_df = merkle.verify(docs, manifest).select(
        "doc_id", "leaf", "subroot", "root", "path.sibling", "verified"
    )
    assert_same_rows(result_df, [(*proofs[row], True) for row in rows])


def reference_tree_layout(levels, depth=0, index=0):
    if levels == 1:
        return [(depth, index)]
    top_levels = levels // 2
    subtrees = (
        reference_tree_layout(
            levels - top_levels, depth + top_levels, (index << top_levels) + i
        )
        for i in range(1 << top_levels)
    )
    return sum(subtrees, reference_tree_layout(top_levels, depth, index))


@pytest.mark.parametrize("levels", range(1, 12))
def test_addresses_match_recursive_layout(levels):
    addresses = [
        address(levels, depth, np.array([index]))[0]
        for depth, index in reference_tree_layout(levels)
    ]
    assert addresses == list(range(2**levels - 1))


@pytest.mark.parametrize("width", [1, 2, 3, 5, 8, 11, 33])
def test_block_nodes_match_reference_tree(width):
    leaves = [digest(str(n)) for n in range(width)]
    block = Block.build(
        np.frombuffer(bytes.fromhex("".join(leaves)), DIGEST_DTYPE),
        (width - 1).bit_length(),
    )
    root, paths = reference_tree(leaves)
    siblings, has_sibling, _ = block.siblings(np.arange(width))
    assert (block.root.hex(), has_sibling.tolist()) == (
        root,
        [list(map(bool, path)) for path in paths],
    )
    assert siblings[has_sibling].tobytes().hex() == "".join(map("".join, paths))


def test_sample_document_proofs_match_reference_tree(spark, sample_dir, tmp_path):
    docs = queries.read(spark, sample_dir, "documents")
    merkle.write_manifest(docs, str(tmp_path), TreeSpec(block_height=6))
    rows = read_sample_rows(sample_dir, "documents", *TreeSpec().columns)
    assert_all_verified(docs, rows, merkle.read_manifest(spark, str(tmp_path)))


def test_verifies_edge_cases_across_tiers_and_partitions(spark, tmp_path):
    rows = [(n * 7 % 101, "web", "en", n, f"text {n}") for n in range(65)]
    rows += [
        (n, "web", lang, 1, "x")
        for n, lang in enumerate(["", "é", "Z", "\uffff", "😀", "de", "de"], 200)
    ]
    rows += [
        (None, None, None, None, None),
        (None, "", None, -1, ""),
        (7, "-", "en", 0, prose(1, 100_000)),
    ]
    rows += [(300, "copy", "fr", 4, "same")] * 17
    docs = table(spark, DOCUMENT_SCHEMA, rows)
    with configured(
        spark, LARGE_SCALE_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
    ):
        manifest = merkle.write_manifest(docs, str(tmp_path), TreeSpec(block_height=3))
        assert manifest.tiers == {"rows": 3, "groups": 2}
        assert_all_verified(docs, rows, manifest)


def test_only_altered_and_unknown_rows_fail_verification(spark, tmp_path):
    rows = [(n, "web", "en", 4, "text") for n in (None, 1, 2, 3, 4)]
    manifest = merkle.write_manifest(table(spark, DOCUMENT_SCHEMA, rows), str(tmp_path))
    # Simulate corruption: changed text, a changed group key, a nulled value, and a row not in the manifest.
    corrupted_rows = [
        rows[1],
        (2, "web", "en", 4, "test"),
        (3, "web", "de", 4, "text"),
        (None, "web", "en", None, "text"),
    ]
    corrupted_rows.append((9, "web", "en", 4, "text"))
    results = {
        row.doc_id: row
        for row in merkle.verify(
            table(spark, DOCUMENT_SCHEMA, corrupted_rows), manifest
        ).collect()
    }

    assert [doc_id for doc_id, row in results.items() if row.verified] == [1] and len(
        results
    ) == 5
    assert (
        results[2].folded_root
        == reference_tree(
            [leaf_of(corrupted_rows[1] if row[0] == 2 else row) for row in rows]
        )[0]
    )
    assert (results[None].leaf, results[3].leaf) == (leaf_of(rows[0]), leaf_of(rows[3]))
    assert tuple(results[9]) == (9, None, None, manifest.root, None, None, False)


@pytest.mark.parametrize(
    "rows", [[], [(1, "web", "en", 1, "x")]], ids=["empty", "lone"]
)
def test_root_is_none_for_empty_input_and_leaf_hash_for_single_row(
    spark, tmp_path, rows
):
    manifest = merkle.write_manifest(table(spark, DOCUMENT_SCHEMA, rows), str(tmp_path))
    assert manifest.root == next(map(leaf_of, rows), None)
    result_df = merkle.verify(table(spark, DOCUMENT_SCHEMA, rows), manifest).select(
        "subroot", "path", "verified"
    )
    assert_same_rows(result_df, [(manifest.root, [], True)] * len(rows))


def test_find_discrepancies_reports_missing_added_duplicated_and_altered_rows(
    spark, tmp_path
):
    rows = [(n, "web", "en", n, prose(n, 20_000 if n == 5 else 3)) for n in range(6)]
    rows += [(None, None, None, None, None)] * 2 + [(6, "web", "de", 0, "")]
    manifest = merkle.write_manifest(
        table(spark, DOCUMENT_SCHEMA, rows), str(tmp_path / "manifest")
    )
    assert merkle.find_discrepancies(
        table(spark, DOCUMENT_SCHEMA, rows[::-1]), manifest
    ).isEmpty()

    # Simulate corruption: drop two rows, duplicate one, add one, and replace an empty text with null.
    corrupted_rows = [
        *rows[1:7],
        rows[1],
        (9, "web", "en", 3, "new"),
        (6, "web", "de", 0, None),
    ]
    expected = [
        (0, 1, 0, "lost"),
        (None, 1, 0, "lost"),
        (1, 0, 1, "added"),
        (9, 0, 1, "added"),
        (6, 1, 1, "altered"),
    ]
    assert_same_rows(
        merkle.find_discrepancies(
            table(spark, DOCUMENT_SCHEMA, corrupted_rows), manifest
        ),
        expected,
    )
    assert sum(
        row.missing
        for row in merkle.find_discrepancies(
            table(spark, DOCUMENT_SCHEMA, []), manifest
        ).collect()
    ) == len(rows)
