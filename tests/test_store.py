"""Tests for store versions, backups, manifests and scratch space. The corrupt manifests are synthetic."""

import json
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pytest

from tests.support.comparing import assert_same_rows
from tests.support.frames import make_df
from yieldgap import schemas
from yieldgap.plans.bookkeeping import CORRUPT_MANIFESTS, record_arrivals
from yieldgap.schemas import STRING, make_struct
from yieldgap.sources import files, scratch
from yieldgap.sources import store as store_module
from yieldgap.sources.manifests import (
    MANIFESTS,
    parse_manifests,
    read_manifests,
    write_manifests,
)
from yieldgap.sources.slices import Scope, PartitionSpec
from yieldgap.sources.store import Store, StoreError, Table

QUARTERS = Table("quarters", make_struct(index_id=STRING, yr_qtr=STRING))
SLICED_QUARTERS = Table(
    QUARTERS.name, QUARTERS.schema, PartitionSpec(quarters="yr_qtr")
)
MANIFEST_BODY = '{"sources": {"earnings": "e", "rates": "r"}, "latest_used_file": "", "prev_used_files": [], "prev_files": []}'


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


def labels(store, *quarters):
    return make_df(
        store.spark, QUARTERS.schema, "yr_qtr", [(quarter,) for quarter in quarters]
    )


def publish(store, *quarters):
    draft = store.current().draft()
    draft.write(QUARTERS, labels(store, *quarters))
    return draft.publish()


def held(df):
    return sorted(row.yr_qtr for row in df.collect())


def local(location):
    return Path(location.removeprefix("file:"))


def read_manifest_files(version):
    return {
        path.name: path.read_text()
        for folder in version.locations(MANIFESTS)
        for path in local(folder).iterdir()
    }


def test_missing_table_is_empty_unless_required(store):
    assert store.current().read(QUARTERS).schema == QUARTERS.schema
    assert held(store.current().read(QUARTERS)) == []
    with pytest.raises(StoreError, match="has no quarters"):
        store.current().require(QUARTERS.name)


def test_unpublished_draft_is_isolated_from_readers(store):
    draft = publish(store, "old").draft()
    draft.write(QUARTERS, labels(store, "new"))
    assert (held(draft.read(QUARTERS)), held(store.current().read(QUARTERS))) == (
        ["new"],
        ["old"],
    )


def test_restore_swaps_current_and_backup(store):
    publish(store, "old")
    with pytest.raises(StoreError, match="no backup"):
        store.restore()
    publish(store, "new")
    store.restore()
    assert (
        held(store.current().read(QUARTERS)),
        held(store.backup().read(QUARTERS)),
    ) == (["old"], ["new"])


def test_publish_rejects_stale_draft(store):
    stale_draft = store.current().draft()
    publish(store, "first")
    with pytest.raises(StoreError, match="another run"):
        stale_draft.publish()


def test_exactly_one_concurrent_writer_publishes_a_version(store, monkeypatch):
    drafts = [store.current().draft() for _ in range(2)]
    barrier = Barrier(2)
    original_exists = files.exists

    def exists_with_barrier(location):
        if not (found := original_exists(location)):
            barrier.wait(timeout=10)
        return found

    for writer_id, draft in enumerate(drafts):
        draft.batches["writer"] = str(writer_id)
    monkeypatch.setattr(files, "exists", exists_with_barrier)
    with ThreadPoolExecutor(2) as pool:
        futures = [pool.submit(draft.publish) for draft in drafts]
    errors = [future.exception() for future in futures]
    assert set(map(type, errors)) == {StoreError, type(None)}
    assert store.current().batches == {"writer": str(errors.index(None))}


def test_scoped_write_overwrites_only_selected_year_partitions(store):
    draft = publish(store, "2023-Q1", "2024-Q1", "2025-Q1").draft()
    draft.write(
        SLICED_QUARTERS,
        draft.read(SLICED_QUARTERS, Scope.of_years(2025)),
        Scope.of_years(2025),
    )
    untouched_files = draft.read(SLICED_QUARTERS, Scope.of_years(2023)).inputFiles()

    draft.write(SLICED_QUARTERS, labels(store, "2025-Q2"), Scope.of_years(2024, 2025))
    assert held(draft.read(SLICED_QUARTERS)) == ["2023-Q1", "2025-Q2"]
    assert (
        draft.read(SLICED_QUARTERS, Scope.of_years(2023)).inputFiles()
        == untouched_files
    )


def test_append_compacts_folders_without_losing_rows(store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_APPENDED_FOLDERS", 2)
    draft = store.current().draft()
    for entry in "abcd":
        draft.append(QUARTERS, labels(store, entry))
    assert (held(draft.read(QUARTERS)), held(draft.last_appended(QUARTERS))) == (
        list("abcd"),
        ["d"],
    )
    assert len(draft.locations(QUARTERS.name)) == 2


def test_parse_manifests_requires_single_complete_json_object(spark):
    corrupt_bodies = [
        "",
        " ",
        MANIFEST_BODY[:-1],
        MANIFEST_BODY[:44],
        MANIFEST_BODY + "]}",
        MANIFEST_BODY + "}",
        MANIFEST_BODY + MANIFEST_BODY,
        MANIFEST_BODY.replace('"', "'"),
        "null",
    ]
    parsed_df = parse_manifests(
        make_df(
            spark,
            schemas.MANIFESTS,
            "body",
            [(body,) for body in [f"\n{MANIFEST_BODY}\n", *corrupt_bodies]],
        )
    )
    assert_same_rows(
        parsed_df.select("parses", "prev_files"),
        [(True, []), *[(False, None)] * len(corrupt_bodies)],
    )


def test_unsafe_index_ids_round_trip_without_path_traversal(store):
    names = ["../up", "_hidden", ".", "", "a:b", "%2F", "a b+c", "é.json"]
    draft = store.current().draft()
    write_manifests(
        draft,
        make_df(
            store.spark,
            schemas.MANIFESTS,
            "index_id",
            [(name,) for name in names],
            body="",
        ),
    )
    assert len(read_manifest_files(draft)) == len(names)
    assert_same_rows(
        read_manifests(draft).select("index_id", "parses"),
        [(name, False) for name in names],
    )


def test_record_arrivals_preserves_sources_backups_and_corrupt_manifests(store):
    draft = store.current().draft()
    write_manifests(
        draft,
        make_df(
            store.spark,
            schemas.MANIFESTS,
            "index_id body",
            [("a", MANIFEST_BODY), ("torn", MANIFEST_BODY[:20])],
        ),
    )
    backup = draft.publish()
    name = "index-eps 2025 1 2.xlsx"
    arrivals_df = make_df(
        store.spark,
        schemas.FILE_ARRIVALS,
        "index_id",
        [("a",), ("torn",), ("new",)],
        file_name=name,
    )

    first_run, second_run = (
        read_manifest_files(record_arrivals(store, arrivals_df)) for _ in range(2)
    )
    assert json.loads(first_run["a.json"]) == {
        "sources": {"earnings": "e", "rates": "r"},
        "latest_used_file": name,
        "prev_used_files": [{"yr_qtr": "2025-Q1", "file": name, "date": "2025-01-02"}],
        "prev_files": [name],
    }
    assert json.loads(first_run["new.json"])["sources"] == {"earnings": "", "rates": ""}
    assert (read_manifest_files(backup)["a.json"], first_run["torn.json"]) == (
        MANIFEST_BODY,
        MANIFEST_BODY[:20],
    )
    assert first_run == second_run
    assert_same_rows(
        store.current().read(CORRUPT_MANIFESTS), [("torn", MANIFEST_BODY[:20])]
    )


def test_workspace_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    materialized_df = scratch.materialize(spark.range(3))
    with scratch.workspace(spark) as materialize:
        temp_file = local(materialize(spark.range(3)).inputFiles()[0])
        assert temp_file.exists() and temp_file.is_relative_to(
            local(scratch.get_checkpoint_dir(spark))
        )
    assert not temp_file.exists()
    assert materialized_df.count() == 3


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_SETTING):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
