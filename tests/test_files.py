"""Tests for exclusive file creation, directory listings and paged reads."""

import errno
import os
import tracemalloc
from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem

from yieldgap.sources import exclusive, files
from yieldgap.sources.exclusive import create_exclusively


@pytest.fixture
def remote(tmp_path, monkeypatch):
    """Expose ``tmp_path`` as remote storage that supports only the generic Arrow filesystem API."""
    filesystem = SubTreeFileSystem(str(tmp_path), LocalFileSystem())
    monkeypatch.setitem(files._filesystem_cache, "remote://bucket/", (filesystem, "x"))
    return "remote://bucket"


@pytest.fixture(params=["disk", "disk without links", "remote"])
def root(request, tmp_path, monkeypatch, remote):
    def raise_not_supported(*_):
        raise OSError(errno.ENOTSUP, "made to fail")

    if request.param == "disk without links":
        monkeypatch.setattr(os, "link", raise_not_supported)
    monkeypatch.setattr(exclusive, "LONGEST_PAUSE_SECONDS", 0.02)
    return remote if request.param == "remote" else f"file://{tmp_path}"


def test_exactly_one_concurrent_writer_creates_the_file(root):
    barrier = Barrier(6)

    def try_create(trial, writer_id):
        barrier.wait()
        return create_exclusively(
            f"{root}/versions/{trial}.json", bytes([writer_id]) * 100_000
        )

    with ThreadPoolExecutor(6) as pool:
        for trial in range(15):
            created = list(pool.map(try_create, [trial] * 6, range(6)))
            assert sum(created) == 1
            assert (
                files.read_bytes(f"{root}/versions/{trial}.json")
                == bytes([created.index(True)]) * 100_000
            )
    assert sum(entry.is_file for entry in files.entries(f"{root}/versions")) == 15


def test_stale_claim_from_crashed_writer_expires(remote, tmp_path):
    files.write_if_absent(f"{remote}/1.json.claims/claim-dead", b"")
    os.utime(tmp_path / "x/1.json.claims/claim-dead", (1e9, 1e9))
    assert create_exclusively(f"{remote}/1.json", b"{}")


def test_listings_are_consistent_across_storage_backends(root):
    for name, content in {".hidden": b"", "a b": b"12", "folder/inner": b"345"}.items():
        files.write_if_absent(f"{root}/top/{name}", content)
    listing = sorted(
        (entry.name, entry.size, entry.is_file)
        for entry in files.entries(f"{root}/top")
    )
    assert listing == [(".hidden", 0, True), ("a b", 2, True), ("folder", None, False)]
    assert files.folder_sizes(f"{root}/top") == {f"{root}/top/folder": 3}
    assert list(files.entries(f"{root}/missing")) == []


def test_large_directory_is_listed_in_bounded_memory(tmp_path):
    for number in range(20_000):
        (tmp_path / f"index-eps {number}.xlsx").touch()
    (tmp_path / "withdrawn").symlink_to("nowhere")
    files.exists(f"file://{tmp_path}")
    tracemalloc.start()
    count = sum(1 for _ in files.entries(f"file://{tmp_path}"))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert count == 20_000 and peak < 100_000


def test_paged_reads_cross_page_boundaries_and_stop_at_eof(root, monkeypatch):
    monkeypatch.setattr(files, "PAGE_BYTES", 7)
    files.write_if_absent(f"{root}/file", content := bytes(range(100)))
    with files.open_paged(f"{root}/file") as file:
        assert (file.read(3), file.read(30), file.tell()) == (
            content[:3],
            content[3:33],
            33,
        )
        file.seek(-10, os.SEEK_END)
        assert (file.read(), file.read(5)) == (content[90:], b"")
