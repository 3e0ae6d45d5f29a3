"""Exclusive file creation: when several processes create the same file concurrently, exactly one succeeds."""

import errno
import os
import random
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow.fs import LocalFileSystem

from yieldgap.sources.files import entries, locate, unique_location, write_if_absent

# A lock is only held for the few requests of one small write, so an older lock was left by a crashed writer.
LOCK_TTL_SECONDS = 600
LONGEST_PAUSE_SECONDS = 0.5
HARD_LINK_UNSUPPORTED_ERRNOS = (errno.EPERM, errno.ENOTSUP, errno.ENOSYS)


def create_exclusively(location: str, content: bytes) -> bool:
    """Atomically create a file if it does not exist, and return whether it was created.

    Local and mounted disks use a hard link, which fails if the target exists. Arrow has no equivalent for other
    storage, so writers fall back to lock files, which only require list-after-write consistency.
    """
    fs, path = locate(location)
    if isinstance(fs, LocalFileSystem):
        with _temporary_file(
            location.rpartition("/")[0], ".writing", content
        ) as temp_location:
            try:
                os.link(locate(temp_location)[1], path)
                return True
            except FileExistsError:
                return False
            except OSError as error:
                if error.errno not in HARD_LINK_UNSUPPORTED_ERRNOS:
                    raise
    return _create_with_lock_file(location, content)


def _create_with_lock_file(location: str, content: bytes) -> bool:
    """Create a file while holding a lock, retrying with a random backoff on contention.

    Each writer creates its lock file before listing the others, so of two concurrent writers at least one
    detects the conflict.
    """
    lock_folder = f"{location}.claims"
    while True:
        with _temporary_file(lock_folder, "claim", b"") as lock_file:
            mtimes = {
                entry.location: entry.modified
                for entry in entries(lock_folder)
                if entry.name.startswith("claim")
            }
            expiry_cutoff = mtimes.pop(lock_file) - LOCK_TTL_SECONDS * 10**9
            if all(mtime < expiry_cutoff for mtime in mtimes.values()):
                return write_if_absent(location, content)
        time.sleep(random.uniform(0, LONGEST_PAUSE_SECONDS))


@contextmanager
def _temporary_file(folder: str, prefix: str, content: bytes) -> Iterator[str]:
    location = unique_location(folder, prefix)
    write_if_absent(location, content)
    try:
        yield location
    finally:
        fs, path = locate(location)
        fs.delete_file(path)
