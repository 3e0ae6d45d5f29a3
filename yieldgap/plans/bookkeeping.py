"""Manifest and archive maintenance jobs that do not open any workbooks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from yieldgap.layout import DEFAULT_NAMING, NamingConvention
from yieldgap.operators import ledger
from yieldgap.parallel import run_concurrently
from yieldgap.schemas import BOOLEAN, DATE, FILE_KEY, STRING, make_struct
from yieldgap.sources.files import exists, write_if_absent
from yieldgap.sources.inbox import copy_to
from yieldgap.sources.manifests import read_manifests, write_manifests
from yieldgap.sources.scratch import workspace
from yieldgap.sources.store import Store, Table, Version

CORRUPT_MANIFESTS = Table("torn_manifests", make_struct(index_id=STRING, body=STRING))
LEDGER = Table(
    "manifest_ledger",
    make_struct(
        index_id=STRING,
        file_name=STRING,
        file_date=DATE,
        yr_qtr=STRING,
        used=BOOLEAN,
        is_latest=BOOLEAN,
    ),
)


def archive_once(version: Version, log: Table, archive_root: str) -> None:
    """Archive the files in the latest batch appended to ``log``, unless a marker file shows they are already archived.

    Jobs call this after publishing, and also before writing to the log in case the previous run published but
    failed before archiving.
    """
    for folder in version.locations(log.name)[-1:]:
        marker_path = f"{version.store.root}/archived/{folder.rpartition('/')[2]}"
        if not exists(marker_path):
            copy_to(version.last_appended(log), archive_root)
            write_if_absent(marker_path, b"")


def publish_manifest_ledger(store: Store) -> Version:
    """Publish the manifests as :data:`LEDGER`, with one row per seen file, and quarantine corrupt manifests."""
    draft = store.current().draft()
    with workspace(store.spark) as materialize:
        manifests = materialize(read_manifests(draft))
        ledger_rows = ledger.manifest_ledger(ledger.seen_files(manifests), manifests)
        draft.write_all(
            {LEDGER: ledger_rows, CORRUPT_MANIFESTS: manifests.filter("NOT parses")}
        )
    return draft.publish()


def record_arrivals(
    store: Store, arrivals: DataFrame, naming: NamingConvention = DEFAULT_NAMING
) -> Version:
    """Mark the earnings files in an arrivals log as seen, and the latest file of each quarter as used.

    Corrupt manifests are left unchanged and listed in :data:`CORRUPT_MANIFESTS`.
    """
    draft = store.current().draft()
    with workspace(store.spark) as materialize:
        manifests = materialize(read_manifests(draft))
        earnings_files = (
            arrivals.filter(naming.is_earnings()).select(*FILE_KEY).distinct()
        )
        new_files = materialize(
            ledger.with_file_date(ledger.find_unseen_files(earnings_files, manifests))
        ).withColumn("usable", lit(True))
        corrupt = manifests.filter("NOT parses").select("index_id", "body")
        run_concurrently(
            store.spark,
            lambda: write_manifests(
                draft,
                ledger.update_manifests(manifests, new_files, rewrite_all=True).union(
                    corrupt
                ),
            ),
            lambda: draft.write(CORRUPT_MANIFESTS, corrupt),
        )
    return draft.publish()
