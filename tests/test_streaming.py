"""Tests for streaming jobs with late, duplicate and replayed batches."""

import os
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.comparing import assert_same_rows, run_sql
from tests.support.frames import make_df
from tests.support.settings import configured
from tests.support.site import Site
from tests.support.workbooks import earnings_file_name
from yieldgap import queries
from yieldgap.layout import NamingConvention
from yieldgap.plans.feeds import INVALID_FORECASTS, INVALID_HISTORY
from yieldgap.queries import streams
from yieldgap.schemas import LONG, make_struct
from yieldgap.sources import manifests
from yieldgap.sources.dataset import SCHEMAS, Sandbox, by_arrival
from yieldgap.sources.manifests import write_manifests
from yieldgap.sources.store import (
    ACTUALS,
    ESTIMATES,
    SECTORS,
    SLICE_BYTES_SETTING,
    Store,
    Table,
    Version,
)
from yieldgap.streaming import workbooks
from yieldgap.streaming.commit import commit_batches, quarantine, read_feed
from yieldgap.streaming.quotes import UNDATED_QUOTES, follow_rates
from yieldgap.streaming.releases import follow_history, follow_vintages

NUMBERS = Table("numbers", make_struct(n=LONG))
ALL_TARGETS_DATED = (
    "size(array_compact(forecasts.target_date)) = greatest(size(forecasts), 1)"
)
ALL_PRICES_DATED = (
    "size(array_compact(quarter_rows.price_date)) = greatest(size(quarter_rows), 1)"
)
FEBRUARY, APRIL, MAY = (date(2025, month, 15) for month in (2, 4, 5))


@pytest.mark.parametrize(
    "name", [name for name in queries.load_duckdb_sql() if name.startswith("stream_")]
)
def test_handles_out_of_order_and_duplicate_rows(spark, odd_dir, monkeypatch, name):
    def reverse_and_duplicate_batches(df, parts):
        first, second, third = by_arrival(df, 3)
        return [third, second, first.union(third)]

    monkeypatch.setattr(streams, "by_arrival", reverse_and_duplicate_batches)
    assert_same_rows(
        queries.discover_queries()[name](spark, odd_dir),
        run_sql(queries.load_duckdb_sql()[name], odd_dir),
    )


@pytest.mark.parametrize(
    ("follow", "feed", "table", "is_good"),
    [
        (
            follow_vintages,
            "forecast_releases",
            INVALID_FORECASTS,
            f"as_of IS NOT NULL AND {ALL_TARGETS_DATED}",
        ),
        (follow_history, "history_releases", INVALID_HISTORY, ALL_PRICES_DATED),
        (follow_rates, "rates", UNDATED_QUOTES, "rate_date IS NOT NULL"),
    ],
)
def test_invalid_rows_are_quarantined_intact(
    spark, odd_dir, tmp_path, follow, feed, table, is_good
):
    sandbox = Sandbox(spark, odd_dir)
    sandbox.read(feed).write.parquet(str(tmp_path / "feed"))
    follow(
        sandbox.store, read_feed(spark, str(tmp_path / "feed"), SCHEMAS[feed])
    ).awaitTermination()
    invalid_df = sandbox.read(feed).filter(f"({is_good}) IS NOT TRUE").distinct()
    assert not invalid_df.isEmpty()
    assert_same_rows(
        sandbox.store.current().read(table).drop("reason").distinct(), invalid_df
    )


@pytest.mark.parametrize("failing", ["before publishing", "after publishing"])
def test_batch_commits_exactly_once_despite_failure(spark, tmp_path, failing):
    store = Store(spark, tmp_path / "store")
    folder = str(tmp_path / "feed")
    failures = [failing]

    def fail_once(failure_point):
        if failure_point in failures:
            raise OSError(failures.pop())

    def append_batch(batch):
        batch.draft.append(NUMBERS, batch.rows)
        fail_once("before publishing")

    def ingest(number):
        make_df(spark, NUMBERS.schema, "n", [(number,)]).write.mode("append").parquet(
            folder
        )
        stream = read_feed(spark, folder, NUMBERS.schema)
        commit_batches(
            stream,
            store,
            "numbers",
            [append_batch],
            lambda _: fail_once("after publishing"),
        ).awaitTermination()

    with pytest.raises(StreamingQueryException, match=failing):
        ingest(1)
    ingest(2)
    assert_same_rows(store.current().read(NUMBERS), [(1,), (2,)])
    assert store.current().number == 2


def test_stream_keeps_running_with_trigger_interval(spark, tmp_path):
    store = Store(spark, tmp_path / "store")
    folder = tmp_path / "feed"
    folder.mkdir()
    stream = read_feed(spark, str(folder), NUMBERS.schema)
    query = commit_batches(
        stream, store, "numbers", [quarantine(NUMBERS, lambda df: df)], every="1 second"
    )
    try:
        for count in (1, 2):
            make_df(spark, NUMBERS.schema, "n", [(count,)]).write.mode(
                "append"
            ).parquet(str(folder))
            query.processAllAvailable()
            assert store.current().read(NUMBERS).count() == count
    finally:
        query.stop()


def test_streaming_refresh_matches_batch_with_late_rates_and_workbooks(spark, tmp_path):
    site = Site(spark, tmp_path)

    def run_stream():
        workbooks.follow_inbox(
            site.store, str(site.inbox), str(site.archive)
        ).awaitTermination()

    names = {site.drop_earnings(MAY, eps=5.0)}
    run_stream()
    assert site.store.current().read(ACTUALS).isEmpty()
    site.drop_rates()
    run_stream()
    names |= {
        site.drop_earnings(FEBRUARY, eps=2.0),
        site.drop_earnings(APRIL),
        site.drop(earnings_file_name(MAY, "x"), b""),
    }
    run_stream()
    assert site.files_in("archive") == names

    streamed_version, site.store = site.store.current(), Store(
        spark, tmp_path / "batch"
    )
    site.refresh()
    for table in (ACTUALS, ESTIMATES, SECTORS):
        assert_same_rows(streamed_version.read(table), site.store.current().read(table))


def test_empty_and_old_workbooks_are_recorded_and_archived(spark, tmp_path):
    site = Site(spark, tmp_path)

    def assert_recorded(*expected):
        workbooks.record_new_workbooks(
            site.store, str(site.inbox), str(site.archive)
        ).awaitTermination()
        assert_same_rows(
            site.store.current()
            .read(workbooks.NEW_WORKBOOKS)
            .select("file_name", "opens"),
            expected,
        )
        assert site.files_in("archive") == {name for name, _ in expected}

    empty_file = site.drop(earnings_file_name(APRIL), b"")
    assert_recorded((empty_file, False))
    old_file = site.drop_earnings(MAY)
    os.utime(site.inbox / "a" / old_file, (1e9, 1e9))
    assert_recorded((empty_file, False), (old_file, True))


def test_halted_index_resumes_after_rate_workbook_is_repaired_in_place(spark, tmp_path):
    site, quarter_counts = Site(spark, tmp_path), []
    site.drop_earnings(MAY, "_b")
    site.drop("real-rate.xlsx", b"cut off", "_b")
    for run in range(3):
        if run == 1:
            site.drop_rates("_b")
        workbooks.follow_inbox(
            site.store, str(site.inbox), str(site.archive)
        ).awaitTermination()
        quarter_counts.append(site.store.current().read(ACTUALS).count())
    assert (quarter_counts, site.store.current().number) == ([0, 6, 6], 2)


def test_pending_files_are_recorded_after_corrupt_manifest_is_repaired(spark, tmp_path):
    site, recorded = Site(spark, tmp_path), []
    name = site.drop_earnings(MAY, "_b")
    for body in ('{"prev_files": [', '{"prev_files": []}'):
        draft = site.store.current().draft()
        write_manifests(
            draft, make_df(spark, SCHEMAS["manifests"], "index_id body", [("_b", body)])
        )
        draft.publish()
        workbooks.record_new_workbooks(
            site.store, str(site.inbox), str(site.archive)
        ).awaitTermination()
        recorded.append(site.stored(workbooks.NEW_WORKBOOKS, "index_id", "file_name"))
    assert recorded == [{}, {"_b": name}]


@pytest.mark.parametrize(
    "start", [workbooks.record_new_workbooks, workbooks.follow_inbox]
)
def test_idle_trigger_reads_only_digest_table(spark, tmp_path, monkeypatch, start):
    site = Site(spark, tmp_path)
    scanned_tables = set()
    original_scan = Version._scan
    draft = site.store.current().draft()
    write_manifests(
        draft,
        make_df(
            spark, SCHEMAS["manifests"], "index_id body", [("a", "{}"), ("torn", "{")]
        ),
    )
    draft.publish()
    for index_id in ("a", "torn"):
        site.drop_earnings(MAY, index_id)
    start(site.store, str(site.inbox), str(site.archive)).awaitTermination()

    monkeypatch.setattr(manifests, "_body", lambda *_: 1 / 0)
    monkeypatch.setattr(
        Version,
        "_scan",
        lambda self, table, paths: scanned_tables.add(table.name)
        or original_scan(self, table, paths),
    )
    start(site.store, str(site.inbox), str(site.archive)).awaitTermination()
    assert [name.endswith("_digests") for name in scanned_tables] == [
        True
    ] and site.store.current().number == 2


def test_detects_manual_manifest_repair_and_naming_convention_change(spark, tmp_path):
    site = Site(spark, tmp_path)
    draft = site.store.current().draft()
    write_manifests(draft, make_df(spark, SCHEMAS["manifests"], "body", [("{]",)]))
    draft.publish()
    default_name = site.drop_earnings(MAY)
    custom_name = site.drop("other.xlsx", b"")

    def record_and_list_files(*naming):
        workbooks.record_new_workbooks(
            site.store, str(site.inbox), str(site.archive), *naming
        ).awaitTermination()
        return set(site.stored(workbooks.NEW_WORKBOOKS, "file_name", "opens"))

    assert record_and_list_files() == set()
    next(site.root.rglob("a.json")).write_text("{}")
    assert record_and_list_files() == {default_name}
    assert record_and_list_files(NamingConvention(earnings_prefix="other")) == {
        default_name,
        custom_name,
    }


def test_workbook_stream_recovers_from_archive_failure_on_restart(spark, tmp_path):
    site = Site(spark, tmp_path)
    names = {site.drop_earnings(APRIL)}
    (tmp_path / "blocked").write_text("a file where the archive should be")
    with pytest.raises(StreamingQueryException):
        workbooks.record_new_workbooks(
            site.store, str(site.inbox), str(tmp_path / "blocked")
        ).awaitTermination()
    names.add(site.drop_earnings(MAY))
    workbooks.record_new_workbooks(
        site.store, str(site.inbox), str(site.archive)
    ).awaitTermination()
    assert_same_rows(
        site.store.current().read(workbooks.NEW_WORKBOOKS).select("file_name"),
        zip(names),
    )
    assert site.files_in("archive") == names


def test_new_workbook_scans_and_rewrites_only_one_ledger_partition(
    spark, tmp_path, monkeypatch
):
    site = Site(spark, tmp_path)
    scanned_paths = set()
    original_scan = Version._scan
    ledger = workbooks.NEW_WORKBOOKS
    files = [
        (f"index-{n}", site.drop(earnings_file_name(APRIL), b"", f"index-{n}"))
        for n in range(20)
    ]
    with configured(spark, {SLICE_BYTES_SETTING: "600"}):
        workbooks.record_new_workbooks(
            site.store, str(site.inbox), str(site.archive)
        ).awaitTermination()
    initial_paths = set(site.store.current().locations(ledger.name))

    files.append(("index-3", site.drop_earnings(MAY, "index-3")))
    monkeypatch.setattr(
        Version,
        "_scan",
        lambda self, table, paths: scanned_paths.update(paths)
        or original_scan(self, table, paths),
    )
    workbooks.record_new_workbooks(
        site.store, str(site.inbox), str(site.archive)
    ).awaitTermination()
    replaced_paths = initial_paths - set(site.store.current().locations(ledger.name))
    assert (
        len(initial_paths) > 2
        and len(replaced_paths) == 1
        and scanned_paths & initial_paths == replaced_paths
    )
    assert_same_rows(
        site.store.current().read(ledger).select("index_id", "file_name"), files
    )
