"""Tests of the store lifecycle across multiple refreshes. The corrupt downloads are synthetic."""

from datetime import date

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from tests.support.comparing import assert_same_rows
from tests.support.feeds import get_rewritten_slices
from tests.support.frames import make_df
from tests.support.site import Site
from tests.support.workbooks import (
    MAIN,
    earnings_book,
    earnings_file_name,
    rate_book,
    to_xlsx,
)
from yieldgap import parallel
from yieldgap.operators import store_checks
from yieldgap.operators.ledger import Sources
from yieldgap.parallel import expand_rows
from yieldgap.plans import bookkeeping
from yieldgap.plans import refresh as refresh_module
from yieldgap.plans.rebuild import rebuild
from yieldgap.plans.reports import INDEX_HEADINGS, publish_index_reports
from yieldgap.schemas import WORKBOOKS
from yieldgap.sources import inbox, manifests
from yieldgap.sources.dataset import Sandbox
from yieldgap.sources.files import StorageError
from yieldgap.sources.manifests import read_manifests
from yieldgap.sources.store import ACTUALS, ESTIMATES, SECTORS, StoreError

FEBRUARY, APRIL, MAY, JUNE, AUGUST = (
    date(2025, month, 15) for month in (2, 4, 5, 6, 8)
)


@pytest.fixture
def site(spark, tmp_path):
    site = Site(spark, tmp_path)
    site.drop_rates()
    return site


def get_file_statuses(report):
    return dict(
        report.outcomes.filter("status != 'rates'")
        .select("file_name", "status")
        .collect()
    )


def fail(*_):
    raise OSError("made to fail")


def test_initial_refresh_loads_latest_valid_file_per_quarter(site):
    april = site.drop_earnings(APRIL, eps=4.0)
    may = site.drop_earnings(MAY, eps=5.0)
    malformed = site.drop(
        earnings_file_name(JUNE), earnings_book(JUNE) | {(MAIN, 7, 1): "soon"}
    )
    empty = site.drop(earnings_file_name(AUGUST), b"")
    notes = site.drop(".notes", b"hello")
    report = site.refresh()

    assert get_file_statuses(report) == {
        april: "stale",
        may: "read",
        malformed: "rejected",
        empty: "rejected",
        notes: "ignored",
    }
    assert (report.counts["read"], report.counts["rejected"]) == (1, 2)
    reasons = dict(report.rejected_files().select("file_name", "reason").collect())
    assert reasons[malformed] == "a block has an unreadable date" and reasons[
        empty
    ].startswith("it does not open")
    assert site.stored(ESTIMATES, "vintage", "op_eps") == {"2025-Q2": 5.0}
    assert site.files_in("archive") == {april, may, malformed, empty}
    assert site.files_in("store/quarantine") == {malformed, empty}
    assert len(site.files_in("in box")) == 6


def test_incremental_refresh_preserves_final_values_and_backfills_gap(site):
    site.drop_earnings(date(2021, 5, 15), eps=1.0)
    site.refresh()
    site.drop_earnings(MAY, eps=2.0, history=20)
    site.refresh()

    earnings = site.stored(ACTUALS, "yr_qtr", "op_eps")
    assert [earnings[quarter] for quarter in sorted(earnings)] == [1.0] * 4 + [
        2.0
    ] * 16 + [None] * 2
    assert set(site.stored(ACTUALS, "yr_qtr", "op_margin").values()) == {0.1}
    assert site.stored(SECTORS, "yr", "op_eps") == {2020: 1.0} | dict.fromkeys(
        range(2021, 2026), 2.0
    )
    assert site.stored(SECTORS, "yr", "real_int_rate") == dict.fromkeys(
        range(2020, 2025), 1.5
    ) | {2025: None}
    assert site.store.backup().read(ACTUALS).count() == 6


def test_late_and_incomplete_files_do_not_modify_history(site):
    may = site.drop_earnings(MAY, eps=5.0)
    site.refresh()
    before = site.store.current()
    backfill = site.drop_earnings(FEBRUARY, eps=2.0, history=1)
    stale = site.drop_earnings(APRIL)
    incomplete = site.drop_earnings(AUGUST, history=3)

    assert get_file_statuses(site.refresh()) == {
        may: "seen",
        backfill: "read",
        stale: "stale",
        incomplete: "rejected",
    }
    assert site.stored(ESTIMATES, "vintage", "op_eps") == {
        "2025-Q1": 2.0,
        "2025-Q2": 5.0,
    }
    assert all(
        site.store.current().folders[name] == before.folders[name]
        for name in ("actuals", "sectors")
    )

    assert set(get_file_statuses(site.refresh()).values()) == {"seen"}
    assert site.store.current().number == 2
    assert len(list((site.root / "store/estimates").iterdir())) == 2


def test_as_of_date_determines_vintage(site):
    site.drop_earnings(MAY, eps=5.0)
    july = site.drop(
        earnings_file_name(date(2025, 7, 2)), earnings_book(date(2025, 6, 30), eps=7.0)
    )
    assert set(get_file_statuses(site.refresh()).values()) == {"read"}
    assert site.stored(ESTIMATES, "vintage", "op_eps") == {"2025-Q2": 7.0}
    version = site.store.current()
    missing_df = store_checks.find_missing_vintages(
        read_manifests(version), version.read(ESTIMATES)
    )
    assert_same_rows(missing_df, [("a", "2025-Q3", july, True)])


def test_index_without_valid_rate_workbook_is_skipped_without_blocking_others(site):
    for index_id in ("a", "none", "undated"):
        site.drop_earnings(MAY, index_id)
    site.drop("real-rate.xlsx", rate_book([(MAY, 1.0), ("5/16/2025", 1.0)]), "undated")
    reasons = [
        ("none", "there is no rate workbook"),
        ("undated", "the rate workbook has a row without a date"),
    ]
    site.drop_rates("idle")
    reasons.append(("idle", "there is no usable earnings workbook"))
    site.refresh()
    assert_same_rows(site.store.current().read(refresh_module.SKIPPED_INDICES), reasons)
    assert (
        set(site.stored(ACTUALS, "index_id", "yr_qtr"))
        == {path.name for path in site.archive.iterdir()}
        == {"a"}
    )

    site.drop_rates("undated")
    site.refresh()
    assert set(site.stored(ACTUALS, "index_id", "yr_qtr")) == {"a", "undated"}


def test_failure_before_or_after_publish_loses_no_files(site, monkeypatch):
    may = site.drop_earnings(MAY)
    with pytest.raises(OSError, match="made to fail"):
        site.refresh(audit=lambda draft: draft.read(ACTUALS).count() == 6 and fail())
    assert (site.store.current().number, site.files_in("archive")) == (0, set())

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made to fail"):
        patch.setattr(bookkeeping, "copy_to", fail)
        site.refresh()
    assert (site.store.current().number, site.files_in("archive")) == (1, set())

    assert get_file_statuses(site.refresh()) == {may: "seen"}
    assert (site.store.current().number, site.files_in("archive")) == (1, {may})


def test_task_retries_recover_from_partial_failures(site, monkeypatch):
    def flaky_expand_rows(df, expand, *options):
        def expand_and_fail_first_attempt(*values):
            yield from expand(*values)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("made to fail")

        return expand_rows(df, expand_and_fail_first_attempt, *options)

    for module in (parallel, inbox):
        monkeypatch.setattr(module, "expand_rows", flaky_expand_rows)
    file_names = {
        site.drop_earnings(day, eps=float(day.month))
        for day in (FEBRUARY, APRIL, MAY, AUGUST)
    }
    assert site.refresh().counts == {"rates": 1, "read": 3, "stale": 1}
    assert site.stored(ESTIMATES, "vintage", "op_eps") == {
        "2025-Q1": 2.0,
        "2025-Q2": 5.0,
        "2025-Q3": 8.0,
    }
    assert (
        site.files_in("archive")
        == set(read_manifests(site.store.current()).first().prev_files)
        == file_names
    )


def test_refresh_without_new_files_is_noop(site, monkeypatch):
    site.drop_earnings(MAY)
    site.drop_earnings(MAY, "halted")
    site.drop("real-rate.xlsx", b"cut off", "halted")
    site.refresh()
    paths_before = set(site.root.rglob("*"))
    monkeypatch.setattr(inbox, "_decode", lambda *_: 1 / 0)
    monkeypatch.setattr(manifests, "_body", lambda *_: 1 / 0)
    monkeypatch.setattr(bookkeeping, "copy_to", fail)

    report = site.refresh()
    assert report.counts == {"rates": 2, "seen": 1, "halted": 1}
    assert "does not open" in report.skipped_indices().first().reason
    assert set(site.root.rglob("*")) == paths_before


def test_new_file_rewrites_one_manifest_bucket_and_records_sources(site):
    for index_id in "abc":
        site.drop_rates(index_id)
        site.drop_earnings(APRIL, index_id)
    site.refresh()
    site.drop_earnings(MAY, "b")
    site.refresh(sources=Sources("publisher", "bank"))

    before, after = (
        set(version.folders["manifests"])
        for version in (site.store.backup(), site.store.current())
    )
    assert (len(after), len(after - before)) == (3, 1)
    sources_df = read_manifests(site.store.current()).selectExpr(
        "index_id", "sources.earnings", "sources.rates"
    )
    assert_same_rows(
        sources_df, [("a", "", ""), ("b", "publisher", "bank"), ("c", "", "")]
    )


def test_new_file_rewrites_one_bucket_per_table_and_preserves_other_rows(site):
    for index_id in "abcdefghijkl":
        site.drop_rates(index_id)
        site.drop_earnings(APRIL, index_id, eps=4.0)
    site.refresh()
    august = site.drop_earnings(AUGUST, "b", eps=8.0, history=5)
    assert site.refresh().counts == {"rates": 12, "seen": 12, "read": 1}

    before = site.store.backup()
    after = site.store.current()
    for table in (ACTUALS, ESTIMATES, SECTORS):
        assert (
            len(get_rewritten_slices(before, after, table.name)) == 1
            and len(after.folders[table.name]) == 4
        )
        assert_same_rows(
            *(
                version.read(table).filter("index_id != 'b'")
                for version in (after, before)
            )
        )
    assert_same_rows(
        after.read(ACTUALS).filter("op_eps = 8").select("index_id", "yr_qtr"),
        [("b", "2025-Q1")],
    )
    assert_same_rows(
        after.read(refresh_module.LAST_RECORDED_FILES).select("file_name"), [(august,)]
    )


def test_removed_inbox_folder_is_omitted_from_report_but_retained_in_store(site):
    site.drop_earnings(MAY)
    site.drop_earnings(MAY, "halted")
    site.refresh()
    site.inbox = site.root / "new inbox"
    site.inbox.mkdir()
    report = site.refresh()
    assert not report.counts and report.skipped_indices().isEmpty()
    assert site.store.current().read(ACTUALS).count() == 6


def test_refresh_skips_unused_sheets(site):
    # This synthetic sheet is unreadable because its cell exceeds the row limit.
    may = site.drop(
        earnings_file_name(MAY),
        to_xlsx(earnings_book(MAY) | {("Scratch", 2**21, 1): 1.0}),
    )
    assert get_file_statuses(site.refresh()) == {may: "read"}


def test_storage_errors_propagate_and_memory_errors_are_isolated_per_file(
    site, monkeypatch
):
    may = site.drop_earnings(MAY)
    read_cells = inbox.read_cells

    def decode_with_error(error_type):
        def read_or_fail(file, sheets, active_only):
            if not active_only:
                raise error_type("made to fail")
            return read_cells(file, sheets, active_only)

        monkeypatch.setattr(inbox, "read_cells", read_or_fail)
        decoded_df = inbox.decode_workbooks(
            inbox.list_inbox(site.spark, str(site.inbox))
        )
        return dict(decoded_df.select("file_name", "open_error").collect())

    assert decode_with_error(MemoryError) == {
        may: "MemoryError: made to fail",
        "real-rate.xlsx": None,
    }
    with pytest.raises(PythonException, match="StorageError"):
        decode_with_error(StorageError)


def test_skipped_index_is_persisted_when_no_files_are_recorded(spark, tmp_path):
    site = Site(spark, tmp_path)
    site.drop_earnings(MAY)
    site.refresh()
    assert site.stored(refresh_module.SKIPPED_INDICES, "index_id", "reason") == {
        "a": "there is no rate workbook"
    }


def test_inbox_round_trips_names_exceeding_filesystem_limit(spark, tmp_path):
    files = [
        ("é" * 200, "index-eps " + "x" * 300 + extension)
        for extension in (".xlsx", ".txt")
    ] + [("%long", "%long-1")]
    inbox.write_to_inbox(
        make_df(spark, WORKBOOKS, "index_id file_name", files, content=b""),
        str(tmp_path),
    )
    assert_same_rows(
        inbox.list_inbox(spark, str(tmp_path)).select("index_id", "file_name"), files
    )


def test_rebuild_loads_revised_history_from_latest_archived_file(site, tmp_path):
    site.drop_earnings(FEBRUARY, eps=2.0)
    site.refresh()
    site.drop_earnings(MAY, eps=5.0, history=5)
    site.refresh()
    assert site.stored(ACTUALS, "yr_qtr", "op_eps")["2024-Q1"] == 2.0

    rebuild(site.spark, str(site.archive), str(site.inbox), site.store.root)
    assert site.stored(ACTUALS, "yr_qtr", "op_eps")["2024-Q1"] == 5.0
    assert site.stored(ESTIMATES, "vintage", "op_eps") == {
        "2025-Q1": 2.0,
        "2025-Q2": 5.0,
    }

    (tmp_path / "wrong").mkdir()
    with pytest.raises(StoreError, match="no usable workbook"):
        rebuild(site.spark, str(tmp_path / "wrong"), str(site.inbox), site.store.root)


def test_reports_include_index_skip_reasons(spark, odd_dir):
    sandbox = Sandbox(spark, odd_dir).stocked_with("manifests", "actuals", "estimates")
    catalog_df = publish_index_reports(spark, sandbox.store.root, sandbox.output.root)
    reasons = dict(
        sandbox.output.current()
        .read(INDEX_HEADINGS)
        .select("index_id", "skipped_because")
        .collect()
    )
    assert {row.index_id for row in catalog_df.collect()} == {
        index_id for index_id, reason in reasons.items() if reason is None
    }
    assert {"it has no manifest", "its manifest does not parse"} <= set(
        reasons.values()
    )
