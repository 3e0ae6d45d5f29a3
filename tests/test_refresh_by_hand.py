"""Compare the queries that read raw workbooks with a brute-force reference refresh."""

from collections import Counter

import pytest

from tests.support import by_hand
from tests.support.by_hand import reference_refresh
from tests.support.comparing import assert_same_rows
from tests.support.running import submit_selected_queries
from tests.support.workbooks import format_quarter
from yieldgap.queries import extraction, streams


def recovery_drill(data_dir):
    before = reference_refresh(data_dir, with_inboxes=False)
    after = reference_refresh(data_dir)
    for phase, store in (("stopped", before), ("resumed", after), ("repeated", after)):
        seen_counts = Counter(index_id for index_id, _ in store.seen)
        vintage_counts = Counter(
            index_id for index_id, _ in {row[:2] for row in store.estimates}
        )
        latest_files = dict(sorted(store.used, key=lambda row: by_hand.newness(row[1])))
        for index_id in by_hand.records(data_dir, "workbooks"):
            yield phase, index_id, seen_counts[index_id], latest_files.get(
                index_id
            ), vintage_counts[index_id]


def new_workbooks(data_dir):
    manifests = by_hand.records(data_dir, "manifests")
    for index_id, inbox in by_hand.records(data_dir, "workbooks").items():
        manifest = by_hand.parse_manifest(manifests[index_id])
        for name, content in ((row["file_name"], row["content"]) for row in inbox):
            if (
                manifest
                and by_hand.is_earnings(name)
                and name not in manifest["prev_files"]
            ):
                cells = by_hand.try_read_cells(content)
                as_of = by_hand.ReferenceWorkbook(cells or {}).as_of
                vintage = as_of and format_quarter(as_of)
                yield index_id, name, by_hand.parse_file_name_date(name), len(
                    content
                ), cells is not None, as_of, vintage


def reference_inventory(store):
    tables = [
        store.seen,
        store.used,
        store.actuals,
        store.sectors,
        store.estimates,
        store.manifests,
    ]
    for index_id in {row[0] for rows in tables for row in rows}:
        seen, used, actuals, sectors, forecasts, _ = (
            [row for row in rows if row[0] == index_id] for rows in tables
        )
        latest_file = max((name for _, name in used), key=by_hand.newness, default=None)
        period_counts = [len({row[1] for row in rows}) for rows in (sectors, forecasts)]
        earnings = [row[4] for row in forecasts if row[4] is not None]
        total_earnings = sum(earnings) if earnings else None
        yield index_id, latest_file, len(seen), len(used), len(
            actuals
        ), *period_counts, len(forecasts), total_earnings


REFERENCE_IMPLEMENTATIONS = {
    "refresh_restart": recovery_drill,
    "refresh_tables": lambda data_dir: reference_refresh(data_dir).outcomes,
    "refresh_actuals": lambda data_dir: reference_refresh(data_dir).actuals,
    "refresh_sectors": lambda data_dir: reference_refresh(data_dir).sectors,
    "refresh_estimates": lambda data_dir: reference_refresh(data_dir).estimates,
    "stream_new_workbooks": new_workbooks,
}


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    yield from submit_selected_queries(request, spark, data_dir)


@pytest.mark.parametrize("name", ["stream_refresh"])
def test_streaming_file_counts_match_batch_refresh(results, data_dir, name):
    counts = results[name].result().select(["index_id", "seen_files"]).to_pydict()
    assert Counter(dict(zip(*counts.values()))) == Counter(
        index_id for index_id, _ in reference_refresh(data_dir).seen
    )


def test_streamed_backlog_matches_batch_refresh(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(streams, "by_arrival", lambda df, _: [df])
    assert_same_rows(
        streams.stream_refresh(spark, odd_dir),
        reference_inventory(reference_refresh(odd_dir)),
    )


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_query_matches_reference(results, data_dir, name):
    assert_same_rows(results[name].result(), REFERENCE_IMPLEMENTATIONS[name](data_dir))


def test_edge_case_dataset_covers_all_statuses(odd_dir):
    statuses = {row[3] for row in reference_refresh(odd_dir).outcomes}
    assert statuses == {
        "rates",
        "ignored",
        "halted",
        "seen",
        "rejected",
        "read",
        "stale",
    }


def test_decoded_cells_match_source_cells(spark, odd_dir):
    inboxes = by_hand.records(odd_dir, "workbooks").values()
    workbooks = [
        w
        for inbox in inboxes
        for w in inbox
        if by_hand.is_earnings(w["file_name"]) or "rate" in w["file_name"]
    ]
    intact_by_file = {
        (w["index_id"], w["file_name"]): w["content"][-22:].startswith(b"PK\x05\x06")
        for w in workbooks
    }
    source_cells = [
        tuple(cell.values())
        for cells in by_hand.records(odd_dir, "sheet_cells").values()
        for cell in cells
    ]
    source_file_keys = {cell[:2] for cell in source_cells}

    decoded_cells = [
        cell
        for cell in extraction.workbook_cells(spark, odd_dir).collect()
        if cell[:2] in source_file_keys
    ]
    assert_same_rows(
        decoded_cells,
        {
            cell
            for cell in source_cells
            if intact_by_file.get(cell[:2]) and cell[5:] != (None, None, None)
        },
    )
    unreadable_df = (
        extraction.unopened_workbooks(spark, odd_dir)
        .filter("open_error != ''")
        .drop("open_error")
    )
    assert_same_rows(
        unreadable_df,
        [file_key for file_key, is_intact in intact_by_file.items() if not is_intact],
    )
