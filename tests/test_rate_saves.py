"""Compare the rate workbook queries with a reference implementation that replays each index's saves in order."""

import pytest

from tests.support import by_hand
from tests.support.comparing import assert_same_rows
from tests.support.settings import LARGE_SCALE_CONF, configured
from yieldgap.queries import quality


def reference_rate_saves(data_dir):
    versions, inboxes, actuals = (
        by_hand.records(data_dir, name)
        for name in ("rate_versions", "workbooks", "actuals")
    )
    expected = {"rate_workbook_saves": [], "rate_revisions": []}
    for index_id in {*versions, *inboxes}:
        rows = versions[index_id] + [
            row for row in inboxes[index_id] if row["file_name"] == "real-rate.xlsx"
        ]
        saves = sorted(
            {
                (r["arrived_at"], "version_id" in r, r.get("version_id"), r["content"])
                for r in rows
            }
        )
        finalized = {
            row["yr_qtr"]: row["real_int_rate"]
            for row in actuals[index_id]
            if row["op_eps"] is not None
        }
        previous_rates = {}
        for (arrived_at, _, version_id, content), (replaced_at, *_) in zip(
            saves, [*saves[1:], [None]]
        ):
            save = (index_id, arrived_at, version_id)
            cells = by_hand.try_read_cells(content, active_sheet_only=True)
            if (rates := by_hand.parse_quarterly_rates(cells)) is None:
                expected["rate_workbook_saves"].append(
                    (*save, replaced_at, get_rejection_reason(cells), None)
                )
                continue
            expected["rate_workbook_saves"].append(
                (*save, replaced_at, None, len(rates))
            )
            for quarter, old in previous_rates.items() - rates.items():
                change = "revised" if quarter in rates else "dropped"
                new = rates.get(quarter)
                expected["rate_revisions"].append(
                    (
                        *save,
                        quarter,
                        change,
                        old,
                        new,
                        finalized.get(quarter, new) != new,
                    )
                )
            previous_rates = rates
    return expected


def get_rejection_reason(cells):
    if cells is None:
        return "it does not open"
    has_rows = any(row >= 12 and column <= 2 for _, row, column in cells)
    return "it has a row without a date" if has_rows else "it has no rates"


@pytest.mark.parametrize("name", ["rate_workbook_saves", "rate_revisions"])
def test_query_matches_reference_when_index_spans_many_chunks(spark, data_dir, name):
    expected = reference_rate_saves(data_dir)[name]
    assert expected
    with configured(spark, LARGE_SCALE_CONF):
        assert_same_rows(getattr(quality, name)(spark, data_dir).toArrow(), expected)


def test_edge_case_dataset_covers_all_rejection_reasons_and_change_types(odd_dir):
    saves, revisions = reference_rate_saves(odd_dir).values()
    assert (
        len({row[4] for row in saves})
        == len({(row[4], row[7]) for row in revisions})
        == 4
    )
