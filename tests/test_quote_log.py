"""The quote log retains quotes that can still determine a rate, and a batch reads and writes only affected slices."""

from datetime import date
from random import Random

import pytest

from tests.support.feeds import utc_midnight, quotes, get_rewritten_slices, run_stream
from tests.support.frames import make_df
from tests.support.settings import configured
from tests.support.site import Site
from yieldgap.schemas import RATES
from yieldgap.sources.scratch import materialize
from yieldgap.sources.store import SLICE_BYTES_SETTING, Table, Version
from yieldgap.streaming import rated_quarters
from yieldgap.streaming.quotes import follow_rates
from yieldgap.streaming.rated_quarters import QUOTE_LOG, drop_superseded_quotes

LONG_AGO = date(1999, 5, 9)
MAY = date(2025, 5, 9)
JUNE = date(2025, 6, 20)


@pytest.fixture
def site(spark, tmp_path):
    return Site(spark, tmp_path)


def logged_ids(site):
    return sorted(
        row.quote_id for row in site.store.current().read(QUOTE_LOG).collect()
    )


def latest_by_quarter(entries, as_of):
    available = [
        entry
        for entry in entries
        if entry["arrived_at"] is None or entry["arrived_at"] <= as_of
    ]
    available.sort(
        key=lambda entry: (entry["rate_date"] or date.min, entry["quote_id"])
    )
    return {(entry["index_id"], entry["yr_qtr"]): entry for entry in available}


def test_drop_superseded_quotes_preserves_point_in_time_results(spark):
    rng = Random(1)
    timestamps = [utc_midnight(date(2025, 7, day)) for day in range(1, 21)]
    rows = []
    for quote_id in range(600):
        month = rng.choice([3, 6])
        date_and_arrival = date(2025, month, rng.randint(1, 6)), rng.choice(
            timestamps[1:]
        )
        time_fields = date_and_arrival if quote_id % 9 else (None, None)
        rows.append(
            (rng.choice("abcdef"), f"2025-Q{month // 3}", quote_id, *time_fields)
        )
    entries = make_df(
        spark,
        QUOTE_LOG.schema,
        "index_id yr_qtr quote_id rate_date arrived_at",
        rows * 2,
    )
    original, retained = (
        df.toArrow().to_pylist() for df in (entries, drop_superseded_quotes(entries))
    )
    assert (
        len({entry["quote_id"] for entry in retained}) == len(retained) < len(rows) / 3
    )
    for as_of in timestamps:
        assert latest_by_quarter(retained, as_of) == latest_by_quarter(original, as_of)


def test_duplicate_and_late_quotes_do_not_grow_the_log(spark, site):
    first_batch = [(1, MAY, 1.0, utc_midnight(MAY)), (2, JUNE, 2.0, utc_midnight(JUNE))]
    run_stream(site, follow_rates, quotes(spark, *first_batch))
    run_stream(
        site,
        follow_rates,
        quotes(spark, *first_batch, (3, MAY, 9.0, utc_midnight(JUNE))),
    )
    assert logged_ids(site) == [1, 2]


def test_single_quote_reads_and_rewrites_one_log_slice(spark, site, monkeypatch):
    rows = [(f"index-{n // 2}", n, (LONG_AGO, MAY)[n % 2]) for n in range(80)]
    with configured(spark, {SLICE_BYTES_SETTING: "800"}):
        run_stream(
            site,
            follow_rates,
            make_df(
                spark,
                RATES,
                "index_id quote_id rate_date",
                rows,
                arrived_at=utc_midnight(MAY),
            ),
        )
    before = site.store.current()
    scanned = set()
    scan = Version._scan

    monkeypatch.setattr(
        Version,
        "_scan",
        lambda self, table, paths: scanned.update(paths) or scan(self, table, paths),
    )
    run_stream(site, follow_rates, quotes(spark, (80, JUNE, 2.0, utc_midnight(JUNE))))
    slices = set(before.locations(QUOTE_LOG.name))
    assert (
        len(slices) > 4
        and len(scanned & slices)
        == len(get_rewritten_slices(before, site.store.current(), QUOTE_LOG.name))
        == 1
    )
    assert logged_ids(site) == list(range(81))


def test_append_only_log_is_split_into_slices_on_first_update(spark, site):
    draft = site.store.current().draft()
    columns = "quote_id rate_date yr_qtr arrived_at"
    for row in (
        (1, LONG_AGO, "1999-Q2", utc_midnight(MAY)),
        (2, MAY, "2025-Q2", utc_midnight(MAY)),
    ):
        draft.append(
            Table(QUOTE_LOG.name, QUOTE_LOG.schema),
            make_df(spark, QUOTE_LOG.schema, columns, [row]),
        )
    draft.publish()
    run_stream(site, follow_rates, quotes(spark, (3, JUNE, 2.0, utc_midnight(JUNE))))
    assert logged_ids(site) == [1, 2, 3]
    assert [
        folder[-10:] for folder in site.store.current().folders[QUOTE_LOG.name]
    ] == ["1990to1999", "2020to2029"]


def make_corrected_quotes(spark, count):
    """Build quotes for a single day, each appearing twice. Quotes with an even ID arrive after their correction."""
    arrival_expr = "timestamp_seconds(quote_id + 2 * (1 - quote_id % 2)) AS arrived_at"
    ids = spark.range(2 * count).selectExpr(
        "'a' AS index_id", "'2025-Q2' AS yr_qtr", "id DIV 2 AS quote_id"
    )
    return ids.selectExpr("*", f"DATE '{MAY}' AS rate_date", arrival_expr).to(
        QUOTE_LOG.schema
    )


def test_pruning_shuffles_entries_and_counts_once_each(spark, capsys):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        drop_superseded_quotes(materialize(make_corrected_quotes(spark, 10))).explain()
    assert capsys.readouterr().out.count(" Exchange ") == 2


def test_skewed_quarter_is_pruned_in_chunks_without_losing_required_quotes(
    spark, monkeypatch
):
    monkeypatch.setattr(rated_quarters, "ENTRIES_PER_PART", 100)
    retained_ids = [
        row.quote_id
        for row in drop_superseded_quotes(make_corrected_quotes(spark, 200)).collect()
    ]
    assert len(set(retained_ids)) == len(retained_ids) < 200 and set(
        retained_ids
    ) >= set(range(1, 200, 2))
