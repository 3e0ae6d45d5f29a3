"""Jobs read and rewrite only the affected partitions (slices), regardless of store size."""

from datetime import date
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from tests.support.comparing import assert_same_rows
from tests.support.feeds import forecasts, get_rewritten_slices, run_stream
from tests.support.frames import make_df
from tests.support.settings import configured
from tests.support.site import Site
from yieldgap import cli
from yieldgap.plans import updates
from yieldgap.plans.feeds import load_vintages
from yieldgap.schemas import STRING, make_struct
from yieldgap.sources import slices
from yieldgap.sources.slices import Scope, Slice, PartitionSpec, Touched, buckets_needed
from yieldgap.sources.store import (
    ESTIMATES,
    SLICE_BYTES_SETTING,
    ESTIMATES_WITH_LINEAGE,
    StoreError,
    Table,
    Version,
)
from yieldgap.streaming.releases import follow_vintages

NOTES = Table(
    "notes",
    make_struct(index_id=STRING, yr_qtr=STRING, note=STRING),
    PartitionSpec(2, "yr_qtr", years=10),
)
APRIL, MAY, JUNE = (date(2025, month, 15) for month in (4, 5, 6))


@pytest.fixture
def site(spark, tmp_path):
    return Site(spark, tmp_path)


@pytest.fixture
def scanned(monkeypatch):
    """Record the table folders that jobs scan during the test."""
    folders, original_scan = set(), Version._scan

    def scan_spy(version, table, locations):
        folders.update(locations)
        return original_scan(version, table, locations)

    monkeypatch.setattr(Version, "_scan", scan_spy)
    return folders


def notes(spark, n_indices, quarter):
    return spark.range(n_indices).selectExpr(
        "string(id) index_id", f"'{quarter}' yr_qtr", "md5(string(id)) note"
    )


def count_parquet_rows(spark, folders):
    files = spark.read.parquet(*folders).inputFiles()
    return sum(
        pq.read_metadata(unquote(urlparse(file).path)).num_rows for file in files
    )


def test_scope_matches_coarse_fine_and_unpartitioned_folders():
    names = [
        "1of2-2020to2029",
        "0of2-2020to2029",
        "5of8-2010to2019",
        "1of8-2010to2019",
        "5of8",
        "2025",
    ]
    folders = [f"t/v1/slice={name}" for name in names]
    assert Scope(frozenset({(13, 2025)})).among(folders) == [folders[0], *folders[4:]]
    assert Scope(frozenset({(13, None)})).among(folders) == [
        folders[0],
        folders[2],
        *folders[4:],
    ]
    assert Scope.of_years(2010).among(folders) == folders[2:]
    assert Scope(frozenset()).among(folders) == []


def test_bucket_count_doubles_until_partitions_fit_and_never_decreases():
    size_cases = [[], [0], [100, 100], [101], [350, 450], [10**9]]
    assert [buckets_needed(4, sizes, 100) for sizes in size_cases] == [
        4,
        4,
        4,
        8,
        16,
        slices.MAX_BUCKETS,
    ]


def test_oversized_partitions_are_split_without_rewriting_others(spark, site):
    old_df = notes(spark, 20, "1999-Q4")
    new_df = notes(spark, 4000, "2025-Q1")
    draft = site.store.current().draft()
    draft.write(NOTES, old_df.union(notes(spark, 20, "2025-Q1")))
    folders_1990s = draft.locations(NOTES.name, Scope.of_years(1999))
    with configured(spark, {SLICE_BYTES_SETTING: "30000"}):
        updates.replace_rows(draft, NOTES, new_df, Touched.by(new_df, "yr_qtr"))
    assert (
        draft.locations(NOTES.name, Scope.of_years(1999)) == folders_1990s
        and len(folders_1990s) == 2
    )
    assert len(draft.locations(NOTES.name, Scope.of_years(2025))) == 8
    assert len(list((site.root / "store/notes").iterdir())) == 2

    single_index_df = old_df.filter("index_id = '7'")
    updates.replace_rows(
        draft, NOTES, single_index_df, Touched.by(single_index_df, "yr_qtr")
    )
    assert {
        Slice.in_folder(folder).buckets
        for folder in draft.locations(NOTES.name, Scope.of_years(1999))
    } == {2, 8}
    assert_same_rows(draft.read(NOTES), old_df.union(new_df))


def test_rows_with_null_or_malformed_partition_keys_round_trip(spark, site):
    df = make_df(
        spark,
        NOTES.schema,
        "index_id yr_qtr",
        [(None, "2025-Q1"), ("", None), ("a", "-001-Q1"), ("a", "x")],
    )
    draft = site.store.current().draft()
    draft.write(NOTES, df)
    assert_same_rows(draft.read(NOTES, Touched.by(df, "yr_qtr")), df)


def test_write_rejects_rows_for_unread_partition(spark, site):
    draft = site.store.current().draft()
    draft.write(NOTES, notes(spark, 1, "2025-Q1"))
    with pytest.raises(StoreError, match="not read"):
        draft.write(NOTES, notes(spark, 1, "2025-Q2"), Scope.of_years(1999))


def test_keys_are_broadcast_only_below_size_threshold(spark, monkeypatch, capsys):
    df = notes(spark, 100, "2025-Q1")
    for threshold, is_broadcast in ((10_000, True), (1_000, False)):
        monkeypatch.setattr(slices, "BROADCAST_BYTES", threshold)
        with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            Touched.by(df).outside(notes(spark, 200, "2025-Q1")).explain()
        plan = capsys.readouterr().out
        assert ("Broadcast" in plan, "hashpartitioning" in plan) == (
            is_broadcast,
            not is_broadcast,
        )


def test_rows_scanned_per_release_do_not_scale_with_store_size(
    spark, tmp_path_factory, scanned
):
    rows_scanned = []
    for n_indices in (4_000, 64_000):
        site = Site(spark, tmp_path_factory.mktemp("site"))
        backlog_df = forecasts(spark, APRIL, 1.0).withColumn(
            "index_id", expr(f"explode(sequence(1, {n_indices}))")
        )
        backlog_df = backlog_df.withColumn(
            "index_id", expr("left(md5(string(index_id)), 10)")
        )
        with configured(spark, {SLICE_BYTES_SETTING: "16000"}):
            before = load_vintages(site.store, backlog_df)
            scanned.clear()
            run_stream(site, follow_vintages, forecasts(spark, JUNE, 2.0))
        rows_scanned.append(
            count_parquet_rows(
                spark,
                scanned
                & {
                    *before.locations("estimates"),
                    *before.locations("vintage_holders"),
                },
            )
        )
        assert site.store.current().read(ESTIMATES).count() == 4 * (n_indices + 1)
    assert 0 < rows_scanned[1] < 2.5 * rows_scanned[0]


def test_stale_release_does_not_scan_estimates(spark, site, scanned):
    before = load_vintages(site.store, forecasts(spark, JUNE, 6.0, "abcdefgh"))
    scanned.clear()
    after = load_vintages(site.store, forecasts(spark, APRIL, 4.0))
    assert scanned == set(before.locations(updates.VINTAGE_SOURCES.name))
    assert not get_rewritten_slices(
        before, after, "estimates"
    ) and not get_rewritten_slices(before, after, updates.VINTAGE_SOURCES.name)


def test_read_vintage_prunes_partitions_by_year(spark, site, capsys):
    version = load_vintages(
        site.store,
        forecasts(spark, JUNE, 6.0).union(forecasts(spark, date(2024, 6, 1), 4.0)),
    )
    vintage_df = updates.read_vintage(version, "2024-Q2")
    assert ["2024to2024" in file for file in vintage_df.inputFiles()] == [True]
    assert_same_rows(vintage_df.select("vintage", "op_eps"), [("2024-Q2", 4.0)] * 4)
    cli.main(["vintage", "--store", site.store.root, "2025-Q2"])
    assert str(JUNE.toordinal()) in capsys.readouterr().out


def test_first_update_partitions_external_table_and_backfills_vintage_sources(
    spark, site
):
    rows = [
        ("a", "2025-Q2", MAY),
        ("b", "2025-Q2", None),
        ("c", "2019-Q1", date(2019, 1, 2)),
    ]
    external_df = make_df(
        spark,
        ESTIMATES_WITH_LINEAGE.schema,
        "index_id vintage file_date",
        rows,
        op_eps=5.0,
        release_id=1,
    )
    external_df.write.parquet(str(site.root / "slice=8101"))
    draft = site.store.current().draft()
    draft.point(ESTIMATES.name, f"file://{site.root}/slice=8101")
    draft.publish()

    version = load_vintages(site.store, forecasts(spark, APRIL, 4.0, "ab"))
    assert site.stored(ESTIMATES, "index_id", "op_eps") == {
        "a": 5.0,
        "b": 4.0,
        "c": 5.0,
    }
    assert site.stored(updates.VINTAGE_SOURCES, "index_id", "file_date") == {
        "a": MAY,
        "b": APRIL,
        "c": date(2019, 1, 2),
    }
    assert {
        Slice.in_folder(folder).buckets for folder in version.folders["estimates"]
    } == {4}
