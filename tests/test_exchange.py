"""Exports and imports preserve every sector, regardless of its name."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support.comparing import assert_same_rows
from tests.support.frames import make_df
from yieldgap import cli
from yieldgap.plans import exchange
from yieldgap.plans.bookkeeping import CORRUPT_MANIFESTS
from yieldgap.sources.dataset import Sandbox
from yieldgap.sources.manifests import read_manifests
from yieldgap.sources.store import ACTUALS, ESTIMATES, SECTORS, Store, StoreError


def make_sectors_df(spark, *names):
    rows = [
        (name, position, name == "Index", position + 0.5)
        for position, name in enumerate(names)
    ]
    return make_df(
        spark, SECTORS.schema, "sector sector_pos is_index op_pe", rows, yr=2024
    )


def test_wide_panels_round_trip_arbitrary_sector_names(spark, tmp_path):
    sectors = make_sectors_df(spark, "Index", "Energy", "Öl & `Gas`.x", "a_op_pe")
    panels = exchange.export_sectors(sectors, Store(spark, tmp_path / "output"))
    assert_same_rows(
        exchange.import_sectors(panels, Store(spark, tmp_path / "store")).read(SECTORS),
        sectors,
    )
    with pytest.raises(StoreError, match="energy"):
        exchange.import_sectors(panels, Store(spark, tmp_path / "store"), ["Index"])
    with pytest.raises(StoreError, match="too alike"):
        exchange.export_sectors(
            make_sectors_df(spark, "Energy", "energy"),
            Store(spark, tmp_path / "output"),
        )


def test_export_stores_and_import_stores_round_trip(spark, odd_dir):
    sandbox = Sandbox(spark, odd_dir).stocked_with(
        "manifests", "actuals", "estimates", "sectors"
    )
    cli.main(
        ["export-stores", "--store", sandbox.store.root, "--output", sandbox.archive]
    )
    cli.main(
        ["import-stores", "--source", sandbox.archive, "--store", sandbox.output.root]
    )
    old = sandbox.store.current()
    new = sandbox.output.current()
    for table in (ACTUALS, ESTIMATES):
        assert_same_rows(new.read(table), old.read(table), tolerance=1e-6)
    pe_dfs = (
        version.read(SECTORS).select("index_id", "yr", "sector", "rep_pe").dropna()
        for version in (new, old)
    )
    assert_same_rows(*pe_dfs, tolerance=1e-6)
    assert_same_rows(read_manifests(new), read_manifests(old))
    assert (
        new.read(CORRUPT_MANIFESTS).count()
        == read_manifests(old).filter("NOT parses").count()
        > 0
    )


def test_imports_single_legacy_store_under_given_index_id(spark, tmp_path):
    day = date(2025, 9, 30)
    entry = {"date": day, "op_p/e": 20.0, "12m_op_eps": 5.0, "yr_qtr": "2025-Q3"}
    (tmp_path / "old").mkdir()
    pq.write_table(
        pa.table({"2025-Q3": [entry, None], "2025-Q2": [entry, {}]}),
        tmp_path / "old/f.pq",
    )
    pq.write_table(
        pa.table({"year": ["2024"], "All_op_eps": [2.0], "Energy_op_eps": [1.0]}),
        tmp_path / "old/s.pq",
    )
    store = Store(spark, tmp_path / "store")
    options = [
        "--index-id",
        "x",
        "--index-series",
        "All",
        "--file-names",
        "h.pq",
        "f.pq",
        "s.pq",
        "m.json",
    ]
    cli.main(
        [
            "import-stores",
            "--source",
            str(tmp_path / "old"),
            "--store",
            store.root,
            *options,
        ]
    )

    estimates = (
        store.current()
        .read(ESTIMATES)
        .select("index_id", "vintage", "target_date", "op_pe", "op_eps_12m")
    )
    assert_same_rows(
        estimates,
        [("x", vintage, day, 20.0, 5.0) for vintage in ("2025-Q2", "2025-Q3")],
    )
    sectors = (
        store.current()
        .read(SECTORS)
        .select("yr", "sector", "sector_pos", "is_index", "op_eps")
    )
    assert_same_rows(
        sectors, [(2024, "Index", 0, True, 2.0), (2024, "Energy", 1, False, 1.0)]
    )
    assert store.current().read(ACTUALS).isEmpty()
