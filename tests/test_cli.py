"""End-to-end CLI tests, from raw workbooks to published reports."""

from datetime import date

import pytest

from tests.support.comparing import assert_same_rows
from tests.support.site import Site
from tests.support.workbooks import earnings_book
from yieldgap import cli
from yieldgap.queries.quality import store_coverage
from yieldgap.sources.dataset import Sandbox
from yieldgap.sources.store import ACTUALS, Store

MAY = date(2025, 5, 15)


def test_ingests_workbooks_and_publishes_reports(spark, tmp_path, capsys):
    site = Site(spark, tmp_path)
    site.drop("earnings 2025 05 15.xlsx", earnings_book(MAY, eps=12.5))
    site.drop_rates(name="linkers.xlsx")
    store_args = ["--store", site.store.root]
    output_args = ["--output", str(site.root / "output")]
    with pytest.raises(SystemExit):
        cli.main(["index-reports", *store_args, *output_args])
    assert "has no manifests, actuals, estimates" in capsys.readouterr().err

    file_name_args = [
        "--earnings-prefix",
        "earnings",
        "--rate-workbook",
        "linkers.xlsx",
    ]
    cli.main(
        [
            "refresh",
            "--inbox",
            str(site.inbox),
            "--archive",
            str(site.archive),
            *store_args,
            *file_name_args,
        ]
    )
    assert "1 read" in capsys.readouterr().out
    for command in ("index-reports", "sector-reports", "export"):
        cli.main([command, *store_args, *output_args])

    published = Store(site.spark, site.root / "output").current()
    assert {f"page_{n}" for n in range(7)} | {"packed_estimates"} <= set(
        published.folders
    )
    page_df = site.spark.read.parquet(*published.locations("page_3")).select(
        "basis", "equity_premium", "report_date"
    )
    assert_same_rows(page_df, [("op", 3.5, MAY), ("rep", 3.5, MAY)])

    target_store = Store(site.spark, site.root / "copy")
    cli.main(
        [
            "import",
            "--store",
            target_store.root,
            "actuals",
            *published.locations("compact_actuals"),
        ]
    )
    assert_same_rows(
        target_store.current().read(ACTUALS),
        site.store.current().read(ACTUALS),
        tolerance=1e-7,
    )


def test_restores_previous_version_and_lists_tables(spark, odd_dir, capsys):
    store = (
        Sandbox(spark, odd_dir).stocked_with("actuals").stocked_with("sectors").store
    )
    cli.main(["restore", "--store", store.root])
    cli.main(["tables", "--store", store.root])
    lines = [line.split("\t")[0] for line in capsys.readouterr().out.splitlines()]
    assert lines == ["published version 3", "version 3", "actuals"]


def test_saves_named_query_result(spark, odd_dir, tmp_path):
    cli.main(
        [
            "query",
            "store_coverage",
            "--data",
            odd_dir,
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")), store_coverage(spark, odd_dir)
    )


@pytest.mark.parametrize("command", ["refresh", "watch", "rebuild"])
def test_missing_input_directory_exits_with_error(spark, tmp_path, capsys, command):
    dir_args = [
        arg
        for name in ("inbox", "store", "archive")
        for arg in (f"--{name}", str(tmp_path / name))
    ]
    with pytest.raises(SystemExit):
        cli.main([command, *dir_args])
    assert "there is no folder" in capsys.readouterr().err
