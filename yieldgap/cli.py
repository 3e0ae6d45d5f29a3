"""Maintain a store of index earnings and publish valuation reports from it."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from yieldgap import queries
from yieldgap.layout import INDEX_SERIES, DEFAULT_NAMING, NamingConvention
from yieldgap.operators.index_pages import ANNUAL_PRICE_GROWTH
from yieldgap.operators.ledger import SOURCE_KEYS, Sources
from yieldgap.operators.triage import FileStatus
from yieldgap.plans import (
    exchange,
    index_stores,
    rebuild,
    refresh,
    reports,
    updates,
    weekly,
)
from yieldgap.session import build_session
from yieldgap.sources.index_folders import FileNames
from yieldgap.sources.store import ACTUALS, ESTIMATES, SECTORS, Store, StoreError
from yieldgap.streaming.workbooks import follow_inbox

Options = argparse.Namespace

FOLDER_HELP = {
    "inbox": "holds one folder of workbooks per index",
    "store": "holds the tables and manifests",
    "archive": "holds a copy of every recorded workbook",
    "output": "receives the published tables",
    "source": "holds a folder for each one-index store",
    "data": "holds a dataset of Parquet tables",
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("yieldgap").setLevel(logging.INFO)
    try:
        options.run(
            SparkSession.getActiveSession() or build_session(options.master), options
        )
    except (StoreError, FileNotFoundError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _refresh(spark: SparkSession, options: Options) -> None:
    """Ingest new workbooks from the inboxes into the store."""
    folders = options.inbox, options.store, options.archive
    _print_summary(
        refresh.refresh(
            spark,
            *folders,
            _get_naming_convention(options),
            sources=_get_sources(options),
        ),
        options,
    )


def _weekly(spark: SparkSession, options: Options) -> None:
    """Refresh the store, publish all seven pages and show each index's headline metrics."""
    folders = options.inbox, options.store, options.archive, options.output
    _show_rows(
        weekly.run_weekly_pipeline(
            spark, *folders, _get_sources(options), _get_naming_convention(options)
        ),
        options,
    )


def _watch(spark: SparkSession, options: Options) -> None:
    """Refresh the store in micro-batches as workbooks arrive."""
    store = Store(spark, options.store)
    follow_inbox(
        store,
        options.inbox,
        options.archive,
        _get_naming_convention(options),
        every=options.every,
    ).awaitTermination()


def _rebuild(spark: SparkSession, options: Options) -> None:
    """Rebuild the store from the archive and the rate workbooks in the inboxes."""
    _print_summary(
        rebuild.rebuild(
            spark,
            options.archive,
            options.inbox,
            options.store,
            _get_naming_convention(options),
        ),
        options,
    )


def _index_reports(spark: SparkSession, options: Options) -> None:
    """Publish the index report tables (pages 0 to 3)."""
    _show_rows(
        reports.publish_index_reports(
            spark, options.store, options.output, options.growth
        ),
        options,
    )


def _sector_reports(spark: SparkSession, options: Options) -> None:
    """Publish the sector report tables (pages 4 to 6)."""
    _show_rows(
        reports.publish_sector_reports(spark, options.store, options.output), options
    )


def _export(spark: SparkSession, options: Options) -> None:
    """Export actuals, estimates and sectors in the legacy compact and wide formats."""
    source = Store(spark, options.store).current()
    output = Store(spark, options.output)
    source.require(ACTUALS.name, ESTIMATES.name, SECTORS.name)
    estimates_df = source.read(ESTIMATES)
    vintages = sorted(
        row.vintage for row in estimates_df.select("vintage").distinct().collect()
    )
    exchange.export_history(source.read(ACTUALS), output)
    exchange.export_vintages(estimates_df, output, vintages)
    exchange.export_sectors(source.read(SECTORS), output)


def _import(spark: SparkSession, options: Options) -> None:
    """Merge a Parquet table in one of the legacy formats into the store."""
    df = spark.read.parquet(options.path, mergeSchema=True)
    store = Store(spark, options.store)
    if options.table == ACTUALS.name:
        exchange.import_history(df, store)
    elif options.table == ESTIMATES.name:
        exchange.import_vintages(df, store)
    else:
        exchange.import_sectors(df, store, options.series)


def _export_stores(spark: SparkSession, options: Options) -> None:
    """Export each index to its own folder as a single-index store."""
    names = FileNames(*options.file_names), Sources(*options.source_keys)
    index_stores.export_stores(
        Store(spark, options.store).current(), options.output, *names
    )


def _import_stores(spark: SparkSession, options: Options) -> None:
    """Merge a folder of single-index stores, or just one with --index-id, into the store."""
    store = Store(spark, options.store)
    names = (FileNames(*options.file_names), Sources(*options.source_keys))
    version = index_stores.import_stores(
        options.source, store, options.index_id, options.index_series, *names
    )
    print(f"published version {version.number}")


def _restore(spark: SparkSession, options: Options) -> None:
    """Restore the backup or an earlier version as the current version."""
    print(
        f"published version {Store(spark, options.store).restore(options.version).number}"
    )


def _tables(spark: SparkSession, options: Options) -> None:
    """List the current table locations of a store or an output folder."""
    version = Store(spark, options.store).current()
    print(f"version {version.number}")
    for name in sorted(version.folders):
        print(name, *version.locations(name), sep="\t")


def _vintage(spark: SparkSession, options: Options) -> None:
    """Show the forecasts made in one quarter, each with its source workbook or release."""
    _show_rows(
        updates.read_vintage(Store(spark, options.store).current(), options.quarter),
        options,
    )


def _query(spark: SparkSession, options: Options) -> None:
    """Run a named query on a dataset."""
    result_df = queries.discover_queries()[options.name](spark, options.data)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        _show_rows(result_df, options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="yieldgap", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not name it"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="rows of a result to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[SparkSession, Options], None], *folders: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for folder in folders:
            subparser.add_argument(
                f"--{folder}", required=True, help=FOLDER_HELP[folder]
            )
        if "inbox" in folders:
            subparser.add_argument(
                "--earnings-prefix",
                default=DEFAULT_NAMING.earnings_prefix,
                help="starts earnings files' names",
            )
            subparser.add_argument(
                "--rate-workbook",
                default=DEFAULT_NAMING.rate_workbook,
                help="name of the rate workbooks",
            )
        return subparser

    refresh_parser = add_command("refresh", _refresh, "inbox", "store", "archive")
    for command_parser in (
        refresh_parser,
        add_command("weekly", _weekly, "inbox", "store", "archive", "output"),
    ):
        command_parser.add_argument(
            "--sources",
            nargs=2,
            metavar=("EARNINGS", "RATES"),
            help="where the data came from",
        )
    watch_parser = add_command("watch", _watch, "inbox", "store", "archive")
    watch_parser.add_argument(
        "--every", help="keep running and look this often, such as '1 hour'"
    )
    add_command("rebuild", _rebuild, "archive", "inbox", "store")
    index_reports_parser = add_command(
        "index-reports", _index_reports, "store", "output"
    )
    index_reports_parser.add_argument(
        "--growth",
        type=float,
        default=ANNUAL_PRICE_GROWTH,
        help="yearly growth of the price",
    )
    add_command("sector-reports", _sector_reports, "store", "output")
    add_command("export", _export, "store", "output")
    import_parser = add_command("import", _import, "store")
    import_parser.add_argument(
        "table", choices=[ACTUALS.name, ESTIMATES.name, SECTORS.name]
    )
    import_parser.add_argument("path", help="Parquet file or folder")
    import_parser.add_argument(
        "--series",
        nargs="+",
        help="the index and its sectors, if not spelt as in the columns",
    )
    import_stores_parser = add_command(
        "import-stores", _import_stores, "source", "store"
    )
    import_stores_parser.add_argument(
        "--index-id", help="the source is the store of this one index"
    )
    import_stores_parser.add_argument(
        "--index-series",
        default=INDEX_SERIES,
        help="what its panel calls the index itself",
    )
    for command_parser in (
        import_stores_parser,
        add_command("export-stores", _export_stores, "store", "output"),
    ):
        command_parser.add_argument(
            "--file-names",
            nargs=4,
            default=FileNames(),
            metavar=tuple(map(str.upper, FileNames._fields)),
        )
        command_parser.add_argument(
            "--source-keys",
            nargs=2,
            default=SOURCE_KEYS,
            help="what their manifests call the sources",
        )
    add_command("restore", _restore, "store").add_argument(
        "--version", type=int, help="default: the one before"
    )
    add_command("tables", _tables, "store")
    add_command("vintage", _vintage, "store").add_argument(
        "quarter", help="such as 2025-Q2"
    )
    query_parser = add_command("query", _query, "data")
    query_parser.add_argument(
        "name",
        choices=queries.discover_queries(),
        metavar="NAME",
        help="one of the queries below",
    )
    query_parser.add_argument(
        "--save", help="new folder for the whole result, as Parquet"
    )
    query_parser.epilog = "\n".join(
        f"{name:30} {query_fn.__doc__}"
        for name, query_fn in sorted(queries.discover_queries().items())
    )
    return parser


def _get_naming_convention(options: Options) -> NamingConvention:
    return NamingConvention(options.earnings_prefix, options.rate_workbook)


def _get_sources(options: Options) -> Sources | None:
    return options.sources and Sources(*options.sources)


def _print_summary(report: refresh.RefreshReport, options: Options) -> None:
    print(", ".join(f"{report.counts[status]} {status}" for status in FileStatus))
    if report.counts[FileStatus.REJECTED]:
        _show_rows(report.rejected_files(), options)
    if report.counts[FileStatus.HALTED]:
        _show_rows(report.skipped_indices(), options)


def _show_rows(df: DataFrame, options: Options) -> None:
    df.show(options.rows, truncate=False)
