"""Queries that replay a dataset through the streaming jobs.

Rows are delivered in batches in their original arrival order. After each batch, the job resumes from its
checkpoint, processes all available data and stops, as a scheduled run would.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from yieldgap.operators import index_pages
from yieldgap.operators.merge import IS_OPEN_QUARTER
from yieldgap.plans import feeds, updates
from yieldgap.plans.rebuild import summarize_store
from yieldgap.schemas import LONG, QUARTER_KEY
from yieldgap.sources.dataset import SCHEMAS, Sandbox, by_arrival
from yieldgap.sources.inbox import write_to_inbox
from yieldgap.sources.store import ACTUALS, ESTIMATES, ACTUALS_WITH_LINEAGE, Version
from yieldgap.streaming import all_feeds, arrivals, quotes, releases, workbooks
from yieldgap.streaming.commit import read_feed

NUM_DELIVERIES = 3


def stream_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the store for each batch of incoming workbooks, then summarize its contents per index."""
    sandbox = Sandbox(spark, data_dir).stocked_with(
        "manifests", "actuals", "estimates", "sectors"
    )
    return summarize_store(_replay_workbooks(sandbox, workbooks.follow_inbox))


def stream_new_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record each new earnings workbook once, with its size, its dates and whether it is readable."""
    sandbox = Sandbox(spark, data_dir).stocked_with("manifests")
    return (
        _replay_workbooks(sandbox, workbooks.record_new_workbooks)
        .read(workbooks.NEW_WORKBOOKS)
        .drop("path")
    )


def stream_latest_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each quarter's latest forecasts from a stream of releases."""
    final_version = _replay_feeds(
        Sandbox(spark, data_dir), releases.follow_vintages, "forecast_releases"
    )
    return final_version.read(ESTIMATES.plus(release_id=LONG))


def stream_vintage_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vintage's source release after a batch backfill followed by a streaming replay of the full feed."""
    sandbox = Sandbox(spark, data_dir).stocked_with("estimates")
    feeds.load_vintages(
        sandbox.store, by_arrival(sandbox.read("forecast_releases"), 2)[0]
    )
    return updates.read_vintage_sources(
        _replay_feeds(sandbox, releases.follow_vintages, "forecast_releases")
    ).drop("source_file")


def stream_actuals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert actuals from a stream of releases, finalizing each quarter when its earnings are first published."""
    sandbox = Sandbox(spark, data_dir).stocked_with("actuals")
    final_version = _replay_feeds(sandbox, releases.follow_history, "history_releases")
    return final_version.read(ACTUALS.plus(release_id=LONG)).drop("real_int_rate")


def stream_quarter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each open quarter's real rate from a stream of quotes and corrections."""
    final_version = _replay_feeds(
        Sandbox(spark, data_dir).stocked_with("actuals"), quotes.follow_rates, "rates"
    )
    return (
        final_version.read(ACTUALS_WITH_LINEAGE)
        .filter(IS_OPEN_QUARTER)
        .select(*QUARTER_KEY, "quote_id", "rate_date", "real_int_rate")
    )


def stream_forward_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each index's current forward premium from the release and quote streams."""
    final_version = _replay_feeds(
        Sandbox(spark, data_dir), quotes.follow_premium, "forecast_releases", "rates"
    )
    premiums_df = final_version.read(quotes.CURRENT_PREMIUM).filter(
        "release_id IS NOT NULL"
    )
    return premiums_df.drop("file_date", "price", "fwd_op_eps", "quote_id")


def stream_shared_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the history, forecast and rate feeds into one store and return quarterly earnings, rates and premiums."""
    sandbox = Sandbox(spark, data_dir).stocked_with("actuals", "estimates")
    final_version = _replay_feeds(
        sandbox,
        all_feeds.follow_feeds,
        "history_releases",
        "forecast_releases",
        "rates",
    )
    quarters_df = final_version.read(ACTUALS_WITH_LINEAGE).select(
        *QUARTER_KEY, "release_id", "op_eps", "real_int_rate"
    )
    return quarters_df.join(
        index_pages.premiums(
            final_version.read(ACTUALS), final_version.read(ESTIMATES)
        ),
        QUARTER_KEY,
        "left",
    )


def stream_file_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each quarter's deliveries, latest file and late files from the stream of file arrivals."""
    final_version = _replay_feeds(
        Sandbox(spark, data_dir), arrivals.follow_arrivals, "file_arrivals"
    )
    return final_version.read(arrivals.DELIVERY_LEDGER)


def _replay_feeds(
    sandbox: Sandbox, start: Callable[..., StreamingQuery], *tables: str
) -> Version:
    feed_dirs = {table: f"{sandbox.root}/feeds/{table}" for table in tables}
    for batch_dfs in zip(
        *(by_arrival(sandbox.read(table), NUM_DELIVERIES) for table in tables)
    ):
        for table, batch_df in zip(tables, batch_dfs):
            batch_df.write.mode("append").parquet(feed_dirs[table])
        streams = (
            read_feed(sandbox.spark, feed_dirs[table], SCHEMAS[table])
            for table in tables
        )
        start(sandbox.store, *streams).awaitTermination()
    return sandbox.store.current()


def _replay_workbooks(
    sandbox: Sandbox, start: Callable[..., StreamingQuery]
) -> Version:
    for batch_df in by_arrival(sandbox.read("workbooks"), NUM_DELIVERIES):
        write_to_inbox(batch_df, sandbox.inbox)
        start(sandbox.store, sandbox.inbox, sandbox.archive).awaitTermination()
    return sandbox.store.current()
