"""Process the history, forecast and rate feeds as one stream, since a store supports only one writer at a time."""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from yieldgap.operators.releases import invalid_forecasts, invalid_history
from yieldgap.plans.feeds import INVALID_FORECASTS, INVALID_HISTORY
from yieldgap.sources.store import Store
from yieldgap.streaming.commit import (
    BatchContext,
    BatchStep,
    commit_batches,
    quarantine,
)
from yieldgap.streaming.quotes import UNDATED_QUOTES, apply_quotes
from yieldgap.streaming.releases import replace_vintages, upsert_quarters


def follow_feeds(
    store: Store,
    history_releases: DataFrame,
    forecast_releases: DataFrame,
    quotes: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that updates ``actuals``, including rates, and ``estimates`` together in one version per batch."""
    feeds = {
        "history": history_releases,
        "forecasts": forecast_releases,
        "quotes": quotes,
    }

    def bind_to_feed(feed: str, step: BatchStep) -> BatchStep:
        columns = feeds[feed].columns
        return lambda batch: step(
            replace(batch, rows=batch.rows.filter(col("feed") == feed).select(columns))
        )

    def update_quarters(batch: BatchContext) -> None:
        bind_to_feed("history", upsert_quarters)(batch)
        bind_to_feed("quotes", apply_quotes)(batch)

    steps = [
        update_quarters,
        bind_to_feed("forecasts", replace_vintages),
        bind_to_feed("history", quarantine(INVALID_HISTORY, invalid_history)),
        bind_to_feed("forecasts", quarantine(INVALID_FORECASTS, invalid_forecasts)),
        bind_to_feed(
            "quotes",
            quarantine(UNDATED_QUOTES, lambda df: df.filter("rate_date IS NULL")),
        ),
    ]
    tagged_streams = (df.withColumn("feed", lit(feed)) for feed, df in feeds.items())
    combined_stream = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_streams
    )
    return commit_batches(combined_stream, store, "feeds", steps, every=every)
