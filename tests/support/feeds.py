"""Helpers for building synthetic releases and quotes and streaming them into a test store."""

from collections.abc import Callable, Iterable
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tests.support.frames import make_df
from tests.support.site import Site
from tests.support.workbooks import quarter_end
from yieldgap.schemas import FORECAST_RELEASES, HISTORY_RELEASES, MEASURES, RATES
from yieldgap.sources.slices import Slice
from yieldgap.sources.store import Version
from yieldgap.streaming.commit import read_feed

QUARTER_END = date(2025, 6, 30)


def utc_midnight(day: date) -> datetime:
    return datetime(day.year, day.month, day.day, tzinfo=UTC)


def forecasts(
    spark: SparkSession, day: date, eps: float, index_ids: Iterable[str] = "a"
) -> DataFrame:
    entries = [
        dict.fromkeys(MEASURES, eps) | {"target_date": quarter_end(day, n)}
        for n in range(4)
    ]
    metadata = dict(
        release_id=day.toordinal(),
        file_date=day,
        as_of=day,
        arrived_at=utc_midnight(day),
    )
    return make_df(
        spark,
        FORECAST_RELEASES,
        "index_id",
        zip(index_ids),
        forecasts=entries,
        **metadata
    )


def history(
    spark: SparkSession,
    day: date,
    index_ids: Iterable[str] = "a",
    quarter_ends=(QUARTER_END,),
    **metrics
) -> DataFrame:
    entries = [
        dict(price_date=end_date, price=100.0) | metrics for end_date in quarter_ends
    ]
    metadata = dict(
        release_id=day.toordinal(), file_date=day, arrived_at=utc_midnight(day)
    )
    return make_df(
        spark,
        HISTORY_RELEASES,
        "index_id",
        zip(index_ids),
        quarter_rows=entries,
        **metadata
    )


def quotes(spark: SparkSession, *rows: tuple) -> DataFrame:
    return make_df(spark, RATES, "quote_id rate_date real_int_rate arrived_at", rows)


def create_feed_stream(site: Site, feed_name: str, df: DataFrame) -> DataFrame:
    """Append rows to a feed directory and return a streaming DataFrame that reads from it."""
    feed_dir = str(site.root / feed_name)
    df.write.mode("append").parquet(feed_dir)
    return read_feed(site.spark, feed_dir, df.schema)


def run_stream(site: Site, start_query: Callable, df: DataFrame) -> None:
    start_query(
        site.store, create_feed_stream(site, start_query.__name__, df)
    ).awaitTermination()


def get_rewritten_slices(
    before: Version, after: Version, table_name: str
) -> set[Slice]:
    """Return the slices of a table whose directories differ between two versions."""
    return set(
        map(
            Slice.in_folder,
            set(before.folders[table_name]) ^ set(after.folders[table_name]),
        )
    )
