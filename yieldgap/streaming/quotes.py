"""Streaming jobs that use real-rate quotes to update each open quarter's rate and each index's current premium."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from yieldgap.functions.periods import date_to_quarter_label
from yieldgap.functions.valuation import yield_and_premium
from yieldgap.operators import premium, releases
from yieldgap.schemas import (
    DATE,
    DOUBLE,
    FORECAST_RELEASES,
    LONG,
    RATES,
    STRING,
    double_fields,
    make_struct,
)
from yieldgap.sources.slices import PartitionSpec, Touched
from yieldgap.sources.store import ACTUALS_WITH_LINEAGE, Store, Table
from yieldgap.streaming.commit import BatchContext, commit_batches, quarantine
from yieldgap.streaming.rated_quarters import (
    ACCEPTS_QUOTES_CONDITION,
    append_to_quote_log,
    build_seed_rates,
    write_quarters_with_rates,
)

# Field order matters: the leading fields of each determine which record is the latest.
FORECAST_FIELDS = dict(
    file_date=DATE, release_id=LONG, as_of=DATE, price=DOUBLE, fwd_op_eps=DOUBLE
)
QUOTE_FIELDS = dict(rate_date=DATE, quote_id=LONG, real_int_rate=DOUBLE)

UNDATED_QUOTES = Table("undated_quotes", RATES)
CURRENT_PREMIUM = Table(
    "current_premium",
    make_struct(
        index_id=STRING,
        **FORECAST_FIELDS,
        **QUOTE_FIELDS,
        **double_fields("earnings_yield", "equity_premium"),
    ),
    PartitionSpec(),
)


def follow_rates(
    store: Store, quotes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update each open quarter in ``actuals`` with its latest quote.

    Finalized quarters ignore quotes that arrived after their earnings.
    """
    steps = [
        apply_quotes,
        quarantine(UNDATED_QUOTES, lambda df: df.filter("rate_date IS NULL")),
    ]
    return commit_batches(quotes, store, "rates", steps, every=every)


def follow_premium(
    store: Store,
    forecast_releases: DataFrame,
    quotes: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each index's latest release, latest quote and resulting premium in :data:`CURRENT_PREMIUM`.

    Only the latest record on each side matters, so the streams are unioned rather than joined and no state accumulates.
    """
    combined_stream = forecast_releases.unionByName(quotes, allowMissingColumns=True)
    return commit_batches(
        combined_stream, store, "premium", [_update_premium], every=every
    )


def apply_quotes(batch: BatchContext) -> None:
    """Log a batch's quotes and rewrite the partitions where a quoted quarter still accepts quotes."""
    draft = batch.draft
    quotes = batch.rows.filter("rate_date IS NOT NULL").withColumn(
        "yr_qtr", date_to_quarter_label("rate_date")
    )
    scope = Touched.by(quotes, "yr_qtr")
    eligible = batch.keep(
        scope.within(
            draft.read(ACTUALS_WITH_LINEAGE, scope).filter(ACCEPTS_QUOTES_CONDITION)
        )
    )
    append_to_quote_log(
        draft,
        quotes.unionByName(build_seed_rates(eligible, draft), allowMissingColumns=True),
        scope,
    )
    if update_scope := Touched.by(eligible, "yr_qtr"):
        write_quarters_with_rates(
            draft,
            draft.read(ACTUALS_WITH_LINEAGE, update_scope),
            eligible,
            update_scope,
        )


def _update_premium(batch: BatchContext) -> None:
    valid_releases = releases.filter_valid_forecasts(
        batch.rows.select(*FORECAST_RELEASES.names)
    )
    forecasts = premium.compute_release_forward_eps(
        releases.get_latest_releases(valid_releases)
    )
    quotes = batch.rows.filter("rate_date IS NOT NULL").select(
        "index_id", *QUOTE_FIELDS
    )
    scope = Touched.by(batch.rows)
    latest = (
        batch.draft.read(CURRENT_PREMIUM, scope)
        .unionByName(forecasts, allowMissingColumns=True)
        .unionByName(quotes, allowMissingColumns=True)
        .groupBy("index_id")
        .agg(
            F.max(struct(*FORECAST_FIELDS)).alias("outlook"),
            F.max(struct(*QUOTE_FIELDS)).alias("quote"),
        )
        .select("index_id", "outlook.*", "quote.*")
    )
    batch.draft.write(
        CURRENT_PREMIUM,
        latest.select("*", *yield_and_premium(col("fwd_op_eps"))),
        scope,
    )
