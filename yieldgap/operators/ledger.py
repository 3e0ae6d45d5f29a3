"""Track workbooks by file name: arrivals, seen files, and the file used for each quarter.

``manifests`` is the output of :func:`yieldgap.sources.manifests.parse_manifests`. File recency is determined
by the date in the file name, with ties broken by the name itself. Arrival time never affects recency.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    datediff,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    row_number,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)

from yieldgap.functions.parsing import file_date
from yieldgap.functions.periods import date_to_quarter_label, utc_date
from yieldgap.layout import DEFAULT_NAMING, NamingConvention
from yieldgap.operators.skew import top_row_per_key
from yieldgap.schemas import FILE_KEY, MANIFEST_BODY, QUARTER_KEY

RECENCY_KEY_EXPR = "struct(file_date, file_name)"
# A manifest's used files, as structs with the same schema as RECENCY_KEY_EXPR.
USED_FILES_EXPR = "transform(prev_used_files, used -> struct(try_cast(used.date AS DATE) AS file_date, used.file AS file_name))"
LATEST_USED_FILE_EXPR = f"array_max({USED_FILES_EXPR})"
# The used files as structs that sort by quarter first, then by recency.
USED_ENTRIES_EXPR = (
    "transform(prev_used_files, used -> struct(used.yr_qtr, used.date, used.file))"
)
REFRESH_INTERVAL_DAYS = 7


class Sources(NamedTuple):
    """The data sources of the earnings workbooks and the rates."""

    earnings: str
    rates: str


# The keys of a manifest's sources map.
SOURCE_KEYS = Sources(*Sources._fields)


def with_file_date(files: DataFrame) -> DataFrame:
    """Add ``file_date`` and ``yr_qtr``, parsed from the file name. Both are null if the name has no date."""
    return files.withColumn("file_date", file_date()).withColumn(
        "yr_qtr", date_to_quarter_label("file_date")
    )


def filter_earnings_arrivals(
    arrivals: DataFrame, naming: NamingConvention = DEFAULT_NAMING
) -> DataFrame:
    """Return all earnings file arrivals with their dates, including duplicates. Supports streaming input."""
    return with_file_date(
        arrivals.filter(naming.is_earnings()).select(*FILE_KEY, "arrived_at")
    )


def deduplicate_arrivals(
    arrivals: DataFrame, naming: NamingConvention = DEFAULT_NAMING
) -> DataFrame:
    """Return one row per earnings file in the arrival log, with its dates and delivery count."""
    return with_file_date(
        arrivals.filter(naming.is_earnings())
        .groupBy(*FILE_KEY)
        .agg(
            F.min("arrived_at").alias("first_arrived_at"),
            count_distinct("arrival_id").alias("drops"),
        )
    )


def seen_files(manifests: DataFrame) -> DataFrame:
    """Return the file names that the manifests list as seen."""
    return manifests.selectExpr(
        "index_id", "explode(array_distinct(prev_files)) AS file_name"
    )


def used_files(manifests: DataFrame) -> DataFrame:
    """Return the files that the manifests list as used, with their dates and quarters."""
    return manifests.selectExpr("index_id", f"inline({USED_FILES_EXPR})").withColumn(
        "yr_qtr", date_to_quarter_label("file_date")
    )


def summarize_manifests(manifests: DataFrame) -> DataFrame:
    """Return each manifest's ``parses`` flag and the date and name of its ``newest_used`` file."""
    return manifests.selectExpr(
        "index_id", "parses", f"{LATEST_USED_FILE_EXPR} AS newest_used"
    )


def manifest_ledger(seen: DataFrame, manifests: DataFrame) -> DataFrame:
    """Return every seen file with its dates and its ``used`` and ``is_latest`` flags."""
    names_expr = (
        "array_union(coalesce(prev_used_files.file, array()), array(latest_used_file))"
    )
    flags = manifests.selectExpr(
        "index_id",
        "prev_used_files",
        "latest_used_file",
        f"explode({names_expr}) AS file_name",
    )
    flags = flags.selectExpr(
        *FILE_KEY,
        "array_contains(prev_used_files.file, file_name) AS used",
        "file_name = latest_used_file AS is_latest",
    )
    return with_file_date(seen).join(flags, FILE_KEY, "left").fillna(False)


def find_unseen_files(files: DataFrame, manifests: DataFrame) -> DataFrame:
    """Return the files not listed in a manifest, each with the ``newest_used`` file of its index.

    If an index has no manifest, all its files are unseen. An index with a corrupt manifest is excluded,
    because its seen files cannot be determined.
    """
    unseen = files.join(seen_files(manifests), FILE_KEY, "left_anti").join(
        summarize_manifests(manifests), "index_id", "left"
    )
    return unseen.filter("parses IS NOT FALSE").drop("parses")


def get_latest_file_per_quarter(files: DataFrame) -> DataFrame:
    """Return the latest dated file for each index and quarter."""
    latest = top_row_per_key(
        files.select(*QUARTER_KEY, "file_name", "file_date"),
        QUARTER_KEY,
        "file_date",
        "file_name",
    )
    # Filtering first would make Spark parse every file name twice.
    return latest.filter("file_date IS NOT NULL")


def get_recent_quarter_files(files: DataFrame, num_quarters: int = 4) -> DataFrame:
    """Return the latest file in each of an index's most recent quarters, ranked by ``recency`` from 1."""
    recency = row_number().over(Window.partitionBy("index_id").orderBy(desc("yr_qtr")))
    return (
        get_latest_file_per_quarter(files)
        .withColumn("recency", recency)
        .filter(f"recency <= {num_quarters}")
    )


def find_superseding_files(candidates: DataFrame, manifests: DataFrame) -> DataFrame:
    """Return the dated candidates that are newer than all other candidates and used files in their quarter.

    Each row includes the used file it supersedes (``replaces``), the number of ``candidates`` in its quarter,
    and whether it is the latest file of its index (``is_newest``).
    """
    quarters = (
        candidates.selectExpr(*FILE_KEY, "file_date", "yr_qtr", "true AS is_new")
        .unionByName(used_files(manifests).withColumn("is_new", lit(False)))
        .groupBy(*QUARTER_KEY)
        .agg(
            expr(f"max(if(is_new, {RECENCY_KEY_EXPR}, NULL)) AS challenger"),
            expr(f"max(if(is_new, NULL, {RECENCY_KEY_EXPR})) AS holder"),
            expr("count_if(is_new) AS candidates"),
        )
        .selectExpr(
            "*", "yr_qtr = max(yr_qtr) OVER (PARTITION BY index_id) AS is_newest"
        )
    )
    return quarters.filter(
        "challenger.file_date IS NOT NULL AND (holder IS NULL OR challenger > holder)"
    ).selectExpr(
        *QUARTER_KEY,
        "challenger.file_name",
        "challenger.file_date",
        "holder.file_name AS replaces",
        "candidates",
        "is_newest",
    )


def update_manifests(
    manifests: DataFrame,
    new_files: DataFrame,
    rewrite_all: bool = False,
    sources: Sources | None = None,
) -> DataFrame:
    """Return the updated ``body`` of each manifest with ``new_files``, or of all valid ones if ``rewrite_all`` is set.

    All new files are marked as seen, and each quarter's latest ``usable`` file may be marked as used. If given, ``sources``
    is recorded for indices that use a new file. A manifest lists all file names of its index, so they must fit in one task.
    """
    joined = manifests.join(
        _aggregate_new_files(new_files), "index_id", "full" if rewrite_all else "right"
    )
    merged = joined.filter("parses IS NOT FALSE").selectExpr(
        "index_id",
        "entries.file AS offered",
        "coalesce(sources, map('earnings', '', 'rates', '')) AS sources",
        f"{_descending_union('prev_files', 'names')} AS prev_files",
        f"{_descending_union(USED_ENTRIES_EXPR, 'entries')} AS entries",
    )
    updated = _with_used_files(merged)
    if sources:
        new_sources = when(
            arrays_overlap("prev_used_files.file", "offered"),
            _source_map(SOURCE_KEYS, sources),
        )
        updated = updated.withColumn("sources", new_sources.otherwise(col("sources")))
    return updated.select("index_id", _manifest_to_json().alias("body"))


def rename_sources(
    manifests: DataFrame, old_keys: Sources, new_keys: Sources
) -> DataFrame:
    """Rename the two source keys in both ``sources`` and ``body``. Corrupt manifests are left unchanged."""
    if old_keys == new_keys:
        return manifests
    values = (
        coalesce(try_element_at("sources", lit(key)), lit("")) for key in old_keys
    )
    renamed = manifests.withColumn(
        "sources", when(col("parses"), _source_map(new_keys, values))
    )
    return renamed.withColumn(
        "body", when(col("parses"), _manifest_to_json()).otherwise(col("body"))
    )


def merge_manifests(live: DataFrame, old: DataFrame) -> DataFrame:
    """Return the merged ``body`` for each index whose old manifest adds anything to the live one.

    Seen and used files are unioned, and empty sources are filled from the old manifest. If the live manifest is missing
    or corrupt, the old one is copied unchanged, but a corrupt old manifest never overwrites an existing one.
    """
    live_structs = live.selectExpr(
        "index_id",
        f"struct(parses, sources, prev_files, {USED_ENTRIES_EXPR} AS entries) AS live",
    )
    joined = old.join(live_structs, "index_id", "left")
    copied = joined.filter("live IS NULL OR parses AND NOT live.parses").select(
        "index_id", "body"
    )

    source_values = (
        expr(f"coalesce(nullif(live.sources['{key}'], ''), sources['{key}'], '')")
        for key in SOURCE_KEYS
    )
    merged = joined.filter("parses AND live.parses").select(
        "index_id",
        "live",
        _source_map(SOURCE_KEYS, source_values).alias("sources"),
        expr(f"{_descending_union('live.prev_files', 'prev_files')} AS prev_files"),
        expr(f"{_descending_union('live.entries', USED_ENTRIES_EXPR)} AS entries"),
    )
    change_conditions = (
        "size(array_except(prev_files, coalesce(live.prev_files, array()))) > 0",
        "size(array_except(prev_used_files.file, coalesce(live.entries.file, array()))) > 0",
        *(
            f"sources['{key}'] != coalesce(live.sources['{key}'], '')"
            for key in SOURCE_KEYS
        ),
    )
    return copied.union(
        _with_used_files(merged)
        .filter(" OR ".join(change_conditions))
        .select("index_id", _manifest_to_json())
    )


def summarize_quarterly_deliveries(files: DataFrame) -> DataFrame:
    """Return each quarter's file count, latest file, and count of files that missed the refresh after their date."""
    is_late = (
        datediff(utc_date("first_arrived_at"), "file_date") > REFRESH_INTERVAL_DAYS
    )
    return files.groupBy(*QUARTER_KEY).agg(
        count("*").alias("files"),
        expr(f"max({RECENCY_KEY_EXPR}).file_name AS newest_file"),
        F.max("file_date").alias("file_date"),
        count_if(is_late).alias("late_files"),
    )


def estimate_distinct_deliveries(
    arrivals: DataFrame, naming: NamingConvention = DEFAULT_NAMING, precision: int = 14
) -> DataFrame:
    """Estimate the number of distinct indices and earnings files per UTC quarter, per year and overall.

    The log is scanned once to build quarterly HyperLogLog sketches, which are then merged. At the default
    precision their standard error is 0.8%.
    """
    quarterly_sketches = (
        arrivals.filter(naming.is_earnings())
        .groupBy(date_to_quarter_label(utc_date("arrived_at")).alias("quarter"))
        .agg(
            hll_sketch_agg(xxhash64("index_id"), precision).alias("indices"),
            hll_sketch_agg(xxhash64(*FILE_KEY), precision).alias("files"),
            F.max("arrived_at").alias("arrived_at"),
        )
    )
    return (
        quarterly_sketches.selectExpr(
            "*", "explode(array(quarter, left(quarter, 4), 'all')) AS period"
        )
        .groupBy("period")
        .agg(
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in ("indices", "files")
            ),
            F.max("arrived_at").alias("last_arrived_at"),
        )
    )


def _aggregate_new_files(new_files: DataFrame) -> DataFrame:
    """Collect, per index, all new file ``names`` and the ``entries`` for each quarter's latest usable file."""
    entry_expr = "struct(yr_qtr, string(file_date) AS date, file_name AS file)"
    return (
        new_files.groupBy(*QUARTER_KEY)
        .agg(
            expr("collect_list(file_name) AS names"),
            expr(
                f"max(if(usable AND file_date IS NOT NULL, {entry_expr}, NULL)) AS entry"
            ),
        )
        .groupBy("index_id")
        .agg(
            expr("flatten(collect_list(names)) AS names"),
            expr("collect_list(entry) AS entries"),
        )
    )


def _with_used_files(manifests: DataFrame) -> DataFrame:
    """Derive the used-file columns from ``entries`` (sorted descending), keeping the first entry per quarter."""
    latest_entries_expr = "filter(entries, (entry, i) -> entry.yr_qtr IS DISTINCT FROM get(entries, i - 1).yr_qtr)"
    return manifests.selectExpr(
        "*",
        f"transform({latest_entries_expr}, entry -> struct(entry.yr_qtr, entry.file, entry.date)) AS prev_used_files",
        "coalesce(get(entries, 0).file, '') AS latest_used_file",
    )


def _manifest_to_json() -> Column:
    return to_json(struct(*MANIFEST_BODY.names), {"pretty": "true"})


def _source_map(keys: Sources, values: Iterable[Column | str]) -> Column:
    return create_map(*(lit(item) for pair in zip(keys, values) for item in pair))


def _descending_union(old: str, new: str) -> str:
    return f"sort_array(array_union(coalesce({old}, array()), coalesce({new}, array())), false)"
