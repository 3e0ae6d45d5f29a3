"""Queries that run each text operator with its production parameters, as functions of ``(spark, data_dir)``.

The dataset has the tables ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html),
``benchmark`` (item_id, text) and ``labels`` (doc_id, toxic). When an operator's output is as large as its input,
the query returns counts and digests instead. ``sql/<name>.sql`` holds the DuckDB equivalent, if expressible in SQL.
"""

import os
import re
import warnings
from datetime import UTC, datetime
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    format_string,
    length,
    sha2,
    size,
)

from yieldgap.llm import (
    decontamination,
    packing,
    pseudonyms,
    quality,
    repeats,
    resampling,
    simhash,
    spans,
    templates,
    toxicity,
    warc,
)
from yieldgap.llm.frames import expand_struct
from yieldgap.llm.pre_tokens import load_vocabulary
from yieldgap.llm.token_counts import count_tokens
from yieldgap.llm.tokenizing import Encoder
from yieldgap.sources.dataset import table_path
from yieldgap.sources.scratch import new_scratch_location

# Spark redacts configs with "secret" in their name from its logs. The trial key is public and provides no security.
KEY_SETTING = "spark.yieldgap.pseudonyms.secret"
TRIAL_KEY = "trial key"
VOCABULARY, END_ID = "word_bpe_49k.json", 2
COUNTED_VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 512


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def load_duckdb_sql(name: str) -> str:
    """Load a query's SQL, including the dependency named in its ``-- uses:`` line as a CTE."""
    sql = (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
    if dependency := re.search(r"^-- uses: (\w+)$", sql, re.MULTILINE):
        return f"WITH {dependency[1]} AS (\n{load_duckdb_sql(dependency[1])})\nSELECT * FROM (\n{sql})"
    return sql


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the key from the session config, falling back to the trial key with a warning."""
    if key := spark.conf.get(KEY_SETTING, None):
        return key
    warnings.warn(
        f"{KEY_SETTING} is not set: ANYONE CAN REVERSE pseudonyms made with the trial key",
        stacklevel=2,
    )
    return TRIAL_KEY


def pack_with_checksums(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents with the production vocabulary (from ``$TOKENIZER_DIR`` by default) and checksum each chunk."""
    encoder = Encoder(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY), END_ID
    )
    chunks = packing.pack_documents(documents, encoder).withColumn(
        "ids_crc32", crc32("ids")
    )
    return chunks.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate substrings of at least 200 bytes, and hash the remaining bytes."""
    return repeats.remove_duplicate_substrings(
        read(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        spans.total_length(col("spans")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def retrieval_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in packed sequences of 4,096 tokens."""
    return pack_with_checksums(read(spark, data_dir, "documents")).drop("ids")


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    texts = templates.extract_main_text(read(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive in shared storage, then read back each URL's records via the index."""
    pages = read(spark, data_dir, "pages")
    archive_path = new_scratch_location(spark, "archive")
    warc.write_archive(pages, archive_path, datetime.now(UTC))
    return warc.fetch_records(pages, archive_path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's expected severity from 0 to 3. The labels are binary, so severity grades are derived."""
    documents = read(spark, data_dir, "documents")
    binary_labels = read(spark, data_dir, "labels").select(
        "doc_id", col("toxic").alias("grade")
    )
    model = toxicity.fit_severity(
        toxicity.derive_grades_from_flags(
            toxicity.draw_sample(documents, binary_labels)
        )
    )
    return toxicity.score_severity(documents, model)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failed rules and results under the base and production policies."""
    results = quality.apply_policy(
        quality.compute_quality_signals(read(spark, data_dir, "documents"))
    )
    results = results.withColumn(
        "base_failed", ~quality.BASE_POLICY.keeps(col("failed_bits"))
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return results.select(
        *leading_cols, *(name for name in results.columns if name not in leading_cols)
    )


def quality_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write quality signals for all documents, then compute each policy's rule ablations from the signals alone."""
    signals_path = new_scratch_location(spark, "ledger")
    quality.write_quality_signals(read(spark, data_dir, "documents"), signals_path)
    return quality.compute_rule_ablations(
        quality.read_quality_signals(spark, signals_path)
    )


def pii_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text and the kinds of PII replaced."""
    replaced = pseudonyms.replace_pii(col("text"), get_pseudonym_key(spark))
    pseudonymized = read(spark, data_dir, "documents").select(
        "doc_id", expand_struct(replaced)
    )
    return pseudonymized.withColumn("n_replaced", size("kinds").cast("long"))


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the minimum ID in its near-duplicate cluster."""
    clusters = simhash.find_near_duplicates(read(spark, data_dir, "documents"))
    return clusters.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contaminated word and span counts, and a digest of the matching benchmark item IDs."""
    contamination = decontamination.find_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        size("spans").cast("long").alias("n_spans"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's length in bytes and byte-level tokens, and whether it exceeds 512 tokens."""
    vocabulary = load_vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], COUNTED_VOCABULARY)
    )
    counts = count_tokens(read(spark, data_dir, "documents"), vocabulary)
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each document by its similarity to the benchmark, and rank the 10% sampled by that weight."""
    return resampling.resample(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
