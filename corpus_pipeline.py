"""Turn raw documents into packed training sequences: filter, deduplicate, decontaminate, pseudonymize, pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the dataset directory, and processes the full output
of the previous stage. Every stage but the last preserves its input columns, regardless of their names. Null text is
treated as empty, long text is never truncated, rows with a null ID are processed normally, and empty input produces
empty output.

Set ``spark.yieldgap.pseudonyms.secret``. If it is unset, the pipeline warns and falls back to a publicly known key,
which provides no protection.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from yieldgap.llm import decontamination, pseudonyms, quality, queries, simhash
from yieldgap.sources.scratch import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the production quality policy. Null or empty text never passes."""
    return quality.filter_by_policy(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per SimHash group, the one with the lowest ID, even if that row is duplicated."""
    return simhash.keep_one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every document that quotes the benchmark, since the text around a question often reveals its answer."""
    return decontamination.filter_uncontaminated(
        docs, queries.read(spark, sf_dir, "benchmark")
    )


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pseudonymize PII in every row and recompute ``n_chars``, since a pseudonymized date may be longer."""
    pseudonymized_df = pseudonyms.pseudonymize(docs, queries.get_pseudonym_key(spark))
    return pseudonymized_df.withColumns(
        {
            name: length("text").cast(dtype)
            for name, dtype in docs.dtypes
            if name == "n_chars"
        }
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return the document chunks with their token IDs."""
    return queries.pack_with_checksums(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("pii_pseudonyms", pseudonymize),
    ("retrieval_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the dataset's ``documents`` table, materializing each output as Parquet."""
    docs = queries.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
