"""Helpers that build small synthetic DataFrames for testing the text operators."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string"
PAGE_SCHEMA = "page_id long, url string, html string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "count",
    "size",
    "kept",
    "fingerprint",
    "component_id",
    "spans",
    "owner",
    "ids",
    "ticket",
    "host",
    "template",
    "key",
    "content",
    "n_words",
    "failed_bits",
    "grade",
    "start",
    "end",
    "offset",
    "stays",
    "n_turns",
    "with.dot",
)


def table(
    spark: SparkSession, schema_ddl: str, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a repartitioned DataFrame from ``rows``, with extra columns to expose column name collisions."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )
    extra_columns = {
        name: lit("extra") for name in CONFLICTING_COLUMNS if name not in schema.names
    }
    return (
        spark.createDataFrame(arrow_table, schema)
        .withColumns(extra_columns)
        .repartition(partitions)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, DOCUMENT_SCHEMA, enumerate(texts))


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def prose(seed: int, n_words: int) -> str:
    """Generate sentences of random words. Different seeds produce texts with no phrases in common."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("abcdefghijklmnopé", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )
    return (
        " ".join(word + "." * (i % 11 == 10) for i, word in enumerate(words)).rstrip(
            "."
        )
        + "."
    )


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return bool(re.search("EvalPython|InPandas|InArrow", plan))
