"""Sector mixes: each sector's share of an index's positive operating earnings over its full history."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    expr,
    row_number,
    sort_array,
    struct,
    zeroifnull,
)

from yieldgap.operators.sector_pages import filter_reported_sectors
from yieldgap.operators.skew import ChunkedWindow
from yieldgap.sources.scratch import materialize, new_scratch_location

# Mixes that match to this many decimal places are treated as equal.
MIX_DECIMALS = 12


def sector_mixes(sectors: DataFrame) -> DataFrame:
    """Compute each index's ``mix``, omitting indices and sectors with no positive earnings."""
    return (
        filter_reported_sectors(sectors)
        .filter("op_eps > 0")
        .groupBy("index_id", "sector")
        .agg(F.sum("op_eps").alias("total"))
        .groupBy("index_id")
        .agg(
            expr(
                "map_from_entries(sort_array(collect_list(struct(sector, total)))) AS totals"
            )
        )
        .selectExpr(
            "*",
            "aggregate(map_values(totals), 0D, (sum, total) -> sum + total) AS whole",
        )
        .selectExpr(
            "index_id",
            "transform_values(totals, (sector, total) -> total / whole) AS mix",
        )
    )


def with_feature_vectors(mixes: DataFrame) -> DataFrame:
    """Add a sparse ``features`` vector with one dimension per distinct sector. ``mixes`` must be materialized."""
    entries = mixes.selectExpr("index_id", "explode(mix) AS (sector, share)")
    chunks = ChunkedWindow([], ["sector"])
    vocabulary = chunks.carry(
        chunks.split(entries.select("sector").distinct()),
        earlier=F.sum(count("*")).over(chunks.earlier),
        axes=F.sum(count("*")).over(chunks.group),
    )
    axis = zeroifnull("earlier") + row_number().over(chunks.within) - 1
    indexed = entries.join(
        materialize(
            vocabulary.select("sector", "axes", axis.cast("int").alias("axis"))
        ),
        "sector",
    )
    grouped = indexed.groupBy("index_id", "axes").agg(
        sort_array(collect_list(struct("axis", "sector", "share"))).alias("parts")
    )
    shares_sql = f"transform(parts.share, share -> round(share, {MIX_DECIMALS}))"
    vector_sql = f"struct(0Y AS type, int(axes) AS size, parts.axis AS indices, {shares_sql} AS values) AS features"
    points = grouped.selectExpr(
        "index_id", "map_from_arrays(parts.sector, parts.share) AS mix", vector_sql
    )
    # Spark has no function to build a sparse vector, so write a matching struct and read it back as a VectorUDT.
    location = new_scratch_location(mixes.sparkSession, "vectors")
    points.write.parquet(location)
    return mixes.sparkSession.read.schema(
        points.drop("features").schema.add("features", VectorUDT())
    ).parquet(location)
