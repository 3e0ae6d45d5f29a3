"""Readers for a dataset: a directory with one ``<table>.parquet`` per inbox, feed and store table.

A dataset is a read-only, point-in-time snapshot of a deployment. Jobs that consume directories or streams
run in a :class:`Sandbox`, where the dataset's rows are staged as they were originally delivered.
"""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import percentile_approx, unix_micros

from yieldgap import schemas
from yieldgap.layout import DEFAULT_NAMING
from yieldgap.sources import files, scratch
from yieldgap.sources.manifests import MANIFESTS, write_manifests
from yieldgap.sources.store import Store

SCHEMAS = {
    "workbooks": schemas.WORKBOOKS,
    "rate_versions": schemas.RATE_VERSIONS,
    "sheet_cells": schemas.SHEET_CELLS,
    "file_arrivals": schemas.FILE_ARRIVALS,
    "rates": schemas.RATES,
    "forecast_releases": schemas.FORECAST_RELEASES,
    "history_releases": schemas.HISTORY_RELEASES,
    "manifests": schemas.MANIFESTS,
    "actuals": schemas.ACTUALS,
    "estimates": schemas.ESTIMATES,
    "sectors": schemas.SECTORS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table with its declared schema, or with Parquet schema merging for legacy wide tables."""
    reader = (
        spark.read.schema(SCHEMAS[name])
        if name in SCHEMAS
        else spark.read.option("mergeSchema", True)
    )
    return reader.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_earnings_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``sheet_cells`` of earnings workbooks, excluding rate workbooks."""
    return read_table(spark, data_dir, "sheet_cells").filter(
        DEFAULT_NAMING.is_earnings()
    )


def by_arrival(df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split ``df`` into batches of roughly equal size covering consecutive ``arrived_at`` ranges."""
    arrival_micros = unix_micros("arrived_at")
    quantiles = [i / num_batches for i in range(1, num_batches)]
    boundaries = df.agg(percentile_approx(arrival_micros, quantiles, 100)).first()[
        0
    ] or [0] * len(quantiles)
    return [
        df.filter((arrival_micros > low) & (arrival_micros <= high))
        for low, high in pairwise([-(2**63), *boundaries, 2**63 - 1])
    ]


class Sandbox:
    """An isolated inbox, store and archive in the cluster's shared scratch directory, for one job on a dataset."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = files.qualify_path(spark, data_dir)
        self.root = scratch.new_scratch_location(spark, "sandbox")
        self.inbox = f"{self.root}/inbox"
        self.archive = f"{self.root}/archive"
        self.store = Store(spark, f"{self.root}/store")
        self.output = Store(spark, f"{self.root}/output")

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def stocked_with(self, *names: str) -> "Sandbox":
        """Seed the store with the named dataset tables, skipping any that do not exist."""
        draft = self.store.current().draft()
        for name in names:
            location = table_path(self.data_dir, name)
            if not files.exists(location):
                continue
            if name == MANIFESTS:
                write_manifests(draft, self.read(name))
            else:
                draft.point(name, location)
        draft.publish()
        return self
