"""Tests of automatic cleanup of intermediate tables."""

import pytest

from yieldgap.sources import files
from yieldgap.sources.scratch import succession


def test_retains_only_latest_successful_checkpoint(spark):
    def checkpoint_exists(df):
        return files.exists(files.qualify_path(spark, df.inputFiles()[0]))

    with succession(spark) as checkpoint:
        first_df = checkpoint(spark.range(3, numPartitions=1))
        second_df = checkpoint(first_df.selectExpr("id + 1 AS id"))
        with pytest.raises(Exception, match="stopped"):
            checkpoint(second_df.selectExpr("bigint(raise_error('stopped')) AS id"))
        assert not checkpoint_exists(first_df) and [
            row.id for row in second_df.collect()
        ] == [1, 2, 3]
    assert not checkpoint_exists(second_df)
