"""Python workers receive files in small batches, however many a task processes. File contents are synthetic."""

from contextlib import ExitStack

import pyarrow as pa
import pytest

from yieldgap.parallel import ARROW_BYTES_SETTING, few_files_at_a_time
from yieldgap.queries.refreshes import refresh_sectors
from yieldgap.sources import inbox, manifests
from yieldgap.sources.store import Store


@pytest.fixture
def workbooks(spark):
    columns = (
        "'a' AS index_id",
        "string(id) AS file_name",
        "binary(repeat('x', 100000)) AS content",
    )
    return spark.range(200, numPartitions=1).selectExpr(*columns)


@pytest.fixture
def documents(spark):
    body = "concat('{', repeat(' ', 100000), '}') AS body"
    return spark.range(200, numPartitions=1).selectExpr("string(id) AS index_id", body)


@pytest.fixture
def held(monkeypatch):
    """Record the size in bytes of each Arrow batch of files passed to Python."""
    batch_sizes = []
    original_for_each_row = inbox.for_each_row

    def measure_batches(batches):
        return (pa.record_batch({"n_bytes": [batch.nbytes]}) for batch in batches)

    def for_each_row_spy(df, action):
        batch_sizes.extend(
            row.n_bytes
            for row in df.mapInArrow(measure_batches, "n_bytes long").collect()
        )
        original_for_each_row(df, action)

    monkeypatch.setattr(inbox, "for_each_row", for_each_row_spy)
    monkeypatch.setattr(manifests, "for_each_row", for_each_row_spy)
    return batch_sizes


def test_write_to_inbox_uses_small_batches(spark, tmp_path, workbooks, held):
    original_limit = spark.conf.get(ARROW_BYTES_SETTING)
    inbox.write_to_inbox(workbooks, str(tmp_path))
    assert (
        max(held) < 2 * 2**20 and spark.conf.get(ARROW_BYTES_SETTING) == original_limit
    )
    assert [path.stat().st_size for path in (tmp_path / "a").iterdir()] == [
        100_000
    ] * 200


def test_refresh_sectors_uses_small_batches(spark, tmp_path, workbooks, held):
    workbooks.write.parquet(str(tmp_path / "workbooks.parquet"))
    assert refresh_sectors(spark, str(tmp_path)).isEmpty() and max(held) < 2 * 2**20


def test_write_manifests_uses_small_batches(spark, tmp_path, documents, held):
    draft = Store(spark, str(tmp_path)).current().draft()
    manifests.write_manifests(draft, documents)
    assert max(held) < 2 * 2**20 and manifests.list_manifests(draft).count() == 200


def test_read_manifests_uses_small_batches(spark, tmp_path, documents, monkeypatch):
    draft = Store(spark, str(tmp_path)).current().draft()
    map_in_arrow = type(documents).mapInArrow
    manifests.write_manifests(draft, documents)

    def drop_large_batches(df, func, schema):
        return map_in_arrow(
            df,
            lambda batches: (
                batch for batch in func(batches) if batch.nbytes < 2 * 2**20
            ),
            schema,
        )

    monkeypatch.setattr(type(documents), "mapInArrow", drop_large_batches)
    monkeypatch.setattr(manifests, "task_count", lambda spark: 1)
    assert manifests.read_manifests(draft).filter("parses").count() == 200


def test_batch_size_limit_is_restored_after_last_overlapping_job_ends(spark):
    original_limit = spark.conf.get(ARROW_BYTES_SETTING)
    first_job = ExitStack()
    first_job.enter_context(few_files_at_a_time(spark))
    with few_files_at_a_time(spark):
        first_job.close()
        assert spark.conf.get(ARROW_BYTES_SETTING) == str(2**20)
    assert spark.conf.get(ARROW_BYTES_SETTING) == original_limit
