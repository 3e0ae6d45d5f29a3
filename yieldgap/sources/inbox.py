"""Inboxes and archives: raw workbooks in one folder per index, ``<root>/<index_id>/<file_name>``.

Files are listed first and only opened by the task that decodes them, so their content is never
shuffled and files that a job does not need are never read.
"""

from collections.abc import Collection, Iterator
from datetime import date
from functools import partial

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from yieldgap.layout import DEFAULT_NAMING, NamingConvention
from yieldgap.parallel import expand_rows, few_files_at_a_time, for_each_row, task_count
from yieldgap.schemas import FILE_KEY, LONG, SHEET_CELLS, STRING, make_struct
from yieldgap.sources.files import (
    StorageError,
    copy_if_absent,
    entries,
    exists,
    child_location,
    make_folder,
    open_paged,
    qualify_path,
    write_if_absent,
)
from yieldgap.sources.xlsx import read_cells

FOLDER_SCHEMA = make_struct(index_id=STRING, path=STRING)
LISTING_SCHEMA = make_struct(
    index_id=STRING, file_name=STRING, size_bytes=LONG, modified=LONG, path=STRING
)
DECODED_SCHEMA = StructType([*SHEET_CELLS, *make_struct(open_error=STRING)])
BYTES_PER_TASK = 32 * 2**20


def require_folder(spark: SparkSession, root: str) -> str:
    """Return a folder's location. Raise if it is missing, so that a mistyped path is not read as an empty folder."""
    location = qualify_path(spark, root)
    if not exists(location):
        raise FileNotFoundError(f"there is no folder {location}")
    return location


def list_index_folders(spark: SparkSession, root: str) -> DataFrame:
    """Return the ``index_id`` and ``path`` of each folder under ``root``, repartitioned across tasks."""
    root_df = spark.range(1, numPartitions=1).select(lit(require_folder(spark, root)))
    return expand_rows(root_df, _list_folders, FOLDER_SCHEMA).repartition(
        task_count(spark), "path"
    )


def list_inbox(spark: SparkSession, root: str) -> DataFrame:
    """Return a :data:`LISTING_SCHEMA` row for every file, including empty and hidden ones.

    The index folders are listed on the executors. Materialize the result to get a stable snapshot.
    """
    return expand_rows(list_index_folders(spark, root), _list_files, LISTING_SCHEMA)


def decode_workbooks(
    listing_df: DataFrame,
    naming: NamingConvention = DEFAULT_NAMING,
    sheets: Collection[str] | None = None,
) -> DataFrame:
    """Decode the cells of the given ``sheets`` (default: all) in each file, or the active sheet of a rate workbook.

    An unreadable file produces a single row with the reason in ``open_error``. Memory use is bounded regardless of
    file size. ``listing_df`` is evaluated twice, first to derive the partition count from the total input size.
    """
    total_bytes = listing_df.agg(F.sum("size_bytes")).first()[0] or 0
    num_tasks = max(task_count(listing_df.sparkSession), total_bytes // BYTES_PER_TASK)
    files_df = listing_df.select(*FILE_KEY, "path", naming.is_rates())
    return expand_rows(
        files_df.repartition(num_tasks, *FILE_KEY),
        partial(_decode, sheets),
        DECODED_SCHEMA,
        "text_val",
    )


def select_decoded_cells(decoded_df: DataFrame) -> DataFrame:
    """Return the cell rows from the output of :func:`decode_workbooks`, dropping error rows."""
    return decoded_df.filter("open_error IS NULL").drop("open_error")


def select_unreadable_files(decoded_df: DataFrame) -> DataFrame:
    """Return the files that :func:`decode_workbooks` could not open, each with its ``open_error``."""
    return decoded_df.filter("open_error IS NOT NULL").select(*FILE_KEY, "open_error")


def copy_to(listing_df: DataFrame, root: str) -> None:
    """Copy listed files into the index folders under ``root``, skipping existing targets and deleted sources."""
    spark = listing_df.sparkSession
    root = qualify_path(spark, root)
    files_df = listing_df.select("path", *FILE_KEY).repartition(
        task_count(spark), *FILE_KEY
    )
    for_each_row(
        files_df,
        lambda path, *file_key: exists(path)
        and copy_if_absent(path, _location(root, *file_key)),
    )


def write_to_inbox(workbooks: DataFrame, root: str) -> None:
    """Write each workbook's ``content`` to its index folder under ``root``, skipping existing files."""
    spark = workbooks.sparkSession
    content_df = workbooks.select("content", *FILE_KEY)
    root = qualify_path(spark, root)
    make_folder(root)
    with few_files_at_a_time(spark):
        for_each_row(
            content_df,
            lambda content, *file_key: write_if_absent(
                _location(root, *file_key), content
            ),
        )


def _list_folders(root: str) -> Iterator[tuple]:
    return (
        (entry.name, entry.location) for entry in entries(root) if not entry.is_file
    )


def _list_files(index_id: str, folder: str) -> Iterator[tuple]:
    return (
        (index_id, e.name, e.size, e.modified, e.location)
        for e in entries(folder)
        if e.is_file
    )


def _location(root: str, index_id: str, file_name: str) -> str:
    return child_location(child_location(root, index_id), file_name)


def _decode(
    sheets: Collection[str] | None,
    index_id: str,
    file_name: str,
    path: str,
    is_rates: bool,
) -> Iterator[tuple]:
    with open_paged(path) as file:
        try:
            cells = read_cells(file, sheets, active_only=is_rates)
        except Exception as error:
            if is_retryable(error):
                raise
            yield index_id, file_name, None, None, None, None, None, None, f"{type(error).__name__}: {error}"
            return
        for (sheet, row_no, col_no), value in cells:
            text_val = value if isinstance(value, str) else None
            num_val = value if isinstance(value, float) else None
            date_val = value if isinstance(value, date) else None
            yield index_id, file_name, sheet, row_no, col_no, text_val, num_val, date_val, None


def is_retryable(error: Exception) -> bool:
    """Return whether an error should trigger a task retry instead of marking the file unreadable.

    Storage errors always do, since the file may be valid. Out-of-memory errors only do on the first task attempt.
    """
    return isinstance(error, StorageError) or (
        isinstance(error, MemoryError) and not TaskContext.get().attemptNumber()
    )
