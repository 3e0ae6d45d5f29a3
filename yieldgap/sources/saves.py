"""Version history of rate workbooks. These files are edited in place, and each version is called a *save*."""

import io
from collections.abc import Iterator
from datetime import date, datetime

from pyspark.sql import DataFrame

from yieldgap.layout import DEFAULT_NAMING, NamingConvention
from yieldgap.parallel import expand_rows
from yieldgap.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    LONG,
    SAVE_KEY,
    STRING,
    TIMESTAMP,
    make_struct,
)
from yieldgap.sources.inbox import is_retryable
from yieldgap.sources.xlsx import read_cells

SAVED_CELLS = make_struct(
    index_id=STRING,
    arrived_at=TIMESTAMP,
    version_id=LONG,
    opens=BOOLEAN,
    row_no=INT,
    col_no=INT,
    num_val=DOUBLE,
    date_val=DATE,
)


def union_saves(
    rate_versions: DataFrame,
    workbooks: DataFrame,
    naming: NamingConvention = DEFAULT_NAMING,
) -> DataFrame:
    """Union the versioned saves with each inbox's rate workbook.

    Inbox workbooks have a null ``version_id``, so they sort first when arrival times tie.
    """
    return rate_versions.unionByName(
        workbooks.filter(naming.is_rates()).drop("file_name"), allowMissingColumns=True
    )


def decode_saves(saves_df: DataFrame) -> DataFrame:
    """Decode the cells of each save's active sheet, plus a status row with null coordinates and the ``opens`` flag.

    Each save is decoded in the task that reads it, so content is never shuffled. Text cells keep only coordinates.
    """
    return expand_rows(saves_df.select(*SAVE_KEY, "content"), _decode, SAVED_CELLS)


def _decode(
    index_id: str, arrived_at: datetime, version_id: int | None, content: bytes
) -> Iterator[tuple]:
    save_key = index_id, arrived_at, version_id
    try:
        cells, is_readable = read_cells(io.BytesIO(content), active_only=True), True
    except Exception as error:
        if is_retryable(error):
            raise
        cells, is_readable = (), False
    yield *save_key, is_readable, None, None, None, None
    for (_, row_no, col_no), value in cells:
        yield *save_key, is_readable, row_no, col_no, *(
            value if isinstance(value, dtype) else None for dtype in (float, date)
        )
