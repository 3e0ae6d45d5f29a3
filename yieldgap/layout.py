"""File naming conventions and sheet layout of the publisher's workbooks."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col


@dataclass(frozen=True)
class NamingConvention:
    """Identifies earnings and rate workbooks by ``file_name``. Matching is case- and whitespace-sensitive."""

    earnings_prefix: str = "index-eps"
    rate_workbook: str = "real-rate.xlsx"

    def is_earnings(self) -> Column:
        name = col("file_name")
        return name.startswith(self.earnings_prefix) & name.endswith(".xlsx")

    def is_rates(self) -> Column:
        return col("file_name") == self.rate_workbook


@dataclass(frozen=True)
class Anchor:
    """A reference cell for locating data: the first cell in column A of ``sheet`` that equals one of ``labels``."""

    name: str
    sheet: str
    labels: tuple[str, ...]

    @property
    def row(self) -> str:
        """Name of the column that holds the anchor's row number."""
        return f"{self.name}_row"


@dataclass(frozen=True)
class Block:
    """A range of dated rows below an anchor, ending where column A is blank or matches a ``stops_at`` label."""

    name: str
    anchor: Anchor
    date_field: str
    columns: dict[str, str]
    stops_at: Anchor | None = None

    @property
    def member(self) -> str:
        """Name of the column that flags whether a sheet row belongs to the block."""
        return f"in_{self.name}"

    @property
    def length(self) -> str:
        """Name of the column that holds the block's row count."""
        return f"{self.name}_rows"


DEFAULT_NAMING = NamingConvention()

# The publisher's sheet names, labels and cell positions. Row and column numbers are 1-based.
MAIN_SHEET = "ESTIMATES&PEs"
QUARTERLY_SHEET = "QUARTERLY DATA"
SECTOR_SHEET = "SECTOR EPS"
DATA_SHEETS = (MAIN_SHEET, QUARTERLY_SHEET, SECTOR_SHEET)

AS_OF_ANCHOR = Anchor("as_of", MAIN_SHEET, ("Date", "Data as of the close of:"))
ESTIMATES_ANCHOR = Anchor("estimates", MAIN_SHEET, ("ESTIMATES",))
ACTUALS_ANCHOR = Anchor("actuals", MAIN_SHEET, ("ACTUALS", "Actuals"))
MARGINS_ANCHOR = Anchor("margins", MAIN_SHEET, ("QTR",))
FUNDAMENTALS_ANCHOR = Anchor("fundamentals", QUARTERLY_SHEET, ("END",))
ANCHORS = (
    AS_OF_ANCHOR,
    ESTIMATES_ANCHOR,
    ACTUALS_ANCHOR,
    MARGINS_ANCHOR,
    FUNDAMENTALS_ANCHOR,
)

MEASURE_COLUMNS = dict(
    op_eps="C", rep_eps="D", op_pe="F", rep_pe="G", op_eps_12m="I", rep_eps_12m="J"
)
FUNDAMENTAL_COLUMNS = dict(
    div_ps="D", sales_ps="E", bk_val_ps="F", capex_ps="G", divisor="I"
)

FORECAST_BLOCK = Block(
    "forecast",
    ESTIMATES_ANCHOR,
    "target_date",
    MEASURE_COLUMNS,
    stops_at=ACTUALS_ANCHOR,
)
HISTORY_BLOCK = Block(
    "history", ACTUALS_ANCHOR, "price_date", dict(price="B", **MEASURE_COLUMNS)
)
FUNDAMENTALS_BLOCK = Block(
    "fundamentals", FUNDAMENTALS_ANCHOR, "period_date", FUNDAMENTAL_COLUMNS
)
BLOCKS = (FORECAST_BLOCK, HISTORY_BLOCK, FUNDAMENTALS_BLOCK)

SECOND_PRICE_ROWS_ABOVE = 2
MARGIN_ROWS = 4

SECTOR_HEADER_ROW = 6
SECTOR_FIRST_ROWS = dict(op=8, rep=63)
SECTOR_FIRST_COLUMN = 3
SECTOR_SERIES = 12
INDEX_SERIES = "Index"

FIRST_RATE_ROW = 12
