"""Explicit schemas for the inbox, feed and store tables. Schemas are never inferred from data."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
FLOAT = FloatType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()

# The two earnings bases: operating and as reported.
BASES = ("op", "rep")
MEASURES = ("op_eps", "rep_eps", "op_pe", "rep_pe", "op_eps_12m", "rep_eps_12m")
FUNDAMENTALS = ("div_ps", "sales_ps", "bk_val_ps", "capex_ps", "divisor")
QUARTER_METRICS = ("price", *MEASURES, "op_margin", *FUNDAMENTALS)
SECTOR_MEASURES = ("op_eps", "op_pe", "rep_eps", "rep_pe")

# Common join and grouping keys.
FILE_KEY = ["index_id", "file_name"]
QUARTER_KEY = ["index_id", "yr_qtr"]
SAVE_KEY = ["index_id", "arrived_at", "version_id"]
VINTAGE_KEY = ["index_id", "vintage"]
YEAR_KEY = ["index_id", "yr"]


def make_struct(**fields: DataType) -> StructType:
    """Build a ``StructType`` of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def double_fields(*names: str) -> dict[str, DataType]:
    """Map each field name to ``DoubleType``, for unpacking into :func:`make_struct`."""
    return dict.fromkeys(names, DOUBLE)


WORKBOOKS = make_struct(
    index_id=STRING, file_name=STRING, arrived_at=TIMESTAMP, content=BinaryType()
)

RATE_VERSIONS = make_struct(
    version_id=LONG, index_id=STRING, arrived_at=TIMESTAMP, content=BinaryType()
)

SHEET_CELLS = make_struct(
    index_id=STRING,
    file_name=STRING,
    sheet=STRING,
    row_no=INT,
    col_no=INT,
    text_val=STRING,
    num_val=DOUBLE,
    date_val=DATE,
)

FILE_ARRIVALS = make_struct(
    arrival_id=LONG,
    index_id=STRING,
    file_name=STRING,
    arrived_at=TIMESTAMP,
    size_bytes=LONG,
)

RATES = make_struct(
    quote_id=LONG,
    index_id=STRING,
    rate_date=DATE,
    real_int_rate=DOUBLE,
    arrived_at=TIMESTAMP,
)

FORECAST_RELEASES = make_struct(
    release_id=LONG,
    index_id=STRING,
    file_date=DATE,
    arrived_at=TIMESTAMP,
    as_of=DATE,
    price=DOUBLE,
    forecasts=ArrayType(make_struct(target_date=DATE, **double_fields(*MEASURES))),
)

HISTORY_RELEASES = make_struct(
    release_id=LONG,
    index_id=STRING,
    file_date=DATE,
    arrived_at=TIMESTAMP,
    quarter_rows=ArrayType(
        make_struct(price_date=DATE, **double_fields(*QUARTER_METRICS))
    ),
    sector_rows=ArrayType(
        make_struct(
            yr=INT,
            sector=STRING,
            sector_pos=INT,
            is_index=BOOLEAN,
            **double_fields(*SECTOR_MEASURES),
        )
    ),
)

MANIFESTS = make_struct(index_id=STRING, saved_at=TIMESTAMP, body=STRING)

MANIFEST_BODY = make_struct(
    sources=MapType(STRING, STRING),
    latest_used_file=STRING,
    prev_used_files=ArrayType(make_struct(yr_qtr=STRING, file=STRING, date=STRING)),
    prev_files=ArrayType(STRING),
)

ACTUALS = make_struct(
    index_id=STRING,
    yr_qtr=STRING,
    price_date=DATE,
    **double_fields("price", *MEASURES, "real_int_rate", "op_margin", *FUNDAMENTALS),
)

ESTIMATES = make_struct(
    index_id=STRING,
    vintage=STRING,
    yr_qtr=STRING,
    target_date=DATE,
    **double_fields(*MEASURES),
)

SECTORS = make_struct(
    index_id=STRING,
    yr=INT,
    sector=STRING,
    sector_pos=INT,
    is_index=BOOLEAN,
    **double_fields(*SECTOR_MEASURES, "real_int_rate"),
)
