"""Column expressions for calendar quarters. Labels use ``YYYY-Qn`` so that they sort chronologically."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    endswith,
    floor,
    lit,
    lpad,
    substring,
    unix_seconds,
)

SECONDS_PER_DAY = 86_400


def make_quarter_label(year: Column | str, quarter: Column | str) -> Column:
    """Build a label from a year and a quarter (1 to 4). Return null if either is null."""
    return concat(lpad(year, 4, "0"), lit("-Q"), quarter)


def date_to_quarter_label(date: Column | str) -> Column:
    """Return the label of the quarter containing ``date``."""
    return make_quarter_label(F.year(date), F.quarter(date))


def quarter_label_to_year(label: Column | str) -> Column:
    """Extract the year from a quarter label as an integer."""
    return substring(label, 1, 4).cast("int")


def quarter_label_to_ordinal(label: Column | str) -> Column:
    """Convert a label to an ordinal. Consecutive quarters differ by one, even across year boundaries."""
    return quarter_label_to_year(label) * 4 + substring(label, 7, 1).cast("int") - 1


def ordinal_to_quarter_label(ordinal: Column) -> Column:
    """Convert an ordinal to a quarter label. Inverse of :func:`quarter_label_to_ordinal`."""
    return make_quarter_label(floor(ordinal / 4), ordinal % 4 + 1)


def is_year_end(label: Column | str) -> Column:
    """Return whether a label is a fourth quarter, whose 12-month figures cover the calendar year."""
    return endswith(label, lit("Q4"))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
