"""Parse dates, years and names from file names and cells. Unparseable input returns null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    rlike,
    rtrim,
    substring_index,
    translate,
    when,
)

# Each pattern matches the whole string: either the valid format or a catch-all that leaves the capture groups empty.
FILE_NAME_DATE_PATTERN = r"(?s)\A(?:[^ ]* (?!0000)(\d{4}) (\d\d?) (\d\d?)\..*|.*)\z"
MONTH_DAY_YEAR_PATTERN = r"(?s)\A(?:(\d\d?)/(\d\d?)/(?!0000)(\d{4})(?: .*)?|.*)\z"


def file_date(file_name: Column | str = "file_name") -> Column:
    """Parse the text between a file name's first space and the next dot as a ``YYYY M D`` date."""
    return regexp_replace(file_name, FILE_NAME_DATE_PATTERN, "$1-$2-$3").try_cast(
        "date"
    )


def parse_cell_date(
    date: Column | str = "date_val", text: Column | str = "text_val"
) -> Column:
    """A date cell's date, or that of text such as ``3/31/2025 (prelim.)``."""
    return coalesce(
        date, regexp_replace(text, MONTH_DAY_YEAR_PATTERN, "$3-$1-$2").try_cast("date")
    )


def parse_margin_year(number: Column, text: Column | str) -> Column:
    """Parse the year from a margin header: a four-digit integer, or text such as ``2008*``."""
    numeric_year = when(
        number.between(1000, 9999) & (number % 1 == 0), number.try_cast("int")
    )
    return coalesce(numeric_year, _extract_int(text, r"\A(\d{4})(?:\*|\z)"))


def parse_margin_quarter(text: Column | str) -> Column:
    """Parse the quarter (1 to 4) from a margin row label whose first word is ``Q1`` to ``Q4``."""
    return _extract_int(text, r"\AQ([1-4])(?: |\z)")


def parse_sector_header_year(text: Column | str) -> Column:
    """Parse the leading year from a sector header that ends in ``EPS`` or ``P/E``."""
    return _extract_int(text, r"(?s)\A(\d{4}).*(?:EPS|P/E)\z")


def parse_sector_name(label: Column | str) -> Column:
    """A row label without the index's two-word name and any note: ``Alpha 80 Farm Products (new)`` gives
    ``Farm_Products``."""
    stripped_label = rtrim(substring_index(label, " (", 1))
    sector_name = regexp_extract(stripped_label, r"(?s)\A[^ ]* [^ ]* (.*)", 1)
    return nullif(translate(sector_name, " ", "_"), lit(""))


def format_sector_name(sector: Column | str) -> Column:
    """Format a sector name for charts by replacing underscores with spaces."""
    return translate(sector, "_", " ")


def year_label(year: Column | str, is_final: Column) -> Column:
    """Format a year for charts, appending ``E`` (as in ``2025E``) while its earnings are estimates."""
    return concat(year, when(is_final, "").otherwise("E"))


def _extract_int(text: Column | str, pattern: str) -> Column:
    return when(
        rlike(text, lit(pattern)), regexp_extract(text, pattern, 1).try_cast("int")
    )
