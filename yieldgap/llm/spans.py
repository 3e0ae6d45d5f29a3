"""Column expressions for arrays of 0-based, half-open ``(start, end)`` spans."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_prepend,
    coalesce,
    concat_ws,
    get,
    length,
    lit,
    sort_array,
    struct,
    substr,
    zip_with,
)

from yieldgap.llm.frames import bind_once

SPANS_TYPE = "array<struct<start: long, end: long>>"


def merged(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order."""

    def merge_sorted(bounds: Column) -> Column:
        def has_gap_before(i: Column) -> Column:
            return coalesce(get(bounds.starts, i) > get(bounds.ends, i - 1), lit(True))

        starts = F.filter(bounds.starts, lambda _, i: has_gap_before(i))
        ends = F.filter(bounds.ends, lambda _, i: has_gap_before(i + 1))
        return zip_with(
            starts,
            ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    return bind_once(
        struct(
            sort_array(spans.start).alias("starts"), sort_array(spans.end).alias("ends")
        ),
        merge_sorted,
    )


def total_length(spans: Column) -> Column:
    return aggregate(
        spans, lit(0).cast("long"), lambda total, span: total + span.end - span.start
    )


def cut(data: Column, spans: Column) -> Column:
    """Remove the bytes covered by ``spans`` from a binary value. The spans must already be :func:`merged`."""

    def remove_spans(value: Column) -> Column:
        def slice_bytes(start: Column, end: Column) -> Column:
            return substr(
                value, (start + 1).cast("int"), (end - start).cast("int")
            ).cast("string")

        starts = array_prepend(spans.end, lit(0).cast("long"))
        ends = array_append(spans.start, length(value).cast("long"))
        # Casting between binary and string preserves the bytes, even if a span splits a multi-byte character.
        return concat_ws("", zip_with(starts, ends, slice_bytes)).cast("binary")

    return bind_once(data, remove_spans)
