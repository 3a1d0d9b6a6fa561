"""Column expressions for arrays of spans. A span is a zero-based, half-open interval [start, end)."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_SCHEMA = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"


def span(start: Column, end: Column) -> Column:
    return F.struct(start.cast("long").alias("start"), end.cast("long").alias("end"))


def array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def total_span_length(spans: Column) -> Column:
    """Return the total length of non-overlapping spans."""
    return array_sum(F.transform(spans, lambda s: s["end"] - s["start"]))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, preventing lambdas inside `func` from re-evaluating `value` for each element."""
    return F.transform(F.array(value), func)[0]


def subtract_spans(spans: Column, excluded_spans: Column) -> Column:
    """Return `spans` minus the `excluded_spans` they contain, sorted. Spans within each array must be disjoint."""
    starts = F.sort_array(F.concat(spans["start"], excluded_spans["end"]))
    ends = F.sort_array(F.concat(spans["end"], excluded_spans["start"]))
    return F.filter(F.zip_with(starts, ends, span), lambda s: s["start"] < s["end"])


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans and return them in sorted order.

    With starts and ends sorted independently, a gap occurs exactly where a start exceeds the previous end.
    """

    def merge_sorted_bounds(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(merged_starts, merged_ends, span)

    bounds = F.struct(
        F.sort_array(spans["start"]).alias("starts"),
        F.sort_array(spans["end"]).alias("ends"),
    )
    return evaluate_once(bounds, merge_sorted_bounds)
