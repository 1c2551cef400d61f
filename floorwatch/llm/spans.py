"""Column expressions for finding, formatting and redacting text spans.

A span is a struct with `kind`, `start` and `end`. Offsets are zero-based code point positions, and
`end` is exclusive. All expressions run in the JVM, in near-linear time in the text length.
"""

from collections.abc import Callable, Sequence
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
MATCHES_SCHEMA = (
    "array<struct<value: string, start: int, end: int, before: string, after: string>>"
)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once so Spark does not recompute it in lambdas."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of an array in a logarithmic number of passes."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(x, acc[i - stride])).otherwise(x),
        )

    def scan(array: Column) -> Column:
        levels = F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))
        return F.aggregate(levels, array, scan_step)

    return evaluate_once(values, scan)


def find_regex_matches(text: Column, pattern: str, context_chars: int = 0) -> Column:
    """Return the leftmost non-overlapping matches. The pattern must not match the empty string.

    Each match has `value`, `start` and `end`, plus up to `context_chars` characters `before` and
    `after` it, truncated at adjacent matches. A null text has no matches.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        strides = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_scan(strides, add),
            lambda end, i: F.struct(
                values[i].alias("value"),
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                F.right(gaps[i], F.lit(context_chars)).alias("before"),
                F.left(gaps[i + 1], F.lit(context_chars)).alias("after"),
            ),
        )

    def locate_matches(values: Column) -> Column:
        matches = evaluate_once(
            F.split(text, pattern), lambda gaps: build_matches(values, gaps)
        )
        return F.when(F.size(values) > 0, matches).otherwise(
            F.array().cast(MATCHES_SCHEMA)
        )

    return evaluate_once(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def make_span(kind: Column, match: Column) -> Column:
    """Build a span of the given kind from the start and end offsets of `match`."""
    return F.struct(
        kind.alias("kind"), match["start"].alias("start"), match["end"].alias("end")
    )


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Sort spans by start offset, then by the position of their kind in `kinds`."""

    def with_sort_key(span: Column) -> Column:
        kind_rank = F.array_position(F.lit(list(kinds)), span["kind"])
        return F.struct(
            span["start"].alias("start"), kind_rank.alias("place"), span.alias("span")
        )

    return F.sort_array(F.transform(spans, with_sort_key))["span"]


def filter_spans_by_kind(spans: Column, *kinds: str) -> Column:
    """Return the spans of the given kinds, preserving their order."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated `kind:start:end` entries."""
    entries = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(entries, ",")


def redact(text: Column, spans: Column, mask: str = "[REDACTED]") -> Column:
    """Replace each group of overlapping spans with one mask. Spans must be sorted by start."""

    def apply_masks(chars: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(chars, start + 1, end - start), "")

        def mask_segment(span: Column, i: Column) -> Column:
            masked = F.concat(slice_text(max_ends[i], span["start"]), F.lit(mask))
            return F.when(span["start"] >= max_ends[i], masked)

        tail = slice_text(F.element_at(max_ends, -1), F.size(chars))
        return F.concat(F.array_join(F.transform(spans, mask_segment), ""), tail)

    max_ends = prefix_scan(F.array_prepend(spans["end"], 0), F.greatest)
    masked = evaluate_once(
        F.split(text, ""),
        lambda chars: evaluate_once(max_ends, lambda ends: apply_masks(chars, ends)),
    )
    return F.when(F.size(spans) > 0, masked).otherwise(text)
