"""Column functions for arrays of spans: structs whose first fields are ``start`` and ``end``.

None of these functions is quadratic in the text length or the number of spans.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTES_PER_CODE_POINT = 4


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if lambdas in ``body`` refer to it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def merge_spans(spans: Column) -> Column:
    """Sort spans and merge overlapping or adjacent ones, keeping the first span's other fields."""

    def merge(sorted_spans: Column, ends: Column) -> Column:
        # With starts and ends sorted independently, a start after the previous end marks a gap.
        def has_gap_before(index: Column) -> Column:
            return F.coalesce(
                F.get(sorted_spans, index)["start"] > F.get(ends, index - 1),
                F.lit(True),
            )

        first_spans = F.filter(sorted_spans, lambda _, index: has_gap_before(index))
        merged_ends = F.filter(ends, lambda _, index: has_gap_before(index + 1))
        return F.zip_with(
            first_spans, merged_ends, lambda span, end: span.withField("end", end)
        )

    return bind(
        F.sort_array(spans),
        lambda sorted_spans: bind(
            F.sort_array(sorted_spans["end"]), lambda ends: merge(sorted_spans, ends)
        ),
    )


def total_length(spans: Column) -> Column:
    """Return the sum of the span lengths."""
    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans, zero, lambda total, span: total + span["end"] - span["start"]
    )


def extract_span_texts(text: Column, spans: Column) -> Column:
    """Return the substring covered by each span."""
    return bind(
        F.encode(text, "UTF-32"),
        lambda utf32: F.transform(
            spans, lambda span: _slice_utf32(utf32, span["start"], span["end"])
        ),
    )


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its ``replacement``. Overlapping spans are merged and use the first."""

    def apply_replacements(utf32: Column, merged: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            previous_end = F.coalesce(F.get(merged, index - 1)["end"], F.lit(0))
            return F.concat(
                _slice_utf32(utf32, previous_end, span["start"]), span["replacement"]
            )

        tail = F.substr(text, F.element_at(merged, -1)["end"] + 1)
        return F.concat(F.array_join(F.transform(merged, build_segment), ""), tail)

    replaced = bind(
        F.encode(text, "UTF-32"),
        lambda utf32: bind(
            merge_spans(spans), lambda merged: apply_replacements(utf32, merged)
        ),
    )
    return F.when(F.size(spans) > 0, replaced).otherwise(text)


def _slice_utf32(utf32: Column, start: Column, end: Column) -> Column:
    """Extract a substring from UTF-32 bytes, whose fixed width allows constant-time indexing."""
    code_points = F.substr(
        utf32, start * _BYTES_PER_CODE_POINT + 1, (end - start) * _BYTES_PER_CODE_POINT
    )
    # Prepend a byte order mark so that the decoder does not strip a leading U+FEFF from the text.
    return F.decode(F.concat(F.lit(BOM_UTF32_BE), code_points), "UTF-32")
