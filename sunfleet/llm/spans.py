"""Find and replace text spans with Spark built-in functions, in time near-linear in the text length.

A span is a struct with a `start` and an exclusive `end`, both zero-based code point offsets.
"""

import codecs
from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    call_function,
    coalesce,
    concat,
    decode,
    encode,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

_BYTE_ORDER_MARK = codecs.BOM_UTF32_BE


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Inside a lambda, Spark would otherwise recompute it per element."""
    return transform(array(value), body)[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sums or maxima of non-negative numbers. Each pass doubles the range an element covers."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    return let(
        values,
        lambda arr: aggregate(
            sequence(lit(0), log2(size(arr) + 1).cast("int")), arr, scan_step
        ),
    )


def regexp_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as spans, with the matched text in `value`."""

    def make_span(value: Column, end: Column) -> Column:
        return struct(
            (end - length(value)).alias("start"), end.alias("end"), value.alias("value")
        )

    def locate_matches(matches: Column) -> Column:
        gaps = when(
            size(matches) > 0, F.slice(split(text, pattern), 1, size(matches))
        ).otherwise(matches)
        lengths = zip_with(
            matches, gaps, lambda value, gap: length(gap) + length(value)
        )
        return zip_with(matches, _prefix_scan(lengths, add), make_span)

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def with_slices(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Call `body` with a function that slices `text` between two offsets.

    ``substring`` would scan from the start of the text for every slice; fixed-width UTF-32 allows direct indexing.
    """

    def decode_slice(utf32: Column, start: Column, end: Column) -> Column:
        # Prepend a BOM, or decoding would strip a leading U+FEFF that belongs to the slice.
        return decode(
            concat(
                lit(_BYTE_ORDER_MARK), utf32.substr(4 * start + 1, 4 * (end - start))
            ),
            "UTF-32",
        )

    return let(
        encode(text, "UTF-32"),
        lambda utf32: body(lambda start, end: decode_slice(utf32, start, end)),
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """Replace each span in `text`. The spans must be sorted by `start`.

    `replacement` receives a span and the number of its characters not covered by earlier spans. Fully covered spans
    are skipped.
    """

    def rewrite(
        slice_text: Callable[[Column, Column], Column], span_array: Column
    ) -> Column:
        def build_segment(span: Column, prev_end: Column) -> Column:
            start = greatest(span["start"], prev_end)
            return (
                when(span.isNull(), slice_text(prev_end, length(text)))
                .when(
                    span["end"] > prev_end,
                    concat(
                        slice_text(prev_end, start),
                        replacement(span, span["end"] - start),
                    ),
                )
                .otherwise("")
            )

        prev_ends = array_prepend(
            _prefix_scan(transform(span_array, lambda span: span["end"]), greatest), 0
        )
        return array_join(zip_with(span_array, prev_ends, build_segment), "")

    return let(
        spans,
        lambda span_array: with_slices(
            text, lambda slice_text: rewrite(slice_text, span_array)
        ),
    )
