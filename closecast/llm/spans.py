"""Spans of a text, found and replaced with built-in functions. Offsets count code points, and ends are exclusive."""

import operator
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    format_string,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from closecast.llm.columns import bind_once, prefix_scan

CONTEXT_CHARS = 40

_UTF32_BOM = b"\x00\x00\xfe\xff"


def find_spans(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches of a pattern that can't match the empty text.

    Each is a struct of `start`, `end`, `value` and the context `before` and `after` it, which stops at a
    neighbouring match. The text must not be null.
    """

    def place(values: Column, gaps: Column) -> Column:
        ends = prefix_scan(
            transform(values, lambda value, at: length(gaps[at]) + length(value)),
            operator.add,
        )
        return transform(
            ends,
            lambda end, at: struct(
                (end - length(values[at])).alias("start"),
                end.alias("end"),
                values[at].alias("value"),
                substring(gaps[at], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
                substring(gaps[at + 1], 1, CONTEXT_CHARS).alias("after"),
            ),
        )

    return bind_once(
        regexp_extract_all(text, lit(pattern), 0),
        lambda values: bind_once(
            when(size(values) > 0, split(text, pattern)),
            lambda gaps: place(values, gaps),
        ),
    )


def drop_nested_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Spans that are sorted by start, less those of these kinds that lie inside an earlier one."""

    def outer(found: Column, covered: Column) -> Column:
        return F.filter(
            found,
            lambda span, at: (at == 0)
            | ~span["kind"].isin(*kinds)
            | (span["end"] > get(covered, at - 1)),
        )

    return bind_once(
        spans,
        lambda found: bind_once(
            prefix_scan(found["end"], greatest), lambda covered: outer(found, covered)
        ),
    )


def merge_spans(*span_arrays: Column) -> Column:
    """The `start`, `end` and `kind` of the spans in several arrays, sorted as `redact` needs them."""

    def plain(span: Column) -> Column:
        return struct(*(span[field].alias(field) for field in ("start", "end", "kind")))

    return sort_array(concat(*(transform(spans, plain) for spans in span_arrays)))


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind, as in `[EMAIL]`.

    The spans must be sorted by start. Overlapping ones get one mark, that of the first. A text without spans,
    a null one too, stays as it is.
    """

    def rewrite(found: Column, units: Column, covered: Column) -> Column:
        # At four bytes a character, a piece is cut out without walking the text from its start.
        def piece(start: Column, end: Column) -> Column:
            return decode(
                concat(lit(_UTF32_BOM), units.substr(4 * start + 1, 4 * (end - start))),
                "UTF-32",
            )

        def up_to_mark(span: Column, at: Column) -> Column:
            done = coalesce(get(covered, at - 1), lit(0))
            mark = format_string("[%S]", span["kind"])
            return when(span["start"] >= done, concat(piece(done, span["start"]), mark))

        rest = piece(element_at(covered, -1), length(text))
        return concat(array_join(transform(found, up_to_mark), ""), rest)

    def replace(found: Column) -> Column:
        rewritten = bind_once(
            encode(text, "UTF-32"),
            lambda units: bind_once(
                prefix_scan(found["end"], greatest),
                lambda covered: rewrite(found, units, covered),
            ),
        )
        return when(size(found) > 0, rewritten).otherwise(text)

    return bind_once(spans, replace)


def span_summary(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    """Columns for comparing scans: the count of each base kind, a digest of those spans, and a list of all spans."""

    def of_kinds(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def listed(some: Column) -> Column:
        return array_join(
            transform(some, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return [
        *(size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in base_kinds),
        sha2(listed(of_kinds(*base_kinds)), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
    ]
