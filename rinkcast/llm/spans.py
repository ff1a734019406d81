"""Find and replace text spans with Spark expressions in near-linear time.

Span offsets are zero-based code point positions, with an exclusive end.
"""

import operator

from pyspark.sql import Column
from pyspark.sql import functions as F

from rinkcast.llm.arrays import let, prefix_scan

_UTF32_BYTES = 4
_UTF32_BOM = b"\x00\x00\xfe\xff"


def locate_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as an array of (start, end, value) structs."""

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, F.size(matches) + 1), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        return F.zip_with(
            matches,
            prefix_scan(lengths, operator.add),
            lambda value, end: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_spans)


def drop_nested_spans(spans: Column) -> Column:
    """Drop spans contained in another span and sort by start. Keep the first of any duplicates."""

    def add_sort_key(span: Column, i: Column) -> Column:
        return F.struct(
            span.start, (-span.end).alias("longest"), i.alias("n"), span.alias("span")
        )

    def drop_contained(sorted_spans: Column) -> Column:
        def filter_by_max_end(max_ends: Column) -> Column:
            return F.filter(
                sorted_spans,
                lambda span, i: (i == 0) | (span.end > F.get(max_ends, i - 1)),
            )

        return let(prefix_scan(sorted_spans.end, F.greatest), filter_by_max_end)

    return let(F.sort_array(F.transform(spans, add_sort_key)).span, drop_contained)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span in `text` with its `replacement`, after applying `drop_nested_spans`."""

    # UTF-32 is fixed-width and allows direct indexing; UTF-8 would need a scan from the start.
    def apply_edits(utf32_text: Column, edits: Column) -> Column:
        def slice_after_edit(edit_index: Column, end: Column) -> Column:
            start = F.coalesce(F.get(edits, edit_index).end, F.lit(0))
            segment_bytes = utf32_text.substr(
                start * _UTF32_BYTES + 1, (end - start) * _UTF32_BYTES
            )
            return F.decode(F.concat(F.lit(_UTF32_BOM), segment_bytes), "UTF-32")

        segments = F.transform(
            edits,
            lambda edit, i: F.concat(
                slice_after_edit(i - 1, edit.start), edit.replacement
            ),
        )
        return F.concat(
            F.array_join(segments, ""),
            slice_after_edit(F.size(edits) - 1, F.length(text)),
        )

    bindings = F.struct(
        F.encode(text, "UTF-32").alias("wide"), drop_nested_spans(spans).alias("edits")
    )
    return let(bindings, lambda bound: apply_edits(bound.wide, bound.edits))
