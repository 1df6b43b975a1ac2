"""Helpers for removing spans of words from texts."""

import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from basketloom.llm.frames import WORD_PATTERN

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_WORD_AND_GAP = re.compile(rf"{WORD_PATTERN}[\x20\x09-\x0D]*")


def remove_word_spans(text: Column, edges: Column) -> Column:
    """Remove word spans from a text. ``edges`` holds alternating start and end positions.

    Returns a struct of ``text``, in which the remaining words keep their trailing whitespace, and
    ``spans``, the sorted and merged ranges. If ``edges`` is empty, the returned text is null and
    the original never leaves the JVM.
    """
    # Marked nondeterministic so that Spark does not re-evaluate the UDF for a filter on its result.
    remove_udf = F.arrow_udf(
        _remove_spans_batch, f"text string, spans {_SPANS_TYPE}"
    ).asNondeterministic()
    return remove_udf(F.when(F.size(edges) > 0, text), edges)


def total_length(spans: Column) -> Column:
    """Return the total number of words in disjoint spans."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )


def _remove_spans_batch(texts: pa.Array, edges: pa.Array) -> pa.Array:
    row_spans = [_merge_spans(positions or []) for positions in edges.to_pylist()]
    cleaned = [
        _remove_spans(text.as_py(), spans) if spans else None
        for text, spans in zip(texts, row_spans)
    ]
    span_type = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    columns = [pa.array(cleaned, pa.string()), pa.array(row_spans, pa.list_(span_type))]
    return pa.StructArray.from_arrays(columns, ["text", "spans"])


def _merge_spans(edges: list[int]) -> list[tuple[int, int]]:
    """Pair alternating starts and ends into sorted spans, merging adjacent or overlapping ones."""
    spans: list[tuple[int, int]] = []
    for start, end in sorted(zip(edges[::2], edges[1::2])):
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(end, spans[-1][1])
        else:
            spans.append((start, end))
    return spans


def _remove_spans(text: str, spans: list[tuple[int, int]]) -> str:
    words = _WORD_AND_GAP.findall(text)
    for start, end in spans:
        words[start:end] = [""] * (end - start)
    return "".join(words).rstrip(" \t\n\v\f\r")
