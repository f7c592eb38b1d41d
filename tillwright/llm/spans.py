"""Utilities for merging spans and removing byte spans from text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.llm.batches import map_rows

Span = tuple[int, int]

_RESULT_SCHEMA = "doc_id long, n_bytes long, kept binary, removed array<struct<start: long, end: long>>"


def merged(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them sorted. End offsets are exclusive."""
    result: list[Span] = []
    for start, end in sorted(spans):
        if result and start <= result[-1][1]:
            result[-1] = (result[-1][0], max(end, result[-1][1]))
        else:
            result.append((start, end))
    return result


def merge_span_rows(
    spans: DataFrame, partition_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Merge rows with overlapping or adjacent `start`/`end` spans, as `merged` does for tuples.

    Each group defined by `partition_cols` must belong to a single document.
    """
    window = Window.partitionBy(*partition_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    runs = spans.withColumn("_opens", F.col("start") > prev_max_end).withColumn(
        "_run", F.count_if("_opens").over(window)
    )
    bounds = F.min("start").alias("start"), F.max("end").alias("end")
    return runs.groupBy(*partition_cols, "_run").agg(*bounds, *aggregates).drop("_run")


def remove_spans(
    texts: DataFrame,
    markers: DataFrame,
    to_spans: Callable[[Iterable[tuple]], list[Span]] = merged,
) -> DataFrame:
    """Remove byte spans from keyed `texts`, returning `doc_id`, `n_bytes`, `kept` and `removed`.

    `markers` has the join key `doc` and integer columns, by default `start` and `end`. `to_spans`
    converts a document's distinct markers to sorted, disjoint spans. All markers for a document
    are collected into one row, so their count must be bounded by its length. Any extra columns in
    `texts` are passed through.
    """
    extra_cols = dict(texts.drop("doc", "text").dtypes)
    marker_cols = [name for name in markers.columns if name != "doc"]
    flat_markers = F.flatten(F.collect_set(F.array(*marker_cols)))
    markers_by_doc = markers.groupBy("doc").agg(flat_markers.alias("marks"))

    def remove_from_text(
        doc_id: int | None, text: bytes, marker_values: list[int] | None, *extra_values
    ):
        columns = (
            marker_values[i :: len(marker_cols)] for i in range(len(marker_cols))
        )
        spans = to_spans(zip(*columns, strict=True)) if marker_values else []
        boundaries = [0, *(offset for span in spans for offset in span), len(text)]
        remaining = b"".join(
            text[start:end]
            for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
        )
        yield doc_id, len(text), remaining, spans, *extra_values

    joined = texts.join(markers_by_doc, "doc", "left")
    rows = joined.select(
        "doc.doc_id", F.col("text").cast("binary"), "marks", *extra_cols
    )
    return map_rows(
        rows,
        remove_from_text,
        ", ".join([_RESULT_SCHEMA, *map(" ".join, extra_cols.items())]),
    )
