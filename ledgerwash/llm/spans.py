"""Column expressions for text spans: arrays of zero-based, end-exclusive (start, end) ranges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    zip_with,
)

from ledgerwash.llm.documents import ID, text_bytes, join_results

_SPANS_TYPE = "array<struct<start: int, end: int>>"


def merge_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent spans, given independently sorted start and end offsets."""
    merged_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
    )
    merged_ends = F.filter(
        ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
    )
    return zip_with(merged_starts, merged_ends, _span_struct)


def complement_spans(spans: Column, length: Column) -> Column:
    """Return the gaps before, between and after sorted, disjoint spans in a text of ``length``."""
    starts = concat(array(lit(0)), spans["end"])
    return zip_with(starts, concat(spans["start"], array(length)), _span_struct)


def merge_spans_per_document(spans: DataFrame) -> DataFrame:
    """Aggregate (doc_id, start, end) rows into (doc_id, spans), merging overlapping spans."""
    starts, ends = (sort_array(collect_list(bound)) for bound in ("start", "end"))
    bounds = spans.groupBy(ID).agg(starts.alias("starts"), ends.alias("ends"))
    return bounds.select(ID, merge_spans(col("starts"), col("ends")).alias("spans"))


def remove_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove byte spans, given as rows of (doc_id, start, end), from the UTF-8 texts.

    Adds ``spans`` (the merged ranges removed) and ``kept`` (the remaining bytes).
    """
    content = col("kept")

    def extract_segment(gap: Column) -> Column:
        # Spark's casts between binary and string preserve every byte, even invalid UTF-8.
        return substring(content, gap["start"] + 1, gap["end"] - gap["start"]).cast(
            "string"
        )

    segments = transform(
        complement_spans(col("spans"), F.length(content)), extract_segment
    )
    spans_or_empty = coalesce("spans", array().cast(_SPANS_TYPE))
    return (
        join_results(documents, merge_spans_per_document(spans))
        .withColumns({"spans": spans_or_empty, "kept": text_bytes()})
        .withColumn("kept", array_join(segments, "").cast("binary"))
    )


def _span_struct(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))
