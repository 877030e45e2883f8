"""Assemble lines into CSV records without reading a whole file in one task.

Spark's CSV reader supports line breaks inside quotes only by reading each file in a single task.
Files are therefore read as plain text, which is splittable, and the few multiline records are
reassembled afterwards. Only those records and two scan results per line need to be shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    isnotnull,
    lag,
    left,
    length,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from ledgerwash.operators.columns import union_all
from ledgerwash.operators.lookup import join_lookup
from ledgerwash.overlap import run_concurrently
from ledgerwash.scratch import checkpoint, stage, materialize
from ledgerwash.settings import GROUP_ROWS
from ledgerwash.sources.csv_boundaries import find_multiline_records
from ledgerwash.sources.csv_syntax import (
    EMPTY_SCAN,
    scan_inside_quotes,
    scan_outside_quotes,
)


def assemble_records(lines_df: DataFrame) -> DataFrame:
    """Assemble records from the lines read by ``csv_files``, which must not have been shuffled.

    Returns file_name, record_id (the record's first line number), raw_text, is_header and part_of.
    Records may end with LF or CRLF. A malformed record can span any number of lines, so its
    continuation lines are returned as separate rows, with its record_id as part_of.
    """
    staged_df = _stage_lines(lines_df)
    blocks = materialize(_blocks(staged_df), has_cut_files=F.max("first_line") > 1)
    splits, multiline_rows = run_concurrently(
        lines_df.sparkSession,
        lambda: materialize(
            blocks.frame.where("opens_split").select("file_name", "split", "numbering")
        ),
        lambda: materialize(
            find_multiline_records(blocks.frame, bool(blocks.metrics["has_cut_files"]))
        ),
    )
    line_number = col("position") + col("numbering.shift")
    numbered_df = join_lookup(
        staged_df, splits, ["file_name", "split"], row_id="position"
    ).select(
        "file_name",
        line_number.alias("line"),
        "text",
        (line_number == col("numbering.header")).alias("is_header"),
    )

    tagged_df = join_lookup(
        numbered_df, multiline_rows, ["file_name", "line"], row_id="line"
    )
    # Checkpoint headers with the multiline records, so that selecting them avoids a full scan.
    is_multiline_or_header = isnotnull("record_id") | col("is_header")
    single_line_df = tagged_df.where(~is_multiline_or_header).withColumn(
        "is_header", lit(False)
    )
    assembled_df = checkpoint(
        _concat_record_lines(tagged_df.where(is_multiline_or_header))
    )
    return union_all([single_line_df, assembled_df]).select(
        "file_name",
        col("line").alias("record_id"),
        _strip_line_ending(col("text")).alias("raw_text"),
        "is_header",
        "part_of",
    )


def mark_headers(records_df: DataFrame) -> DataFrame:
    """Add is_header and part_of to (file_name, record_id, raw_text), as in ``assemble_records``."""
    record_id = col("record_id")
    header_id = coalesce(
        F.min(when(col("raw_text") != "", record_id)), F.min(record_id)
    )
    headers_df = records_df.groupBy("file_name").agg(header_id.alias("header"))
    new_columns = {
        "is_header": record_id == col("header"),
        "part_of": lit(None).cast("bigint"),
    }
    return join_lookup(
        records_df, headers_df, ["file_name"], row_id="record_id"
    ).withColumns(new_columns)


def _stage_lines(lines_df: DataFrame) -> DataFrame:
    """Stage each line with a stable position and both scan results, in one pass over the files."""
    indexed_df = lines_df.withColumn("position", monotonically_increasing_id())
    parallelism = lines_df.sparkSession.sparkContext.defaultParallelism
    # Spark doesn't split a small delivery's files, so the largest would be a straggler throughout.
    if lines_df.rdd.getNumPartitions() < parallelism:
        indexed_df = indexed_df.repartition(parallelism, "position")
    text = _strip_line_ending(col("text"))
    scan_columns = {
        "outside": scan_outside_quotes(text),
        "inside": scan_inside_quotes(text),
    }
    return stage(indexed_df.withColumns(scan_columns))


def _blocks(staged_df: DataFrame) -> DataFrame:
    """Group consecutive lines' scan results into blocks, and number each file's lines from 1."""
    block_id = expr(f"position DIV {GROUP_ROWS.of(staged_df.sparkSession)}").alias(
        "block"
    )
    blocks_df = checkpoint(
        staged_df.groupBy("file_name", "split", block_id)
        .agg(
            sort_array(collect_list(struct("position", "outside", "inside"))).alias(
                "lines"
            ),
            count("*").alias("size"),
            F.min("position").alias("first"),
            F.min(when(col("outside") != EMPTY_SCAN, col("position"))).alias(
                "first_text"
            ),
        )
        .select("*", "lines.outside", "lines.inside")
        .drop("lines")
    )
    file_window = Window.partitionBy("file_name")
    ordered_window = file_window.orderBy("split", "block")
    header_line = coalesce(
        F.min(col("first_text") + col("shift")).over(file_window), lit(1)
    )
    # Drop the scan results first, since the window shuffles all of a file's blocks to one task.
    offsets_df = (
        blocks_df.drop("outside", "inside")
        .withColumn("first_line", F.sum("size").over(ordered_window) - col("size") + 1)
        .withColumn(
            "opens_split", ~lag("split").over(ordered_window).eqNullSafe(col("split"))
        )
        .withColumn("shift", col("first_line") - col("first"))
        .withColumn("numbering", struct("shift", header_line.alias("header")))
    )
    join_keys = ["file_name", "split", "block"]
    return join_lookup(
        blocks_df.select(*join_keys, "outside", "inside"),
        offsets_df,
        join_keys,
        "inner",
    ).select(
        "file_name",
        "split",
        "first_line",
        "opens_split",
        "numbering",
        "outside",
        "inside",
    )


def _concat_record_lines(lines_df: DataFrame) -> DataFrame:
    """Concatenate the lines of each record, leaving skipped lines as separate rows."""
    is_skipped = col("is_skipped")
    record_id = coalesce("record_id", "line")
    sorted_lines = sort_array(collect_list(struct("line", "text")))
    return lines_df.groupBy(
        "file_name",
        when(is_skipped, col("line")).otherwise(record_id).alias("line"),
        when(is_skipped, record_id).alias("part_of"),
    ).agg(
        array_join(sorted_lines["text"], "\n").alias("text"),
        F.max("is_header").alias("is_header"),
    )


def _strip_line_ending(text: Column) -> Column:
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
