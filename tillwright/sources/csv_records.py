"""Split CSV files of any size into records in parallel, with strict validation.

Spark's CSV reader repairs malformed quoting, pads short records and reads each multiline file in a
single task. This module reads files as splittable text instead. A line ends a record if and only
if the cumulative quote count at its end is even. That count is a running sum, computed first
within each file block and then across blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwright.functions import csv_text
from tillwright.operators.frames import union_by_name
from tillwright.session import checkpoint_table


class CsvFormatError(ValueError):
    """Raised when a CSV file cannot be read without losing or altering data."""


def raise_on_format_error(df: DataFrame) -> None:
    """Raise `CsvFormatError` if any row has a `fault`, reporting its `file` and `record_no`."""
    if (
        bad_row := df.select("file", "record_no", "fault")
        .filter("fault IS NOT NULL")
        .first()
    ):
        raise CsvFormatError(
            f"{bad_row.file}, record {bad_row.record_no}: {bad_row.fault}"
        )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return each record's `file`, `record_no` and `text`, without the trailing LF or CRLF.

    Empty lines are skipped. Malformed quoting or invalid encoding raises `CsvFormatError`.
    """
    lines = _read_numbered_lines(spark, path)
    quotes = [
        F.when(F.col(flag), '"').otherwise("") for flag in ("starts_open", "ends_open")
    ]
    error = (
        F.when(~F.is_valid_utf8("text"), "it is not UTF-8")
        .when(
            ~csv_text.is_well_formed(F.concat(quotes[0], "text", quotes[1])),
            "broken quoting",
        )
        .when(F.col("record_no") > F.col("file_records"), "a quote is never closed")
    )
    raise_on_format_error(lines.withColumn("fault", error))

    is_multiline = F.col("starts_open") | F.col("ends_open")
    fragments = F.sort_array(F.collect_list(F.struct("block", "line", "text")))["text"]
    multiline = lines.filter(is_multiline).groupBy("file", "record_no")
    single_line = lines.filter(~is_multiline & (F.col("text") != "")).select(
        "file", "record_no", "text"
    )
    return union_by_name(
        [single_line, multiline.agg(F.array_join(fragments, "\n").alias("text"))]
    )


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with their `record_no` and flags for starting or ending inside a quoted field."""
    window = Window.partitionBy("file", "block").orderBy("place")
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lines = checkpoint_table(
        spark.read.text(path, lineSep="\n")
        .selectExpr(
            "value",
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS place",
            """octet_length(value) - octet_length(replace(value, '"')) AS quotes""",
        )
        .withColumns(
            {"line": F.count("*").over(window), "odd": F.sum("quotes").over(window) % 2}
        )
        .withColumn("odd_lines", F.sum("odd").over(window))
    )

    # Quote parity is inverted in a block that starts inside quotes: odd-parity lines end records.
    completed_records = F.expr("if(flipped = 1, odd_lines, line - odd_lines)")
    file_window = Window.partitionBy("file")
    prior_blocks = file_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = (
        lines.groupBy("file", "block")
        .agg(F.sum("quotes"), F.count("*"), F.sum("odd"))
        .toDF("file", "block", "quotes", "line", "odd_lines")
        .withColumn(
            "flipped", F.coalesce(F.sum("quotes").over(prior_blocks), F.lit(0)) % 2
        )
        .select(
            *("file", "block", "flipped"),
            F.coalesce(F.sum(completed_records).over(prior_blocks), F.lit(0)).alias(
                "records_before"
            ),
            F.sum(completed_records).over(file_window).alias("file_records"),
        )
    )
    ends_in_quotes = F.col("odd") != F.col("flipped")
    without_cr = F.left("value", F.length("value") - 1)
    ends_in_crlf = ~ends_in_quotes & F.col("value").endswith("\r")
    return lines.join(checkpoint_table(blocks), ["file", "block"]).select(
        *("file", "block", "line", "file_records"),
        (
            F.col("records_before") + completed_records + ends_in_quotes.cast("int")
        ).alias("record_no"),
        (ends_in_quotes != (F.col("quotes") % 2 == 1)).alias("starts_open"),
        ends_in_quotes.alias("ends_open"),
        F.when(ends_in_crlf, without_cr).otherwise(F.col("value")).alias("text"),
    )
