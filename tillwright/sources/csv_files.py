"""Read and write CSV, preserving commas, quotes, backslashes, whitespace and line breaks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwright.functions import cells, csv_text
from tillwright.operators.coercion import HeaderError
from tillwright.operators.joins import lookup_join
from tillwright.operators.ranking import first_per_group, scan_in_order
from tillwright.schemas import SHEET_ROW, Sheet
from tillwright.session import checkpoint_table
from tillwright.sources.csv_records import raise_on_format_error, read_records

# Quotes are escaped by doubling, empty fields are null, and whitespace is preserved.
DIALECT = {
    "header": True,
    "lineSep": "\n",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_MAX_RECORDS = 2**40


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new folder of CSV files, each with a header. The folder must not exist."""
    df.write.options(**DIALECT).csv(path, emptyValue="")


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a folder written by `write_csv`. Without a `schema`, all columns are strings."""
    reader = spark.read.options(**DIALECT)
    return reader.csv(
        path, schema, enforceSchema=False, multiLine=True, mode="FAILFAST"
    )


def inferred_columns(df: DataFrame) -> list[Column]:
    """Cast each string column to the first of bigint, double and date that fits all its values.

    Uses the worksheet parsing rules, because Spark's schema inference treats `1D` as a number.
    """
    candidates = {
        name: [
            cells.extract_numeric_text(name).try_cast("bigint"),
            cells.extract_numeric_text(name).try_cast("double"),
            cells.parse_date(name),
            F.col(cells.quote_identifier(name)),
        ]
        for name in df.columns
    }
    non_null_counts = df.agg(
        *(F.array(*map(F.count, casts)) for casts in candidates.values())
    ).first()
    return [
        casts[counts.index(counts[-1]) if counts[-1] else -1].alias(name)
        for (name, casts), counts in zip(
            candidates.items(), non_null_counts, strict=True
        )
    ]


def read_sheet_csv(spark: SparkSession, path: str, sheet: Sheet) -> DataFrame:
    """Read a worksheet export (a CSV file or folder) as `sheet_row` and string columns.

    Each file starts with its own header, matched regardless of case, padding and column order.
    Unless all files have a `sheet_row` column, rows are numbered by file name, then record order.

    Malformed records are never repaired or skipped. An invalid header raises `HeaderError`.
    Malformed quoting, a field count that differs from the header's, and a missing or duplicate
    `sheet_row` raise `CsvFormatError`. Both errors include the file name.
    """
    records = read_records(spark, path)
    headers = _file_headers(records, sheet)
    if headers.filter(f"positions.{SHEET_ROW} < 0").isEmpty():
        sheet_row = _cell(SHEET_ROW).try_cast("bigint")
    else:
        headers = checkpoint_table(
            scan_in_order(headers, [], ["file"], totals={"no": F.lit(1)})
        )
        sheet_row = F.expr(f"(no - 1) * {_MAX_RECORDS} + record_no - header_no")

    width_error = F.format_string(
        "%d fields, but the header has %d", F.size("fields"), "width"
    )
    error = F.when(F.size("fields") != F.col("width"), width_error).when(
        sheet_row.isNull(), f"{SHEET_ROW} is not a whole number"
    )
    parsed_df = checkpoint_table(
        lookup_join(
            records, headers, "file", "inner", salt_by="record_no", find_hot_keys=True
        )
        .filter("record_no > header_no")
        .withColumn("fields", csv_text.fields(F.col("text")))
        .select(
            *("file", "record_no", error.alias("fault"), sheet_row.alias(SHEET_ROW)),
            *(_cell(name).alias(name) for name in sheet.columns),
        )
    )
    raise_on_format_error(parsed_df)
    if duplicate := parsed_df.groupBy(SHEET_ROW).count().filter("count > 1").first():
        error = F.when(
            F.col(SHEET_ROW) == duplicate[0], f"{SHEET_ROW} {duplicate[0]} is repeated"
        )
        raise_on_format_error(parsed_df.withColumn("fault", error))
    return parsed_df.select(SHEET_ROW, *sheet.columns)


def _cell(name: str) -> Column:
    return F.nullif(csv_text.unquote(F.get("fields", f"positions.{name}")), F.lit(""))


def _file_headers(records: DataFrame, sheet: Sheet) -> DataFrame:
    """Return the sheet's column positions per file. Raise `HeaderError` on an invalid header."""
    columns = [SHEET_ROW, *sheet.columns]
    names = csv_text.normalize_header(csv_text.fields(F.col("text"))).alias("names")
    first_records = first_per_group(records, ["file"], ["record_no"])
    headers = checkpoint_table(first_records.select("file", "record_no", names))
    is_valid = csv_text.is_valid_header(F.col("names"), columns, sheet.required_columns)
    if invalid_header := headers.filter(~is_valid).first():
        raise HeaderError(
            f"{invalid_header.file} has the header {invalid_header.names}. It needs "
            f"{sheet.required_columns}, and may have each of {columns} once."
        )
    return headers.select(
        "file",
        F.col("record_no").alias("header_no"),
        F.size("names").alias("width"),
        csv_text.positions(F.col("names"), columns).alias("positions"),
    )
