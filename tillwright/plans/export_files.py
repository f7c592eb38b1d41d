"""Validate and ingest CSV exports provided as one file per row, in the `content` column."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions import csv_text
from tillwright.operators.constraints import tag_faults
from tillwright.plans.bronze import write_tagged
from tillwright.schemas import SHEETS, Sheet
from tillwright.session import run_concurrently
from tillwright.sources.inputs import read_input
from tillwright.sources.warehouse import Part, Transaction, Warehouse

log = logging.getLogger(__name__)

FILE_COLUMNS = ("file_id", "sheet_name", "exported_at")
EMPTY = "empty"
REFUSED = "refused"


def parse_files(files: DataFrame) -> DataFrame:
    """Parse each file, adding its `records`, header `names`, `status` and `record_count`.

    The status is the first match among 'unknown sheet', 'malformed' (invalid quoting or
    inconsistent field counts), 'empty', 'bad header' and 'ok'.
    """
    records = F.col("records")
    header = F.col("names")
    sheet_name = F.col("sheet_name")
    field_counts = F.array_distinct(F.transform(records, lambda record: F.size(record)))
    status = (
        F.when(~sheet_name.isin(*SHEETS), "unknown sheet")
        .when(records.isNull() | (F.size(field_counts) > 1), "malformed")
        .when(F.size(records) < 2, EMPTY)
    )
    for name, sheet in SHEETS.items():
        has_valid_header = csv_text.is_valid_header(
            header, sheet.columns, sheet.required_columns
        )
        status = status.when((sheet_name == name) & has_valid_header, "ok")
    is_readable = ~F.col("status").isin("unknown sheet", "malformed")
    record_count = F.greatest(F.size(records) - 1, F.lit(0)).cast("bigint")
    return (
        files.withColumn("records", csv_text.records(F.col("content")))
        .withColumn("names", csv_text.normalize_header(F.get(records, 0)))
        .withColumn("status", status.otherwise("bad header"))
        .withColumn("record_count", F.when(is_readable, record_count))
    )


def partition_files(tx: Transaction, files: DataFrame) -> dict[str, Part]:
    """Parse each file once and write one part per sheet, plus the `EMPTY` and `REFUSED` parts."""
    status = F.col("status")
    destination = F.when(status == "ok", F.col("sheet_name")).when(
        status == EMPTY, EMPTY
    )
    unquoted = F.transform(
        "records", lambda record: F.transform(record, csv_text.unquote)
    )
    parsed = parse_files(files).select(
        *FILE_COLUMNS,
        "status",
        "names",
        F.when(status == "ok", unquoted).alias("records"),
        F.when(status != "ok", F.col("content")).alias("content"),
        destination.otherwise(REFUSED).alias("destination"),
    )
    parts = tx.write_split(
        "export_files", parsed, "destination", [*SHEETS, EMPTY, REFUSED]
    )
    for part_name in (EMPTY, REFUSED):
        parts[part_name] = parts[part_name].select(*FILE_COLUMNS, "status", "content")
        if parts[part_name].row_count:
            log.warning("%d export files are %s", parts[part_name].row_count, part_name)
    return parts


def file_records(
    parsed: DataFrame, sheet: Sheet, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Explode a sheet's valid files into one row of strings per data record, with its `record_no`."""
    cells = [F.get("record", f"positions.{name}").alias(name) for name in sheet.columns]
    return (
        parsed.withColumn(
            "positions", csv_text.positions(F.col("names"), sheet.columns)
        )
        .select(
            *passthrough_columns,
            "positions",
            F.posexplode("records").alias("record_no", "record"),
        )
        .filter("record_no > 0")
        .select(*passthrough_columns, F.col("record_no").cast("bigint"), *cells)
    )


def ingest_files(tx: Transaction, files: DataFrame) -> None:
    """Replace the `ingested.<sheet>` tables with the typed records from all valid files.

    Keys are deduplicated across files, keeping the first record from the lowest `file_id`.
    """
    parts = partition_files(tx, files)
    tx.replace("quarantine.ingested_files", parts[REFUSED])

    def load_sheet(sheet: Sheet) -> None:
        raw = file_records(tx.read_part(parts[sheet.name]), sheet, ["file_id"])
        tagged = tag_faults(raw, sheet, ["file_id", "record_no"])
        loaded, quarantined = write_tagged(tx, f"ingested.{sheet.name}", tagged, sheet)
        tx.replace(f"ingested.{sheet.name}", loaded)
        tx.replace(f"quarantine.ingested_{sheet.name}", quarantined)

    run_concurrently(tx.spark, load_sheet, SHEETS.values())


def export_file_check(spark: SparkSession, source: str) -> DataFrame:
    """Return the validation status and data record count of each exported file."""
    parsed = parse_files(read_input(spark, source, "export_files"))
    return parsed.select("file_id", "sheet_name", "status", "record_count")


def export_file_ingest(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Ingest all exported files, matching columns by name, and return the ingested orders."""
    with Warehouse(spark, target).transaction() as tx:
        ingest_files(tx, read_input(spark, source, "export_files"))
    return tx.read("ingested.orders")
