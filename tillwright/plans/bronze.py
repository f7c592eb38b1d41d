"""Bronze layer: load worksheets into typed tables, enforcing unique keys and column limits.

Rows that violate these constraints go to `quarantine.<table>` with their raw cells and the
reason. Bronze validates nothing else: padding, impossible values and orphaned references are kept.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.cells import trim_to_null
from tillwright.operators.constraints import (
    VIOLATION_OVER_LIMIT,
    VIOLATION_DUPLICATE_KEY,
    resolve_violations,
    tag_faults,
)
from tillwright.operators.frames import literal_frame, union_by_name, union_tables
from tillwright.operators.joins import observe_hot_keys
from tillwright.schemas import SHEET_ROW, SHEETS, TEXT, Sheet
from tillwright.session import run_concurrently
from tillwright.sources.inputs import read_sheets
from tillwright.sources.warehouse import Part, Snapshot, Transaction, Warehouse

log = logging.getLogger(__name__)


class LoadRefusedError(ValueError):
    """Raised when a strict load finds invalid rows. `report` is the `validate_sheets` result."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


def write_tagged(
    tx: Transaction, table: str, tagged_df: DataFrame, sheet: Sheet
) -> tuple[Part, Part]:
    """Write the output of `tag_faults` in one pass, split into loaded and quarantined parts."""
    position_columns = [
        c for c in tagged_df.columns if c not in (*sheet.columns, "reason", "cells")
    ]
    routed_df = tagged_df.withColumn(
        "fate", F.expr("nvl2(reason, 'set_aside', 'loaded')")
    )
    parts = tx.write_split(table, routed_df, "fate", ["loaded", "set_aside"])
    return (
        parts["loaded"].select(*position_columns, *sheet.columns),
        parts["set_aside"].select(*position_columns, "reason", "cells"),
    )


def load_bronze(tx: Transaction, sheets: Mapping[str, DataFrame]) -> None:
    """Replace the bronze and quarantine tables of the given worksheets.

    Each worksheet is scanned once for its keys and once for the write. The write provisionally
    quarantines all rows that may have duplicate keys. Only those rows are then deduplicated, and
    the first row for each key is loaded.
    """

    def load_sheet(name: str) -> None:
        sheet, table = SHEETS[name], f"bronze.{name}"
        foreign_keys = {column: trim_to_null(column) for column in sheet.references}
        tagged_df = tag_faults(sheets[name], sheet, provisional=True)
        tagged_df, add_hot_key_metadata = observe_hot_keys(tagged_df, foreign_keys)
        loaded, quarantined = write_tagged(tx, table, tagged_df, sheet)
        if not loaded.row_count + quarantined.row_count:
            log.warning("The %s sheet is empty", name)
        parts = [replace(loaded, schema=add_hot_key_metadata(loaded.schema))]
        if quarantined.row_count:
            resolved_df = resolve_violations(tx.read_leftovers(quarantined), sheet)
            deduplicated, quarantined = write_tagged(tx, table, resolved_df, sheet)
            parts.append(deduplicated)
        tx.replace(table, *parts)
        tx.replace(f"quarantine.{name}", quarantined)

    run_concurrently(tx.spark, load_sheet, sheets)


def validate_sheets(spark: SparkSession, sheets: Mapping[str, DataFrame]) -> DataFrame:
    """Report each worksheet's status (valid, invalid or empty) and its first bad row."""
    bad_row_number = F.when(F.isnotnull("reason"), F.col(SHEET_ROW))
    status = (
        F.when(F.count("*") == 0, "empty")
        .when(F.count("reason") > 0, "invalid")
        .otherwise("valid")
    )

    def validate_sheet(name: str) -> DataFrame:
        return tag_faults(sheets[name], SHEETS[name]).agg(
            status.alias("status"),
            F.count("reason").alias("bad_rows"),
            F.min(bad_row_number).alias("first_bad_row"),
            F.min_by("reason", bad_row_number).alias("first_fault"),
        )

    return union_tables(run_concurrently(spark, validate_sheet, sheets))


def load_bronze_strictly(tx: Transaction, sheets: Mapping[str, DataFrame]) -> DataFrame:
    """Load bronze only if no row would be quarantined; otherwise raise `LoadRefusedError`."""
    validation_df = validate_sheets(tx.spark, sheets)
    results = validation_df.collect()
    report = literal_frame(tx.spark, results, validation_df.schema)
    errors = [
        f"{row.table_name} has {row.bad_rows} bad rows (row {row.first_bad_row}: {row.first_fault})"
        for row in results
        if row.bad_rows
    ]
    if errors:
        raise LoadRefusedError(f"Bronze load refused: {'; '.join(errors)}", report)
    load_bronze(tx, sheets)
    return report


def column_statistics(snapshot: Snapshot) -> DataFrame:
    """Return the row count, non-null count and total text length of each bronze column."""

    def compute_stats(sheet: Sheet) -> DataFrame:
        column_stats = [
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.count("*").alias("row_count"),
                F.count(field.name).alias("non_null_count"),
                F.expr(
                    f"coalesce(sum(length({field.name})), 0)"
                    if field.sql_type == TEXT
                    else "bigint(NULL)"
                ).alias("text_length"),
            )
            for field in sheet.fields
        ]
        stats_df = snapshot.read(f"bronze.{sheet.name}").agg(
            F.array(*column_stats).alias("columns")
        )
        return stats_df.select(F.inline("columns"))

    return union_tables({name: compute_stats(sheet) for name, sheet in SHEETS.items()})


def bronze_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load all five worksheets into bronze, and count the rows read, quarantined and loaded."""
    sheets = read_sheets(spark, source)
    with Warehouse(spark, target).transaction() as tx:
        load_bronze(tx, sheets)

    def count_outcomes(name: str) -> DataFrame:
        outcomes_df = union_by_name(
            [
                sheets[name].selectExpr("'read' AS fate"),
                tx.read(f"quarantine.{name}").selectExpr("reason AS fate"),
                tx.read(f"bronze.{name}").selectExpr("'loaded' AS fate"),
            ]
        )
        return outcomes_df.selectExpr(
            "count_if(fate = 'read') AS sheet_rows",
            f"count_if(fate = '{VIOLATION_OVER_LIMIT}') AS over_limit_rows",
            f"count_if(fate = '{VIOLATION_DUPLICATE_KEY}') AS repeated_key_rows",
            "count_if(fate = 'loaded') AS loaded_rows",
        )

    return union_tables({name: count_outcomes(name) for name in sheets})


def bronze_load_strict(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Run an all-or-nothing bronze load. Report each sheet's status even if validation fails."""
    try:
        with Warehouse(spark, target).transaction() as tx:
            report = load_bronze_strictly(tx, read_sheets(spark, source))
    except LoadRefusedError as error:
        log.error("%s", error)
        return error.report.withColumn("published", F.lit(False))
    return report.withColumn("published", F.lit(True))


def bronze_load_with_totals(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load bronze, and return per-column control totals to reconcile a transfer (e.g. via CSV)."""
    with Warehouse(spark, target).transaction() as tx:
        load_bronze(tx, read_sheets(spark, source))
    return column_statistics(tx)


def _load_table(
    spark: SparkSession, source: str, target: str | None, name: str
) -> DataFrame:
    with Warehouse(spark, target).transaction() as tx:
        load_bronze(tx, read_sheets(spark, source, [name]))
    return tx.read(f"bronze.{name}")


def bronze_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replace bronze customers, parsing dates and integers. Malformed or blank cells become null."""
    return _load_table(spark, source, target, "customers")


def bronze_products(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replace bronze products, with prices, ratings and rates rounded to their decimal scales."""
    return _load_table(spark, source, target, "products")


def bronze_orders(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replace bronze orders, with typed dates, amounts and flags."""
    return _load_table(spark, source, target, "orders")


def bronze_payments(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replace bronze payments, keeping every payment attempt for an order."""
    return _load_table(spark, source, target, "payments")


def bronze_delivery(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replace bronze deliveries, without truncating free-text feedback."""
    return _load_table(spark, source, target, "delivery")
