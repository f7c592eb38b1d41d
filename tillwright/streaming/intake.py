"""Streaming ingestion of raw worksheet rows, order edits and CSV exports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwright.functions.measures import count_sum
from tillwright.operators.constraints import (
    first_positions,
    cast_with_raw_cells,
    with_violation_reason,
    with_row_key,
)
from tillwright.operators.frames import union_by_name
from tillwright.operators.joins import (
    lookup_join,
    annotate_hot_keys,
    filter_by_batch_keys,
)
from tillwright.operators.rules import DROPPED, KEPT, REJECTED
from tillwright.plans.audit import append_audit, audit_entries
from tillwright.plans.bronze import write_tagged
from tillwright.plans.cleaning import clean_tables, validate_rows
from tillwright.plans.edits import ensure_current_orders, merge_edits
from tillwright.plans.export_files import (
    EMPTY,
    FILE_COLUMNS,
    REFUSED,
    file_records,
    partition_files,
)
from tillwright.schemas import ORDERS, SHEET_ROW, SHEETS, Sheet
from tillwright.session import checkpoint, run_concurrently
from tillwright.sources.inputs import read_input, read_sheet
from tillwright.sources.warehouse import Part, Transaction, Warehouse
from tillwright.streaming import runner

QUARANTINED = "set aside"

ORDER_OUTCOMES_TABLE = "audit.order_outcomes"
ORDER_OUTCOMES_SCHEMA = (
    "sheet_row bigint, order_id string, outcome string, reason string"
)

LEDGER_TABLE = "landing.ledger"
LEDGER_SCHEMA = """export_day date, sheet_name string, ok_files bigint, empty_files bigint,
                   refused_files bigint, landed_rows bigint, over_limit_rows bigint"""


def validate_orders(
    warehouse: Warehouse,
    orders: DataFrame,
    customers: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Route a stream of order sheet rows, in sheet order, to silver, audit or quarantine.

    Each key's first loadable row is tracked in state indefinitely, since duplicates may arrive at
    any time. Keys written by other jobs also count as duplicates. If a bronze table exists,
    loadable rows are appended to it so that downstream jobs see them.
    """
    keyed = with_row_key(orders, ORDERS)
    typed = cast_with_raw_cells(keyed, ORDERS, trim=True)
    dedup_state = first_positions(keyed, ORDERS, F.col(SHEET_ROW))

    def route_batch(tx: Transaction, batch: DataFrame) -> None:
        rows, state = runner.split_state(batch)
        rows = rows.select(*typed.columns)
        state = state.select(*dedup_state.columns)
        state = state.join(_stored_keys(tx, state), "row_key", "left")
        validated = _validate_batch(rows, state, customers).withColumn(
            "route", F.col("outcome")
        )
        routes = [KEPT, REJECTED, DROPPED, QUARANTINED]
        parts = tx.write_split("silver.orders", validated, "route", routes)
        tx.append("silver.orders", parts[KEPT].select(*ORDERS.columns))
        tx.append(
            "quarantine.orders", parts[QUARANTINED].select(SHEET_ROW, "reason", "cells")
        )
        append_audit(tx, audit_entries({"orders": tx.read_part(parts[REJECTED])}, {}))
        for outcome, part in parts.items():
            tx.append(
                ORDER_OUTCOMES_TABLE,
                part.select(SHEET_ROW, "order_id", "outcome", "reason"),
            )
            if outcome != QUARANTINED and "bronze.orders" in tx.tables:
                tx.append("bronze.orders", part.select(SHEET_ROW, *ORDERS.columns))

    stream = runner.union_with_state(typed, dedup_state)
    return runner.start_stream(
        warehouse,
        "order_validation",
        stream,
        route_batch,
        stateful=True,
        interval=interval,
    )


def _stored_keys(tx: Transaction, batch: DataFrame) -> DataFrame:
    """Return the batch's `row_key`s that already exist in bronze or silver, flagged `is_stored`."""
    tables = (
        tx.read(f"{layer}.orders", "order_id string") for layer in ("bronze", "silver")
    )
    keys = union_by_name(with_row_key(df, ORDERS).select("row_key") for df in tables)
    return (
        filter_by_batch_keys(keys, batch, "row_key")
        .distinct()
        .withColumn("is_stored", F.lit(True))
    )


def _validate_batch(
    batch: DataFrame, dedup_state: DataFrame, customers: DataFrame
) -> DataFrame:
    """Add each row's outcome. Constraint violations are `QUARANTINED`, overriding any rule."""
    batch = annotate_hot_keys(batch, ["row_key", "customer_id"])
    matched = lookup_join(batch, dedup_state, "row_key", salt_by=SHEET_ROW)
    tagged = with_violation_reason(
        matched, is_repeat=F.expr(f"is_stored OR {SHEET_ROW} > first_position")
    )
    parents = {"customers": filter_by_batch_keys(customers, batch, "customer_id")}
    return validate_rows(
        "orders", tagged.withColumnRenamed("reason", "fault"), parents
    ).selectExpr(
        *(SHEET_ROW, *ORDERS.columns, "parent_date", "cells"),
        "coalesce(fault, reason) AS reason",
        f"nvl2(fault, '{QUARANTINED}', outcome) AS outcome",
    )


def apply_order_edits(
    warehouse: Warehouse, edits: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Merge a stream of raw edits, including late and duplicate ones, into `current.orders`."""

    def merge_batch(tx: Transaction, batch: DataFrame) -> None:
        ensure_current_orders(tx)
        merge_edits(tx, ORDERS, batch)

    return runner.start_stream(
        warehouse, "order_edits", edits, merge_batch, interval=interval
    )


def land_export_files(
    warehouse: Warehouse, files: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Ingest a stream of CSV exports into `landing.<sheet>`, and maintain a daily ledger."""
    return runner.start_stream(
        warehouse, "export_files", files, _land_files, interval=interval
    )


def _land_files(tx: Transaction, files: DataFrame) -> None:
    parts = partition_files(tx, files)
    tx.append("quarantine.landing_files", parts[REFUSED])

    def ingest_sheet(sheet: Sheet) -> list[tuple[str, Part]]:
        raw = file_records(tx.read_part(parts[sheet.name]), sheet, FILE_COLUMNS)
        tagged = with_violation_reason(
            cast_with_raw_cells(raw, sheet), is_repeat=F.lit(False)
        )
        landed, over_limit = write_tagged(tx, f"landing.{sheet.name}", tagged, sheet)
        tx.append(f"landing.{sheet.name}", landed)
        tx.append(f"quarantine.landing_{sheet.name}", over_limit)
        return [("landed_rows", landed), ("over_limit_rows", over_limit)]

    metric_parts = [("empty_files", parts[EMPTY]), ("refused_files", parts[REFUSED])]
    metric_parts += [("ok_files", parts[name]) for name in SHEETS]
    for landed in run_concurrently(tx.spark, ingest_sheet, SHEETS.values()).values():
        metric_parts += landed
    entries = [
        tx.read_part(part).selectExpr(
            "date(exported_at) AS export_day", "sheet_name", f"1L {name}"
        )
        for name, part in metric_parts
    ]
    ledger = tx.read(LEDGER_TABLE, LEDGER_SCHEMA)
    group_keys = ledger.columns[:2]
    metric_cols = ledger.columns[2:]
    totals = [count_sum(name).alias(name) for name in metric_cols]
    tx.replace(
        LEDGER_TABLE,
        union_by_name([ledger, *entries]).groupBy(*group_keys).agg(*totals),
    )


def stream_order_validation(spark: SparkSession, source: str) -> DataFrame:
    """Replay the orders sheet through `validate_orders`, and return every row's outcome."""
    warehouse = Warehouse(spark)
    orders = read_sheet(spark, source, "orders")
    cleaned = clean_tables(spark, source, customers=["customer_id", "signup_date"])
    job = partial(
        validate_orders, warehouse, customers=checkpoint(cleaned["customers"])
    )
    ordered_feeds = {"orders": (orders, runner.batch_by_range(orders, SHEET_ROW))}
    runner.replay(spark, job, ordered_feeds, batch_bytes=None)
    return warehouse.read(ORDER_OUTCOMES_TABLE, ORDER_OUTCOMES_SCHEMA)


def stream_order_edits_upsert(spark: SparkSession, source: str) -> DataFrame:
    """Replay the order edits, out of order, through `apply_order_edits`; return the orders."""
    warehouse = Warehouse(spark)
    with warehouse.transaction() as tx:
        ensure_current_orders(tx, source)
    feeds = {
        "edits": (
            read_input(spark, source, "order_edits"),
            runner.batch_by_hash("edit_id"),
        )
    }
    runner.replay(spark, partial(apply_order_edits, warehouse), feeds)
    return warehouse.read("current.orders")


def stream_export_files(spark: SparkSession, source: str) -> DataFrame:
    """Replay the exported files through `land_export_files`, and return the ledger."""
    warehouse = Warehouse(spark)
    feeds = {
        "files": (
            read_input(spark, source, "export_files"),
            runner.batch_by_hash("file_id"),
        )
    }
    runner.replay(spark, partial(land_export_files, warehouse), feeds)
    return warehouse.read(LEDGER_TABLE, LEDGER_SCHEMA)
