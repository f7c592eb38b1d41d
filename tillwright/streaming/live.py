"""Start a streaming job on inbox folders, reading its static tables from the warehouse."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql.streaming import StreamingQuery

from tillwright.schemas import ORDERS, PAYMENTS, Sheet
from tillwright.sources.warehouse import Warehouse
from tillwright.streaming import figures, intake
from tillwright.streaming.runner import read_inbox


@dataclass(frozen=True)
class LiveJob:
    """A streaming job definition: its entry point, feed schemas and static silver tables."""

    start: Callable[..., StreamingQuery]
    feeds: Mapping[str, str]
    fixed_tables: Sequence[str] = ()


def _cells(sheet: Sheet) -> str:
    return ", ".join(f"{name} string" for name in sheet.columns)


def _typed_schema_ddl(sheet: Sheet) -> str:
    return ", ".join(f"{field.name} {field.sql_type}" for field in sheet.fields)


LIVE_JOBS = {
    "order_validation": LiveJob(
        intake.validate_orders,
        {"orders": f"sheet_row bigint, {_cells(ORDERS)}"},
        ["customers"],
    ),
    "order_edits": LiveJob(
        intake.apply_order_edits,
        {
            "edits": f"edit_id bigint, edited_at timestamp_ntz, edit_type string, {_cells(ORDERS)}"
        },
    ),
    "export_files": LiveJob(
        intake.land_export_files,
        {
            "files": "file_id bigint, sheet_name string, exported_at timestamp_ntz, content string"
        },
    ),
    "product_sales": LiveJob(
        figures.track_product_sales, {"orders": _typed_schema_ddl(ORDERS)}, ["products"]
    ),
    "monthly_kpis": LiveJob(
        figures.track_monthly_kpis, {"orders": _typed_schema_ddl(ORDERS)}, ["customers"]
    ),
    "payment_matching": LiveJob(
        figures.match_payments,
        {"orders": _typed_schema_ddl(ORDERS), "payments": _typed_schema_ddl(PAYMENTS)},
    ),
}


def start_live(
    warehouse: Warehouse,
    name: str,
    inbox: str,
    interval: str | None = None,
    silver: Warehouse | None = None,
) -> StreamingQuery:
    """Start or resume a job from `LIVE_JOBS`, reading each feed from `<inbox>/<feed>`.

    Static tables are snapshotted at startup, from `silver` if given, otherwise from `warehouse`.
    """
    job = LIVE_JOBS[name]
    inputs = {
        table: (silver or warehouse).read(f"silver.{table}")
        for table in job.fixed_tables
    }
    for feed, schema in job.feeds.items():
        inputs[feed] = read_inbox(warehouse.spark, f"{inbox}/{feed}", schema)
    return job.start(warehouse, **inputs, interval=interval)
