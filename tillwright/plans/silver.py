"""Silver layer: bronze rows that pass the rules in `plans.cleaning`, stored with an audit trail."""

from __future__ import annotations

import logging
from collections.abc import Container, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.operators.frames import union_by_name
from tillwright.operators.rules import DROPPED, KEPT, REJECTED
from tillwright.plans import audit
from tillwright.plans.bronze import load_bronze
from tillwright.plans.cleaning import (
    PARENTS,
    derive_bronze,
    validate_rows,
    read_bronze,
    with_ancestors,
)
from tillwright.schemas import SHEET_ROW, SHEETS
from tillwright.session import checkpoint, run_concurrently
from tillwright.sources.inputs import read_input, read_sheets
from tillwright.sources.warehouse import Part, Transaction, Warehouse

log = logging.getLogger(__name__)

# Up to this size, joining the parent to every row is cheaper than prefiltering the foreign keys.
SMALL_PARENT_ROWS = 100_000


def _validate_and_write(
    tx: Transaction,
    name: str,
    rows: DataFrame,
    clean: Mapping[str, DataFrame],
    use_prefilter: bool,
) -> dict[str, list[Part]]:
    """Validate and write a table's rows, and return the written parts keyed by outcome."""
    parts = {KEPT: [], REJECTED: [], DROPPED: []}

    def write_by_outcome(validated: DataFrame) -> None:
        for outcome, part in tx.write_split(
            f"silver.{name}", validated, "outcome", [*parts]
        ).items():
            parts[outcome].append(part)

    def write_prefiltered(prefiltered: DataFrame) -> DataFrame:
        write_by_outcome(prefiltered)
        return tx.read_leftovers(parts[REJECTED].pop())

    write_by_outcome(
        validate_rows(name, rows, clean, write_prefiltered if use_prefilter else None)
    )
    return parts


def load_silver(
    tx: Transaction,
    bronze: Mapping[str, DataFrame],
    audited: Container[str] = SHEETS,
    stored: bool = True,
) -> dict[str, dict[str, list[Part]]]:
    """Rebuild the silver tables from trimmed `bronze`, parents first, and audit rejected rows.

    Each table is validated and written partitioned by outcome. The kept parts form the silver
    table used to validate its children; rejected parts of `audited` tables feed the audit table.
    Returns the parts by table and outcome. If `stored` is false, bronze is expensive to
    recompute and is scanned only once.
    """
    parts, clean = {}, {}

    def count_rows(name: str, outcome: str) -> int:
        return sum(part.row_count for part in parts[name][outcome])

    def load_chain(leaf_table: str) -> None:
        chain = [name for name in with_ancestors([leaf_table]) if name in bronze]
        for name in chain:
            parent_count = (
                count_rows(PARENTS[name].name, KEPT) if name in PARENTS else 0
            )
            table = f"silver.{name}"
            use_prefilter = stored and parent_count > SMALL_PARENT_ROWS
            parts[name] = _validate_and_write(
                tx, name, bronze[name], clean, use_prefilter
            )
            tx.replace(
                table,
                *(part.select(*SHEETS[name].columns) for part in parts[name][KEPT]),
            )
            clean[name] = tx.read(table)
            if dropped_count := count_rows(name, DROPPED):
                log.info("%s: dropped %d rows without audit", table, dropped_count)

    # Products have no parent or child table, so they load concurrently with the dependency chain.
    run_concurrently(tx.spark, load_chain, ["products", "delivery"])
    rejected = {
        name: union_by_name(map(tx.read_part, parts[name][REJECTED]))
        for name in bronze
        if name in audited
    }
    audit.append_audit(tx, audit.audit_entries(rejected, clean))
    return parts


def silver_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the bronze, silver and audit tables, and return each bronze row's validation outcome."""
    warehouse = Warehouse(spark, target)
    with warehouse.transaction() as tx:
        load_bronze(tx, read_sheets(spark, source))
    with warehouse.transaction() as tx:
        parts = load_silver(tx, read_bronze(tx))
    return union_by_name(
        tx.read_part(part).selectExpr(
            f"'{name}' AS table_name",
            SHEET_ROW,
            f"{sheet.key} AS row_key",
            f"'{outcome}' AS outcome",
            "reason",
        )
        for name, sheet in SHEETS.items()
        for outcome in parts[name]
        for part in parts[name][outcome]
    )


def _load_table(
    spark: SparkSession, source: str, target: str | None, name: str
) -> DataFrame:
    """Replace a silver table and its ancestors, and revalidate its existing descendants.

    This preserves referential integrity. Rejected ancestor rows are audited by their own jobs.
    """
    tables = derive_bronze(read_sheets(spark, source, with_ancestors([name])))
    with Warehouse(spark, target).transaction() as tx:
        descendants = {
            other: tx.read(f"silver.{other}").withColumn(
                SHEET_ROW, F.xxhash64(sheet.key)
            )
            for other, sheet in SHEETS.items()
            if other != name
            and name in with_ancestors([other])
            and f"silver.{other}" in tx.tables
        }
        load_silver(
            tx, tables | descendants, audited=[name, *descendants], stored=False
        )
    return tx.read(f"silver.{name}")


def silver_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replace silver customers, excluding rows with a null key or an out-of-range age."""
    return _load_table(spark, source, target, "customers")


def silver_products(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replace silver products, requiring a non-null key, a positive price and non-negative stock."""
    return _load_table(spark, source, target, "products")


def silver_orders(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replace silver orders, requiring a clean customer, a positive amount and no date before signup."""
    return _load_table(spark, source, target, "orders")


def silver_payments(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replace silver payments. Each must reference a clean order and not predate it."""
    return _load_table(spark, source, target, "payments")


def silver_delivery(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replace silver deliveries. Each must reference a clean order and predate none of its payments."""
    return _load_table(spark, source, target, "delivery")


def audit_rejected_rows(spark: SparkSession, source: str) -> DataFrame:
    """Return the audit entries that a refresh would append, without writing any tables."""
    clean, rejected = {}, {}
    for name, df in derive_bronze(read_sheets(spark, source)).items():
        validated = validate_rows(name, df, clean)
        if name == "delivery":
            validated = validated.filter(F.col("outcome") == REJECTED)
        if name in ("orders", "payments", "delivery"):
            validated = checkpoint(validated)
        clean[name] = validated.filter(F.col("outcome") == KEPT)
        rejected[name] = validated.filter(F.col("outcome") == REJECTED)
    return audit.audit_entries(rejected, clean)


def audit_append(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append this run's rejected rows to the audit table and return the full table.

    A missing table is initialized from the source's `audit_history`. `history_id` equals `id`
    for rows that existed before this run, and is null otherwise.
    """
    warehouse = Warehouse(spark, target)
    if audit.AUDIT_TABLE not in warehouse.snapshot().tables:
        with warehouse.transaction() as tx:
            audit.import_audit(tx, read_input(spark, source, "audit_history"))
    with warehouse.transaction() as tx:
        is_existing = F.col("id") <= F.lit(audit.last_audit_id(tx))
        audit.append_audit(tx, audit_rejected_rows(spark, source))
    history_id = F.when(is_existing, F.col("id")).alias("history_id")
    return tx.read(audit.AUDIT_TABLE).select(
        "id", history_id, "table_name", "reason", "row_data", "created_at"
    )
