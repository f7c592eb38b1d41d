"""Propagate customer corrections to orders, payments and deliveries without a full refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.operators.frames import union_tables
from tillwright.operators.joins import lookup_join
from tillwright.operators.rules import REJECTED
from tillwright.plans.audit import append_audit, audit_entries
from tillwright.plans.bronze import load_bronze
from tillwright.plans.cleaning import (
    PARENTS,
    validate_rows,
    read_bronze,
    with_ancestors,
)
from tillwright.plans.edits import IS_DELETE, is_started, merge_edits, start_current
from tillwright.plans.silver import load_silver
from tillwright.schemas import CUSTOMERS, SHEET_ROW, SHEETS
from tillwright.session import checkpoint_table, run_concurrently
from tillwright.sources.inputs import read_input, read_sheets
from tillwright.sources.warehouse import Transaction, Warehouse

CASCADE_TABLES = with_ancestors(["delivery"])

_VALIDITY_CHANGED = "(reason IS NULL) != (reason_before IS NULL)"
_NEWLY_REJECTED = f"outcome = '{REJECTED}' AND reason IS DISTINCT FROM reason_before"


def apply_customer_edits(tx: Transaction, edits: DataFrame) -> DataFrame:
    """Update silver and audit from raw customer edits, and return the released or withdrawn rows.

    Only affected rows are revalidated: the edited customers, their orders, and the payments
    and deliveries of orders whose validity changed. Each row is validated against both the
    previous and the current state of its parents.
    """
    validated = {"customers": _revalidate_customers(tx, edits)}
    for name, bronze in read_bronze(tx, CASCADE_TABLES[1:]).items():
        validated[name] = _revalidate_children(name, bronze, validated)

    def update_silver(name: str) -> None:
        changes = _rows_to_merge(name, validated)
        tx.merge(
            f"silver.{name}", changes, SHEETS[name].key, remove=F.isnotnull("reason")
        )

    run_concurrently(tx.spark, update_silver, CASCADE_TABLES)
    rejected = {name: df.filter(_NEWLY_REJECTED) for name, df in validated.items()}
    append_audit(tx, audit_entries(rejected, _filter_valid(validated)))
    return union_tables(
        {
            name: df.filter(_VALIDITY_CHANGED).selectExpr(
                f"{SHEETS[name].key} AS row_key",
                "nvl2(reason, 'withdrawn', 'released') AS change",
                "coalesce(reason, reason_before) AS reason",
            )
            for name, df in validated.items()
        }
    )


def _revalidate_customers(tx: Transaction, edits: DataFrame) -> DataFrame:
    """Merge edits and validate each edited customer before and after. Missing rows are 'absent'."""
    existing = tx.read("current.customers")
    applied_edits = merge_edits(tx, CUSTOMERS, edits)
    before = validate_rows(
        "customers", existing.join(applied_edits, "customer_id", "left_semi"), {}
    ).selectExpr(
        "customer_id",
        "outcome AS outcome_before",
        "reason AS reason_before",
        "signup_date AS signup_date_before",
    )
    after = validate_rows("customers", applied_edits.filter(f"NOT ({IS_DELETE})"), {})
    return checkpoint_table(
        after.join(before, "customer_id", "full").withColumns(
            {
                SHEET_ROW: F.lit(None).cast("bigint"),
                "reason": F.expr("nvl2(outcome, reason, 'absent')"),
                "reason_before": F.expr(
                    "nvl2(outcome_before, reason_before, 'absent')"
                ),
            }
        )
    )


def _revalidate_children(
    name: str, bronze: DataFrame, validated: dict[str, DataFrame]
) -> DataFrame:
    """Revalidate bronze rows whose parent changed, adding `reason_before` and the current `reason`."""
    parent = PARENTS[name]
    changed_parents = _rows_to_merge(parent.name, validated)
    affected = lookup_join(
        bronze, changed_parents, parent.key, "left_semi", salt_by=SHEET_ROW
    )
    clean_before = {
        table: df.filter("reason_before IS NULL") for table, df in validated.items()
    }
    clean_before["customers"] = clean_before["customers"].selectExpr(
        "customer_id", "signup_date_before AS signup_date"
    )
    before = validate_rows(name, affected, clean_before).selectExpr(
        *bronze.columns, "reason AS reason_before"
    )
    return checkpoint_table(validate_rows(name, before, _filter_valid(validated)))


def _rows_to_merge(name: str, validated: dict[str, DataFrame]) -> DataFrame:
    """Return the changes to silver: all edited customers, or child rows whose validity changed."""
    return (
        validated[name]
        if name == "customers"
        else validated[name].filter(_VALIDITY_CHANGED)
    )


def _filter_valid(validated: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {name: df.filter("reason IS NULL") for name, df in validated.items()}


def quarantine_release(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply customer edits and return the rows that became valid or invalid.

    If the warehouse lacks bronze or silver tables, they are first loaded from the worksheets.
    """
    warehouse = Warehouse(spark, target)
    with warehouse.transaction() as tx:
        required_tables = {
            f"{layer}.{name}"
            for layer in ("bronze", "silver")
            for name in CASCADE_TABLES
        }
        if not required_tables <= tx.tables.keys():
            load_bronze(tx, read_sheets(spark, source, CASCADE_TABLES))
            load_silver(tx, read_bronze(tx, CASCADE_TABLES))
        if not is_started(tx, CUSTOMERS, "silver.customers"):
            bronze = read_bronze(tx, ["customers"])
            start_current(tx, CUSTOMERS, bronze["customers"], "silver.customers")
    with warehouse.transaction() as tx:
        return apply_customer_edits(tx, read_input(spark, source, "customer_edits"))
