"""SCD Type 2 history of each customer's city and age, the attributes the dashboard filters on.

Initial states and all valid edits are stored alongside the history. A late-arriving edit can
change any of a customer's validity intervals, so customers affected by new edits have their
versions rebuilt from those tables. Other customers' versions are unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.operators.constraints import loadable_rows
from tillwright.operators.frames import union_by_name
from tillwright.operators.joins import lookup_join
from tillwright.operators.ranking import first_per_group, scan_in_order
from tillwright.plans.edits import IS_DELETE, type_edits
from tillwright.schemas import CUSTOMERS
from tillwright.sources.inputs import read_input, read_sheet
from tillwright.sources.warehouse import Transaction, Warehouse

HISTORY_TABLE = "history.customers"
_STARTS_TABLE = "history.customer_starts"
_EVENTS_TABLE = "history.customer_events"


def versions(events: DataFrame) -> DataFrame:
    """Return one row per interval in which a customer's `state` is unchanged.

    A null state means the customer is absent. Ties on a customer's `edited_at` are resolved by
    the highest `edit_id`. Both columns are null for the initial state.
    """
    states = first_per_group(events, ["customer_id", "edited_at"], [F.desc("edit_id")])
    changes = scan_in_order(
        states, ["customer_id"], ["edited_at"], previous={"state_before": "state"}
    ).filter("state IS DISTINCT FROM state_before")
    intervals = scan_in_order(
        changes.select("customer_id", "edited_at", "state"),
        ["customer_id"],
        ["edited_at"],
        totals={"version": F.expr("nvl2(state, 1, 0)")},
        following={"valid_to": "edited_at"},
    )
    return intervals.filter("state IS NOT NULL").selectExpr(
        "customer_id",
        "int(version) AS version",
        "state.*",
        "edited_at AS valid_from",
        "valid_to",
    )


def initialize_history(tx: Transaction, customers: DataFrame) -> None:
    """Write an initial, open-ended version for each trimmed bronze customer with a non-null key."""
    initial_versions = customers.filter("customer_id IS NOT NULL").selectExpr(
        *("customer_id", "1 AS version", "city", "age"),
        "CAST(NULL AS timestamp_ntz) AS valid_from",
        "CAST(NULL AS timestamp_ntz) AS valid_to",
    )
    part = tx.write(HISTORY_TABLE, initial_versions)
    tx.replace(HISTORY_TABLE, part)
    tx.replace(_STARTS_TABLE, part.select("customer_id", "city", "age"))


def update_history(tx: Transaction, edits: DataFrame) -> None:
    """Merge raw customer edits into the history. Replaying edits is idempotent."""
    valid_edits = type_edits(edits, CUSTOMERS).filter("reason IS NULL")
    events = valid_edits.selectExpr(
        "edit_id",
        "customer_id",
        "edited_at",
        f"if({IS_DELETE}, NULL, struct(city, age)) AS state",
    )
    affected_keys = (
        tx.append_new(_EVENTS_TABLE, events, "edit_id").select("customer_id").distinct()
    )
    initial_states = tx.read(_STARTS_TABLE).selectExpr(
        "customer_id", "struct(city, age) AS state"
    )
    all_events = union_by_name([initial_states, tx.read(_EVENTS_TABLE)])
    rebuilt = versions(
        lookup_join(
            all_events,
            affected_keys,
            "customer_id",
            "left_semi",
            salt_by="edit_id",
            find_hot_keys=True,
        )
    )
    merge_keys = ["customer_id", "version"]
    existing = lookup_join(
        tx.read(HISTORY_TABLE),
        affected_keys,
        "customer_id",
        "left_semi",
        salt_by="version",
    )
    changes = rebuilt.withColumn("rebuilt", F.lit(True)).join(
        existing.select(merge_keys), merge_keys, "full"
    )
    tx.merge(HISTORY_TABLE, changes, merge_keys, remove=F.isnull("rebuilt"))


def customer_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply customer edits to the history table, initializing it if needed, and return the table."""
    with Warehouse(spark, target).transaction() as tx:
        if HISTORY_TABLE not in tx.tables:
            initialize_history(
                tx, loadable_rows(read_sheet(spark, source, "customers"), CUSTOMERS)
            )
        update_history(tx, read_input(spark, source, "customer_edits"))
    return tx.read(HISTORY_TABLE)
