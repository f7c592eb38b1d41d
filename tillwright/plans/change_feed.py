"""Derive inserts, updates and deletes by comparing two snapshots of the silver tables.

A consumer that holds the old snapshot gets the new one by merging `changes.<table>` into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.operators.frames import union_tables
from tillwright.schemas import SHEETS, Sheet
from tillwright.session import run_concurrently
from tillwright.sources.warehouse import Snapshot, Warehouse


def diff_tables(old_df: DataFrame, new_df: DataFrame, sheet: Sheet) -> DataFrame:
    """Return the `change` type, `changed_columns` (updates only) and new row per changed key.

    Deletes carry only the key. Keys are unique on both sides, so the single join cannot be skewed.
    """
    value_columns = sheet.columns[1:]
    old_struct_df = old_df.select(sheet.key, F.struct(*value_columns).alias("old"))
    new_struct_df = new_df.select(sheet.key, F.struct(*value_columns).alias("new"))
    diffs_sql = ", ".join(
        f"if(old.{name} <=> new.{name}, NULL, '{name}')" for name in value_columns
    )
    change_sql = "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END"
    changed_columns_sql = f"if(change = 'update', concat_ws(',', {diffs_sql}), NULL)"
    return (
        old_struct_df.join(new_struct_df, sheet.key, "full")
        .filter("old IS DISTINCT FROM new")
        .withColumn("change", F.expr(change_sql))
        .selectExpr(
            "change", f"{changed_columns_sql} AS changed_columns", sheet.key, "new.*"
        )
    )


def store_change_feed(
    old_snapshot: Snapshot, new_snapshot: Snapshot, target: Warehouse
) -> DataFrame:
    """Atomically replace the five `changes.*` tables in `target`, and return all changed keys."""

    def write_changes(name: str) -> None:
        table = f"silver.{name}"
        changes_df = diff_tables(
            old_snapshot.read(table), new_snapshot.read(table), SHEETS[name]
        )
        # Data folders are immutable, so skip the scan if both snapshots reference the same ones.
        is_unchanged = old_snapshot.folders([table]) == new_snapshot.folders([table])
        tx.replace(
            f"changes.{name}", changes_df.limit(0) if is_unchanged else changes_df
        )

    with target.transaction() as tx:
        run_concurrently(tx.spark, write_changes, SHEETS)
    return union_tables(
        {
            name: tx.read(f"changes.{name}").selectExpr(
                f"{sheet.key} AS row_key", "change", "changed_columns"
            )
            for name, sheet in SHEETS.items()
        }
    )
