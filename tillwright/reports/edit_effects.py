"""Preview the cell-level changes that an edit feed would make to a table before merging it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwright.operators.constraints import loadable_rows
from tillwright.plans.edits import IS_DELETE, deciding_edits, type_edits
from tillwright.schemas import ORDERS, Sheet
from tillwright.sources.inputs import read_input, read_sheet


def changed_cells(target_df: DataFrame, edits: DataFrame, sheet: Sheet) -> DataFrame:
    """Compute the net changes that raw `edits` would make to the typed, trimmed `target_df`.

    Inserts and deletes produce one row each, and updates produce one row per changed column.
    Superseded and no-op edits are omitted.
    """
    key, columns = sheet.key, sheet.columns[1:]
    values_struct = f"struct({', '.join(columns)})"
    old_df = target_df.selectExpr(key, f"{values_struct} AS old")
    new_df = deciding_edits(type_edits(edits, sheet), sheet).selectExpr(
        key, "edit_id", f"if({IS_DELETE}, NULL, {values_struct}) AS new"
    )
    diff_structs = ", ".join(
        f"struct('{name}' AS column_name, string(old.{name}) AS old_value, "
        f"string(new.{name}) AS new_value)"
        for name in columns
    )
    change_type = "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END"
    return (
        new_df.join(old_df, key, "left")
        .filter("old IS NOT NULL OR new IS NOT NULL")
        .selectExpr("*", f"{change_type} AS change")
        .selectExpr(
            key,
            "edit_id",
            "change",
            f"inline_outer(if(change = 'update', array({diff_structs}), NULL))",
        )
        .filter("change != 'update' OR old_value IS DISTINCT FROM new_value")
    )


def order_edit_effects(spark: SparkSession, source: str) -> DataFrame:
    """Preview order inserts, deletes and updates, with old and new values for each changed cell."""
    orders = loadable_rows(read_sheet(spark, source, "orders"), ORDERS)
    return changed_cells(orders, read_input(spark, source, "order_edits"), ORDERS)
