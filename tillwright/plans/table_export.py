"""Export every stored table as CSV, and read the files back to verify a lossless round trip."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.measures import count_sum
from tillwright.operators.frames import union_by_name
from tillwright.plans.audit import AUDIT_TABLE
from tillwright.plans.publish import export_path, export_table
from tillwright.plans.refresh import STORED_TABLES, refresh, table_totals
from tillwright.schemas import SHEET_ROW, TEXT
from tillwright.session import run_concurrently
from tillwright.sources.csv_files import read_csv
from tillwright.sources.warehouse import Warehouse


def _cell_totals(df: DataFrame) -> list[Column]:
    text_columns = [name for name, dtype in df.dtypes if dtype == TEXT]
    return [
        sum(F.count_if(F.isnull(name)) for name in df.columns).alias("null_cells"),
        sum(count_sum(F.length(name)) for name in text_columns).alias("text_length"),
        sum(F.count_if(F.col(name).rlike(r"[\r\n]")) for name in text_columns).alias(
            "multiline_cells"
        ),
    ]


def table_csv_export(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export the tables in all four layers, and return control totals for the exported files.

    Files are written to `exports/<layer>.<table>` in `target`. Unless `source` is a warehouse
    containing these tables, `target` is first refreshed from it.
    """
    warehouse, snapshot = Warehouse(spark, target), Warehouse(spark, source).snapshot()
    if not snapshot.tables.keys() >= set(STORED_TABLES):
        refresh(warehouse, source, last_stage="gold")
        snapshot = warehouse.snapshot()

    def export_and_summarize(name: str) -> DataFrame:
        export_table(snapshot, name, export_path(warehouse, name))
        df = read_csv(spark, export_path(warehouse, name), snapshot.read(name).schema)
        projected = (
            df["table_name", "reason"] if name == AUDIT_TABLE else df.drop(SHEET_ROW)
        )
        return table_totals(name, df, *_cell_totals(projected))

    return union_by_name(
        run_concurrently(spark, export_and_summarize, STORED_TABLES).values()
    )
