"""Helpers for creating and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union named DataFrames, adding a leading `table_name` column."""
    return union_by_name(
        df.select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()
    )


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from Python tuples.

    Converting through Arrow produces a local relation of known size that needs no Python worker.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def repeat_rows(
    df: DataFrame, count_col: str, index_col: str = "copy", chunk: int = 4096
) -> DataFrame:
    """Replicate each row by its positive `count_col`, numbering the copies from 1 in `index_col`.

    Indexes are generated in chunks that are rebalanced across tasks, so counts can be very large.
    """
    chunks_df = df.selectExpr(
        "*", f"explode(sequence(1L, {count_col}, {chunk}L)) AS _first"
    )
    index_expr = f"explode(sequence(_first, least(_first + {chunk - 1}, {count_col}))) AS {index_col}"
    return chunks_df.hint("rebalance").selectExpr("*", index_expr).drop("_first")
