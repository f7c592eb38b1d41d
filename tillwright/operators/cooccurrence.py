"""Count item co-occurrences across baskets, for low-cardinality items such as brands."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_baskets(df: DataFrame, owner_col: str, item_col: str) -> DataFrame:
    """Collect a sorted set of `items` per owner and count the `owners` of each distinct set.

    Set size is bounded by item cardinality, regardless of how many rows an owner has.
    """
    items = F.sort_array(F.collect_set(item_col)).alias("items")
    baskets = df.groupBy(owner_col).agg(items)
    return baskets.groupBy("items").agg(F.count("*").alias("owners"))


def pair_counts(baskets: DataFrame, tile_size: int = 128) -> DataFrame:
    """Count the `owners` of each pair `item_a` < `item_b` in `distinct_baskets` output.

    Computes the upper triangle of a sparse matrix product in tiles. Each basket is split into
    chunks of `tile_size` items. A shuffle aggregates identical chunk pairs and also spreads very
    large baskets across tasks. Item pairs exist only within the map-side aggregation that follows.
    """
    chunks_expr = f"transform(sequence(1, size(items), {tile_size}), start -> slice(items, start, {tile_size}))"
    tiles = (
        baskets.filter("size(items) > 1")
        .selectExpr("owners", f"{chunks_expr} AS runs")
        .selectExpr("owners", "runs", "posexplode(runs) AS (position, rows)")
        .selectExpr(
            "owners",
            "rows",
            "explode(slice(runs, position + 1, size(runs))) AS columns",
        )
        .groupBy("rows", "columns")
        .agg(F.sum("owners").alias("owners"))
    )
    return (
        tiles.selectExpr("owners", "columns", "explode(rows) AS item_a")
        .selectExpr("owners", "item_a", "explode(columns) AS item_b")
        .filter("item_a < item_b")
        .groupBy("item_a", "item_b")
        .agg(F.sum("owners").alias("owners"))
    )
