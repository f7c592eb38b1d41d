"""Recommend products based on brand affinity and popularity.

A customer's next purchase is modelled in two steps: choose a brand in proportion to their purchase
history, smoothed towards the global distribution, then a product by its share of the brand's buyers.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.models.training import DEFAULT_CUTOFF
from tillwright.operators.frames import repeat_rows, union_by_name
from tillwright.operators.joins import lookup_join
from tillwright.operators.ranking import scan_in_order, top_n_per_group
from tillwright.plans.cleaning import clean_tables
from tillwright.session import checkpoint

# Weight of the global popularity prior, as an equivalent number of the customer's own purchases.
PRIOR_PURCHASES = 4

# Each product appears in the global ranking (chart = '') and, if it has a brand, the brand ranking.
_EXPLODE_RANKINGS_SQL = (
    "explode(nvl2(brand, array('', lower(brand)), array(''))) AS chart"
)


def recommend(purchases: DataFrame, count: int = 10) -> DataFrame:
    """Return each customer's top `count` products among those only other customers have bought.

    Within a brand, and across all brands new to a customer, the score increases with buyer count.
    The exact top products are therefore among the highest-ranked unpurchased ones in the
    customer's brand rankings and the global ranking, so no other products need to be scored.
    """
    purchased = checkpoint(
        purchases.select("customer_id", "product_id", "brand").distinct()
    )
    scored = score_candidates(purchased, count)
    candidates = (
        union_by_name(
            [
                scored,
                purchased.selectExpr("customer_id", "product_id", "true AS is_owned"),
            ]
        )
        .groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"), F.max("is_owned").alias("is_owned"))
        .filter("is_owned IS NULL")
    )
    top_products = top_n_per_group(
        candidates, ["customer_id"], [F.desc("score"), "product_id"], count
    )
    return top_products.select("customer_id", "place", "product_id")


def score_candidates(purchased: DataFrame, count: int) -> DataFrame:
    """Score the top products in each customer's rankings, including those already purchased."""
    buyer_counts = checkpoint(
        purchased.groupBy("product_id", "brand").agg(F.count("*").alias("buyers"))
    )
    entries = buyer_counts.selectExpr("product_id", "buyers", _EXPLODE_RANKINGS_SQL)
    rankings = scan_in_order(
        entries,
        ["chart"],
        [F.desc("buyers"), "product_id"],
        totals={"position": F.lit(1)},
    )
    buyer_totals = entries.groupBy("chart").agg(F.sum("buyers").alias("chart_buyers"))
    rankings = lookup_join(
        rankings, buyer_totals, "chart", salt_by="product_id", find_hot_keys=True
    ).selectExpr(
        *("chart", "position", "product_id"),
        "if(chart = '', 0, buyers / chart_buyers) AS brand_share",
        f"buyers / {purchased.count() or 1} AS overall_share",
    )

    # Fetch one extra position per purchased product, so `count` remain once those are excluded.
    purchase_counts = (
        purchased.selectExpr("customer_id", _EXPLODE_RANKINGS_SQL)
        .groupBy("customer_id", "chart")
        .agg(F.count("*").alias("bought"), (F.count("*") + count).alias("depth"))
    )
    positions = checkpoint(repeat_rows(purchase_counts, "depth", "position"))
    rankings = checkpoint(rankings)
    # Every customer joins to the top of the global ranking, so those positions are hot keys.
    join_keys = ["chart", "position"]
    scored = lookup_join(
        positions,
        rankings,
        join_keys,
        "inner",
        salt_by="customer_id",
        find_hot_keys=True,
    )
    return scored.selectExpr(
        "customer_id",
        "product_id",
        f"bought * brand_share + {PRIOR_PURCHASES} * overall_share AS score",
    )


def product_recommendations(
    spark: SparkSession, source: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend up to ten products per buyer, based on purchases before `cutoff`."""
    tables = clean_tables(
        spark,
        source,
        products=["product_id", "brand"],
        orders=["order_id", "customer_id", "product_id", "order_date"],
    )
    history = tables["orders"].filter(F.col("order_date") < cutoff)
    return recommend(
        lookup_join(
            history, tables["products"], "product_id", "inner", salt_by="order_id"
        )
    )
