"""Predict cancellation risk from features available when an order is placed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.models.training import (
    DEFAULT_CUTOFF,
    train_classifier,
    with_probability,
)
from tillwright.operators.joins import lookup_join
from tillwright.plans.cleaning import clean_tables
from tillwright.session import checkpoint
from tillwright.sources.warehouse import Warehouse

MODEL = "cancellation_risk"

# Clip features to their expected ranges, since no cleaning rule validates them.
_RANGES = {
    "customer_satisfaction_score": (0, 10),
    "age": (0, 100),
    "loyalty_points": (0, 5000),
    "rating": (0, 5),
    "discount_percent": (0, 100),
    "return_rate": (0, 100),
}
FEATURES = {
    "log_amount": "ln(total_amount)",
    "payment_type": "lower(payment_type)",
    "category": "lower(category)",
    **{
        name: f"double(least(greatest({name}, {low}), {high}))"
        for name, (low, high) in _RANGES.items()
    },
    **{f"no_{name}": f"double({name} IS NULL)" for name in _RANGES},
}


def order_features(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Build features for orders with a non-null date; `orders` must include customer columns."""
    dated_orders = orders.filter("order_date IS NOT NULL")
    return lookup_join(
        dated_orders, products, "product_id", salt_by="order_id"
    ).selectExpr(
        "order_id",
        "order_date",
        "cancellation_flag AS cancelled",
        *(f"{expr} AS {name}" for name, expr in FEATURES.items()),
    )


def cancellation_risk(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train on orders before `cutoff`, save the model, and score orders from `cutoff` onwards."""
    tables = clean_tables(
        spark,
        source,
        products=[
            "product_id",
            "category",
            "rating",
            "discount_percent",
            "return_rate",
        ],
        orders=[
            *("order_id", "product_id", "order_date", "total_amount", "payment_type"),
            *(
                "cancellation_flag",
                "age",
                "customer_satisfaction_score",
                "loyalty_points",
            ),
        ],
    )
    warehouse = Warehouse(spark, target)
    features = checkpoint(order_features(**tables))
    is_train = F.col("order_date") < cutoff
    train_classifier(warehouse, MODEL, features.filter(is_train), FEATURES, "cancelled")
    scored = with_probability(warehouse, MODEL, features.filter(~is_train), "risk")
    return scored.select("order_id", "cancelled", "risk")
