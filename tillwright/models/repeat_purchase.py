"""Predict the probability that an existing buyer orders again within twelve months."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.models.training import (
    DEFAULT_CUTOFF,
    train_classifier,
    with_probability,
)
from tillwright.plans.cleaning import clean_tables
from tillwright.session import checkpoint
from tillwright.sources.warehouse import Warehouse

MODEL = "repeat_purchase"
HORIZON_MONTHS = 12

FEATURES = {
    "log_orders": "ln(prior_orders)",
    "log_orders_last_year": "ln(1 + orders_last_year)",
    "log_orders_last_two_years": "ln(1 + orders_last_two_years)",
    "years_idle": "least(days_idle / 365, 10)",
    "log_days_idle": "ln(days_idle)",
    "log_days_since_first_order": "ln(days_since_first_order)",
    "satisfaction": "double(least(greatest(customer_satisfaction_score, 0), 10))",
    "no_satisfaction": "double(customer_satisfaction_score IS NULL)",
    "log_loyalty": "ln(1D + greatest(loyalty_points, 0))",
}


def build_buyer_features(
    customers: DataFrame, orders: DataFrame, days: list[Column]
) -> DataFrame:
    """Build features and the `ordered_again` label for prior buyers as of each date in `days`."""
    days_ago = F.datediff("as_of", "order_date")
    prior_order_age = F.when(days_ago > 0, days_ago)
    within_horizon = (days_ago <= 0) & (
        F.col("order_date") < F.add_months("as_of", HORIZON_MONTHS)
    )
    return (
        orders.withColumn("as_of", F.explode(F.array(*days)))
        .groupBy("customer_id", "as_of")
        .agg(
            F.count(prior_order_age).alias("prior_orders"),
            F.count_if(prior_order_age <= 365).alias("orders_last_year"),
            F.count_if(prior_order_age <= 730).alias("orders_last_two_years"),
            F.min(prior_order_age).alias("days_idle"),
            F.max(prior_order_age).alias("days_since_first_order"),
            (F.count_if(within_horizon) > 0).alias("ordered_again"),
        )
        .filter("prior_orders > 0")
        .join(customers, "customer_id")
        .selectExpr(
            *("customer_id", "as_of", "prior_orders", "ordered_again"),
            *(f"{expr} AS {name}" for name, expr in FEATURES.items()),
        )
    )


def repeat_purchase_propensity(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Return the `propensity` and actual outcome for each customer who ordered before `cutoff`.

    The model is trained on a snapshot from one horizon earlier, whose labels are known by `cutoff`.
    """
    tables = clean_tables(
        spark,
        source,
        customers=["customer_id", "customer_satisfaction_score", "loyalty_points"],
        orders=["customer_id", "order_date"],
    )
    as_of_dates = [F.add_months(F.lit(cutoff), -HORIZON_MONTHS), F.lit(cutoff)]
    warehouse = Warehouse(spark, target)
    features = checkpoint(build_buyer_features(**tables, days=as_of_dates))
    is_train = F.col("as_of") < cutoff
    train_classifier(
        warehouse, MODEL, features.filter(is_train), FEATURES, "ordered_again"
    )
    scored = with_probability(
        warehouse, MODEL, features.filter(~is_train), "propensity"
    )
    return scored.select("customer_id", "prior_orders", "ordered_again", "propensity")
