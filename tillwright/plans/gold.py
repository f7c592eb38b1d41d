"""Gold layer: activity aggregates with one row per clean customer and per clean product.

No status filter is applied: cancelled orders, failed payments and returned deliveries are included.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.measures import count_sum, to_money, money_sum, safe_divide
from tillwright.operators.frames import union_by_name, union_tables
from tillwright.plans.cleaning import clean_tables, read_clean
from tillwright.schemas import CUSTOMERS, INTEGER, PRODUCTS
from tillwright.session import run_concurrently
from tillwright.sources.warehouse import Snapshot, Transaction, Warehouse

GOLD_KEYS = {"customer_agg": "customer_id", "product_agg": "product_id"}

# Columns read from the clean tables. Payments and deliveries inherit customer_id from their order.
INPUTS = {
    "customers": CUSTOMERS.columns,
    "products": PRODUCTS.columns,
    "orders": ["customer_id", "product_id", "total_amount"],
    "payments": ["customer_id"],
    "delivery": ["customer_id"],
}


def customer_aggregate(
    customers: DataFrame, orders: DataFrame, payments: DataFrame, delivery: DataFrame
) -> DataFrame:
    """Return every customer with order, payment and delivery counts and the average order amount.

    All three fact tables have `customer_id`, so they are unioned and aggregated in one shuffle
    instead of joined. Numeric nulls are filled with 0, including those in customer attributes.
    """
    facts = union_by_name(
        [
            orders.selectExpr("customer_id", "total_amount", "1 AS total_orders"),
            payments.selectExpr("customer_id", "1 AS total_payments"),
            delivery.selectExpr("customer_id", "1 AS total_deliveries"),
        ]
    )
    activity = facts.groupBy("customer_id").agg(
        F.count("total_orders").alias("total_orders"),
        safe_divide(F.sum("total_amount"), F.count("total_orders")).alias(
            "avg_order_amount"
        ),
        F.count("total_payments").alias("total_payments"),
        F.count("total_deliveries").alias("total_deliveries"),
    )
    numeric_columns = [*CUSTOMERS.columns_of(INTEGER), *activity.columns[1:]]
    return customers.join(activity, "customer_id", "left").na.fill(0, numeric_columns)


def product_sales(orders: DataFrame) -> DataFrame:
    """Return the order count and revenue for each ordered product."""
    return orders.groupBy("product_id").agg(
        F.count("*").alias("total_sold"),
        money_sum("total_amount").alias("total_revenue"),
    )


def product_aggregate(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Return every product with its sales, or 0 if unsold. Unmatched orders are excluded."""
    return products.join(product_sales(orders), "product_id", "left").withColumns(
        {
            "total_sold": F.coalesce("total_sold", F.lit(0)),
            "total_revenue": to_money("total_revenue"),
        }
    )


def _build_aggregates(clean: dict[str, DataFrame]) -> dict[str, DataFrame]:
    facts = {name: clean[name] for name in ("orders", "payments", "delivery")}
    return {
        "customer_agg": customer_aggregate(clean["customers"], **facts),
        "product_agg": product_aggregate(clean["products"], clean["orders"]),
    }


def gold_tables(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    """Read both gold tables if `source` is a warehouse, otherwise compute them from worksheets."""
    snapshot = Warehouse(spark, source).snapshot()
    if all(f"gold.{name}" in snapshot.tables for name in GOLD_KEYS):
        return read_gold(snapshot)
    return _build_aggregates(clean_tables(spark, source, **INPUTS))


def read_gold(snapshot: Snapshot) -> dict[str, DataFrame]:
    """Read both gold tables, keyed by name."""
    return {name: snapshot.read(f"gold.{name}") for name in GOLD_KEYS}


def load_gold(tx: Transaction) -> None:
    """Create or replace both gold tables from the stored silver tables."""
    tables = _build_aggregates(
        {name: read_clean(tx, name, columns) for name, columns in INPUTS.items()}
    )
    run_concurrently(
        tx.spark, lambda name: tx.replace(f"gold.{name}", tables[name]), tables
    )


def control_totals(snapshot: Snapshot) -> DataFrame:
    """Return control totals for reconciling each gold table with silver."""
    gold = read_gold(snapshot)

    def build_common_totals(orders: str) -> list:
        return [
            F.count("*").alias("row_count"),
            F.count_if(F.col(orders) == 0).alias("idle_rows"),
            count_sum(orders).alias("order_count"),
        ]

    customer_totals = gold["customer_agg"].agg(
        *build_common_totals("total_orders"),
        count_sum("total_payments").alias("payment_count"),
        count_sum("total_deliveries").alias("delivery_count"),
    )
    product_totals = gold["product_agg"].agg(
        *build_common_totals("total_sold"), money_sum("total_revenue").alias("revenue")
    )
    return union_tables(
        {"customer_agg": customer_totals, "product_agg": product_totals}
    )


def gold_inputs(
    spark: SparkSession, source: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Return the named clean tables, pruned to the columns the gold layer needs."""
    return clean_tables(spark, source, **{name: INPUTS[name] for name in names})


def gold_customer_agg(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replace the customer aggregate and return it as stored."""
    clean = gold_inputs(spark, source, ["customers", "orders", "payments", "delivery"])
    return Warehouse(spark, target).publish(
        "gold.customer_agg", customer_aggregate(**clean)
    )


def gold_product_agg(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replace the product aggregate and return the stored table."""
    clean = gold_inputs(spark, source, ["products", "orders"])
    return Warehouse(spark, target).publish(
        "gold.product_agg", product_aggregate(**clean)
    )
