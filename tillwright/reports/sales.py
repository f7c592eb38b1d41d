"""Sales reports: revenue trends and product and brand performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwright.functions.measures import (
    is_cancelled,
    to_money,
    money_sum,
    truncate_to_month,
    safe_divide,
)
from tillwright.operators.cooccurrence import distinct_baskets, pair_counts
from tillwright.operators.joins import join_null_safe, lookup_join
from tillwright.operators.ranking import scan_in_order, top_n_per_group
from tillwright.plans.cleaning import clean_tables
from tillwright.plans.gold import gold_inputs, product_aggregate
from tillwright.session import checkpoint

# A product gets the first class whose threshold exceeds the revenue share of those ranked above it.
ABC_PERCENTS = {"A": 80, "B": 95}


def monthly_realized_revenue(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute monthly gross, cancelled, refunded and realized revenue, including empty months."""
    refunds = (
        payments.filter("refund_flag").select("order_id", "refund_flag").distinct()
    )
    amount = F.col("total_amount")
    monthly_totals = checkpoint(
        orders.filter("order_date IS NOT NULL")
        .join(refunds, "order_id", "left")
        .groupBy(truncate_to_month("order_date").alias("month"))
        .agg(
            F.sum(amount).alias("gross"),
            F.sum(F.when(is_cancelled(), amount)).alias("cancelled"),
            F.sum(F.when(~is_cancelled() & F.col("refund_flag"), amount)).alias(
                "refunded"
            ),
        )
    )
    calendar = monthly_totals.selectExpr(
        "explode(sequence(min(month), max(month), INTERVAL 1 MONTH)) AS month"
    )
    ytd_window = Window.partitionBy(F.year("month")).orderBy("month")
    yoy_window = Window.partitionBy(F.month("month")).orderBy("month")
    return (
        calendar.join(monthly_totals, "month", "left")
        .withColumns(
            {name: to_money(name) for name in ("gross", "cancelled", "refunded")}
        )
        .withColumn("realized", to_money(F.expr("gross - cancelled - refunded")))
        .withColumn("realized_ytd", to_money(F.sum("realized").over(ytd_window)))
        .withColumn(
            "yearly_growth",
            safe_divide("realized", F.lag("realized").over(yoy_window)) - 1,
        )
    )


def best_sellers(products: DataFrame, orders: DataFrame, count: int = 10) -> DataFrame:
    """Return the top products by revenue per year and category, with their revenue share."""
    group_cols = ["order_year", "category"]
    yearly_sales = (
        orders.filter("order_date IS NOT NULL")
        .groupBy(F.year("order_date").alias("order_year"), "product_id")
        .agg(
            F.count("*").alias("total_sold"), money_sum("total_amount").alias("revenue")
        )
    )
    sales = checkpoint(yearly_sales.join(products, "product_id"))
    top_products = top_n_per_group(
        sales, group_cols, [F.desc("revenue"), "product_id"], count
    )
    totals = sales.groupBy(*group_cols).agg(F.sum("revenue").alias("total"))
    return join_null_safe(top_products, totals, group_cols).select(
        *(*group_cols, "place", "product_id", "name", "total_sold", "revenue"),
        safe_divide("revenue", "total").alias("revenue_share"),
    )


def abc_classes(product_agg: DataFrame) -> DataFrame:
    """Rank products by revenue and classify each by the cumulative share of those above it."""
    revenue = checkpoint(product_agg.select("product_id", "total_revenue"))
    ranked = scan_in_order(
        revenue,
        [],
        [F.desc("total_revenue"), "product_id"],
        totals={"place": F.lit(1), "cumulative_revenue": "total_revenue"},
    ).withColumn("cumulative_revenue", to_money("cumulative_revenue"))
    total = revenue.agg(money_sum("total_revenue")).scalar()
    prior_revenue = F.expr("cumulative_revenue - total_revenue")
    classes = [
        F.when(prior_revenue * 100 < total * pct, name)
        for name, pct in ABC_PERCENTS.items()
    ]
    return ranked.withColumn("abc_class", F.coalesce(*classes, F.lit("C")))


def brand_lift(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute co-purchase lift for each pair of brands with at least one shared buyer."""
    branded_products = products.filter("brand IS NOT NULL")
    purchases = lookup_join(
        orders, branded_products, "product_id", "inner", salt_by="order_id"
    )
    baskets = checkpoint(distinct_baskets(purchases, "customer_id", "brand"))
    buyers = (
        baskets.select(F.explode("items").alias("brand"), "owners")
        .groupBy("brand")
        .sum()
    )
    pairs = pair_counts(baskets).toDF("brand_a", "brand_b", "shared_buyers")
    for side in "ab":
        pairs = lookup_join(
            pairs, buyers.toDF(f"brand_{side}", f"buyers_{side}"), f"brand_{side}"
        )
    total_buyers = baskets.agg(F.sum("owners")).scalar()
    lift = safe_divide("shared_buyers", "buyers_a") * safe_divide(
        total_buyers, "buyers_b"
    )
    return pairs.select(
        "brand_a",
        "brand_b",
        "buyers_a",
        "buyers_b",
        "shared_buyers",
        lift.alias("lift"),
    )


def days_of_stock(
    products: DataFrame, orders: DataFrame, window_days: int = 365
) -> DataFrame:
    """Estimate days of cover per product from sales in the window ending at the latest order.

    Each order counts as one unit because the worksheet has no quantities. Cancelled orders are
    excluded as they consume no stock. A product without recent orders has a null `days_of_cover`.
    """
    orders = checkpoint(
        orders.filter(~is_cancelled()).select("product_id", "order_date")
    )
    latest_order_date = orders.agg(F.max("order_date")).scalar()
    recent_order_counts = (
        orders.filter(F.datediff(latest_order_date, "order_date") < window_days)
        .groupBy("product_id")
        .agg(F.count("*").alias("recent_orders"))
    )
    cover_days = F.col("stock") / F.col("recent_orders") * window_days
    return (
        products.join(recent_order_counts, "product_id", "left")
        .withColumns(
            {
                "days_of_cover": cover_days,
                "stock_value": to_money(F.expr("stock * price")),
            }
        )
        .na.fill({"recent_orders": 0})
        .drop("price")
    )


def realized_revenue_trend(spark: SparkSession, source: str) -> DataFrame:
    """Report monthly revenue net of cancellations and refunds, with YTD total and YoY growth."""
    tables = clean_tables(
        spark,
        source,
        orders=[
            "order_id",
            "order_date",
            "total_amount",
            "order_status",
            "cancellation_flag",
        ],
        payments=["order_id", "refund_flag"],
    )
    return monthly_realized_revenue(**tables)


def top_products_per_category(spark: SparkSession, source: str) -> DataFrame:
    """Report the top ten products by revenue for each category and year."""
    tables = clean_tables(
        spark,
        source,
        products=["product_id", "name", "category"],
        orders=["product_id", "order_date", "total_amount"],
    )
    return best_sellers(**tables)


def product_abc_classes(spark: SparkSession, source: str) -> DataFrame:
    """Classify every product as A, B or C by cumulative revenue share."""
    return abc_classes(
        product_aggregate(**gold_inputs(spark, source, ["products", "orders"]))
    )


def brand_affinity(spark: SparkSession, source: str) -> DataFrame:
    """Report the lift of brand pairs purchased by the same customers."""
    tables = clean_tables(
        spark,
        source,
        products=["product_id", "brand"],
        orders=["order_id", "customer_id", "product_id"],
    )
    return brand_lift(**tables)


def product_stock_cover(spark: SparkSession, source: str) -> DataFrame:
    """Report days of cover per product to identify reorder needs and slow-moving inventory."""
    tables = clean_tables(
        spark,
        source,
        products=["product_id", "category", "brand", "stock", "price"],
        orders=["product_id", "order_date", "order_status", "cancellation_flag"],
    )
    return days_of_stock(**tables)
