"""Streaming jobs that maintain sales metrics and payment matches from cleaned rows.

Late data is always accepted, so there are no watermarks. Each job instead keeps a few
fixed-size values per key in a built-in streaming aggregation, and writes only the keys updated
by each micro-batch.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwright.functions.measures import money_sum, truncate_to_month, safe_divide
from tillwright.operators.frames import union_by_name
from tillwright.plans.cleaning import clean_tables
from tillwright.session import checkpoint
from tillwright.sources.warehouse import Transaction, Warehouse
from tillwright.streaming import runner

PAYMENT_TERM_DAYS = 7

PRODUCT_SALES_TABLE = "gold.product_sales"
PRODUCT_SALES_SCHEMA = "product_id string, total_sold bigint, total_revenue decimal(28,2), last_order_date date"
MONTHLY_KPIS_TABLE = "dashboard.monthly_kpis"
MONTHLY_KPIS_SCHEMA = (
    "month date, city string, total_orders bigint, revenue decimal(28,2), "
    "avg_order_amount double, active_customers bigint, repeat_customers bigint"
)
PAYMENT_MATCHES_TABLE = "gold.payment_matches"
PAYMENT_MATCHES_SCHEMA = "order_id string, order_date date, status string, payment_id string, days_to_pay int"


def track_product_sales(
    warehouse: Warehouse,
    orders: DataFrame,
    products: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the order count, revenue and last order date for each of the cleaned `products`."""
    totals = orders.groupBy("product_id").agg(
        F.count("*").alias("total_sold"),
        money_sum("total_amount").alias("total_revenue"),
        F.max("order_date").alias("last_order_date"),
    )

    def upsert_totals(tx: Transaction, updates: DataFrame) -> None:
        matched = updates.join(products.select("product_id"), "product_id")
        tx.merge(PRODUCT_SALES_TABLE, matched, "product_id")

    return runner.start_stream(
        warehouse,
        "product_sales",
        totals,
        upsert_totals,
        stateful=True,
        interval=interval,
    )


def track_monthly_kpis(
    warehouse: Warehouse,
    orders: DataFrame,
    customers: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain KPIs per month and city, with exact distinct and repeat customer counts.

    The state is each customer's order count per month. A batch increments the month's active
    customers when that count first reaches one, and its repeat customers when it reaches two.
    """
    group_keys = ["month", "customer_id"]
    dated_orders = orders.filter("order_date IS NOT NULL").select(
        truncate_to_month("order_date").alias("month"), "customer_id", "total_amount"
    )
    order_counts = dated_orders.groupBy(*group_keys).agg(
        F.count("*").alias("orders_so_far")
    )

    def update_kpis(tx: Transaction, batch: DataFrame) -> None:
        deltas = (
            batch.groupBy(*group_keys)
            .agg(
                F.count_if(F.isnull("orders_so_far")).alias("total_orders"),
                money_sum("total_amount").alias("revenue"),
                F.max("orders_so_far").alias("after"),
            )
            .join(customers.select("customer_id", "city"), "customer_id")
            .selectExpr(
                *("month", "city", "total_orders", "revenue"),
                "bigint(after = total_orders) AS active_customers",
                "bigint(after >= 2 AND after - total_orders < 2) AS repeat_customers",
            )
        )
        existing = tx.read(MONTHLY_KPIS_TABLE, MONTHLY_KPIS_SCHEMA)
        grouped = union_by_name([existing, deltas]).groupBy("month", "city")
        updated = grouped.agg(
            F.sum("total_orders").alias("total_orders"),
            money_sum("revenue").alias("revenue"),
            safe_divide(F.sum("revenue"), F.sum("total_orders")).alias(
                "avg_order_amount"
            ),
            F.sum("active_customers").alias("active_customers"),
            F.sum("repeat_customers").alias("repeat_customers"),
        )
        tx.replace(MONTHLY_KPIS_TABLE, updated)

    stream = runner.union_with_state(dated_orders, order_counts)
    return runner.start_stream(
        warehouse, "monthly_kpis", stream, update_kpis, stateful=True, interval=interval
    )


def match_payments(
    warehouse: Warehouse,
    orders: DataFrame,
    payments: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Mark each dated order 'paid' or 'unpaid' within the payment term, in any arrival order.

    A cleaned payment never predates its order, so only the earliest successful payment can
    match. The state holds only that payment, whereas a stream-stream join would retain every
    payment and need a watermark to emit unpaid orders.
    """
    successful_payments = payments.filter(
        "payment_status = 'Success' AND paymnt_date IS NOT NULL"
    )
    events = [
        orders.filter("order_date IS NOT NULL").select("order_id", "order_date"),
        successful_payments.selectExpr(
            "order_id", "struct(paymnt_date, payment_id) AS success"
        ),
    ]
    grouped = union_by_name(events).groupBy("order_id")
    state = grouped.agg(
        F.max("order_date").alias("order_date"), F.min("success").alias("success")
    )

    def upsert_matches(tx: Transaction, updates: DataFrame) -> None:
        days_to_pay = F.datediff("success.paymnt_date", "order_date")
        is_within_term = days_to_pay.between(0, PAYMENT_TERM_DAYS)
        matches = updates.filter("order_date IS NOT NULL").select(
            "order_id",
            "order_date",
            F.when(is_within_term, "paid").otherwise("unpaid").alias("status"),
            F.when(is_within_term, F.col("success.payment_id")).alias("payment_id"),
            F.when(is_within_term, days_to_pay).alias("days_to_pay"),
        )
        tx.merge(PAYMENT_MATCHES_TABLE, matches, "order_id")

    return runner.start_stream(
        warehouse,
        "payment_matching",
        state,
        upsert_matches,
        stateful=True,
        interval=interval,
    )


def stream_product_sales(spark: SparkSession, source: str) -> DataFrame:
    """Replay cleaned orders through `track_product_sales`, and return the stored totals."""
    warehouse = Warehouse(spark)
    columns = ["order_id", "product_id", "order_date", "total_amount"]
    cleaned = clean_tables(spark, source, products=["product_id"], orders=columns)
    job = partial(
        track_product_sales, warehouse, products=checkpoint(cleaned["products"])
    )
    runner.replay(
        spark, job, {"orders": (cleaned["orders"], runner.batch_by_hash("order_id"))}
    )
    return warehouse.read(PRODUCT_SALES_TABLE, PRODUCT_SALES_SCHEMA)


def stream_monthly_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Replay cleaned orders through `track_monthly_kpis`, and return the stored KPIs."""
    warehouse = Warehouse(spark)
    columns = ["order_id", "customer_id", "order_date", "total_amount"]
    cleaned = clean_tables(
        spark, source, customers=["customer_id", "city"], orders=columns
    )
    job = partial(
        track_monthly_kpis, warehouse, customers=checkpoint(cleaned["customers"])
    )
    runner.replay(
        spark, job, {"orders": (cleaned["orders"], runner.batch_by_hash("order_id"))}
    )
    return warehouse.read(MONTHLY_KPIS_TABLE, MONTHLY_KPIS_SCHEMA)


def stream_payment_matching(spark: SparkSession, source: str) -> DataFrame:
    """Replay cleaned orders and payments through `match_payments`, and return the matches."""
    warehouse = Warehouse(spark)
    cleaned = clean_tables(
        spark,
        source,
        orders=["order_id", "order_date"],
        payments=["payment_id", "order_id", "paymnt_date", "payment_status"],
    )
    feeds = {
        "orders": (cleaned["orders"], runner.batch_by_hash("order_id")),
        "payments": (cleaned["payments"], runner.batch_by_hash("payment_id")),
    }
    runner.replay(spark, partial(match_payments, warehouse), feeds)
    return warehouse.read(PAYMENT_MATCHES_TABLE, PAYMENT_MATCHES_SCHEMA)
