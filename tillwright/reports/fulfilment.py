"""Order fulfilment reports covering payment and delivery outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.measures import is_cancelled
from tillwright.operators.frames import union_by_name
from tillwright.operators.joins import lookup_join
from tillwright.plans.cleaning import clean_tables
from tillwright.session import checkpoint
from tillwright.sources.warehouse import Warehouse


def track_order_fulfilment(
    orders: DataFrame, payments: DataFrame, delivery: DataFrame
) -> DataFrame:
    """Summarize each order's payments, deliveries and `stage`; `conflict` flags inconsistencies.

    The three tables are unioned and aggregated by order in a single shuffle. Payments and
    deliveries without a matching order are excluded.
    """
    records = union_by_name(
        [
            orders.select("order_id", is_cancelled().alias("cancelled")),
            payments.withColumn("is_payment", F.lit(True)),
            delivery.withColumn("is_delivery", F.lit(True)),
        ]
    )
    is_paid = F.col("payment_status") == "Success"
    is_delivered = F.col("delivery_status") == "Delivered"
    per_order = records.groupBy("order_id").agg(
        F.bool_or("cancelled").alias("cancelled"),
        F.count("is_payment").alias("payment_count"),
        F.count_if(is_paid).alias("success_count"),
        F.min(F.when(is_paid, F.col("paymnt_date"))).alias("paid_date"),
        (F.count_if("refund_flag") > 0).alias("refunded"),
        F.count("is_delivery").alias("delivery_count"),
        F.min(F.when(is_delivered, F.col("deliver_date"))).alias("delivered_date"),
        (F.count_if(is_delivered) > 0).alias("delivered"),
        (F.count_if(F.col("delivery_status") == "Returned") > 0).alias("returned"),
    )
    return per_order.filter("cancelled IS NOT NULL").selectExpr(
        *("order_id", "payment_count", "success_count", "paid_date"),
        *("delivery_count", "delivered_date"),
        """CASE WHEN cancelled THEN 'cancelled'
                WHEN returned THEN 'returned'
                WHEN delivered THEN 'delivered'
                WHEN delivery_count > 0 THEN 'shipped'
                WHEN success_count > 0 THEN 'paid'
                ELSE 'placed' END AS stage""",
        "refunded",
        "success_count > 1 OR (delivered AND (cancelled OR success_count = 0)) AS conflict",
    )


def compare_carriers(delivery: DataFrame) -> DataFrame:
    """Compute delivery outcomes and lead times in days per carrier and order year.

    Deliveries are pre-aggregated by duration, so the exact percentiles process one row per
    distinct duration regardless of a carrier's delivery volume.
    """
    group_keys = ["delivery_partner", "order_year"]
    outcomes = {"delivered": "Delivered", "delayed": "Delayed", "returned": "Returned"}
    status = F.col("delivery_status")
    days = F.datediff("deliver_date", "order_date")
    per_duration = (
        delivery.withColumn("order_year", F.year("order_date"))
        .groupBy(
            *group_keys,
            F.when((status == "Delivered") & (days >= 0), days).alias("days"),
        )
        .agg(
            F.count("*").alias("rows"),
            *(
                F.count_if(status == label).alias(name)
                for name, label in outcomes.items()
            ),
        )
    )
    return per_duration.groupBy(*group_keys).agg(
        F.sum("rows").alias("deliveries"),
        *(F.sum(name).alias(name) for name in outcomes),
        F.expr("sum(days * rows) / sum(nvl2(days, rows, NULL)) AS avg_days"),
        F.expr("percentile(days, 0.5, rows) AS median_days"),
        F.expr("percentile(days, 0.9, rows) AS p90_days"),
    )


def compare_payment_methods(payments: DataFrame) -> DataFrame:
    """Aggregate payment outcomes per payment method.

    A failure counts as recovered if its order has a successful payment on the same day or later.
    """
    payments = checkpoint(payments)
    last_success = (
        payments.filter("payment_status = 'Success'")
        .groupBy("order_id")
        .agg(F.max("paymnt_date").alias("paid_date"))
    )
    recovered = (
        lookup_join(
            payments.filter("payment_status = 'Failed'"),
            last_success,
            "order_id",
            "inner",
        )
        .filter("paymnt_date <= paid_date")
        .selectExpr("payment_type", "true AS recovered")
    )
    return (
        union_by_name([payments, recovered])
        .groupBy("payment_type")
        .agg(
            F.expr("count_if(recovered IS NULL) AS attempts"),
            F.expr("count_if(payment_status = 'Success') AS successes"),
            F.expr("count_if(payment_status = 'Failed') AS failures"),
            F.expr("count_if(refund_flag) AS refunds"),
            F.expr("count_if(recovered) AS recovered_failures"),
        )
        .selectExpr("*", "successes / attempts AS success_rate")
    )


def order_fulfilment_mart(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Overwrite the gold table that tracks each order's payment and delivery status."""
    tables = clean_tables(
        spark,
        source,
        orders=["order_id", "order_status", "cancellation_flag"],
        payments=["order_id", "paymnt_date", "payment_status", "refund_flag"],
        delivery=["order_id", "deliver_date", "delivery_status"],
    )
    return Warehouse(spark, target).publish(
        "gold.order_fulfilment", track_order_fulfilment(**tables)
    )


def carrier_performance(spark: SparkSession, source: str) -> DataFrame:
    """Compare carriers by year on delivery outcomes and days from order to delivery."""
    columns = ["delivery_partner", "delivery_status", "deliver_date", "order_date"]
    return compare_carriers(**clean_tables(spark, source, delivery=columns))


def payment_method_outcomes(spark: SparkSession, source: str) -> DataFrame:
    """Compare payment methods on success rate, refunds and recovered failures."""
    columns = [
        "order_id",
        "paymnt_date",
        "payment_type",
        "payment_status",
        "refund_flag",
    ]
    return compare_payment_methods(**clean_tables(spark, source, payments=columns))
