"""Rank cleaned orders by amount anomaly score, since no cleaning rule catches inflated amounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.operators.joins import lookup_join
from tillwright.operators.ranking import scan_in_order
from tillwright.plans.cleaning import clean_tables
from tillwright.session import checkpoint

ANOMALY_THRESHOLD = 4.0

SIGNALS = ("list_price", "product_orders", "customer_orders", "all_orders")

_PEER_GROUP_KEYS = {"product_orders": "product_id", "customer_orders": "customer_id"}
# Minimum number of other orders required for a product or customer baseline.
_MIN_PEERS = 3
# Absolute z-score of the 2.5th and 97.5th percentiles of a normal distribution.
_Z_SCORE_95 = 1.96
# Floor on the standard deviation of log amounts, so a difference of a few cents is not flagged.
_MIN_DEVIATION = 0.05


def score_amounts(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute each order's `anomaly_score`, rank (`place`) and strongest signal (`main_signal`).

    The log amount is compared with four baselines: the product's discounted list price, the
    product's other orders, the customer's other orders, and all orders. The score is a shifted
    geometric mean of the robust z-scores for the available baselines. It is high only when they
    agree, so an expensive product, a high spender or a wrong list price alone is not flagged.
    """
    residuals = _compute_residuals(products, orders)
    log_sum_sql = " + ".join(f"nvl(log1p({signal}), 0)" for signal in SIGNALS)
    signal_count_sql = " + ".join(f"nvl2({signal}, 1, 0)" for signal in SIGNALS)
    structs_sql = ", ".join(
        f"struct({signal} AS size, '{signal}' AS name)" for signal in SIGNALS
    )
    scored = residuals.withColumns(_robust_z_scores(residuals)).selectExpr(
        *("order_id", "customer_id", "product_id", "total_amount", "expected_amount"),
        f"expm1(({log_sum_sql}) / ({signal_count_sql})) AS anomaly_score",
        f"greatest({structs_sql}).name AS main_signal",
    )
    ranked = scan_in_order(
        scored, [], [F.desc("anomaly_score"), "order_id"], totals={"place": F.lit(1)}
    )
    return ranked.withColumn("is_anomaly", F.col("anomaly_score") >= ANOMALY_THRESHOLD)


def _compute_residuals(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Add one column per signal with the residual of the order's log amount from that baseline.

    The leave-one-out mean of a few orders is noisy, so it is scaled by its regression slope: it
    gets full weight when it strongly predicts the amount, and none when it is uninformative.
    """
    log_amounts = checkpoint(orders.withColumn("all_orders", F.ln("total_amount")))
    prices = products.selectExpr(
        "product_id",
        "double(price * (1 - nvl(discount_percent, 0) / 100)) AS expected_amount",
    )
    df = lookup_join(log_amounts, prices, "product_id", salt_by="order_id")
    leave_one_out_mean = F.expr(
        f"if(n > {_MIN_PEERS}, (sum - all_orders) / (n - 1), NULL)"
    )
    for signal, key in _PEER_GROUP_KEYS.items():
        peer_stats = log_amounts.groupBy(key).agg(
            F.count("*").alias("n"), F.sum("all_orders").alias("sum")
        )
        df = lookup_join(df, peer_stats, key, salt_by="order_id")
        df = df.withColumn(signal, leave_one_out_mean).drop("n", "sum")
    df = checkpoint(df)

    slopes = df.agg(
        *(F.regr_slope("all_orders", name).alias(name) for name in _PEER_GROUP_KEYS)
    ).first()
    baselines = {name: F.col(name) * (slopes[name] or 0.0) for name in _PEER_GROUP_KEYS}
    baselines["list_price"] = F.ln("expected_amount")
    return df.withColumns(
        {name: F.col("all_orders") - value for name, value in baselines.items()}
    )


def _robust_z_scores(residuals: DataFrame) -> dict[str, Column]:
    """Build an absolute robust z-score expression for each signal.

    Center and scale come from the median and the central 95% interval, which resist outliers. Each
    tail has its own scale: buying three units is normal, but paying a third of the price is not.
    """
    signal_quantiles = residuals.select(
        *(F.percentile_approx(s, [0.025, 0.5, 0.975]) for s in SIGNALS)
    ).first()
    z_scores = {}
    for signal, quantiles in zip(SIGNALS, signal_quantiles, strict=True):
        low, median, high = quantiles or (0.0, 0.0, 0.0)
        lower_scale, upper_scale = (
            max(abs(bound - median) / _Z_SCORE_95, _MIN_DEVIATION)
            for bound in (low, high)
        )
        centered = F.col(signal) - median
        z_scores[signal] = F.greatest(centered / upper_scale, -centered / lower_scale)
    return z_scores


def order_anomaly_scores(spark: SparkSession, source: str) -> DataFrame:
    """Rank all cleaned orders from the most to the least anomalous amount."""
    tables = clean_tables(
        spark,
        source,
        products=["product_id", "price", "discount_percent"],
        orders=["order_id", "customer_id", "product_id", "total_amount"],
    )
    return score_amounts(**tables)
