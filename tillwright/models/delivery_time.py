"""Predict days from order to delivery with additive carrier, city and interaction effects."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.models.training import DEFAULT_CUTOFF
from tillwright.operators.frames import union_by_name
from tillwright.operators.joins import lookup_join
from tillwright.plans.cleaning import clean_tables
from tillwright.session import checkpoint

_LANE_COLUMNS = ["carrier", "town"]

# Effects in fitting order, each with a prior count: the number of deliveries at which it gets half
# weight. This shrinks rare carriers, cities and lanes towards the more general estimate.
_EFFECTS = [(["carrier"], 3), (["town"], 3), (_LANE_COLUMNS, 20)]


def _with_lane_keys(deliveries: DataFrame) -> DataFrame:
    """Add lowercase carrier and city join keys, replacing nulls with empty strings."""
    return deliveries.selectExpr(
        "*",
        "lower(nvl(delivery_partner, '')) AS carrier",
        "lower(nvl(city, '')) AS town",
    )


def predict_delivery_days(history: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Fit on `actual_days` in `history` and add `predicted_days` to `deliveries`.

    History is aggregated to an exact median per lane (carrier and city) for robustness against
    dates that are off by years. Each effect is fitted to the residuals of the previous ones.
    """
    duration_counts = (
        _with_lane_keys(history)
        .groupBy(*_LANE_COLUMNS, "actual_days")
        .agg(F.count("*").alias("n"))
    )
    to_predict = _with_lane_keys(deliveries)
    lanes = checkpoint(
        union_by_name(
            [
                duration_counts,
                to_predict.selectExpr(*_LANE_COLUMNS, "0L AS n").distinct(),
            ]
        )
        .groupBy(*_LANE_COLUMNS)
        .agg(F.expr("percentile(actual_days, 0.5, n) AS median"), F.sum("n").alias("n"))
    )
    baseline = lanes.selectExpr("try_divide(sum(n * median), sum(n))").first()[0]
    lanes = lanes.withColumn("estimate", F.lit(baseline or 0.0))
    for keys, prior_count in _EFFECTS:
        effect_sql = (
            f"nvl(sum(n * (median - estimate)), 0) / (sum(n) + {prior_count}) AS effect"
        )
        lanes = lookup_join(
            lanes, lanes.groupBy(*keys).agg(F.expr(effect_sql)), keys
        ).selectExpr(*_LANE_COLUMNS, "median", "n", "estimate + effect AS estimate")
    estimates = lanes.selectExpr(
        *_LANE_COLUMNS, "greatest(estimate, 0) AS predicted_days"
    )
    return lookup_join(
        to_predict, estimates, _LANE_COLUMNS, salt_by="delivery_id", find_hot_keys=True
    ).drop(*_LANE_COLUMNS)


def delivery_time_estimate(
    spark: SparkSession, source: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on completed deliveries ordered before `cutoff` and predict the remaining ones."""
    input_cols = ["delivery_id", "delivery_partner", "city", "order_date"]
    tables = clean_tables(
        spark, source, delivery=[*input_cols, "deliver_date", "delivery_status"]
    )
    completed = checkpoint(
        tables["delivery"]
        .filter("delivery_status = 'Delivered' AND deliver_date >= order_date")
        .select(
            *input_cols, F.datediff("deliver_date", "order_date").alias("actual_days")
        )
    )
    is_train = F.col("order_date") < cutoff
    predictions = predict_delivery_days(
        completed.filter(is_train), completed.filter(~is_train)
    )
    return predictions.select("delivery_id", "actual_days", "predicted_days")
