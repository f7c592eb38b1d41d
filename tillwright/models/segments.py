"""Segment customers using k-means on age, satisfaction, loyalty and purchase activity."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.plans.gold import customer_aggregate, gold_inputs
from tillwright.session import checkpoint

FEATURES = {
    "age": "double(age)",
    "satisfaction": "double(customer_satisfaction_score)",
    "loyalty": "double(loyalty_points)",
    "log_orders": "ln(1 + total_orders)",
    "log_amount": "ln(1 + avg_order_amount)",
}


def standardize(df: DataFrame, columns: list[str]) -> DataFrame:
    """Scale columns to zero mean and unit variance. Constant columns become 0."""
    stats = df.selectExpr(
        *(
            f"struct(avg({name}), stddev_pop({name}), min({name}) < max({name}))"
            for name in columns
        )
    ).first()
    return df.withColumns(
        {
            name: (F.col(name) - mean) / stddev if has_variance else F.lit(0.0)
            for name, (mean, stddev, has_variance) in zip(columns, stats, strict=True)
        }
    )


def segment_customers(
    customer_agg: DataFrame, n_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Assign each customer a `segment` and compute their `distance` from its centroid."""
    feature_exprs = [f"{expr} AS {name}" for name, expr in FEATURES.items()]
    features = checkpoint(customer_agg.selectExpr("customer_id", *feature_exprs))
    if features.isEmpty():
        return features.selectExpr("customer_id", "0 AS segment", "0D AS distance")
    feature_vector = array_to_vector(F.array(*FEATURES))
    scaled = standardize(features, list(FEATURES)).withColumn(
        "features", feature_vector
    )
    # Only the row solver handles fewer distinct feature vectors than segments.
    k_means = KMeans(k=n_segments, seed=seed, maxIter=100, tol=0.01, solver="row")
    assignments = (
        k_means.fit(scaled).transform(scaled).withColumnRenamed("prediction", "segment")
    )
    # Recompute the centroids, since the model's centers lag its assignments by one iteration.
    mean_exprs = [F.avg(name).alias(f"mean_{name}") for name in FEATURES]
    centroids = assignments.groupBy("segment").agg(*mean_exprs)
    squared_distance_sql = " + ".join(
        f"pow({name} - mean_{name}, 2)" for name in FEATURES
    )
    return assignments.join(F.broadcast(centroids), "segment").selectExpr(
        "customer_id", "segment", f"sqrt({squared_distance_sql}) AS distance"
    )


def customer_segments(spark: SparkSession, source: str) -> DataFrame:
    """Learn five segments from the customer aggregate, and place every clean customer in one."""
    tables = gold_inputs(spark, source, ["customers", "orders"])
    empty_df = tables["orders"].filter("false")
    return segment_customers(
        customer_aggregate(**tables, payments=empty_df, delivery=empty_df)
    )
