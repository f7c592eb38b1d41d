"""Forecast monthly revenue per category over a twelve-month horizon.

Category-level series are noisy, so the forecast is top-down: next year's total revenue is
multiplied by the month's seasonal share and the category's historical share of revenue.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.measures import to_money, to_month_index
from tillwright.models.training import DEFAULT_CUTOFF
from tillwright.plans.cleaning import clean_tables
from tillwright.session import checkpoint

# Weight of each year relative to the following year in the seasonal and category shares.
YEARLY_DECAY = 0.6
# Fraction of the recent annual trend carried into the forecast.
TREND_DAMPING = 0.9


def forecast_total_revenue(revenue: Mapping[int, float]) -> list[float]:
    """Forecast the next twelve months from totals keyed by month offset (-1 is last month)."""
    n_months = -min(revenue)
    if n_months < 12:
        return [sum(revenue.values()) / n_months] * 12
    annual_totals = Counter()
    seasonal_totals = Counter()
    for offset, amount in revenue.items():
        years_ago = (-1 - offset) // 12
        if years_ago < n_months // 12:
            annual_totals[years_ago] += amount
            seasonal_totals[offset % 12] += amount * YEARLY_DECAY**years_ago
    trend_years = min(n_months // 12 - 1, 2)
    trend = (
        (annual_totals[0] - annual_totals[trend_years]) / trend_years
        if trend_years
        else 0.0
    )
    annual_forecast = max(annual_totals[0] + TREND_DAMPING * trend, 0.0)
    return [
        annual_forecast * seasonal_totals[month] / (seasonal_totals.total() or 1)
        for month in range(12)
    ]


def forecast_categories(
    products: DataFrame, orders: DataFrame, cutoff: date
) -> DataFrame:
    """Return forecast and actual revenue per category for twelve months from the `cutoff` month."""
    first_month = F.lit(cutoff.replace(day=1))
    offset = to_month_index("order_date") - to_month_index(first_month)
    monthly_revenue = checkpoint(
        orders.filter(offset < 12)
        .groupBy("product_id", offset.alias("offset"))
        .agg(F.sum("total_amount").alias("revenue"))
        .join(products.filter("category IS NOT NULL"), "product_id")
        .groupBy("category", "offset")
        .agg(F.sum("revenue").alias("revenue"))
    )
    history = monthly_revenue.filter("offset < 0").withColumn(
        "weight", F.expr(f"revenue * pow({YEARLY_DECAY}, (-1 - offset) DIV 12)")
    )
    # Safe to collect: one row per calendar month, regardless of data volume.
    totals = history.groupBy("offset").agg(F.sum("revenue"), F.sum("weight")).collect()
    revenue = {offset: float(amount) for offset, amount, _ in totals}
    total_forecast = forecast_total_revenue(revenue) if totals else [0.0] * 12
    category_share = F.sum("weight") / (sum(weight for *_, weight in totals) or 1)
    return (
        history.groupBy("category")
        .agg(category_share.alias("share"))
        .select(
            "*", F.posexplode(F.lit(total_forecast)).alias("offset", "shop_revenue")
        )
        .join(monthly_revenue, ["category", "offset"], "left")
        .select(
            "category",
            F.add_months(first_month, "offset").alias("month"),
            to_money("revenue").alias("actual_revenue"),
            F.expr("share * shop_revenue AS forecast_revenue"),
        )
    )


def category_revenue_forecast(
    spark: SparkSession, source: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast each category's monthly revenue for the year from `cutoff`, using earlier orders."""
    tables = clean_tables(
        spark,
        source,
        products=["product_id", "category"],
        orders=["product_id", "order_date", "total_amount"],
    )
    return forecast_categories(**tables, cutoff=cutoff)
