"""Tests for model accuracy on the holdout period and for data leakage from it."""

import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from tests import shops
from tests.helpers import run_crosscheck_sql, sorted_table_rows
from tests.shops import make_customer, order, make_shipment
from tillwright.models import forecast, recommendations
from tillwright.models.anomalies import score_amounts
from tillwright.models.cancellation import cancellation_risk
from tillwright.models.delivery_time import delivery_time_estimate
from tillwright.models.repeat_purchase import repeat_purchase_propensity
from tillwright.models.segments import customer_segments
from tillwright.models.training import DEFAULT_CUTOFF
from tillwright.operators.frames import literal_frame

BEFORE_CUTOFF = f"order_date < DATE '{DEFAULT_CUTOFF}'"


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_cancellation_risk_meets_auc_threshold_and_is_calibrated(spark, medium_shop):
    predictions = cancellation_risk(spark, medium_shop).toPandas()
    assert len(predictions) == len(
        run_crosscheck_sql(medium_shop, f"FROM silver_orders WHERE NOT {BEFORE_CUTOFF}")
    )
    assert roc_auc(predictions.cancelled, predictions.risk) >= 0.65
    assert predictions.risk.mean() == pytest.approx(
        predictions.cancelled.mean(), abs=0.03
    )


def test_repeat_purchase_propensity_meets_auc_threshold(spark, medium_shop):
    predictions = repeat_purchase_propensity(spark, medium_shop).toArrow()
    expected_sql = f"""SELECT customer_id, count(*) FILTER ({BEFORE_CUTOFF}) AS prior_orders,
                          bool_or(NOT {BEFORE_CUTOFF} AND order_date <= DATE '2025-08-31')
                   FROM silver_orders GROUP BY ALL HAVING prior_orders > 0"""
    assert sorted_table_rows(
        predictions.drop_columns("propensity")
    ) == sorted_table_rows(run_crosscheck_sql(medium_shop, expected_sql))
    predictions = predictions.to_pandas()
    assert roc_auc(predictions.ordered_again, predictions.propensity) >= 0.8


def test_delivery_time_estimate_outperforms_median_baseline(spark, medium_shop):
    predictions = delivery_time_estimate(spark, medium_shop).toPandas()
    delivery_days_sql = f"""SELECT deliver_date - order_date AS days, {BEFORE_CUTOFF} AS is_past
               FROM silver_delivery JOIN silver_orders USING (order_id)
               WHERE delivery_status = 'Delivered' AND days >= 0"""
    actuals = run_crosscheck_sql(medium_shop, delivery_days_sql).to_pandas()
    assert sorted(predictions.actual_days) == sorted(actuals.days[~actuals.is_past])
    baseline_mae = (
        (predictions.actual_days - actuals.days[actuals.is_past].median()).abs().mean()
    )
    assert (
        predictions.actual_days - predictions.predicted_days
    ).abs().mean() <= 0.7 * baseline_mae


def test_segments_are_compact_and_converged(spark, medium_shop):
    segments = (
        customer_segments(spark, medium_shop).toPandas().sort_values("customer_id")
    )
    features_sql = """SELECT age, customer_satisfaction_score, loyalty_points, ln(1 + total_orders),
                         ln(1 + avg_order_amount) FROM gold_customer_agg ORDER BY customer_id"""
    features = run_crosscheck_sql(medium_shop, features_sql).to_pandas().to_numpy()
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = segments.segment.to_numpy()
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assert segments.distance.tolist() == pytest.approx(
        distances[np.arange(len(features)), labels]
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (segments.distance**2).sum() <= 0.5 * (features**2).sum()


def test_identical_customers_share_one_segment(spark, shop):
    source = shop(customers=[make_customer("C1"), make_customer("C2")])
    assert sorted_table_rows(customer_segments(spark, source)) == [
        ("C1", 0, 0),
        ("C2", 0, 0),
    ]


def test_recommendations_outperform_popularity_baseline(spark, medium_shop):
    purchases_sql = f"""SELECT customer_id, product_id, {BEFORE_CUTOFF} FROM silver_orders
                    JOIN silver_products USING (product_id) WHERE order_date IS NOT NULL"""
    train = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(set)
    for customer, item, is_past in sorted_table_rows(
        run_crosscheck_sql(medium_shop, purchases_sql)
    ):
        (train if is_past else holdout)[customer].add(item)
    for customer, _, item in sorted_table_rows(
        recommendations.product_recommendations(spark, medium_shop)
    ):
        recommended[customer].add(item)
    assert recommended.keys() == train.keys()
    assert all(
        len(items - train[customer]) == 10 for customer, items in recommended.items()
    )

    item_counts = Counter(item for items in train.values() for item in items)
    best_sellers = sorted(item_counts, key=lambda item: (-item_counts[item], item))
    baseline = {
        customer: [item for item in best_sellers if item not in train[customer]][:10]
        for customer in train
    }
    hits, baseline_hits = (
        sum(not holdout[customer].isdisjoint(top_items[customer]) for customer in train)
        for top_items in (recommended, baseline)
    )
    assert hits > 1.2 * baseline_hits


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(5)
    item_brands = {f"P{n:02}": rng.choice(["a", "b", "c", None]) for n in range(40)}
    purchased = {
        f"C{n:02}": set(rng.choices(list(item_brands), range(40, 0, -1), k=6))
        for n in range(60)
    }
    purchased |= {"everything": set(item_brands), "nearly": set(list(item_brands)[3:])}
    rows = [
        (customer, item, item_brands[item])
        for customer, items in purchased.items()
        for item in items
    ]
    item_counts = Counter(row[1] for row in rows)
    brand_counts = Counter(row[2] for row in rows)

    def score(customer: str, item: str) -> float:
        brand_purchases = (
            sum(
                item_brands[other] == item_brands[item] for other in purchased[customer]
            )
            if item_brands[item]
            else 0
        )
        prior = recommendations.PRIOR_PURCHASES * (item_counts[item] / len(rows))
        return (
            brand_purchases * (item_counts[item] / brand_counts[item_brands[item]])
            + prior
        )

    expected = []
    for customer in sorted(purchased):
        ranking = sorted(
            (-score(customer, item), item)
            for item in item_brands.keys() - purchased[customer]
        )
        expected += [
            (customer, rank, item) for rank, (_, item) in enumerate(ranking[:10], 1)
        ]
    purchases_df = literal_frame(
        spark, rows, "customer_id string, product_id string, brand string"
    )
    assert sorted_table_rows(recommendations.recommend(purchases_df)) == expected


def test_forecast_outperforms_seasonal_naive_baseline(spark, medium_shop):
    revenue_sql = """SELECT category, date_trunc('month', order_date)::DATE, sum(total_amount)
                 FROM silver_orders JOIN silver_products USING (product_id) GROUP BY ALL"""
    revenue = Counter(
        {
            row[:2]: row[2]
            for row in sorted_table_rows(run_crosscheck_sql(medium_shop, revenue_sql))
        }
    )
    error = naive_error = 0
    rows = sorted_table_rows(forecast.category_revenue_forecast(spark, medium_shop))
    for category, month, actual, predicted in rows:
        assert actual == revenue[category, month]
        error += abs(float(actual) - predicted)
        naive_error += abs(
            actual - revenue[category, month.replace(year=month.year - 1)]
        )
    assert error < naive_error


def test_total_revenue_forecast_reproduces_seasonality_and_handles_short_history():
    seasonal_pattern = [10.0 + month for month in range(12)]
    history = {offset: seasonal_pattern[offset % 12] for offset in range(-40, 0)}
    assert forecast.forecast_total_revenue(history) == pytest.approx(seasonal_pattern)
    assert forecast.forecast_total_revenue({-3: 9.0}) == [3.0] * 12
    assert forecast.forecast_total_revenue({-24: 9.0}) == [0.0] * 12


def test_injected_anomalies_rank_first_despite_incorrect_list_price(spark):
    products_df = spark.range(50).selectExpr(
        "id AS product_id",
        "if(id = 25, 50000, 10 + id * id) AS price",
        "10 AS discount_percent",
    )
    orders_df = spark.range(5000).selectExpr(
        "id AS order_id",
        "id % 701 AS customer_id",
        "if(id % 97 = 1, NULL, id % 50) AS product_id",
        "(10 + pow(id % 50, 2)) * 0.9 * (1 + id % 3) * if(id % 499 = 0, 40, 1) AS total_amount",
    )
    scored = score_amounts(products_df, orders_df).toPandas().sort_values("place")
    anomaly_ids = list(range(0, 5000, 499))
    assert scored.place.tolist() == list(range(1, 5001))
    assert sorted(scored.order_id[: len(anomaly_ids)]) == anomaly_ids
    assert sorted(scored.order_id[scored.is_anomaly]) == anomaly_ids


@pytest.mark.parametrize("job", [cancellation_risk, delivery_time_estimate])
def test_returns_prediction_with_empty_training_set(spark, shop, job):
    source = shop(
        customers=[make_customer("C1", city=None, age=None)],
        orders=[order("O1", order_date="2025-01-01")],
        delivery=[make_shipment("D1", deliver_date="2025-01-03")],
    )
    ((*_, prediction),) = sorted_table_rows(job(spark, source))
    assert 0 <= prediction <= 1


@pytest.mark.parametrize(
    ("job", "key", "prediction"),
    [
        (cancellation_risk, ["order_id"], "risk"),
        (repeat_purchase_propensity, ["customer_id"], "propensity"),
        (forecast.category_revenue_forecast, ["category", "month"], "forecast_revenue"),
        (
            recommendations.product_recommendations,
            ["customer_id", "product_id"],
            "place",
        ),
    ],
)
def test_holdout_orders_do_not_change_predictions(
    spark, hostile_shop, shop, job, key, prediction
):
    tables = shops.make_fuzzed_tables(seed=7)
    tables["orders"] += [
        order(
            f"N{n}",
            f"C{n}",
            product_id=f"P{n}",
            order_date="2024-09-01",
            cancellation_flag="1",
        )
        for n in range(40)
    ]
    before, after = (
        {
            row[:-1]: row[-1]
            for row in sorted_table_rows(job(spark, source).select(*key, prediction))
        }
        for source in (hostile_shop, shop(**tables))
    )
    assert {row_key: after[row_key] for row_key in before} == pytest.approx(
        before, rel=1e-4
    )
