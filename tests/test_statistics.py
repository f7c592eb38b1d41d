"""Tests that profiles match NumPy and pandas, and that estimates stay within their error bounds."""

import math

import numpy as np
import pandas as pd
import pytest

from tests.helpers import run_crosscheck_sql, assert_same_table, sorted_table_rows
from tillwright.operators.frames import literal_frame
from tillwright.operators.profiling import Profile, correlations
from tillwright.reports import dashboard, profiles, sheets
from tillwright.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def columns() -> pd.DataFrame:
    rng, size = np.random.default_rng(4), 30_000
    return pd.DataFrame(
        {
            "skewed": rng.lognormal(0, 1, size),
            "mostly_zero": np.where(rng.random(size) < 0.8, 0, rng.integers(1, 9, size))
            * 1.0,
            "one_extreme": np.append(rng.normal(0, 1, size - 1), 1e9),
            "far_from_zero": 1e6 + rng.random(size),
            "gappy": np.where(rng.random(size) < 0.3, np.nan, rng.normal(0, 1, size)),
        }
    )


@pytest.fixture(scope="module")
def profile(spark, columns) -> Profile:
    schema = ", ".join(f"{name} double" for name in columns)
    return Profile({"t": literal_frame(spark, columns.to_numpy(), schema)})


def test_summary_matches_pandas(profile, columns):
    for _, name, *statistics in sorted_table_rows(profile.describe()):
        assert statistics == pytest.approx(columns[name].describe().tolist(), rel=1e-8)


def test_correlations_match_pandas(profile, columns):
    expected = columns.corr()
    for a, b, _, correlation in sorted_table_rows(correlations(profile.tables["t"])):
        assert correlation == pytest.approx(expected[a][b], abs=1e-7)


def test_histogram_matches_numpy(profile, columns):
    bins = profile.histogram().toPandas().sort_values("bin").groupby("column_name")
    for name, histogram in bins:
        counts, edges = np.histogram(columns[name].dropna(), len(histogram))
        assert histogram.value_count.tolist() == counts.tolist()
        assert histogram.lower_edge.tolist() == pytest.approx(edges[:-1])


def test_iterated_fences_match_reference_implementation(profile, columns):
    for _, name, *actual in sorted_table_rows(profile.iterated_fences()):
        iterations = [columns[name].dropna()]
        while len(iterations) == 1 or len(iterations[-1]) < len(iterations[-2]):
            q1, q3 = iterations[-1].quantile([0.25, 0.75])
            margin = 1.5 * (q3 - q1) + 1e-7
            iterations.append(
                iterations[-1][iterations[-1].between(q1 - margin, q3 + margin)]
            )
        inliers = iterations[-1]
        counts = [len(iterations) - 2, len(inliers), len(iterations[0]) - len(inliers)]
        assert actual == pytest.approx(
            [*counts, inliers.min(), inliers.max(), inliers.mean()]
        )


def test_exact_and_approximate_density(profile, columns):
    exact, approximate = (
        curves.toPandas().sort_values("point").groupby("column_name")
        for curves in (profile.density(), profile.approximate_density())
    )
    for name in columns:
        values = columns[name].dropna().to_numpy()
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        grid = np.linspace(values.min(), values.max(), 200)
        kernels = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2)
        expected = kernels.mean(axis=1) / (bandwidth * math.sqrt(2 * math.pi))
        curve = exact.get_group(name)
        assert curve.density.tolist() == pytest.approx(expected, rel=1e-6, abs=1e-30)
        estimate = approximate.get_group(name)
        assert estimate.x.tolist() == curve.x.tolist()
        assert estimate.density.tolist() == pytest.approx(
            expected, abs=0.01 * expected.max()
        )


def test_approximate_quantiles_are_within_rank_error(profile, columns):
    estimates = sorted_table_rows(profile.approximate_quantiles(profiles.PERCENTS))
    assert len(estimates) == len(profiles.PERCENTS) * columns.shape[1]
    for _, name, percent, count, estimate in estimates:
        values = columns[name].dropna()
        assert count == len(values)
        assert (values < estimate).sum() <= (percent / 100 + 0.001) * count + 1
        assert (values <= estimate).sum() >= (percent / 100 - 0.001) * count - 1


def test_small_constant_and_empty_columns(spark):
    rows = [(f"k{value}", value, 0.1, None) for value in (1, 2, 3, 4, 100)]
    df = literal_frame(spark, rows, "key string, few int, same double, void int")
    small_profile = Profile({"t": df})
    assert sorted_table_rows(small_profile.box()) == [
        ("t", "few", 2, 3, 4, -1, 7, 1, 4, 0, 1),
        ("t", "same", *[0.1] * 7, 0, 0),
    ]
    assert sorted_table_rows(small_profile.outliers({"t": "key"})) == [
        ("t", "few", "k100", 100, "high")
    ]
    assert sorted_table_rows(small_profile.describe())[1:] == [
        ("t", "same", 5, 0.1, 0, *[0.1] * 5),
        ("t", "void", 0, *[None] * 7),
    ]
    assert sorted_table_rows(small_profile.histogram())[-1] == (
        "t",
        "same",
        0,
        0.1,
        0.1,
        5,
    )
    assert sorted_table_rows(correlations(df).dropna()) == [("few", "few", 5, 1)]


def test_export_statistics_match_gold(spark, hostile_shop, target):
    report = {
        row[:2]: row[2:]
        for row in sorted_table_rows(profiles.eda_report(spark, hostile_shop, target))
    }
    numeric_columns = sorted_table_rows(
        run_crosscheck_sql(hostile_shop, "FROM gold_columns")
    )
    for table in ("customer_agg", "product_agg"):
        gold = run_crosscheck_sql(hostile_shop, f"FROM gold_{table}")
        for position, name in enumerate(gold.column_names):
            reported_position, _, *statistics = report.pop((table, name))
            nulls = gold[name].null_count
            assert reported_position == position
            assert statistics == [
                (table, name) in numeric_columns,
                *gold.shape,
                len(gold) - nulls,
                nulls,
            ]
    assert not report
    profile_tables = Warehouse(spark, target).snapshot().read_layer("profile")
    assert_same_table(
        profile_tables["summary"],
        run_crosscheck_sql(hostile_shop, "FROM profile_describe"),
    )
    for name in ("correlation", "histogram", "density", "box", "outliers"):
        assert_same_table(
            profile_tables[name],
            run_crosscheck_sql(hostile_shop, f"FROM profile_{name}"),
        )


def test_finds_dominant_values_when_cardinality_exceeds_sketch_capacity(spark):
    size = 400_000
    keys_df = spark.range(size).selectExpr(
        """CASE WHEN id % 100 = 0 THEN ' one percent' WHEN id % 100 < 34 THEN 'a third'
                WHEN id % 100 < 40 THEN ' ' WHEN id % 300 = 50 THEN 'too rare'
                ELSE string(id) END AS key"""
    )
    actual = sorted_table_rows(sheets.dominant_values(keys_df, ["key"]))
    assert {row[1]: row[2] for row in actual} == pytest.approx(
        {"a third": 0.33 * size, "one percent": 0.01 * size}, abs=0.005 * size
    )
    assert {row[3] for row in actual} == {size}


def test_monthly_sketches_roll_up_to_distinct_customer_estimates(spark):
    facts = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, 'Arvo', 'Belk') AS brand",
        "date_add(DATE '2023-01-01', int(id % 730)) AS order_date",
        "string(pmod(xxhash64(id), 100000)) AS customer_id",
    )
    estimates = sorted_table_rows(
        dashboard.active_customers_by_period(dashboard.monthly_sketches(facts))
    )
    orders = facts.toPandas().astype({"order_date": str})
    assert len(estimates) == 2 * (24 + 2 + 1)
    for brand, grain, start, total_orders, estimate in estimates:
        period = str(start)[: {"month": 7, "year": 4, "all": 0}[grain]]
        in_period = orders.order_date.str.startswith(period)
        customer_ids = orders.customer_id[(orders.brand == brand) & in_period]
        assert total_orders == len(customer_ids)
        assert estimate == pytest.approx(customer_ids.nunique(), rel=0.05)
