"""Tests for synthetic worksheets: determinism, key relationships and invalid row rates."""

import pytest

from tests.helpers import sorted_table_rows, settings
from tillwright.plans.silver import silver_load
from tillwright.reports.rejections import layer_reconciliation
from tillwright.sources.synthetic import SheetGenerator


@pytest.fixture(scope="module")
def generated(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("generated"))
    SheetGenerator(rows=20_000).write(spark, folder)
    return folder


def test_cascading_rejections_yield_expected_pass_rates(spark, generated):
    rates = {
        row[0]: row[-1]
        for row in sorted_table_rows(layer_reconciliation(spark, generated))
    }
    expected = {
        **dict.fromkeys(["customers", "products"], 0.9),
        "orders": 0.81,
        **dict.fromkeys(["payments", "delivery"], 0.73),
    }
    assert rates == pytest.approx(expected, abs=0.015)


def test_rows_are_rejected_only_for_age_stock_or_foreign_keys(spark, generated):
    outcomes_df = silver_load(spark, generated)
    assert outcomes_df.count() == 5 * 20_000
    reasons = {
        reason
        for (reason,) in sorted_table_rows(
            outcomes_df.select("reason").dropna().distinct()
        )
    }
    assert reasons == {
        "Invalid age",
        "NULL stock",
        "Invalid customer_id FK",
        "Invalid order_id FK",
    }


def test_rows_depend_on_seed_but_not_on_partitioning(spark):
    def generate_deliveries(seed: int, partitions: int) -> list[tuple]:
        with settings(spark, {"spark.sql.leafNodeDefaultParallelism": partitions}):
            return sorted_table_rows(
                SheetGenerator(rows=500, seed=seed).sheets(spark)["delivery"]
            )

    assert generate_deliveries(seed=1, partitions=1) == generate_deliveries(
        seed=1, partitions=7
    )
    assert generate_deliveries(seed=1, partitions=1) != generate_deliveries(
        seed=2, partitions=1
    )


def test_keys_stay_unique_and_within_max_length_above_one_million_rows(spark):
    customers = SheetGenerator(rows=1_200_000).sheets(spark)["customers"]
    distinct_count, max_length = customers.selectExpr(
        "count(DISTINCT customer_id)", "max(length(customer_id))"
    ).first()
    assert distinct_count == 1_200_000
    assert max_length <= 10
