"""Tests that Bloom filtering rows before a join never changes the result. All data is synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import run_crosscheck_sql, assert_same_table, sorted_table_rows
from tests.shops import order
from tillwright.operators import constraints, key_filter
from tillwright.operators.key_filter import KeyBloomFilter
from tillwright.plans import bronze, silver
from tillwright.plans.audit import AUDIT_TABLE
from tillwright.sources.warehouse import Warehouse


@pytest.mark.parametrize(("block_bits", "most_passing"), [(16, 1_010), (0, 20_000)])
def test_sparse_or_saturated_filter_has_no_false_negatives(
    spark, monkeypatch, block_bits, most_passing
):
    monkeypatch.setattr(key_filter, "_BLOCK_BITS", block_bits)
    df = spark.range(20_000).selectExpr("id", "nullif(concat('é', id), 'é7') AS label")
    bloom_filter = KeyBloomFilter(df.filter("id < 1000"), ["label", "id"])
    candidates_df = bloom_filter.possible(df)
    assert candidates_df.filter("id < 1000").count() == 1_000
    assert candidates_df.count() <= most_passing
    assert_same_table(candidates_df.union(bloom_filter.ruled_out(df)), df)
    flagged_df = bloom_filter.marked(df, "passes")
    assert_same_table(flagged_df.drop("passes"), df)
    assert_same_table(flagged_df.filter("passes").drop("passes"), candidates_df)


@pytest.mark.parametrize("few_keys", [0, constraints.FEW_REPEATED_KEYS])
def test_only_confirmed_violations_are_quarantined(
    spark, shop, target, monkeypatch, few_keys
):
    monkeypatch.setattr(constraints, "FEW_REPEATED_KEYS", few_keys)
    # These keys saturate a one-word filter, so unique and blank keys also look like duplicates.
    monkeypatch.setattr(key_filter, "_BLOCK_BITS", 0)
    monkeypatch.setattr(key_filter, "_WORD_BITS", 0)
    exact_duplicates = [order(f"K{i}", sheet_row=i) for i in range(100, 400)] * 2
    orders = [
        order("O1", total_amount="1e30"),
        *map(order, [" O1", "O1", "O2", None, " ", None]),
        order(None, total_amount="1e30"),
        order("O1", sheet_row=None),
        *exact_duplicates,
    ]
    assert (
        bronze.bronze_orders(spark, shop(orders=orders), target).count()
        == len(orders) - 3
    )
    quarantined_df = Warehouse(spark, target).read("quarantine.orders")[
        "sheet_row", "reason"
    ]
    assert sorted_table_rows(quarantined_df) == [
        (1, "over limit"),
        (3, "repeated key"),
        (8, "over limit"),
    ]


def test_bloom_filtered_read_reflects_patched_values(spark, target):
    df = spark.range(100).selectExpr("id", "nullif(id % 10, 9) AS lot")
    bloom_filter = KeyBloomFilter(df.filter("id < 3"), "lot")
    with Warehouse(spark, target).transaction() as tx:
        tx.replace("t.a", df)
        tx.merge("t.a", df.filter("id < 20").selectExpr("id", "lot + 1 AS lot"), "id")
        updates_df = df.filter("id % 9 = 0").selectExpr("id", "0L AS lot")
        tx.merge("t.a", updates_df, "id", remove=F.expr("id > 50"))
    assert_same_table(
        tx.read("t.a", screen=bloom_filter), bloom_filter.possible(tx.read("t.a"))
    )


@pytest.mark.parametrize("data", ["hostile_shop", "empty_shop"])
def test_foreign_key_prefilter_preserves_validation_results(
    spark, request, monkeypatch, target, data
):
    monkeypatch.setattr(silver, "SMALL_PARENT_ROWS", -1)
    # Use a one-word filter so that valid foreign keys are also flagged as possible violations.
    monkeypatch.setattr(key_filter, "_BLOCK_BITS", 0)
    monkeypatch.setattr(key_filter, "_WORD_BITS", 0)
    source = request.getfixturevalue(data)
    columns = ["table_name", "reason", "row_data"]
    assert_same_table(
        silver.silver_load(spark, source, target),
        run_crosscheck_sql(source, "FROM silver_load"),
    )
    audit_df = Warehouse(spark, target).read(AUDIT_TABLE)
    assert_same_table(
        audit_df[columns], silver.audit_rejected_rows(spark, source)[columns]
    )
