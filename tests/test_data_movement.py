"""Test each layer's shuffles, scans and writes when no table is small enough to broadcast.

All rows are synthetic. Hashes simulate long, incompressible strings.
"""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    sorted_table_rows,
    count_rows_read,
    settings,
    measure_shuffle_bytes,
)
from tests.shops import make_customer
from tillwright.operators import constraints
from tillwright.operators.joins import lookup_join, filter_by_batch_keys
from tillwright.plans.audit import join_later_payments
from tillwright.plans.bronze import load_bronze
from tillwright.plans.silver import load_silver
from tillwright.plans.table_export import table_csv_export
from tillwright.schemas import SHEETS
from tillwright.sources.warehouse import Warehouse

COLUMN_EXPRESSIONS = {
    **{sheet.key: "concat('K', id)" for sheet in SHEETS.values()},
    **dict.fromkeys(
        ["signup_date", "order_date", "paymnt_date", "deliver_date"], "'2024-01-01'"
    ),
    **dict.fromkeys(["price", "stock", "total_amount"], "1"),
    "order_status": "md5(string(id))",
    "payment_type": "sha1(string(id))",
}


def make_clean_rows(spark, sheet_name, count):
    columns = (
        f"CAST({COLUMN_EXPRESSIONS.get(field.name, 'NULL')} AS {field.sql_type}) AS {field.name}"
        for field in SHEETS[sheet_name].fields
    )
    return spark.range(count).selectExpr("id AS sheet_row", *columns)


@pytest.fixture(autouse=True)
def no_broadcasts(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


class MeteredWarehouse(Warehouse):
    shuffled = 0

    def write_folder(self, path, df, partition_by):
        super().write_folder(path, df, partition_by)
        self.shuffled += measure_shuffle_bytes(df)


def test_salting_has_low_shuffle_overhead(spark):
    child_df, parent_df = (
        spark.range(n).selectExpr("string(id) AS key") for n in (50_000, 40_000)
    )
    unsalted_bytes = measure_shuffle_bytes(child_df.join(parent_df, "key", "left"))
    assert (
        measure_shuffle_bytes(lookup_join(child_df, parent_df, "key", salt_by="key"))
        < 1.25 * unsalted_bytes
    )


def test_bronze_load_does_not_shuffle_rows_with_unique_keys(spark, monkeypatch):
    count = 120_000
    shuffle_bytes = []
    original_checkpoint = constraints.checkpoint_table
    key = """CASE sheet_row % 10 WHEN 1 THEN concat(' K', sheet_row - 1) WHEN 2 THEN NULL
             ELSE order_id END"""
    status = "if(sheet_row % 100 = 0, repeat('x', 51), order_status)"
    raw_df = (
        make_clean_rows(spark, "orders", count)
        .select(
            "sheet_row",
            *(F.col(name).cast("string") for name in SHEETS["orders"].columns),
        )
        .withColumns({"order_id": F.expr(key), "order_status": F.expr(status)})
    )

    def measure_and_checkpoint(df):
        shuffle_bytes.append(measure_shuffle_bytes(df))
        return original_checkpoint(df)

    monkeypatch.setattr(constraints, "checkpoint_table", measure_and_checkpoint)
    tagged_df = constraints.tag_faults(raw_df, SHEETS["orders"])
    assert (
        sum(shuffle_bytes) + measure_shuffle_bytes(tagged_df)
        < measure_shuffle_bytes(raw_df.repartition("order_id")) / 2
    )
    reasons = {row: "repeated key" for row in range(1, count, 10) if row % 100 != 1}
    reasons |= dict.fromkeys(range(0, count, 100), "over limit")
    assert sorted_table_rows(tagged_df["sheet_row", "reason"]) == [
        (n, reasons.get(n)) for n in range(count)
    ]


@pytest.mark.parametrize("few_keys", [0, constraints.FEW_REPEATED_KEYS])
def test_worksheet_with_duplicate_keys_is_scanned_twice(spark, monkeypatch, few_keys):
    monkeypatch.setattr(constraints, "FEW_REPEATED_KEYS", few_keys)
    count = 5_000
    columns = (F.col(name).cast("string") for name in SHEETS["orders"].columns)
    key = F.expr("if(sheet_row % 100 = 1, concat(' K', sheet_row - 1), order_id)")
    raw_df = (
        make_clean_rows(spark, "orders", count)
        .select("sheet_row", *columns)
        .withColumn("order_id", key)
    )
    with Warehouse(spark).transaction() as tx:
        sheets = {"orders": tx.read_part(tx.write("sheet", raw_df))}
        assert count_rows_read(spark, lambda: load_bronze(tx, sheets)) // count == 2
    assert tx.read("bronze.orders").count() == count - count // 100


def test_silver_load_does_not_shuffle_orders_with_valid_foreign_keys(spark):
    count = 110_000
    warehouse = MeteredWarehouse(spark)
    with warehouse.transaction() as tx:
        load_silver(
            tx,
            {
                name: make_clean_rows(spark, name, count)
                for name in ("customers", "orders")
            },
        )
    assert tx.read("silver.orders").count() == count
    assert warehouse.shuffled < count


def test_orders_are_scanned_twice_when_parent_table_is_large(spark, monkeypatch):
    monkeypatch.setattr("tillwright.plans.silver.SMALL_PARENT_ROWS", -1)
    n_orders, n_customers = 10_000, 100
    foreign_key = F.expr(f"concat('K', sheet_row % {n_customers + 1})")
    orders = make_clean_rows(spark, "orders", n_orders).withColumn(
        "customer_id", foreign_key
    )
    with Warehouse(spark).transaction() as tx:
        bronze = {
            "customers": make_clean_rows(spark, "customers", n_customers),
            "orders": tx.read_part(tx.write("orders", orders)),
        }
        assert count_rows_read(spark, lambda: load_silver(tx, bronze)) // n_orders == 2
    assert tx.read("silver.orders").count() == n_orders - n_orders // (n_customers + 1)


def test_only_payments_for_early_deliveries_are_shuffled(spark):
    early_deliveries = make_clean_rows(spark, "delivery", 10).withColumn(
        "deliver_date", F.expr("DATE '2023'")
    )
    joined_df = join_later_payments(
        early_deliveries, make_clean_rows(spark, "payments", 50_000)
    )
    assert measure_shuffle_bytes(joined_df) < 50_000
    assert joined_df.count() == 10


def test_partitioned_write_does_not_sort(spark):
    session = spark.newSession()
    query = "SELECT id, string(id % 3) AS lot FROM range(30)"
    with Warehouse(session).transaction() as tx:
        parts = tx.write_split("t.a", session.sql(query), "lot", ["0", "1", "2"])
    assert [tx.read_part(part).count() for part in parts.values()] == [10, 10, 10]
    base_path = tx.warehouse.folder.path(parts["0"].path.removesuffix("/lot=0"))
    session.read.schema("id long, lot string").parquet(base_path).createTempView(
        "split"
    )
    plan = session.sql(f"EXPLAIN INSERT INTO split {query}").first()[0]
    assert "WriteFiles" in plan and "Sort" not in plan


def test_merge_on_read_of_large_patch_does_not_shuffle_base_table(spark):
    orders = make_clean_rows(spark, "orders", 100_000)
    changes = orders.filter("sheet_row % 8 = 0").withColumn(
        "order_status", F.lit("edited")
    )
    with Warehouse(spark).transaction() as tx:
        tx.replace("t.orders", orders)
        tx.merge("t.orders", changes, "order_id", remove=F.expr("sheet_row % 16 = 0"))
    merged_df = tx.read("t.orders")
    assert (
        measure_shuffle_bytes(merged_df)
        < measure_shuffle_bytes(orders.repartition("order_id")) / 4
    )
    expected_df = orders.filter("sheet_row % 8 > 0").union(
        changes.filter("sheet_row % 16 > 0")
    )
    assert (
        merged_df.count() == expected_df.count()
        and expected_df.exceptAll(merged_df).isEmpty()
    )


def test_filter_by_batch_keys_does_not_shuffle_unmatched_rows(spark):
    table_df, batch_df = (
        make_clean_rows(spark, "orders", count) for count in (50_000, 10)
    )
    matched_df = filter_by_batch_keys(table_df, batch_df, "order_id")
    assert measure_shuffle_bytes(matched_df) < 50_000
    assert matched_df.count() == 10


def test_export_is_uncompressed_csv_and_layers_are_zstd_parquet(spark, shop, target):
    table_csv_export(spark, shop(customers=[make_customer("C1")]), target)
    layer_files, export_files = (
        Path(target, name).rglob("part-*") for name in ("data", "exports")
    )
    assert {"".join(file.suffixes[-2:]) for file in layer_files} == {".zstd.parquet"}
    assert {file.suffix for file in export_files} == {".csv"}
