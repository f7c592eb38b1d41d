"""Tests for the output tables and error handling of the bronze and silver jobs."""

import json
import logging
from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.helpers import run_crosscheck_sql, assert_same_table, sorted_table_rows
from tests.shops import make_customer, order, make_payment, product, make_shipment
from tillwright import jobs
from tillwright.operators.frames import literal_frame
from tillwright.plans import bronze, silver
from tillwright.plans.audit import AUDIT_TABLE
from tillwright.reports.audit_history import restore_payloads
from tillwright.reports.fulfilment import order_fulfilment_mart
from tillwright.schemas import ORDERS, PAYMENTS
from tillwright.sources.inputs import read_input
from tillwright.sources.warehouse import Warehouse


def test_rejected_rows_are_quarantined_with_raw_values(spark, shop, target):
    products = [
        product("P1", rating=" 9.95"),
        product(" P1", price="2"),
        product("P1\t", price="1,000"),
        product("p1"),
        product(" "),
        product(None),
    ]
    bronze_df = bronze.bronze_products(spark, shop(products=products), target)
    keys = sorted_table_rows(bronze_df["sheet_row", "product_id"])
    assert keys == [(2, " P1"), (4, "p1"), (5, None), (6, None)]
    quarantine_df = Warehouse(spark, target).read("quarantine.products")
    assert sorted_table_rows(
        quarantine_df.select("sheet_row", "reason", "cells.price", "cells.rating")
    ) == [
        (1, "over limit", "10", " 9.95"),
        (3, "repeated key", "1,000", None),
    ]


def test_empty_sheet_logs_warning_and_preserves_schema(spark, empty_shop, caplog):
    bronze_df = bronze.bronze_payments(spark, empty_shop)
    assert "payments sheet is empty" in caplog.text
    assert bronze_df.dtypes[1:] == [
        (field.name, field.sql_type) for field in PAYMENTS.fields
    ]


def test_failed_strict_load_leaves_bronze_unchanged(spark, shop, target):
    valid_source = shop(
        customers=[make_customer("C1"), make_customer(None), make_customer(None)]
    )
    assert bronze.bronze_load_strict(spark, valid_source, target).first().published
    invalid_source = shop(
        customers=[make_customer("C2")], orders=[order("O1"), order("O1 ")]
    )
    report = sorted_table_rows(bronze.bronze_load_strict(spark, invalid_source, target))
    assert ("orders", "invalid", 1, 2, "repeated key", False) in report
    assert Warehouse(spark, target).read("bronze.customers").count() == 3


def test_first_failing_rule_sets_outcome_and_rejections_cascade(
    spark, shop, target, caplog
):
    source = shop(
        customers=[
            make_customer("C1", age="100"),
            make_customer("C2", age="101"),
            make_customer("C3", age=None),
        ],
        products=[
            product("P1", price="0", stock="-1"),
            product("P2", price=None, stock="-1"),
        ],
        orders=[
            order("O1"),
            order("O2", "C2", total_amount="0"),
            order("O3", order_date="2019-12-31"),
            order("O4", order_date="2020-01-01"),
        ],
        payments=[
            *(
                make_payment(f"Y{day}", paymnt_date=f"2021-01-0{day}")
                for day in (4, 6, 7)
            ),
            make_payment("Y9", "O2"),
        ],
        delivery=[
            make_shipment("D1"),
            make_shipment("D2", "O2"),
            make_shipment("D3", "O4", deliver_date="1/1/2000"),
        ],
    )
    with caplog.at_level(logging.INFO, "tillwright"):
        outcomes_df = silver.silver_load(spark, source, target)
    assert sorted_table_rows(
        outcomes_df.filter("reason IS NOT NULL")["row_key", "outcome", "reason"]
    ) == [
        ("C2", "rejected", "Invalid age"),
        ("D1", "rejected", "deliver_date < paymnt_date"),
        ("D2", "rejected", "Invalid order_id FK"),
        ("O2", "rejected", "Invalid customer_id FK"),
        ("O3", "rejected", "order_date < signup_date"),
        ("P1", "rejected", "Invalid price"),
        ("P2", "dropped", "NULL price"),
        ("Y9", "rejected", "Invalid order_id FK"),
    ]
    assert Warehouse(spark, target).read(AUDIT_TABLE).count() == 8
    assert "2 entries for delivery, deliver_date < paymnt_date" in caplog.text


def test_single_silver_table_load_leaves_no_orphans_or_duplicate_audit_rows(
    spark, shop, target
):
    related_tables = {
        "customers": [make_customer("C1"), make_customer("C2", age="300")],
        "payments": [make_payment("Y1"), make_payment("Y2", "O2")],
        "delivery": [make_shipment("D1"), make_shipment("D2", "O2")],
    }
    silver.silver_load(
        spark, shop(orders=[order("O1"), order("O2")], **related_tables), target
    )
    silver.silver_orders(spark, shop(orders=[order("O1")], **related_tables), target)
    snapshot = Warehouse(spark, target).snapshot()
    for name in ("orders", "payments", "delivery"):
        assert sorted_table_rows(
            snapshot.read(f"silver.{name}").select("order_id")
        ) == [("O1",)]
    mart_df = order_fulfilment_mart(spark, target)
    assert sorted_table_rows(mart_df["order_id", "stage"]) == [("O1", "delivered")]
    assert sorted_table_rows(snapshot.read(AUDIT_TABLE)["table_name", "reason"]) == [
        ("customers", "Invalid age"),
        ("delivery", "Invalid order_id FK"),
        ("payments", "Invalid order_id FK"),
    ]


def test_invalid_json_field_does_not_affect_other_fields(spark):
    # Synthetic payloads, intentionally corrupted.
    expected = {
        '{"total_amount": 1.005, "order_id": " O\\u0031"}': (" O1", Decimal("1.01")),
        '{"order_id": "O1", "total_amount": -2.675e0, "x": 1, "x": 2}': (
            "O1",
            Decimal("-2.68"),
        ),
        '{"order_id": 7, "total_amount": 5}': (None, 5),
        '{"order_id": "O1", "total_amount": "5"}': ("O1", None),
        '{"order_id": "O1", "total_amount": 1e400}': ("O1", None),
        '{"ORDER_ID": "O1"}': (None, None),
        "{'order_id': 'O1'}": (None, None),
        '{"order_id": "O1"}}': (None, None),
        '{"order_id": "O1"': (None, None),
        '{"order_id": "O1"}, "x": 1': (None, None),
        '{"order_id": "O1"}, {"_seal": "1"}]': (None, None),
        '[{"order_id": "O1"}]': (None, None),
    }
    rows = [
        (entry_id, "orders", "any", payload)
        for entry_id, payload in enumerate(expected)
    ]
    schema = "id int, table_name string, reason string, row_data string"
    history_df = literal_frame(spark, rows, schema)
    restored_df = restore_payloads(history_df, ORDERS)["id", "order_id", "total_amount"]
    assert [row[1:] for row in sorted_table_rows(restored_df)] == list(
        expected.values()
    )


def test_audit_append_preserves_history_and_assigns_higher_ids(spark, hostile_shop):
    audit_df = silver.audit_append(spark, hostile_shop)
    history_df = read_input(spark, hostile_shop, "audit_history")
    assert_same_table(audit_df.filter("history_id = id").drop("history_id"), history_df)
    new_rows = audit_df.filter("history_id IS NULL").collect()
    expected = run_crosscheck_sql(
        hostile_shop, "SELECT table_name, reason FROM audit_entries"
    )
    assert Counter((row.table_name, row.reason) for row in new_rows) == Counter(
        sorted_table_rows(expected)
    )
    assert len({row.id for row in new_rows}) == len(new_rows)
    assert min(row.id for row in new_rows) > max(row.id for row in history_df.collect())
    (created_at,) = {row.created_at for row in new_rows}
    assert created_at is not None
