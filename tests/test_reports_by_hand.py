"""Tests comparing reports with hand-calculated results, covering ties, nulls and boundary values.

All people and addresses in the test data are fictional.
"""

from datetime import date, datetime

import pytest

from tests.helpers import sorted_table_rows
from tests.shops import (
    make_customer,
    make_edit,
    order,
    make_payment,
    product,
    make_shipment,
    write_input_tables,
)
from tillwright import jobs
from tillwright.plans.silver import silver_load

JOBS = jobs.discover_jobs()
FEB_2020 = date(2020, 2, 1)
MAR_2020 = date(2020, 3, 1)
FEB_2021 = date(2021, 2, 1)
RUN_TIMESTAMPS = [datetime(2025, 7, day) for day in (1, 2, 3)]

SALES_TABLES = {
    "customers": [
        make_customer("C1", signup_date="2020-01-31", age="24"),
        make_customer("C2", city="ashby", age="25", email="Ann@shop.example"),
        make_customer(
            "C3", city=None, signup_date=None, age=None, email="ann@shop.example"
        ),
        make_customer("C4", age="101"),
    ],
    "products": [
        product("P1", name="Cap", category="Hats", stock="2", rating="4", brand="Arvo"),
        product("P2", name="Cap", category="Hats", price="20", brand="Arvo"),
        product("P3", price="5", stock="3", rating="1"),
        product("P4", price="0", brand="Gone"),
    ],
    "orders": [
        order("O1", order_date="2020-02-01", total_amount="40"),
        order(
            "O2",
            product_id="P2",
            order_date="2020-02-29",
            total_amount="40",
            cancellation_flag="1",
        ),
        order("O3", "C2", product_id="P3", order_date="2021-02-01", total_amount="15"),
        order("O4", "C3", product_id="P4", order_date=None, total_amount="7"),
        order("O5", "C4"),
    ],
    "payments": [
        make_payment(
            "Y1", paymnt_date="2020-02-01", payment_type="Card", payment_status="Failed"
        ),
        make_payment("Y2", paymnt_date="2020-02-01", payment_type="Cash"),
        make_payment(
            "Y3", paymnt_date="2020-02-02", payment_type="Card", payment_status="Failed"
        ),
        make_payment("Y4", "O3", paymnt_date=None, refund_flag="1"),
    ],
    "delivery": [
        make_shipment("D1", deliver_date="2020-03-02", delivery_partner="Post"),
        make_shipment("D2", "O2", deliver_date="2020-02-29", delivery_partner="Post"),
        make_shipment("D3", "O3", delivery_partner="Post", delivery_status="Returned"),
        make_shipment("D4", "O4", deliver_date="2022-01-05"),
    ],
    "dashboard_slices": [
        {},
        {"years": [2020], "brands": ["Arvo"]},
        {"cities": ["Nowhere"]},
    ],
}

EXPECTED_SALES_REPORTS = {
    "dashboard_order_frequency": [
        *[(1, "Inactive", 0, 0.0), (1, "Active", 2, 2 / 3), (1, "Repeat", 1, 1 / 3)],
        *[(2, "Inactive", 2, 2 / 3), (2, "Active", 0, 0.0), (2, "Repeat", 1, 1 / 3)],
        *[(3, "Inactive", 0, None), (3, "Active", 0, None), (3, "Repeat", 0, None)],
    ],
    "dashboard_orders_vs_deliveries": [
        *[(1, FEB_2020, 2, 1), (1, MAR_2020, 0, 1), (1, FEB_2021, 1, 0)],
        *[(1, date(2022, 1, 1), 0, 1), (2, FEB_2020, 2, 1), (2, MAR_2020, 0, 1)],
    ],
    "dashboard_revenue_by_category": [
        *[(1, "product", "Hats", "Cap", 2, 80), (1, "product", None, None, 1, 15)],
        *[(1, "category", "Hats", None, 2, 80), (1, "category", None, None, 1, 15)],
        *[(2, "product", "Hats", "Cap", 2, 80), (2, "category", "Hats", None, 2, 80)],
        *[(1, "total", None, None, 3, 95), (2, "total", None, None, 2, 80)],
    ],
    "dashboard_category_ratings": [
        *[
            (1, "Hats", 2, 1, 4.0, 0.8),
            (1, None, 1, 1, 1.0, 0.2),
            (2, "Hats", 2, 1, 4.0, 1.0),
        ],
        *[(3, "Hats", 2, 1, 4.0, 0.8), (3, None, 1, 1, 1.0, 0.2)],
    ],
    "dashboard_net_revenue": [
        *[(n, "product", "Arvo", "P1", 1, 40, 10) for n in (1, 2)],
        *[(n, "product", "Arvo", "P2", 1, 40, 20) for n in (1, 2)],
        *[(n, "brand", "Arvo", None, 2, 80, 30) for n in (1, 2)],
        *[(1, "product", None, "P3", 1, 15, 5), (1, "brand", None, None, 1, 15, 5)],
        *[
            (3, "product", "Arvo", "P1", 0, 0, 10),
            (3, "product", "Arvo", "P2", 0, 0, 20),
        ],
        *[(3, "product", None, "P3", 0, 0, 5), (3, "brand", None, None, 0, 0, 5)],
        (3, "brand", "Arvo", None, 0, 0, 30),
    ],
    "dashboard_kpi_cube WHERE all_mask IN (0, 14, 15)": [
        (0, "18-24", "Ashby", 2020, "Arvo", 2, 80, 40.0, 1, 1),
        (0, "25-34", "ashby", 2021, None, 1, 15, 15.0, 1, 0),
        (0, "Unknown", None, None, None, 1, 7, 7.0, 1, 0),
        (14, None, None, None, "Arvo", 2, 80, 40.0, 1, 1),
        (14, None, None, None, None, 2, 22, 11.0, 2, 0),
        (15, None, None, None, None, 4, 102, 25.5, 3, 1),
    ],
    "dashboard_filter_options": [
        *[("age_group", "18-24", 2, 80), ("age_group", "25-34", 1, 15)],
        *[
            ("age_group", "Unknown", 1, 7),
            ("city", "Ashby", 2, 80),
            ("city", "ashby", 1, 15),
        ],
        *[("brand", "Arvo", 2, 80), ("year", "2020", 2, 80), ("year", "2021", 1, 15)],
    ],
    "order_fulfilment_mart": [
        ("O1", 3, 1, FEB_2020, 1, date(2020, 3, 2), "delivered", False, False),
        ("O2", 0, 0, None, 1, date(2020, 2, 29), "cancelled", False, True),
        ("O3", 1, 1, None, 1, None, "returned", True, False),
        ("O4", 0, 0, None, 1, date(2022, 1, 5), "delivered", False, True),
    ],
    "carrier_performance": [
        ("Post", 2020, 2, 2, 0, 0, 15.0, 15.0, 27.0),
        ("Post", 2021, 1, 0, 0, 1, None, None, None),
        (None, None, 1, 1, 0, 0, None, None, None),
    ],
    "payment_method_outcomes": [
        ("Card", 2, 0, 2, 0, 1, 0.0),
        ("Cash", 1, 1, 0, 0, 0, 1.0),
        (None, 1, 1, 0, 1, 0, 1.0),
    ],
    "realized_revenue_trend": [
        (FEB_2020, 80, 40, 0, 40, 40, None),
        *[(date(2020, month, 1), 0, 0, 0, 0, 40, None) for month in range(3, 13)],
        (date(2021, 1, 1), 0, 0, 0, 0, 0, None),
        (FEB_2021, 15, 0, 15, 0, 0, -1.0),
    ],
    "signup_cohort_retention": [
        (date(2020, 1, 1), 1, 2, 1, 0.5, 80, 40.0),
        (date(2020, 1, 1), 13, 2, 1, 0.5, 15, 47.5),
    ],
    "customer_rfm_scores": [("C1", 338, 2, 80, 1, 3, 3), ("C2", 0, 1, 15, 3, 1, 1)],
    "top_products_per_category": [
        (2020, "Hats", 1, "P1", "Cap", 1, 40, 0.5),
        (2020, "Hats", 2, "P2", "Cap", 1, 40, 0.5),
        (2021, None, 1, "P3", None, 1, 15, 1.0),
    ],
    "profile_text_values WHERE column_name = 'city'": [
        ("customers", "city", "Ashby", 1, 1 / 3, "Ashby"),
        ("customers", "city", "ashby", 1, 1 / 3, "Ashby"),
        ("customers", "city", None, 1, 1 / 3, None),
    ],
    "product_stock_cover": [
        ("P1", "Hats", "Arvo", 2, 0, None, 20),
        ("P2", "Hats", "Arvo", 1, 0, None, 20),
        ("P3", None, None, 3, 1, 1095.0, 15),
    ],
    "unique_customer_agg": [
        ("C1", 1, date(2020, 1, 31), 2, 80, False),
        ("C2", 2, date(2020, 1, 1), 2, 22, True),
    ],
}


def make_audit_entry(run_index: int | None, reason: str, row_data: str) -> dict:
    created_at = None if run_index is None else RUN_TIMESTAMPS[run_index]
    return {
        "table_name": "orders",
        "reason": reason,
        "row_data": row_data,
        "created_at": created_at,
    }


DIRTY_TABLES = {
    "customers": [
        make_customer("C1"),
        make_customer(" C1 ", email=" "),
        make_customer("C1", age="12.5"),
        make_customer("C2", age="101"),
        make_customer("C123456789", age="x"),
        make_customer(" C1234567890", age="2147483648"),
        make_customer(None, age=" "),
    ],
    "products": [product("P1", rating="9.94"), product("P2", stock=None)],
    "orders": [
        order("O1", product_id="P2"),
        order("O2", product_id="p1"),
        *(order(order_id, product_id=" ") for order_id in ("O3", "O4")),
        *(order("O5", "C2"), order("O6", None), order("O7", total_amount=None)),
    ],
    "payments": [
        make_payment("Y1"),
        make_payment("Y2"),
        make_payment("Y3", "O5"),
        make_payment("Y4", "O7"),
    ],
    "delivery": [
        make_shipment("D1", deliver_date="2021-01-01"),
        make_shipment("D2", "O9"),
    ],
    "order_edits": [
        make_edit(2, order("O1", product_id=None, total_amount="10.0")),
        make_edit(1, order("O1"), "delete"),
        *(make_edit(1, order(order_id), "delete") for order_id in ("O2", "O99")),
        make_edit(1, order("O8")),
    ],
    "audit_history": [
        *[make_audit_entry(0, "early", '{"order_id":"O1"}')] * 2,
        make_audit_entry(1, "late", '{"order_id":"O5"}'),
        make_audit_entry(2, "early", '{"order_id":"O1"}'),
        make_audit_entry(2, "early", '{"order_id": "O9"}'),
        make_audit_entry(None, "undated", '{"order_id":"O1"}'),
        make_audit_entry(None, "undated", '{"order_id":null}'),
    ],
}

EXPECTED_QUALITY_REPORTS = {
    "key_violations": [
        ("customers", "C1", 3, 2, 1, 3),
        ("customers", None, 1, 1, 7, 7),
    ],
    "limit_violations": [
        ("customers", 6, "customer_id", "too long", "C1234567890", 11),
        ("customers", 6, "age", "overflow", "2147483648", 10),
    ],
    "coercion_loss_report WHERE column_name IN ('age', 'stock')": [
        ("customers", "age", 1, 1, 2, 3, "12.5"),
        ("products", "stock", 1, 0, 0, 1, None),
    ],
    "rejection_summary WHERE table_name IN ('products', 'delivery')": [
        ("products", "NULL product_id", 1, 0, 0, 0.0),
        ("products", "Invalid price", 2, 0, 0, 0.0),
        ("products", "Invalid stock", 3, 0, 0, 0.0),
        ("delivery", "NULL delivery_id", 1, 0, 0, 0.0),
        ("delivery", "Invalid order_id FK", 2, 1, 1, 0.5),
        ("delivery", "deliver_date < paymnt_date", 3, 1, 2, 0.5),
    ],
    "rejection_root_cause": [
        ("orders", "O5", "customers", "C2", "Invalid age", 1),
        ("orders", "O6", "orders", "O6", "blank reference", 0),
        ("payments", "Y3", "customers", "C2", "Invalid age", 2),
        ("payments", "Y4", "orders", "O7", "NULL total_amount", 1),
        ("delivery", "D2", "delivery", "D2", "unknown reference", 0),
    ],
    "orphan_product_revenue": [
        ("P2", "NULL stock", 1, 10),
        ("p1", "unknown reference", 1, 10),
        (None, "blank reference", 2, 20),
    ],
    "audit_run_trend": [
        *[
            (RUN_TIMESTAMPS[0], "orders", "early", 2, 1, None),
            (RUN_TIMESTAMPS[0], "orders", "late", 0, 0, None),
        ],
        *[
            (RUN_TIMESTAMPS[1], "orders", "early", 0, 0, -2),
            (RUN_TIMESTAMPS[1], "orders", "late", 1, 1, 1),
        ],
        *[
            (RUN_TIMESTAMPS[2], "orders", "early", 2, 1, 2),
            (RUN_TIMESTAMPS[2], "orders", "late", 0, 0, -1),
        ],
    ],
    "audit_resolution_status": [
        ("orders", "O1", 4, 2, RUN_TIMESTAMPS[2], "undated", "clean"),
        ("orders", "O5", 1, 1, RUN_TIMESTAMPS[1], "late", "failing"),
        ("orders", "O9", 1, 1, RUN_TIMESTAMPS[2], "early", "absent"),
    ],
    "order_edit_effects": [
        ("O1", 1, "update", "product_id", "P2", None),
        ("O2", 3, "delete", None, None, None),
        ("O8", 5, "insert", None, None, None),
    ],
}


@pytest.fixture(scope="module")
def trading_shop(spark, tmp_path_factory) -> str:
    source = write_input_tables(tmp_path_factory.mktemp("trading"), **SALES_TABLES)
    silver_load(spark, source, target=source)
    return source


@pytest.fixture(scope="module")
def faulty_shop(tmp_path_factory) -> str:
    return write_input_tables(tmp_path_factory.mktemp("faulty"), **DIRTY_TABLES)


def assert_report(spark, source: str, report: str, expected: list[tuple]) -> None:
    job_name, _, condition = report.partition(" WHERE ")
    actual = sorted_table_rows(
        JOBS[job_name](spark, source).filter(condition or "true")
    )
    assert set(actual) == set(expected)
    assert len(actual) == len(expected)


@pytest.mark.parametrize("report", EXPECTED_SALES_REPORTS)
def test_sales_report_matches_expected_rows(spark, trading_shop, report):
    assert_report(spark, trading_shop, report, EXPECTED_SALES_REPORTS[report])


@pytest.mark.parametrize("report", EXPECTED_QUALITY_REPORTS)
def test_data_quality_report_matches_expected_rows(spark, faulty_shop, report):
    assert_report(spark, faulty_shop, report, EXPECTED_QUALITY_REPORTS[report])


def test_abc_class_boundaries_at_80_and_95_percent(spark, shop):
    amounts = {"P1": "15", "P2": "40", "P3": "40", "P4": "5"}
    source = shop(
        customers=[make_customer("C1")],
        products=[product(key) for key in ("P0", *amounts)],
        orders=[
            order(key, product_id=key, total_amount=amounts[key]) for key in amounts
        ],
    )
    expected = [
        *[("P2", 40, 1, 40, "A"), ("P3", 40, 2, 80, "A"), ("P1", 15, 3, 95, "B")],
        *[("P4", 5, 4, 100, "C"), ("P0", 0, 5, 100, "C")],
    ]
    assert_report(spark, source, "product_abc_classes", expected)
