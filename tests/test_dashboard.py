"""Test the dashboard's age group, city, year and brand filters."""

import pytest

from tests.helpers import run_crosscheck_sql, assert_same_table, sorted_table_rows
from tests.shops import make_customer, order, product
from tillwright.operators import slicing
from tillwright.reports import dashboard


@pytest.mark.parametrize(
    ("filters", "customers", "orders"),
    [
        ({}, 3, 4),
        ({"age_groups": ["<18", "Unknown"]}, 2, 1),
        ({"age_groups": ["18-24"], "cities": ["Ashby", "Ashby"]}, 1, 3),
        ({"cities": ["ashby"]}, 0, 0),
        ({"years": [2021]}, 3, 3),
        ({"brands": ["Arvo"]}, 3, 3),
        ({"years": [2021], "brands": ["Arvo"], "cities": ["Ashby"]}, 2, 1),
    ],
)
def test_ad_hoc_slice_filters_customers_and_orders(
    spark, shop, filters, customers, orders
):
    source = shop(
        customers=[
            make_customer("C1", age="18"),
            make_customer("C2", age="17"),
            make_customer("C3", age=None, city=None),
        ],
        products=[product("P1", brand="Arvo")],
        orders=[
            order("O1"),
            order("O2", order_date=None),
            order("O3", product_id="P9"),
            order("O4", "C3"),
        ],
    )
    kpis_df = dashboard.dashboard_kpis(
        spark, source, dashboard.build_ad_hoc_slice(spark, **filters)
    )
    assert sorted_table_rows(kpis_df["total_customers", "total_orders"]) == [
        (customers, orders)
    ]


def test_slices_too_large_to_broadcast_produce_same_kpis(
    spark, small_shop, monkeypatch
):
    monkeypatch.setattr(slicing, "BROADCAST_BYTES", 0)
    expected = run_crosscheck_sql(small_shop, "FROM dashboard_kpis")
    assert_same_table(dashboard.dashboard_kpis(spark, small_shop), expected)
