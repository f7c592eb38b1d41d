"""Tests for the query plan properties that the jobs need to scale on a large cluster."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from tests.helpers import get_executed_plan, settings
from tillwright.models.recommendations import score_candidates
from tillwright.operators.coercion import trim_text
from tillwright.operators.constraints import (
    loadable_rows,
    resolve_violations,
    tag_faults,
)
from tillwright.operators.joins import lookup_join
from tillwright.plans.bronze import load_bronze
from tillwright.plans.cleaning import (
    clean_sheets,
    clean_tables,
    derive_bronze,
    validate_rows,
    read_clean,
)
from tillwright.plans.silver import load_silver, silver_load
from tillwright.reports.customers import order_sequence
from tillwright.reports.dashboard import (
    dashboard_kpis,
    dashboard_source_refresh,
    build_ad_hoc_slice,
    order_facts,
)
from tillwright.schemas import ORDERS, SHEETS
from tillwright.session import checkpoint
from tillwright.sources.inputs import read_sheet
from tillwright.sources.synthetic import SheetGenerator
from tillwright.sources.warehouse import Warehouse

NUM_ROWS = 60_000


@pytest.fixture
def large_cluster(spark):
    """Use many shuffle partitions and disable auto-broadcast and AQE skew join handling."""
    conf = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.enabled": False,
    }
    with settings(spark, conf):
        yield


@pytest.fixture(scope="module")
def sheets(spark):
    generated = SheetGenerator(NUM_ROWS, clean_share=1).sheets(spark)
    return {name: checkpoint(df.repartition(32)) for name, df in generated.items()}


def with_hot_key(df, column, value):
    return df.withColumn(column, F.expr(f"if(sheet_row % 3 = 0, {value}, {column})"))


def assert_no_skew(df):
    """Assert that every output partition is well below the hot key's one-third share of rows."""
    sizes = [
        size
        for _, size in checkpoint(df).groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == NUM_ROWS
    assert max(sizes) < NUM_ROWS / 10


def test_aqe_splits_unmeasured_skew_between_aggregations(spark, large_cluster, sheets):
    orders = with_hot_key(sheets["orders"], "customer_id", "'CUST001'")
    joined_df = lookup_join(
        orders, orders.groupBy("customer_id").count(), "customer_id"
    )
    aqe_conf = {
        "spark.sql.adaptive.skewJoin.enabled": True,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    }
    with settings(spark, aqe_conf):
        totals_df = joined_df.groupBy("customer_id").agg(
            F.max("order_id"), F.sum("count")
        )
        assert "skew=true" in get_executed_plan(totals_df)


@pytest.mark.parametrize(
    ("name", "reference", "value"),
    [
        ("orders", "customer_id", "' CUST001'"),
        ("orders", "customer_id", "NULL"),
        ("payments", "order_id", "'ORD001'"),
        ("delivery", "order_id", "'ORD001'"),
    ],
)
def test_validation_avoids_skew_on_hot_foreign_key(
    large_cluster, sheets, name, reference, value
):
    bronze = derive_bronze(
        {**sheets, name: with_hot_key(sheets[name], reference, value)}
    )
    assert_no_skew(validate_rows(name, bronze[name], bronze))


def test_prefiltered_validation_avoids_skew_on_hot_orphan_key(
    spark, large_cluster, sheets
):
    orders = with_hot_key(sheets["orders"], "customer_id", "'NOBODY'")
    bronze = derive_bronze({"customers": sheets["customers"], "orders": orders})
    warehouse = Warehouse(spark)
    validated_df = validate_rows(
        "orders", bronze["orders"], bronze, lambda df: warehouse.publish("t.a", df)
    )
    assert_no_skew(validated_df)


def test_stored_orders_retain_hot_product_key_metadata(spark, large_cluster, sheets):
    skewed_sheets = {
        **sheets,
        "orders": with_hot_key(sheets["orders"], "product_id", "'PROD001'"),
    }
    clean = clean_sheets(
        skewed_sheets, products=["product_id", "brand"], orders=[*ORDERS.columns, "age"]
    )
    warehouse = Warehouse(spark)
    warehouse.publish("silver.orders", clean["orders"])
    assert_no_skew(order_facts(warehouse.read("silver.orders"), clean["products"]))


def test_bronze_write_records_hot_foreign_keys_for_silver(spark, large_cluster, sheets):
    orders = with_hot_key(sheets["orders"], "customer_id", "' CUST001'")
    with Warehouse(spark).transaction() as tx:
        load_bronze(tx, {"customers": sheets["customers"], "orders": orders})
    bronze = tx.warehouse.snapshot().read_layer("bronze")
    assert_no_skew(validate_rows("orders", trim_text(bronze["orders"], ORDERS), bronze))


def test_hot_key_duplicates_are_pruned_before_shuffle_or_distributed(
    large_cluster, sheets
):
    orders = with_hot_key(sheets["orders"], "order_id", "'ORD001'")
    assert re.search(
        "WindowGroupLimit.*Partial", get_executed_plan(loadable_rows(orders, ORDERS))
    )
    assert_no_skew(tag_faults(orders, ORDERS))


def test_resolving_provisional_duplicates_avoids_skew(large_cluster, sheets):
    orders = with_hot_key(sheets["orders"], "order_id", "'ORD001'")
    tagged_df = checkpoint(tag_faults(orders, ORDERS, provisional=True))
    assert_no_skew(tagged_df)
    assert_no_skew(resolve_violations(tagged_df, ORDERS))


def test_order_sequence_avoids_skew_on_hot_customer_and_date(large_cluster, sheets):
    orders = with_hot_key(
        loadable_rows(sheets["orders"], ORDERS), "customer_id", "'CUST001'"
    )
    assert_no_skew(
        order_sequence(with_hot_key(orders, "order_date", "DATE '2024-01-01'"))
    )


@pytest.mark.parametrize("name", SHEETS)
@pytest.mark.parametrize("operator", [loadable_rows, tag_faults])
def test_type_coercion_codegen_stays_below_jit_limit(spark, small_shop, operator, name):
    df = operator(read_sheet(spark, small_shop, name), SHEETS[name])
    get_executed_plan(df)
    with redirect_stdout(io.StringIO()) as code:
        df.explain("codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code.getvalue()))) < 8000


def test_feedback_column_is_pruned_when_not_selected(spark, small_shop):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        delivery = clean_tables(spark, small_shop, delivery=["delivery_status"])[
            "delivery"
        ]
        assert "customer_feedback" not in get_executed_plan(delivery)


def test_filter_is_pushed_down_through_salted_join(spark, sheets):
    with Warehouse(spark).transaction() as tx:
        skewed_orders = with_hot_key(sheets["orders"], "customer_id", "'CUST001'")
        load_silver(
            tx,
            derive_bronze({"customers": sheets["customers"], "orders": skewed_orders}),
        )
    orders = read_clean(tx, "orders", ["order_status", "city"]).filter(
        "order_status = 'Pending'"
    )
    assert "EqualTo(order_status,Pending)" in get_executed_plan(orders)


def test_slice_filters_are_pushed_down_to_scans(spark, small_shop, target):
    silver_load(spark, small_shop, target)
    sample = dashboard_source_refresh(spark, target).dropna().first()
    slices = build_ad_hoc_slice(
        spark, cities=[sample.city], years=[sample.order_year], brands=[sample.brand]
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        silver_plan = get_executed_plan(dashboard_kpis(spark, target, slices))
        dashboard_source_refresh(spark, target, target)
        facts_plan = get_executed_plan(dashboard_kpis(spark, target, slices))
    assert f"GreaterThanOrEqual(order_date,{sample.order_year}-01-01)" in silver_plan
    (scan,) = (line for line in facts_plan.splitlines() if "dashboard.orders" in line)
    assert re.search(
        rf"PartitionFilters: \[[^]]*order_year#\d+ = {sample.order_year}", scan
    )
    for plan in (silver_plan, scan):
        assert (
            f"EqualTo(city,{sample.city})" in plan
            and f"EqualTo(brand,{sample.brand})" in plan
        )


def test_candidate_scoring_avoids_skew_on_top_overall_products(spark, large_cluster):
    purchases = spark.range(NUM_ROWS // 2).selectExpr(
        "id AS customer_id", "id % 2 AS product_id", "string(NULL) AS brand"
    )
    assert_no_skew(score_candidates(purchases, count=1))
