"""Business dashboard metrics for every saved combination of the dashboard's four filters.

A slice is one such combination. Age group and city filter customers and their orders, brand
filters products and their orders, and year filters orders. All slices are computed in one
pass. Metrics are built from silver because gold has no order dates and fills unknown ages with 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwright.functions.measures import (
    age_group,
    count_sum,
    money_sum,
    truncate_to_month,
    safe_divide,
)
from tillwright.operators.frames import literal_frame, union_by_name
from tillwright.operators.joins import lookup_join
from tillwright.operators.slicing import explode_by_slice
from tillwright.plans.cleaning import clean_tables
from tillwright.sources.inputs import read_input
from tillwright.sources.warehouse import Snapshot, Warehouse

CUSTOMER_FILTERS = {"cities": "city", "age_groups": "age_group"}
PRODUCT_FILTERS = {"brands": "brand"}
ORDER_FILTERS = {**CUSTOMER_FILTERS, **PRODUCT_FILTERS, "years": "order_year"}

# Columns that the dashboard reads from the cleaned tables. Orders inherit columns from their
# customer, and deliveries from their order.
_CUSTOMER_COLUMNS = ["customer_id", "city", "age", "customer_satisfaction_score"]
_ORDER_FILTER_COLUMNS = ["order_id", "product_id", "order_date"]
INPUTS = {
    "customers": [*_CUSTOMER_COLUMNS, "signup_date"],
    "products": ["product_id", "name", "category", "brand", "rating", "price"],
    "orders": [
        *_ORDER_FILTER_COLUMNS,
        *_CUSTOMER_COLUMNS,
        "total_amount",
        "order_status",
    ],
    "delivery": [
        *_ORDER_FILTER_COLUMNS,
        "city",
        "age",
        "deliver_date",
        "delivery_status",
    ],
}

FACTS_TABLE = "dashboard.orders"

# 2^14 registers give a standard error of 0.8% in about 8 KB.
SKETCH_PRECISION = 14


def build_ad_hoc_slice(
    spark: SparkSession,
    age_groups: Sequence[str] = (),
    cities: Sequence[str] = (),
    years: Sequence[int] = (),
    brands: Sequence[str] = (),
) -> DataFrame:
    """Build a single slice from the given filter values, to use instead of the saved slices."""
    return literal_frame(
        spark,
        [(1, list(age_groups), list(cities), list(years), list(brands))],
        "slice_id bigint, age_groups array<string>, cities array<string>, "
        "years array<int>, brands array<string>",
    )


def order_facts(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Enrich orders with age group, order year and, for valid products, product attributes."""
    enriched = orders.withColumns(
        {"age_group": age_group(), "order_year": F.year("order_date")}
    )
    products = products.withColumnRenamed("name", "product_name")
    products = products.withColumn("has_product", F.lit(True))
    return lookup_join(enriched, products, "product_id", salt_by="order_id")


def _slice_customers(customers: DataFrame, slices: DataFrame) -> DataFrame:
    return explode_by_slice(
        customers.withColumn("age_group", age_group()), slices, CUSTOMER_FILTERS
    )


def _slice_orders(facts: DataFrame, slices: DataFrame) -> DataFrame:
    return explode_by_slice(
        facts, slices, ORDER_FILTERS, years_of={"order_year": "order_date"}
    )


def kpis(slices: DataFrame, customers: DataFrame, facts: DataFrame) -> DataFrame:
    """Compute KPIs per slice. Repeat customers have two or more orders; their flag is ignored."""
    customer_metrics = (
        _slice_customers(customers, slices)
        .groupBy("slice_id")
        .agg(
            F.count("*").alias("total_customers"),
            F.avg("customer_satisfaction_score").alias("avg_satisfaction"),
        )
    )
    order_metrics = (
        _slice_orders(facts, slices)
        .groupBy("slice_id", "customer_id")
        .agg(
            F.count("*").alias("orders"),
            F.sum("total_amount").alias("revenue"),
            F.count("rating").alias("rated"),
            F.sum("rating").alias("ratings"),
        )
        .groupBy("slice_id")
        .agg(
            F.sum("orders").alias("total_orders"),
            F.count("*").alias("active_customers"),
            F.count_if(F.col("orders") > 1).alias("repeat_customers"),
            safe_divide(F.sum("revenue"), F.sum("orders")).alias("avg_order_amount"),
            safe_divide(F.sum("ratings"), F.sum("rated")).alias("avg_product_rating"),
        )
    )
    count_columns = [
        "total_customers",
        "total_orders",
        "active_customers",
        "repeat_customers",
    ]
    return (
        slices.join(customer_metrics, "slice_id", "left")
        .join(order_metrics, "slice_id", "left")
        .select(
            "slice_id",
            *count_columns,
            "avg_order_amount",
            "avg_satisfaction",
            "avg_product_rating",
        )
        .na.fill(0, count_columns)
    )


def order_frequency(slice_kpis: DataFrame) -> DataFrame:
    """Derive counts and shares of customers with zero, one or multiple orders from `kpis`."""
    segments = """stack(3, 'Inactive', total_customers - active_customers,
                           'Active', active_customers - repeat_customers,
                           'Repeat', repeat_customers) AS (segment, customers)"""
    return slice_kpis.selectExpr("slice_id", "total_customers", segments).select(
        "slice_id",
        "segment",
        "customers",
        safe_divide("customers", "total_customers").alias("share"),
    )


def new_customers(slices: DataFrame, customers: DataFrame) -> DataFrame:
    """Count signups per month. The year filter applies to the signup date; brand is ignored."""
    signups = (
        customers.filter("signup_date IS NOT NULL")
        .groupBy(
            "city",
            age_group().alias("age_group"),
            truncate_to_month("signup_date").alias("month"),
        )
        .count()
        .withColumn("year", F.year("month"))
    )
    return (
        explode_by_slice(signups, slices, {**CUSTOMER_FILTERS, "years": "year"})
        .groupBy("slice_id", "month")
        .agg(F.sum("count").alias("new_customers"))
    )


def orders_vs_deliveries(
    slices: DataFrame, products: DataFrame, orders: DataFrame, delivery: DataFrame
) -> DataFrame:
    """Count orders by order month and completed deliveries by delivery month.

    A delivery belongs to the same slices as its order.
    """
    placed = orders.withColumns(
        {"month": truncate_to_month("order_date"), "orders": F.lit(1)}
    )
    delivered = (
        delivery.filter("delivery_status = 'Delivered'")
        .groupBy(
            *_ORDER_FILTER_COLUMNS,
            "city",
            "age",
            truncate_to_month("deliver_date").alias("month"),
        )
        .agg(F.count("*").alias("deliveries"))
    )
    events = order_facts(
        union_by_name([placed, delivered]).filter("month IS NOT NULL"), products
    )
    return (
        _slice_orders(events, slices)
        .groupBy("slice_id", "month")
        .agg(
            count_sum("orders").alias("total_orders"),
            count_sum("deliveries").alias("total_deliveries"),
        )
    )


def revenue_by_category(slices: DataFrame, facts: DataFrame) -> DataFrame:
    """Sum revenue of valid products by product name, with category subtotals and a grand total."""
    levels = ["slice_id", "category", "product_name"]
    level = F.expr("decode(grouping_id(), 0, 'product', 1, 'category', 'total')")
    return (
        _slice_orders(facts.filter("has_product"), slices)
        .groupBy(*levels)
        .agg(F.count("*").alias("orders"), F.sum("total_amount").alias("amount"))
        .groupingSets([levels, levels[:2], levels[:1]], *levels)
        .agg(
            level.alias("level"),
            F.sum("orders").alias("order_count"),
            money_sum("amount").alias("revenue"),
        )
        .select(
            "slice_id", "level", "category", "product_name", "order_count", "revenue"
        )
    )


def category_ratings(slices: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each category's product count, mean rating and share of the slice's rating sum."""
    rating_totals = products.groupBy("brand", "category").agg(
        F.count("*").alias("products"),
        F.count("rating").alias("rated_products"),
        F.sum("rating").alias("points"),
    )
    slice_rating_sum = F.sum("points").over(Window.partitionBy("slice_id"))
    return (
        explode_by_slice(rating_totals, slices, PRODUCT_FILTERS)
        .groupBy("slice_id", "category")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("products", "rated_products", "points")
            )
        )
        .withColumn("avg_rating", safe_divide("points", "rated_products"))
        .withColumn("rating_share", safe_divide("points", slice_rating_sum))
        .drop("points")
    )


def net_revenue(slices: DataFrame, products: DataFrame, facts: DataFrame) -> DataFrame:
    """Return revenue and list price per product, including unsold ones, with brand subtotals."""
    sales = (
        _slice_orders(facts, slices)
        .groupBy("slice_id", "product_id")
        .agg(F.count("*").alias("orders"), F.sum("total_amount").alias("amount"))
    )
    levels = ["slice_id", "brand", "product_id"]
    return (
        explode_by_slice(products, slices, PRODUCT_FILTERS)
        .join(sales, ["slice_id", "product_id"], "left")
        .groupingSets([levels, levels[:2]], *levels)
        .agg(
            F.expr("if(grouping_id() = 0, 'product', 'brand') AS level"),
            count_sum("orders").alias("total_sold"),
            money_sum("amount").alias("revenue"),
            money_sum("price").alias("list_price"),
        )
        .select(
            "slice_id",
            "level",
            "brand",
            "product_id",
            "total_sold",
            "revenue",
            "list_price",
        )
    )


def kpi_cube(facts: DataFrame) -> DataFrame:
    """Compute order metrics for all 16 grouping sets of the four filter dimensions.

    `all_mask` is a bitmask of the rolled-up dimensions. A customer has one age group and one
    city, so distinct counts are additive across those two. Only year and brand are rolled up per
    customer, which expands each order to four rows instead of sixteen.
    """
    customer_dims = ["age_group", "city"]
    order_dims = ["order_year", "brand"]

    def partial_cube(df: DataFrame, group_keys: list[str], dim_a: str, dim_b: str):
        subsets = [[dim_a, dim_b], [dim_a], [dim_b], []]
        return df.groupingSets(
            [group_keys + subset for subset in subsets], *group_keys, dim_a, dim_b
        )

    per_customer = partial_cube(
        facts, ["customer_id", *customer_dims], *order_dims
    ).agg(
        F.grouping_id().alias("mask"),
        F.count("*").alias("orders"),
        F.sum("total_amount").alias("amount"),
    )
    per_cell = per_customer.groupBy("mask", *customer_dims, *order_dims).agg(
        F.sum("orders").alias("orders"),
        F.sum("amount").alias("amount"),
        F.count("*").alias("active"),
        F.count_if(F.col("orders") > 1).alias("repeat"),
    )
    metrics = {
        "total_orders": F.sum("orders"),
        "revenue": money_sum("amount"),
        "avg_order_amount": safe_divide(F.sum("amount"), F.sum("orders")),
        "active_customers": F.sum("active"),
        "repeat_customers": F.sum("repeat"),
    }
    return (
        partial_cube(per_cell, ["mask", *order_dims], *customer_dims)
        .agg(
            F.grouping_id().alias("buyer_mask"),
            *(c.alias(name) for name, c in metrics.items()),
        )
        .selectExpr(
            "int(4 * buyer_mask + mask) AS all_mask",
            *customer_dims,
            *order_dims,
            *metrics,
        )
    )


def filter_options(
    customers: DataFrame, products: DataFrame, facts: DataFrame
) -> DataFrame:
    """List each filter's available values with their order count and revenue, which may be 0."""
    facts = facts.withColumn("year", F.col("order_year").cast("string"))
    enriched_customers = customers.withColumn("age_group", age_group())
    option_columns = ["filter_name", "value"]
    unpivoted = [
        facts.unpivot(
            "total_amount", ["age_group", "city", "brand", "year"], *option_columns
        ),
        enriched_customers.unpivot([], ["age_group", "city"], *option_columns),
        products.unpivot([], ["brand"], *option_columns),
    ]
    options = (
        union_by_name(unpivoted).filter("value IS NOT NULL").groupBy(*option_columns)
    )
    return options.agg(
        F.count("total_amount").alias("order_count"),
        money_sum("total_amount").alias("revenue"),
    )


def monthly_sketches(facts: DataFrame) -> DataFrame:
    """Compute the order count and a mergeable HyperLogLog customer sketch per brand and month."""
    return (
        facts.filter("brand IS NOT NULL AND order_date IS NOT NULL")
        .groupBy("brand", truncate_to_month("order_date").alias("month"))
        .agg(
            F.count("*").alias("total_orders"),
            F.hll_sketch_agg("customer_id", SKETCH_PRECISION).alias("customers"),
        )
    )


def active_customers_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per brand by month, year and all time from `monthly_sketches`."""
    periods = """stack(3, 'month', month, 'year', trunc(month, 'year'), 'all', date(NULL))
                 AS (grain, period_start)"""
    return (
        sketches.selectExpr("*", periods)
        .groupBy("brand", "grain", "period_start")
        .agg(
            F.sum("total_orders").alias("total_orders"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "active_customers"
            ),
        )
    )


def _load_inputs(spark: SparkSession, source: str, *names: str) -> dict[str, DataFrame]:
    """Load cleaned tables by name, where "facts" refers to the output of `order_facts`.

    The materialized fact table avoids both joins and is reused as long as silver is unchanged.
    """
    snapshot = Warehouse(spark, source).snapshot()
    rebuild_facts = "facts" in names and snapshot.marks.get(
        FACTS_TABLE
    ) != _silver_folders(snapshot)
    required = {*names, "products", "orders"} if rebuild_facts else names
    tables = clean_tables(
        spark, source, **{n: INPUTS[n] for n in INPUTS if n in required}
    )
    if rebuild_facts:
        tables["facts"] = order_facts(tables["orders"], tables["products"])
    elif "facts" in names:
        tables["facts"] = snapshot.read(FACTS_TABLE)
    return {name: tables[name] for name in names}


def _silver_folders(snapshot: Snapshot) -> list[str]:
    return snapshot.folders(["silver.customers", "silver.products", "silver.orders"])


def _load_inputs_with_slices(
    spark: SparkSession, source: str, slices: DataFrame | None, *names: str
) -> dict[str, DataFrame]:
    """Return the `_load_inputs` tables plus `slices`, defaulting to the source's saved slices."""
    if slices is None:
        slices = read_input(spark, source, "dashboard_slices")
    return {"slices": slices, **_load_inputs(spark, source, *names)}


def dashboard_source_refresh(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Overwrite the dashboard's order fact table, partitioned by order year."""
    source_folders = _silver_folders(Warehouse(spark, source).snapshot())
    facts = order_facts(**_load_inputs(spark, source, "products", "orders")).select(
        *(
            "order_id",
            "customer_id",
            "product_id",
            "order_date",
            "order_year",
            "total_amount",
        ),
        *("order_status", "age_group", "city", "customer_satisfaction_score"),
        *("product_name", "category", "brand", "rating", "has_product"),
    )
    with Warehouse(spark, target).transaction() as tx:
        tx.replace(
            FACTS_TABLE, tx.write(FACTS_TABLE, facts, partition_by=["order_year"])
        )
        tx.marks[FACTS_TABLE] = source_folders
    return tx.read(FACTS_TABLE).drop("has_product")


def dashboard_kpis(
    spark: SparkSession, source: str, slices: DataFrame | None = None
) -> DataFrame:
    """Report customer and order counts and mean order amount, satisfaction and rating per slice."""
    return kpis(**_load_inputs_with_slices(spark, source, slices, "customers", "facts"))


def dashboard_new_customers(
    spark: SparkSession, source: str, slices: DataFrame | None = None
) -> DataFrame:
    """Count new customers per slice and month."""
    return new_customers(**_load_inputs_with_slices(spark, source, slices, "customers"))


def dashboard_order_frequency(
    spark: SparkSession, source: str, slices: DataFrame | None = None
) -> DataFrame:
    """Segment each slice's customers into inactive, active and repeat customers."""
    return order_frequency(dashboard_kpis(spark, source, slices))


def dashboard_orders_vs_deliveries(
    spark: SparkSession, source: str, slices: DataFrame | None = None
) -> DataFrame:
    """Count orders placed and completed deliveries per slice and month."""
    return orders_vs_deliveries(
        **_load_inputs_with_slices(
            spark, source, slices, "products", "orders", "delivery"
        )
    )


def dashboard_revenue_by_category(
    spark: SparkSession, source: str, slices: DataFrame | None = None
) -> DataFrame:
    """Report each slice's revenue by category and product name, with totals."""
    return revenue_by_category(
        **_load_inputs_with_slices(spark, source, slices, "facts")
    )


def dashboard_category_ratings(
    spark: SparkSession, source: str, slices: DataFrame | None = None
) -> DataFrame:
    """Report the distribution of product ratings across categories per slice."""
    return category_ratings(
        **_load_inputs_with_slices(spark, source, slices, "products")
    )


def dashboard_net_revenue(
    spark: SparkSession, source: str, slices: DataFrame | None = None
) -> DataFrame:
    """Compare revenue with list prices per slice, product and brand. No deductions are applied."""
    return net_revenue(
        **_load_inputs_with_slices(spark, source, slices, "products", "facts")
    )


def dashboard_kpi_cube(spark: SparkSession, source: str) -> DataFrame:
    """Build a cube of order metrics over the four filter dimensions."""
    return kpi_cube(**_load_inputs(spark, source, "facts"))


def dashboard_filter_options(spark: SparkSession, source: str) -> DataFrame:
    """List the available values of the four filters, with order count and revenue for each."""
    return filter_options(
        **_load_inputs(spark, source, "customers", "products", "facts")
    )


def approx_active_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish monthly customer sketches per brand and estimate active customers per period."""
    sketches = monthly_sketches(**_load_inputs(spark, source, "facts"))
    published = Warehouse(spark, target).publish(
        "dashboard.customer_sketches", sketches
    )
    return active_customers_by_period(published)
