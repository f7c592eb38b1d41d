"""Customer analytics: cohort retention, RFM scores, order sequences and entity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwright.functions.measures import (
    count_sum,
    to_money,
    money_sum,
    to_month_index,
    truncate_to_month,
    safe_divide,
)
from tillwright.operators.components import connected_components
from tillwright.operators.joins import lookup_join
from tillwright.operators.order_statistics import SortedValues
from tillwright.operators.ranking import scan_in_order
from tillwright.plans.cleaning import clean_tables
from tillwright.session import checkpoint

TOP_SCORE = 5

_IDENTITY_COLUMNS = ["customer_id", "first_name", "last_name", "email", "city", "age"]
_VALID_EMAIL_PATTERN = r"^[^@]+@[^@]+\z"


def cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute retention and cumulative revenue per customer by cohort and months since signup.

    `orders` must include the customer's `signup_date`.
    """
    cohort = truncate_to_month("signup_date").alias("cohort_month")
    months_since = to_month_index("order_date") - to_month_index("signup_date")
    cohort_sizes = customers.groupBy(cohort).agg(F.count("*").alias("cohort_size"))
    activity = (
        orders.filter("order_date IS NOT NULL AND signup_date IS NOT NULL")
        .groupBy(cohort, months_since.alias("months_since"))
        .agg(
            F.count_distinct("customer_id").alias("active_customers"),
            money_sum("total_amount").alias("revenue"),
        )
    )
    running_revenue = F.sum("revenue").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return activity.join(cohort_sizes, "cohort_month").select(
        *("cohort_month", "months_since", "cohort_size", "active_customers"),
        safe_divide("active_customers", "cohort_size").alias("retention"),
        "revenue",
        safe_divide(running_revenue, "cohort_size").alias("value_per_customer"),
    )


def rfm_scores(orders: DataFrame) -> DataFrame:
    """Assign each buyer recency, frequency and monetary (RFM) quintile scores from 1 to 5.

    A score depends on the fraction of buyers with a strictly lower value, so ties score equally.
    At least m buyers are below a value if and only if it exceeds the m-th smallest value. Four
    exact thresholds per measure therefore determine all scores without ranking every buyer.
    """
    buyers = checkpoint(
        orders.filter("order_date IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            F.unix_date(F.max("order_date")).alias("last_day"),
            F.count("*").alias("frequency"),
            money_sum("total_amount").alias("monetary"),
        )
    )
    measures = {"r_score": "last_day", "f_score": "frequency", "m_score": "monetary"}
    buyer_count, as_of_day = buyers.agg(F.count("*"), F.max("last_day")).first()
    ranks = [
        (quintile * buyer_count - 1) // TOP_SCORE
        for quintile in range(1, TOP_SCORE)
        if buyer_count
    ]
    values = buyers.select(
        F.posexplode(F.array(*measures.values())).alias("series", "value")
    )
    thresholds = SortedValues(values).at(
        (s, rank) for s in range(len(measures)) for rank in ranks
    )
    scores = []
    for series, (name, measure) in enumerate(measures.items()):
        above_threshold = [
            (F.col(measure) > thresholds[series, rank]).cast("int") for rank in ranks
        ]
        scores.append(sum(above_threshold, F.lit(1)).alias(name))
    recency = (F.lit(as_of_day) - F.col("last_day")).alias("recency_days")
    return buyers.select("customer_id", recency, "frequency", "monetary", *scores)


def order_sequence(orders: DataFrame) -> DataFrame:
    """Number each customer's dated orders, with days since the previous order and running spend."""
    sequenced = scan_in_order(
        orders.filter("order_date IS NOT NULL"),
        ["customer_id"],
        ["order_date", "order_id"],
        totals={"order_no": F.lit(1), "spend": "total_amount"},
        previous={"previous_date": "order_date"},
        many_groups=True,
    )
    return sequenced.select(
        *("order_id", "customer_id", "order_date", "order_no"),
        F.datediff("order_date", "previous_date").alias("days_since_previous"),
        to_money("spend").alias("running_spend"),
        F.expr("repeat_customer = (order_no > 1) AS flag_agrees"),
    )


def group_duplicates(customers: DataFrame) -> DataFrame:
    """Group accounts that match, directly or transitively, on email or on name, city and age.

    Each account is linked only to the lowest customer ID with the same match key, so the number
    of edges per key is linear in its accounts rather than quadratic.
    """
    person_exprs = [
        "lower(first_name)",
        "lower(last_name)",
        "lower(city)",
        "string(age)",
    ]
    accounts = checkpoint(
        customers.selectExpr(
            "customer_id",
            f"if(email RLIKE r'{_VALID_EMAIL_PATTERN}', array(lower(email)), NULL) AS by_email",
            f"nvl2(concat({', '.join(person_exprs)}), array({', '.join(person_exprs)}), NULL) AS by_person",
        )
    )
    match_keys = accounts.selectExpr(
        "customer_id AS a", "explode(array(by_email, by_person)) AS trait"
    )
    match_keys = match_keys.filter("trait IS NOT NULL")
    key_stats = match_keys.groupBy("trait").agg(
        F.min("a").alias("b"), F.count("*").alias("accounts")
    )
    shared_keys = key_stats.filter("accounts > 1")
    edges = lookup_join(
        match_keys, shared_keys, "trait", "inner", salt_by="a", find_hot_keys=True
    )

    components = checkpoint(connected_components(edges.filter("a != b"))).toDF(
        "customer_id", "component"
    )
    groups = components.groupBy("component").agg(
        F.min("customer_id").alias("group_id"), F.count("*").alias("group_size")
    )
    memberships = lookup_join(
        components, groups, "component", salt_by="customer_id", find_hot_keys=True
    )
    return accounts.join(memberships, "customer_id", "left").selectExpr(
        "customer_id",
        "coalesce(group_id, customer_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def person_aggregate(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate orders and revenue across the accounts in each `group_duplicates` group."""
    account_totals = orders.groupBy("customer_id").agg(
        F.count("*").alias("orders"), F.sum("total_amount").alias("amount")
    )
    customers = checkpoint(customers)
    return (
        group_duplicates(customers)
        .join(customers, "customer_id")
        .join(account_totals, "customer_id", "left")
        .groupBy("group_id")
        .agg(
            F.count("*").alias("accounts"),
            F.min("signup_date").alias("first_signup_date"),
            count_sum("orders").alias("total_orders"),
            money_sum("amount").alias("revenue"),
            F.expr(
                "coalesce(sum(orders) > 1 AND max(orders) = 1, false) AS is_hidden_repeat"
            ),
        )
    )


def signup_cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Report monthly retention and revenue for each signup cohort."""
    tables = clean_tables(
        spark,
        source,
        customers=["signup_date"],
        orders=["customer_id", "order_date", "total_amount", "signup_date"],
    )
    return cohort_retention(**tables)


def customer_rfm_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and spend, relative to all buyers."""
    columns = ["customer_id", "order_date", "total_amount"]
    return rfm_scores(**clean_tables(spark, source, orders=columns))


def customer_order_sequence(spark: SparkSession, source: str) -> DataFrame:
    """Sequence each customer's orders and validate the sheet's `repeat_customer` flag."""
    columns = [
        "order_id",
        "customer_id",
        "order_date",
        "total_amount",
        "repeat_customer",
    ]
    return order_sequence(**clean_tables(spark, source, orders=columns))


def duplicate_customer_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group accounts that belong to the same person so that unique customers can be counted."""
    return group_duplicates(**clean_tables(spark, source, customers=_IDENTITY_COLUMNS))


def unique_customer_agg(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate orders and revenue per deduplicated customer.

    `is_hidden_repeat` flags repeat buyers that the dashboard misses because none of their
    accounts has more than one order.
    """
    tables = clean_tables(
        spark,
        source,
        customers=[*_IDENTITY_COLUMNS, "signup_date"],
        orders=["customer_id", "total_amount"],
    )
    return person_aggregate(**tables)
