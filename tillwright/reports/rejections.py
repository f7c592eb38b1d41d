"""Data quality reports for the current load: rejections, row reconciliation and root causes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwright.functions.measures import count_sum, safe_divide
from tillwright.operators.frames import literal_frame, union_by_name, union_tables
from tillwright.operators.joins import lookup_join
from tillwright.operators.rules import DROPPED, KEPT, REJECTED
from tillwright.plans.audit import EARLY_DELIVERY, join_later_payments
from tillwright.plans.cleaning import (
    PARENTS,
    RULES,
    clean_tables,
    compute_validation_results,
    with_ancestors,
)
from tillwright.plans.gold import product_sales
from tillwright.schemas import SHEETS
from tillwright.session import checkpoint
from tillwright.sources.inputs import read_sheets

_IS_KEPT = f"outcome <=> '{KEPT}'"


def count_rejections(validation_results: Mapping[str, DataFrame]) -> DataFrame:
    """Return the rejected row count, audit entry count and share of bronze rows for each rule.

    Each rejected row is attributed to the first rule it failed.
    """
    validation_results = {
        **validation_results,
        "delivery": checkpoint(validation_results["delivery"]),
    }
    is_early = f"reason = '{EARLY_DELIVERY}'"
    reasons = union_tables(
        {name: df.select("reason") for name, df in validation_results.items()}
    )
    early_deliveries = join_later_payments(
        validation_results["delivery"].filter(is_early),
        validation_results["payments"].filter(_IS_KEPT),
    )
    counts = union_by_name(
        [
            _rejection_rules(reasons.sparkSession),
            reasons.selectExpr("*", "1 AS rows", f"if({is_early}, 0L, 1L) AS entries"),
            early_deliveries.selectExpr(
                "'delivery' AS table_name", "reason", "payments AS entries"
            ),
        ]
    )
    bronze_rows = F.sum("rejected_rows").over(Window.partitionBy("table_name"))
    return (
        counts.groupBy("table_name", "reason")
        .agg(
            F.max("rule_no").alias("rule_no"),
            count_sum("rows").alias("rejected_rows"),
            count_sum("entries").alias("audit_rows"),
        )
        .withColumn("share", safe_divide("rejected_rows", bronze_rows))
        .filter("rule_no IS NOT NULL")
    )


def _rejection_rules(spark: SparkSession) -> DataFrame:
    numbered_rules = [
        (name, rule.reason, rule_no)
        for name, rules in RULES.items()
        for rule_no, rule in enumerate(
            (rule for rule in rules if rule.outcome == REJECTED), 1
        )
    ]
    return literal_frame(
        spark, numbered_rules, "table_name string, reason string, rule_no int"
    )


def reconcile_row_counts(raw_df: DataFrame, validation_df: DataFrame) -> DataFrame:
    """Reconcile a worksheet's row count with its bronze validation results in one summary row."""
    return union_by_name(
        [raw_df.selectExpr("true AS in_sheet"), validation_df.select("outcome")]
    ).selectExpr(
        "count(in_sheet) AS sheet_rows",
        "count(in_sheet) - count(outcome) AS set_aside_rows",
        "count(outcome) AS bronze_rows",
        f"count_if(outcome = '{REJECTED}') AS rejected_rows",
        f"count_if(outcome = '{DROPPED}') AS dropped_rows",
        f"count_if(outcome = '{KEPT}') AS silver_rows",
        f"try_divide(count_if(outcome = '{KEPT}'), count(in_sheet)) AS survival_rate",
    )


def trace_root_causes(validation_results: Mapping[str, DataFrame]) -> DataFrame:
    """Trace each foreign key rejection back to the row that originally failed validation."""
    orphan_orders = _trace_orphans(
        "orders",
        validation_results,
        _direct_violations("customers", validation_results),
    )
    invalid_orders = union_by_name(
        [orphan_orders, _direct_violations("orders", validation_results)]
    )
    child_orphans = {
        name: _trace_orphans(name, validation_results, invalid_orders)
        for name in ("payments", "delivery")
    }
    return union_tables({"orders": orphan_orders, **child_orphans})


def _direct_violations(
    name: str, validation_results: Mapping[str, DataFrame]
) -> DataFrame:
    """Return rows that failed a rule other than a foreign key check, as their own root cause."""
    key = SHEETS[name].key
    return (
        validation_results[name]
        .filter(f"{key} IS NOT NULL AND NOT endswith(reason, ' FK')")
        .selectExpr(
            f"{key} AS row_key",
            f"'{name}' AS root_table",
            f"{key} AS root_key",
            "reason AS root_cause",
            "0 AS depth",
        )
    )


def _trace_orphans(
    name: str, validation_results: Mapping[str, DataFrame], invalid_parents: DataFrame
) -> DataFrame:
    key = SHEETS[name].key
    foreign_key = PARENTS[name].key
    orphans = validation_results[name].filter(f"reason = 'Invalid {foreign_key} FK'")
    parents = invalid_parents.withColumnRenamed("row_key", foreign_key)
    return lookup_join(orphans, parents, foreign_key, salt_by=key).selectExpr(
        f"{key} AS row_key",
        f"coalesce(root_table, '{name}') AS root_table",
        f"coalesce(root_key, {key}) AS root_key",
        f"coalesce(root_cause, {_orphan_reason_sql(foreign_key)}) AS root_cause",
        "coalesce(depth + 1, 0) AS depth",
    )


def orphan_sales(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate sales from valid orders for each missing or invalid product.

    `products` must contain the product validation results.
    """
    return (
        product_sales(orders)
        .join(products.filter("product_id IS NOT NULL"), "product_id", "left")
        .filter(f"NOT ({_IS_KEPT})")
        .selectExpr(
            "product_id",
            f"coalesce(reason, {_orphan_reason_sql('product_id')}) AS cause",
            "total_sold AS order_count",
            "total_revenue AS revenue",
        )
    )


def _orphan_reason_sql(foreign_key: str) -> str:
    return f"nvl2({foreign_key}, 'unknown reference', 'blank reference')"


def rejection_summary(spark: SparkSession, source: str) -> DataFrame:
    """Count rejections for each of the 15 rejection rules, including rules with no violations."""
    return count_rejections(compute_validation_results(read_sheets(spark, source)))


def layer_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile row counts from sheet to silver, including rows dropped without an audit entry."""
    sheets = read_sheets(spark, source)
    validation_results = compute_validation_results(sheets)
    return union_tables(
        {
            name: reconcile_row_counts(raw_df, validation_results[name])
            for name, raw_df in sheets.items()
        }
    )


def rejection_root_cause(spark: SparkSession, source: str) -> DataFrame:
    """Find the root-cause row for each order, payment and delivery with an invalid foreign key."""
    return trace_root_causes(
        compute_validation_results(
            read_sheets(spark, source, with_ancestors(["delivery"]))
        )
    )


def orphan_product_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Report revenue the product aggregate omits because orders' product IDs are not validated."""
    validation_results = compute_validation_results(
        read_sheets(spark, source, ["products"])
    )
    tables = clean_tables(spark, source, orders=["product_id", "total_amount"])
    return orphan_sales(validation_results["products"], tables["orders"])
