"""Reports on the audit entries written by previous runs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.json_members import get_json_field, parse_json_fields
from tillwright.functions.measures import count_sum
from tillwright.operators.frames import union_by_name, union_tables
from tillwright.operators.joins import lookup_join
from tillwright.operators.ranking import scan_in_order
from tillwright.plans.audit import AUDIT_TABLE
from tillwright.plans.cleaning import RULES, compute_validation_results
from tillwright.schemas import DATE, ORDERS, SHEETS, TEXT, Field, Sheet
from tillwright.session import checkpoint
from tillwright.sources.inputs import read_input, read_sheets
from tillwright.sources.warehouse import Warehouse

_RULE_COLUMNS = ["table_name", "reason"]


def _read_history(spark: SparkSession, source: str) -> DataFrame:
    """Read the warehouse's audit table, falling back to the `audit_history` input table."""
    snapshot = Warehouse(spark, source).snapshot()
    if AUDIT_TABLE in snapshot.tables:
        return snapshot.read(AUDIT_TABLE)
    return read_input(spark, source, "audit_history")


def run_trend(history: DataFrame) -> DataFrame:
    """Count audit entries and new payloads per run and rule, with the change from the previous run.

    Each distinct `created_at` is a run. Any rule that was ever violated has a row for every run.
    """
    history = history.filter("created_at IS NOT NULL")
    first_seen = history.groupBy(*_RULE_COLUMNS, "row_data").agg(
        F.min("created_at").alias("created_at")
    )
    events = [
        history.selectExpr(*_RULE_COLUMNS, "created_at", "1 AS audit_rows"),
        first_seen.selectExpr(*_RULE_COLUMNS, "created_at", "1 AS new_payloads"),
    ]
    totals = [count_sum(name).alias(name) for name in ("audit_rows", "new_payloads")]
    counts = checkpoint(
        union_by_name(events).groupBy(*_RULE_COLUMNS, "created_at").agg(*totals)
    )

    run_times = counts.select("created_at").distinct()
    runs = checkpoint(
        scan_in_order(run_times, [], ["created_at"], totals={"run": F.lit(1)})
    )
    counts_by_run = lookup_join(counts, runs, "created_at", "inner")
    run_numbers = F.explode(F.sequence(F.lit(1), F.lit(runs.count()))).alias("run")
    rule_run_grid = union_by_name(
        [
            counts.select(*_RULE_COLUMNS)
            .distinct()
            .select(*_RULE_COLUMNS, run_numbers),
            counts_by_run.drop("created_at"),
            counts_by_run.selectExpr(
                *_RULE_COLUMNS, "run + 1 AS run", "audit_rows AS rows_before"
            ),
        ]
    )
    trend = rule_run_grid.groupBy(*_RULE_COLUMNS, "run").agg(
        *totals, count_sum("rows_before").alias("rows_before")
    )
    return lookup_join(trend, runs, "run", "inner").selectExpr(
        "created_at",
        *_RULE_COLUMNS,
        "audit_rows",
        "new_payloads",
        "if(run > 1, audit_rows - rows_before, NULL) AS row_change",
    )


def restore_payloads(history: DataFrame, sheet: Sheet) -> DataFrame:
    """Parse one table's audit payloads into typed rows, including the parent date for date rules."""
    evidence_fields = [
        Field(rule.evidence, DATE) for rule in RULES[sheet.name] if rule.evidence
    ]
    fields = [*sheet.fields, *evidence_fields]
    typed_columns = [
        get_json_field(F.col("parsed"), f.name, f.sql_type).alias(f.name)
        for f in fields
    ]
    return (
        history.filter(F.col("table_name") == sheet.name)
        .withColumn(
            "parsed", parse_json_fields("row_data", [field.name for field in fields])
        )
        .select("id", "reason", *typed_columns)
    )


def resolution_status(
    history: DataFrame, validated: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each previously rejected key's audit summary and status: clean, failing or absent."""
    key_exprs = [
        F.when(
            F.col("table_name") == name,
            get_json_field(F.col("parsed"), sheet.key, TEXT),
        )
        for name, sheet in SHEETS.items()
    ]
    # Exploding a one-element array blocks pushdown of the null filter, which would reparse the JSON.
    row_key = F.explode(F.array(F.coalesce(*key_exprs)))
    audit_summary = (
        history.withColumn(
            "parsed", parse_json_fields("row_data", [s.key for s in SHEETS.values()])
        )
        .withColumn("row_key", row_key)
        .filter("row_key IS NOT NULL")
        .groupBy("table_name", "row_key")
        .agg(
            F.count("*").alias("audit_rows"),
            F.count_distinct("created_at").alias("runs"),
            F.max("created_at").alias("last_rejected_at"),
            F.max_by("reason", "id").alias("last_reason"),
        )
    )
    current_status = union_tables(
        {
            name: df.selectExpr(
                f"{SHEETS[name].key} AS row_key",
                "nvl2(reason, 'failing', 'clean') AS status",
            )
            for name, df in validated.items()
        }
    )
    return audit_summary.join(
        current_status, ["table_name", "row_key"], "left"
    ).na.fill({"status": "absent"})


def audit_run_trend(spark: SparkSession, source: str) -> DataFrame:
    """Report rejections across runs, distinguishing new violations from recurring ones."""
    return run_trend(_read_history(spark, source))


def audit_payload_restore(spark: SparkSession, source: str) -> DataFrame:
    """Return rejected orders as typed rows that can be inspected, corrected and reloaded."""
    return restore_payloads(_read_history(spark, source), ORDERS)


def audit_resolution_status(spark: SparkSession, source: str) -> DataFrame:
    """Report whether previously rejected rows are now clean, still failing or absent."""
    return resolution_status(
        _read_history(spark, source),
        compute_validation_results(read_sheets(spark, source)),
    )
