"""The audit table: every rejected row of every run, with its reason and the row as JSON."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillwright.operators.frames import repeat_rows, union_by_name, union_tables
from tillwright.operators.joins import lookup_join
from tillwright.operators.key_filter import KeyBloomFilter
from tillwright.plans.cleaning import RULES
from tillwright.schemas import SHEET_ROW, SHEETS
from tillwright.sources.warehouse import Transaction

log = logging.getLogger(__name__)

AUDIT_TABLE = "audit.rejected_rows"
EARLY_DELIVERY = "deliver_date < paymnt_date"

_LAST_ID_KEY = "audit.last_id"


def row_json(columns: list[str]) -> Column:
    """Serialize the columns as a JSON object with explicit nulls and ISO dates."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def join_later_payments(deliveries_df: DataFrame, payments_df: DataFrame) -> DataFrame:
    """Join each delivery to its order's later payment dates, with daily counts in `payments`.

    Payments are pre-aggregated by day to limit join fan-out for orders with many deliveries
    and many payments.
    """
    payments_df = KeyBloomFilter(deliveries_df, "order_id").possible(payments_df)
    daily_counts_df = payments_df.groupBy("order_id", "paymnt_date").agg(
        F.count("*").alias("payments")
    )
    joined_df = lookup_join(
        deliveries_df, daily_counts_df, "order_id", "inner", salt_by=SHEET_ROW
    )
    return joined_df.filter("deliver_date < paymnt_date")


def audit_entries(
    rejected: Mapping[str, DataFrame], clean: Mapping[str, DataFrame]
) -> DataFrame:
    """Union each table's rejected rows from `cleaning.validate_rows` into one audit DataFrame.

    A delivery that precedes several `clean` payments gets one entry per payment.
    """
    entries = {}
    for name, df in rejected.items():
        if name == "delivery":
            is_early = F.col("reason") == EARLY_DELIVERY
            pairs_df = repeat_rows(
                join_later_payments(df.filter(is_early), clean["payments"]), "payments"
            )
            df = union_by_name(
                [
                    df.filter(~is_early),
                    pairs_df.withColumn("parent_date", pairs_df.paymnt_date),
                ]
            )
        columns = SHEETS[name].columns
        row_data = row_json(columns)
        for rule in RULES[name]:
            if rule.evidence:
                df = df.withColumn(rule.evidence, F.col("parent_date"))
                is_violated = F.col("reason") == rule.reason
                row_data = F.when(
                    is_violated, row_json([*columns, rule.evidence])
                ).otherwise(row_data)
        entries[name] = df.select(
            SHEET_ROW, "reason", "parent_date", row_data.alias("row_data")
        )
    return union_tables(entries)


def append_audit(tx: Transaction, entries_df: DataFrame) -> None:
    """Append entries with a shared UTC timestamp and new ids, which may not be consecutive."""
    now = datetime.now(timezone.utc).replace(tzinfo=None).isoformat()
    first_id = max(last_audit_id(tx) or 0, 0) + 1
    audit_df = entries_df.select(
        (F.monotonically_increasing_id() + first_id).alias("id"),
        "table_name",
        "reason",
        "row_data",
        F.lit(now).cast("timestamp_ntz").alias("created_at"),
    )
    _append_and_log_counts(tx, audit_df)


def import_audit(tx: Transaction, history_df: DataFrame) -> None:
    """Initialize the audit table from rows that already have ids and timestamps."""
    if AUDIT_TABLE in tx.tables:
        raise ValueError(
            f"{AUDIT_TABLE} exists; imported ids could collide with its own"
        )
    _append_and_log_counts(
        tx,
        history_df.withColumn(
            "created_at", history_df.created_at.cast("timestamp_ntz")
        ),
    )


def last_audit_id(tx: Transaction) -> int | None:
    """Return the highest audit id, stored with each commit so that appends avoid a table scan."""
    return tx.marks.get(_LAST_ID_KEY)


def set_last_audit_id(tx: Transaction, last_id: int | None) -> None:
    """Set the id high-water mark so that new ids follow those of an external audit table."""
    tx.marks[_LAST_ID_KEY] = last_id


def _append_and_log_counts(tx: Transaction, df: DataFrame) -> None:
    counters = [
        F.expr(f"count_if(table_name = '{name}' AND reason = '{rule.reason}')").alias(
            f"{name}, {rule.reason}"
        )
        for name, rules in RULES.items()
        for rule in rules
    ]
    observation = Observation()
    tx.append(
        AUDIT_TABLE, df.observe(observation, F.max("id").alias("last_id"), *counters)
    )
    metrics = observation.get
    if (last_id := metrics.pop("last_id")) is not None:
        tx.marks[_LAST_ID_KEY] = last_id
    for label, count in metrics.items():
        if count:
            log.info("%s: %d entries for %s", AUDIT_TABLE, count, label)
