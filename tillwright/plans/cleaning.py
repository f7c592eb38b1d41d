"""Data quality rules for bronze rows, and the clean tables that all reports are built on.

Rows are validated against their *clean* parents, so a rejection cascades from a customer to their
orders and on to payments and deliveries. This module writes no tables; see `plans.silver`.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.cells import trim_to_null
from tillwright.operators.coercion import trim_text
from tillwright.operators.constraints import loadable_rows
from tillwright.operators.frames import union_by_name
from tillwright.operators.joins import lookup_join, annotate_hot_keys
from tillwright.operators.key_filter import KeyBloomFilter
from tillwright.operators.rules import DROPPED, Rule, apply_rules, filter_valid_rows
from tillwright.schemas import CUSTOMERS, DATE, ORDERS, SHEET_ROW, SHEETS
from tillwright.session import checkpoint, checkpoint_table, run_concurrently
from tillwright.sources.inputs import read_sheets
from tillwright.sources.warehouse import Snapshot, Warehouse

RULES = {
    "customers": (
        Rule("NULL customer_id", "customer_id IS NULL"),
        Rule("Invalid age", "age < 0 OR age > 100"),
    ),
    "products": (
        Rule("NULL product_id", "product_id IS NULL"),
        Rule("Invalid price", "price <= 0"),
        Rule("NULL price", "price IS NULL", DROPPED),
        Rule("Invalid stock", "stock < 0"),
        Rule("NULL stock", "stock IS NULL", DROPPED),
    ),
    "orders": (
        Rule("NULL order_id", "order_id IS NULL"),
        Rule("Invalid customer_id FK", "has_parent IS NULL"),
        Rule("Invalid total_amount", "total_amount <= 0"),
        Rule("NULL total_amount", "total_amount IS NULL", DROPPED),
        Rule(
            "order_date < signup_date",
            "order_date < signup_date",
            evidence="signup_date",
        ),
    ),
    "payments": (
        Rule("NULL payment_id", "payment_id IS NULL"),
        Rule("Invalid order_id FK", "has_parent IS NULL"),
        Rule(
            "paymnt_date < order_date",
            "paymnt_date < order_date",
            evidence="order_date",
        ),
    ),
    "delivery": (
        Rule("NULL delivery_id", "delivery_id IS NULL"),
        Rule("Invalid order_id FK", "has_parent IS NULL"),
        Rule(
            "deliver_date < paymnt_date",
            "deliver_date < paymnt_date",
            evidence="paymnt_date",
        ),
    ),
}

# The parent table each foreign key references. An order's product_id is deliberately not validated.
PARENTS = {"orders": CUSTOMERS, "payments": ORDERS, "delivery": ORDERS}

# The columns that each table's rules read from other clean tables.
RULE_INPUTS = {
    "orders": {"customers": ["customer_id", "signup_date"]},
    "payments": {"orders": ["order_id", "order_date"]},
    "delivery": {"orders": ["order_id"], "payments": ["order_id", "paymnt_date"]},
}


def with_ancestors(names: Iterable[str]) -> list[str]:
    """Return the given table names and their transitive rule dependencies, parents first."""
    required = set(names)
    for name in reversed(SHEETS):
        if name in required:
            required.update(RULE_INPUTS.get(name, {}))
    return [name for name in SHEETS if name in required]


def read_bronze(
    snapshot: Snapshot, names: Iterable[str] = SHEETS
) -> dict[str, DataFrame]:
    """Read bronze tables for validation, trimming text and annotating hot foreign keys."""

    def prepare_table(name: str) -> DataFrame:
        df = trim_text(snapshot.read(f"bronze.{name}"), SHEETS[name])
        return annotate_hot_keys(df, SHEETS[name].references)

    return run_concurrently(snapshot.spark, prepare_table, names)


def derive_bronze(sheets: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Compute the same tables as `read_bronze` from raw worksheets, without writing anything."""

    def prepare_table(name: str) -> DataFrame:
        raw, sheet = sheets[name], SHEETS[name]
        trimmed_keys = raw.withColumns(
            {column: trim_to_null(column) for column in sheet.references}
        )
        return annotate_hot_keys(
            loadable_rows(raw, sheet), sheet.references, measured_on=trimmed_keys
        )

    return run_concurrently(
        next(iter(sheets.values())).sparkSession, prepare_table, sheets
    )


def _join_parent(
    name: str,
    df: DataFrame,
    clean: Mapping[str, DataFrame],
    inherited: Sequence[str] = (),
) -> DataFrame:
    """Join the parent to add `has_parent`, the date used by the date rule, and `inherited` columns."""
    if name not in PARENTS:
        return df
    parent = PARENTS[name]
    columns = dict.fromkeys([*RULE_INPUTS[name][parent.name], *inherited])
    parent_df = clean[parent.name].selectExpr(*columns, "true AS has_parent")
    if name == "delivery":
        # A delivery predates one of the order's payments if and only if it predates the latest.
        latest_date = F.max("paymnt_date").alias("paymnt_date")
        parent_df = parent_df.join(
            clean["payments"].groupBy(parent.key).agg(latest_date), parent.key, "left"
        )
    return lookup_join(df, parent_df, parent.key, salt_by=_row_id_column(name, df))


def _find_suspect_references(
    name: str, df: DataFrame, clean: Mapping[str, DataFrame]
) -> DataFrame:
    """Return foreign keys that have no clean parent or whose earliest row violates the date rule."""
    parent = PARENTS[name]
    (date_column,) = SHEETS[name].columns_of(DATE)
    (rule,) = (rule for rule in RULES[name] if rule.evidence)
    # Replace null dates with a far-future sentinel, so only unreferenced parents aggregate to null.
    child_dates = df.selectExpr(
        parent.key, f"coalesce({date_column}, DATE '9999-12-31') AS {date_column}"
    )
    rule_inputs = [
        clean[dependency].select(
            *columns, F.lit(dependency == parent.name).alias("found")
        )
        for dependency, columns in RULE_INPUTS[name].items()
    ]
    return (
        union_by_name([child_dates, *rule_inputs])
        .groupBy(parent.key)
        .agg(
            F.min(date_column).alias(date_column),
            F.max(rule.evidence).alias(rule.evidence),
            F.max("found").eqNullSafe(True).alias("found"),
        )
        .filter(f"{date_column} IS NOT NULL AND (NOT found OR {rule.violation})")
        .drop(date_column)
    )


def _prefilter_references(
    name: str, df: DataFrame, suspect_keys: DataFrame
) -> DataFrame:
    """Approximate `_join_parent` without a shuffle, treating Bloom filter matches as orphans."""
    key = PARENTS[name].key
    flagged = KeyBloomFilter(suspect_keys, key).marked(df, "is_doubtful")
    null_dates = {
        rule.evidence: F.lit(None).cast(DATE) for rule in RULES[name] if rule.evidence
    }
    has_parent = F.expr(f"if({key} IS NULL OR is_doubtful, NULL, true)")
    return flagged.withColumns({"has_parent": has_parent, **null_dates})


def _join_suspect_references(
    name: str, df: DataFrame, suspect_keys: DataFrame
) -> DataFrame:
    """Add `has_parent` like `_join_parent`, but populate the parent date only for suspect keys."""
    key = PARENTS[name].key
    joined = lookup_join(df, suspect_keys, key, salt_by=_row_id_column(name, df))
    has_parent = F.expr(f"if({key} IS NULL OR found IS FALSE, NULL, true)")
    return joined.withColumn("has_parent", has_parent)


def _row_id_column(name: str, df: DataFrame) -> str:
    return SHEET_ROW if SHEET_ROW in df.columns else SHEETS[name].key


def validate_rows(
    name: str,
    df: DataFrame,
    clean: Mapping[str, DataFrame],
    write_prefiltered: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Validate trimmed bronze rows against the `clean` parents, adding `outcome` and `reason`.

    `parent_date` holds the parent's date for rows that fail a date rule, and is null otherwise.

    Pass `write_prefiltered` for a large parent, to compare it with foreign keys and dates only.
    This costs an extra scan of `df` and provisionally rejects every row whose key may be suspect.
    The callback must write those results and return the rejected rows. Only these rows are
    shuffled with all their columns, validated exactly and returned; the other results are final.
    """
    if write_prefiltered is None or name not in PARENTS:
        return _apply_table_rules(name, _join_parent(name, df, clean), df.columns)
    suspect_keys = checkpoint_table(_find_suspect_references(name, df, clean))
    suspect_rows = write_prefiltered(
        _apply_table_rules(
            name, _prefilter_references(name, df, suspect_keys), df.columns
        )
    )
    joined = _join_suspect_references(
        name, suspect_rows.select(*df.columns), suspect_keys
    )
    return _apply_table_rules(name, joined, df.columns)


def _apply_table_rules(
    name: str, joined: DataFrame, columns: Sequence[str]
) -> DataFrame:
    parent_date = F.lit(None).cast(DATE)
    for rule in RULES[name]:
        if rule.evidence:
            is_violated = F.col("reason") == rule.reason
            parent_date = F.when(is_violated, F.col(rule.evidence)).otherwise(
                parent_date
            )
    validated = apply_rules(joined, RULES[name])
    return validated.withColumn("parent_date", parent_date).selectExpr(
        *columns, "outcome", "reason", "parent_date"
    )


def filter_clean_rows(
    name: str,
    df: DataFrame,
    clean: Mapping[str, DataFrame],
    inherited: Sequence[str] = (),
) -> DataFrame:
    """Return the rows that pass `validate_rows`, using an inner join that adds `inherited` columns."""
    joined = _join_parent(name, df, clean, inherited)
    return filter_valid_rows(joined, RULES[name]).selectExpr(*df.columns, *inherited)


def compute_validation_results(sheets: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Validate every bronze row derived from raw worksheets, which must be ordered parents first.

    Only keys, foreign keys and dates are retained with the results, for data quality reports.
    """
    validated, clean = {}, {}
    for name, bronze in derive_bronze(sheets).items():
        sheet = SHEETS[name]
        foreign_keys = [PARENTS[name].key] if name in PARENTS else []
        df = validate_rows(name, bronze, clean).selectExpr(
            SHEET_ROW,
            sheet.key,
            *foreign_keys,
            *sheet.columns_of(DATE),
            "outcome",
            "reason",
        )
        if foreign_keys and any(name in RULE_INPUTS.get(other, {}) for other in sheets):
            df = checkpoint(df)
        validated[name], clean[name] = df, df.filter("reason IS NULL")
    return validated


def clean_tables(
    spark: SparkSession, source: str, **projections: Sequence[str]
) -> dict[str, DataFrame]:
    """Select columns from clean tables, e.g. `clean_tables(..., orders=["order_id", "city"])`.

    A projection may include parent or grandparent columns, such as `city` for orders.
    If `source` is a warehouse, its silver tables are read. Otherwise it is a directory of
    raw worksheets, which are cleaned on the fly.
    """
    snapshot = Warehouse(spark, source).snapshot()
    if all(f"silver.{name}" in snapshot.tables for name in projections):
        return {
            name: read_clean(snapshot, name, columns)
            for name, columns in projections.items()
        }
    return clean_sheets(
        read_sheets(spark, source, with_ancestors(projections)), **projections
    )


def read_clean(snapshot: Snapshot, name: str, columns: Sequence[str]) -> DataFrame:
    """Read columns from a silver table, joining its parent for any inherited columns."""
    df = snapshot.read(f"silver.{name}")
    if inherited := _inherited_columns(name, columns):
        parent = PARENTS[name]
        parent_df = read_clean(snapshot, parent.name, [parent.key, *inherited])
        df = lookup_join(df, parent_df, parent.key, "inner", salt_by=SHEETS[name].key)
    return df.selectExpr(*columns)


def clean_sheets(
    sheets: Mapping[str, DataFrame], **projections: Sequence[str]
) -> dict[str, DataFrame]:
    """Clean raw worksheets without writing bronze or silver tables.

    Parent columns are added by the same join that validates the row. A joined table with
    multiple consumers is pruned to the columns they need and checkpointed.
    """
    names = with_ancestors(projections)
    required_columns = {name: list(projections.get(name, ())) for name in names}
    consumer_counts = Counter(projections.keys())
    for name in reversed(names):
        for dependency, columns in RULE_INPUTS.get(name, {}).items():
            required_columns[dependency] += columns
            consumer_counts[dependency] += 1
        if inherited := _inherited_columns(name, required_columns[name]):
            required_columns[PARENTS[name].name] += inherited

    clean = {}
    for name, bronze in derive_bronze({name: sheets[name] for name in names}).items():
        columns = list(dict.fromkeys(required_columns[name]))
        df = filter_clean_rows(
            name, bronze, clean, _inherited_columns(name, columns)
        ).selectExpr(*columns)
        clean[name] = (
            checkpoint(df) if name in PARENTS and consumer_counts[name] > 1 else df
        )
    return {
        name: clean[name].selectExpr(*columns) for name, columns in projections.items()
    }


def _inherited_columns(name: str, columns: Sequence[str]) -> list[str]:
    return [column for column in columns if column not in SHEETS[name].columns]
