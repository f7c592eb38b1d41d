"""Data profiling reports for the gold tables and the categorical columns in silver."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.measures import safe_divide
from tillwright.operators.frames import union_tables
from tillwright.operators.joins import lookup_join
from tillwright.operators.profiling import (
    Profile,
    correlations,
    numeric_columns,
    overview,
)
from tillwright.plans.cleaning import clean_tables
from tillwright.plans.gold import GOLD_KEYS, gold_tables
from tillwright.plans.publish import export_csv, export_path
from tillwright.session import checkpoint, run_concurrently
from tillwright.sources.csv_files import inferred_columns, read_csv
from tillwright.sources.warehouse import Transaction, Warehouse

PERCENTS = (1, 5, 25, 50, 75, 95, 99)

LABEL_COLUMNS = {
    "customers": ["city"],
    "products": ["category", "brand"],
    "orders": ["payment_type", "order_status"],
    "payments": ["payment_type", "payment_status"],
    "delivery": ["delivery_partner", "delivery_status"],
}


def count_labels(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the count, share and most frequent case variant of each value in each text column."""
    column_keys = ["table_name", "column_name"]
    unpivoted = {
        name: df.unpivot([], df.columns, "column_name", "value")
        for name, df in tables.items()
    }
    counts = checkpoint(
        union_tables(unpivoted)
        .groupBy(*column_keys, "value")
        .agg(F.count("*").alias("row_count"))
    ).withColumn("folded", F.lower("value"))
    canonical_spellings = counts.groupBy(*column_keys, "folded").agg(
        F.expr("min_by(value, struct(-row_count, value)) AS usual_spelling")
    )
    # Small enough to broadcast: one row per profiled column.
    totals = F.broadcast(
        counts.groupBy(*column_keys).agg(F.sum("row_count").alias("total"))
    )
    share = safe_divide("row_count", "total").alias("share")
    return (
        lookup_join(counts, canonical_spellings, [*column_keys, "folded"])
        .join(totals, column_keys)
        .select(*column_keys, "value", "row_count", share, "usual_spelling")
    )


def profile_exports(tx: Transaction) -> None:
    """Profile the gold CSV exports and write the results to the `profile.*` tables.

    Column types are inferred from the files to reflect what a downstream tool would read.
    """

    def read_export(name: str) -> DataFrame:
        raw_df = checkpoint(read_csv(tx.spark, export_path(tx.warehouse, name)))
        return raw_df.select(
            *inferred_columns(raw_df), F.col(GOLD_KEYS[name]).alias("key_text")
        )

    tables = run_concurrently(tx.spark, read_export, GOLD_KEYS)
    profile = Profile(tables)
    results = {
        "profile.columns": overview(
            {name: df.drop("key_text") for name, df in tables.items()}
        ),
        "profile.summary": profile.describe(),
        "profile.correlation": _correlations(tables),
        "profile.histogram": profile.histogram(),
        "profile.density": profile.density(),
        "profile.box": profile.box(),
        "profile.outliers": profile.outliers(dict.fromkeys(tables, "key_text")),
    }
    run_concurrently(tx.spark, lambda name: tx.replace(name, results[name]), results)


def _correlations(tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_tables({name: correlations(df) for name, df in tables.items()})


def _materialize_gold(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    """Checkpoint the gold key and numeric columns so two-pass statistics compute them only once."""
    gold = gold_tables(spark, source)

    def checkpoint_table(name: str) -> DataFrame:
        return checkpoint(
            gold[name].select(GOLD_KEYS[name], *numeric_columns(gold[name]))
        )

    return run_concurrently(spark, checkpoint_table, gold)


def eda_report(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export gold to CSV, store the file profiles and return their shape, types and null counts."""
    warehouse = Warehouse(spark, target)
    export_csv(warehouse, gold_tables(spark, source))
    with warehouse.transaction() as tx:
        profile_exports(tx)
    return tx.read("profile.columns")


def profile_describe(spark: SparkSession, source: str) -> DataFrame:
    """Compute the count, mean, stddev, exact quartiles and range of each numeric gold column."""
    return Profile(gold_tables(spark, source)).describe()


def profile_correlation(spark: SparkSession, source: str) -> DataFrame:
    """Compute the correlation matrix of each gold table, with one row per column pair."""
    return _correlations(gold_tables(spark, source))


def profile_histogram(spark: SparkSession, source: str) -> DataFrame:
    """Compute an equal-width histogram of each numeric gold column, with automatic binning."""
    return Profile(gold_tables(spark, source)).histogram()


def profile_density(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate a density curve at 200 points to overlay on each numeric gold column's histogram."""
    return Profile(gold_tables(spark, source)).density()


def profile_box(spark: SparkSession, source: str) -> DataFrame:
    """Compute box plot statistics for each numeric gold column."""
    return Profile(gold_tables(spark, source)).box()


def profile_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Find customers and products with a value outside its column's box plot fences."""
    return Profile(_materialize_gold(spark, source)).outliers(GOLD_KEYS)


def profile_iterated_fences(spark: SparkSession, source: str) -> DataFrame:
    """Iterate each numeric gold column's fences to convergence to account for outlier masking."""
    return Profile(gold_tables(spark, source)).iterated_fences()


def profile_text_values(spark: SparkSession, source: str) -> DataFrame:
    """Count values in silver's categorical columns to expose placeholders and spelling variants."""
    return count_labels(clean_tables(spark, source, **LABEL_COLUMNS))


def approx_profile_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate seven quantiles of each numeric gold column without sorting it."""
    return Profile(gold_tables(spark, source)).approximate_quantiles(PERCENTS)


def approx_profile_density(spark: SparkSession, source: str) -> DataFrame:
    """Approximate each density curve to within 1% of its peak, at a fraction of the exact cost."""
    return Profile(_materialize_gold(spark, source)).approximate_density()
