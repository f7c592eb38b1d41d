"""Data quality checks on the raw worksheets that detect potential data loss before a load."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.cells import parse_integer, trim_to_null
from tillwright.operators.coercion import (
    over_limit_conditions,
    number_column_name,
    parse_cells,
    text_column_name,
    value_column_name,
)
from tillwright.operators.constraints import with_row_key
from tillwright.operators.date_guessing import infer_dates
from tillwright.operators.frames import literal_frame, union_by_name, union_tables
from tillwright.operators.joins import lookup_join
from tillwright.schemas import DATE, FLAG, SHEET_ROW, SHEETS, TEXT, Field, Sheet
from tillwright.session import checkpoint_table, run_concurrently
from tillwright.sources.inputs import read_input, read_sheet, read_sheets


def repeated_keys(raw: DataFrame, sheet: Sheet) -> DataFrame:
    """Return duplicate and blank keys, with the number of distinct row `versions` of each.

    Keys are counted first so that only the violating rows are compared across all columns.
    """
    keyed_df = with_row_key(raw, sheet).na.fill({"row_key": ""})
    key_counts = keyed_df.groupBy("row_key").count()
    invalid_keys = checkpoint_table(key_counts.filter("count > 1 OR row_key = ''"))
    invalid_df = lookup_join(
        keyed_df,
        invalid_keys,
        "row_key",
        "left_semi",
        salt_by=SHEET_ROW,
        find_hot_keys=True,
    )
    versions = invalid_df.groupBy(
        *(trim_to_null(name).alias(name) for name in sheet.columns)
    ).agg(
        F.count("*").alias("row_count"),
        F.min(SHEET_ROW).alias("first_sheet_row"),
        F.max(SHEET_ROW).alias("last_sheet_row"),
    )
    return versions.groupBy(F.col(sheet.key).alias("row_key")).agg(
        F.sum("row_count").alias("row_count"),
        F.count("*").alias("versions"),
        F.min("first_sheet_row").alias("first_sheet_row"),
        F.max("last_sheet_row").alias("last_sheet_row"),
    )


def over_limit_cells(raw: DataFrame, sheet: Sheet) -> DataFrame:
    """Return cells that exceed their text width ('too long') or numeric range ('overflow')."""
    conditions = over_limit_conditions(sheet)
    violation_structs = [
        F.when(
            F.expr(condition),
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.lit("overflow" if field.is_number else "too long").alias("kind"),
                F.col(text_column_name(field.name)).alias("cell"),
            ),
        )
        for field, condition in conditions.items()
    ]
    violations = F.when(
        F.expr(" OR ".join(conditions.values())), F.array(*violation_structs)
    )
    return (
        parse_cells(raw, sheet)
        .select(SHEET_ROW, F.inline(violations))
        .filter("column_name IS NOT NULL")
        .withColumn("cell_length", F.length("cell"))
    )


def coercion_losses(raw: DataFrame, sheet: Sheet) -> DataFrame:
    """Count blank, overflowing, unparseable and parsed cells per date, number and flag column."""
    fields = [field for field in sheet.fields if field.sql_type != TEXT]
    parse_results = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            _cell_parse_status(field, sheet).alias("fate"),
            F.col(text_column_name(field.name)).alias("text"),
        )
        for field in fields
    ]
    status_counts = (
        parse_cells(raw, sheet)
        .select(F.inline(F.array(*parse_results)))
        .groupBy("column_name", "fate", F.expr("if(fate = 'lost', text, NULL) AS lost"))
        .count()
    )
    # Add zero counts so that every column is reported even when the sheet is empty.
    zero_rows = [(field.name, 0) for field in fields]
    zero_counts = literal_frame(
        raw.sparkSession, zero_rows, "column_name string, count bigint"
    )
    return (
        union_by_name([status_counts, zero_counts])
        .groupBy("column_name")
        .agg(
            *(
                F.expr(f"sum(if(fate = '{status}', count, 0)) AS {status}_cells")
                for status in ("blank", "overflow", "lost", "read")
            ),
            F.expr(
                "min_by(lost, nvl2(lost, struct(-count, lost), NULL)) AS commonest_lost"
            ),
        )
    )


def _cell_parse_status(field: Field, sheet: Sheet) -> Column:
    if field.sql_type == FLAG:
        is_parsed = parse_integer(number_column_name(field.name)).isin(0, 1)
    else:
        is_parsed = F.isnotnull(value_column_name(field.name))
    return (
        F.when(F.isnull(text_column_name(field.name)), "blank")
        .when(is_parsed, "read")
        .when(F.expr(over_limit_conditions(sheet).get(field, "false")), "overflow")
        .otherwise("lost")
    )


def dominant_values(
    raw: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find trimmed values that occur in at least `min_share` of rows, without shuffling the rows.

    The frequent-item sketches are accurate to within `min_share / 8` of the row count, so a
    threshold of `0.75 * min_share` keeps every heavy hitter and no value half as frequent.
    """
    threshold = 0.75 * min_share
    top_k = int(1 / threshold) + 2
    max_items_tracked = int(32 / min_share)
    top_values = raw.select(
        *(trim_to_null(name).alias(name) for name in columns)
    ).selectExpr(
        "count(*) AS sheet_rows",
        *(
            f"approx_top_k({name}, {top_k}, {max_items_tracked}) AS {name}"
            for name in columns
        ),
    )
    return (
        top_values.unpivot("sheet_rows", list(columns), "column_name", "top")
        .select(
            "column_name",
            F.inline("top").alias("value", "estimated_rows"),
            "sheet_rows",
        )
        .filter(f"value IS NOT NULL AND estimated_rows >= {threshold} * sheet_rows")
    )


def _for_each_sheet(
    spark: SparkSession, source: str, check: Callable[[DataFrame, Sheet], DataFrame]
) -> DataFrame:
    sheets = read_sheets(spark, source)
    return union_tables(
        run_concurrently(spark, lambda name: check(sheets[name], SHEETS[name]), sheets)
    )


def key_violations(spark: SparkSession, source: str) -> DataFrame:
    """Report duplicate and missing primary keys in every worksheet."""
    return _for_each_sheet(spark, source, repeated_keys)


def limit_violations(spark: SparkSession, source: str) -> DataFrame:
    """Report worksheet cells that exceed the width or numeric range of their bronze column."""
    return _for_each_sheet(spark, source, over_limit_cells)


def coercion_loss_report(spark: SparkSession, source: str) -> DataFrame:
    """Report how many non-blank cells per column are silently coerced to null or false."""
    return _for_each_sheet(spark, source, coercion_losses)


def approx_dominant_keys(spark: SparkSession, source: str) -> DataFrame:
    """Estimate which customers and products each account for at least 1% of the raw orders."""
    return dominant_values(
        read_sheet(spark, source, "orders"), ["customer_id", "product_id"]
    )


def coerce_free_form_dates(spark: SparkSession, source: str) -> DataFrame:
    """Parse non-blank date cells, inferring undeclared formats from each column's convention."""
    sheets_with_dates = [
        name for name, sheet in SHEETS.items() if sheet.columns_of(DATE)
    ]
    cells = union_by_name(
        raw.select(
            F.lit(name).alias("table_name"),
            F.lit(column).alias("column_name"),
            SHEET_ROW,
            trim_to_null(column).alias("cell"),
        )
        for name, raw in read_sheets(spark, source, sheets_with_dates).items()
        for column in SHEETS[name].columns_of(DATE)
    )
    return infer_dates(
        cells.filter("cell IS NOT NULL"), ["table_name", "column_name"], "cell"
    )


def partner_feed_dates(spark: SparkSession, source: str) -> DataFrame:
    """Parse non-blank partner feed dates, inferring formats from each feed's convention."""
    cells = read_input(spark, source, "partner_dates").withColumn(
        "cell", trim_to_null("cell")
    )
    return infer_dates(cells.filter("cell IS NOT NULL"), ["feed_id"], "cell")
