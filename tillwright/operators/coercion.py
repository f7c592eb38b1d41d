"""Cast raw string columns to the types declared by their `Sheet` schema."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions import cells
from tillwright.schemas import DATE, FLAG, INTEGER, SHEET_ROW, TEXT, Field, Sheet

OVER_LIMIT = "over_limit"


class HeaderError(ValueError):
    """Raised when a source's column names do not match its sheet schema."""


def match_columns(
    raw_df: DataFrame, sheet: Sheet, passthrough_cols: Sequence[str] = (SHEET_ROW,)
) -> DataFrame:
    """Match columns by trimmed, lowercased name and select them as strings in schema order.

    Missing text columns are filled with nulls. Any other mismatch raises `HeaderError`.
    """
    names = [name.strip(cells.WHITESPACE).lower() for name in raw_df.columns]
    mismatches = {
        "repeated": [name for name, count in Counter(names).items() if count > 1],
        "unknown": [
            name for name in names if name not in (*passthrough_cols, *sheet.columns)
        ],
        "missing": [
            name
            for name in (*passthrough_cols, *sheet.required_columns)
            if name not in names
        ],
    }
    if errors := [
        f"{kind} columns {columns}" for kind, columns in mismatches.items() if columns
    ]:
        raise HeaderError(f"{sheet.name}: {'; '.join(errors)}")
    return raw_df.toDF(*names).selectExpr(
        *passthrough_cols,
        *(
            f"string({name if name in names else 'NULL'}) AS {name}"
            for name in sheet.columns
        ),
    )


def text_column_name(name: str) -> str:
    """Return the name of the `parse_cells` column holding the trimmed text (null if blank)."""
    return f"_text_{name}"


def number_column_name(name: str) -> str:
    """Return the name of the `parse_cells` column holding a number or flag's numeric literal."""
    return f"_number_{name}"


def value_column_name(name: str) -> str:
    """Return the name of the `parse_cells` column holding the typed value."""
    return f"_value_{name}"


def parse_cells(raw_df: DataFrame, sheet: Sheet) -> DataFrame:
    """Add trimmed text, numeric literal and typed value columns alongside the raw columns.

    Each step is a separate projection, so Spark evaluates it once per cell no matter how often
    the next step references it, and prunes it for unused columns.
    """
    integer_cols = [*sheet.columns_of(INTEGER), *sheet.columns_of(FLAG)]
    numeric_cols = [
        field.name for field in sheet.fields if field.sql_type not in (TEXT, DATE)
    ]
    return (
        raw_df.withColumns(
            {text_column_name(name): cells.trim_to_null(name) for name in sheet.columns}
        )
        .withColumns(
            {
                number_column_name(name): cells.extract_numeric_text(name)
                for name in numeric_cols
            }
        )
        .withColumns(
            {
                number_column_name(name): cells.extract_integer_text(
                    number_column_name(name)
                )
                for name in integer_cols
            }
        )
        .withColumns(
            {
                value_column_name(field.name): _typed_value(field)
                for field in sheet.fields
            }
        )
    )


def _typed_value(field: Field) -> Column:
    if field.sql_type == TEXT:
        return F.expr(f"nvl2({text_column_name(field.name)}, {field.name}, NULL)")
    if field.sql_type == DATE:
        return cells.parse_date(field.name)
    if field.sql_type == FLAG:
        return cells.parse_flag(number_column_name(field.name))
    if field.sql_type == INTEGER:
        return cells.parse_integer(number_column_name(field.name))
    return cells.parse_decimal(number_column_name(field.name), field.sql_type)


def over_limit_conditions(sheet: Sheet) -> dict[Field, str]:
    """Map each field with a limit to a SQL predicate for over-limit cells in `parse_cells` output."""
    conditions = {}
    for field in sheet.fields:
        if field.is_number:
            conditions[field] = (
                f"{number_column_name(field.name)} IS NOT NULL AND {value_column_name(field.name)} IS NULL"
            )
        elif field.width is not None:
            conditions[field] = (
                f"(length({text_column_name(field.name)}) > {field.width}) IS TRUE"
            )
    return conditions


def cast_rows(raw_df: DataFrame, sheet: Sheet, trim: bool = False) -> DataFrame:
    """Cast the sheet's columns and set `over_limit` on rows where any cell exceeds its limit.

    Blank and unparseable cells become null. Text keeps its padding unless `trim` is set.
    Columns outside the schema pass through. Shuffle or materialize the result before filtering on
    `over_limit`; otherwise Spark inlines every cell expression into the filter and planning is slow.
    """
    passthrough_cols = [name for name in raw_df.columns if name not in sheet.columns]
    source_cols = {name: value_column_name(name) for name in sheet.columns}
    if trim:
        source_cols.update(
            {name: text_column_name(name) for name in sheet.columns_of(TEXT)}
        )
    return parse_cells(raw_df, sheet).selectExpr(
        *passthrough_cols,
        *(f"{column} AS {name}" for name, column in source_cols.items()),
        f"{' OR '.join(over_limit_conditions(sheet).values()) or 'false'} AS {OVER_LIMIT}",
    )


def trim_text(df: DataFrame, sheet: Sheet) -> DataFrame:
    """Trim a typed table's text columns, including primary and foreign keys, preserving metadata."""
    trimmed_cols = {
        name: cells.trim_to_null(name).alias(name, metadata=df.schema[name].metadata)
        for name in sheet.columns_of(TEXT)
    }
    return df.select(*(trimmed_cols.get(name, name) for name in df.columns))
