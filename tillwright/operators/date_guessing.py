"""Parse dates in undeclared formats by inferring the format from each column's values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.cells import parse_date
from tillwright.operators.joins import lookup_join
from tillwright.session import checkpoint

_MONTHS = (
    "january february march april may june july august september october november december"
).split()
_MONTH_NUMBERS = {"sept": 9} | {
    spelling: number
    for number, name in enumerate(_MONTHS, 1)
    for spelling in (name, name[:3])
}
_TIME = r"[ t]\d\d?:\d\d(:\d\d(\.\d+)?)? ?([ap]m|z|[+-]\d\d:?\d\d)?\z"
_COMPACT = r"^(\d{4})(\d\d)(\d\d)\z"
_SEPARATOR = r"((?<=\d)(st|nd|rd|th))?[-./, ]+"
# Two-digit years up to and including the pivot are parsed as 20xx, later ones as 19xx.
_TWO_DIGIT_YEAR_PIVOT = 68

# Indexes of the year, month and day among a date's three parts. If there are no votes, the
# order listed first takes precedence.
FIELD_ORDERS = {
    "month_first": (2, 0, 1),
    "day_first": (2, 1, 0),
    "year_first": (0, 1, 2),
}
# Vote groupings in priority order: same format pattern, same separators, then the whole column.
_VOTE_GROUPINGS = {"shape": ["_shape"], "separators": ["_separators"], "column": []}


def infer_dates(
    cells_df: DataFrame, group_cols: Sequence[str], text_col: str
) -> DataFrame:
    """Add `parsed_date`, `field_order` and `status` to trimmed, non-blank date cells.

    `group_cols` identifies the source date column of each cell. Each distinct string is parsed in
    all three field orders, allowing varied separators, month names and two-digit years. Strings
    that parse in only one order vote for it. A string that parses in several uses the order with
    the most votes among the most similarly formatted cells in its column. Cells with a leading
    four-digit year do not vote, as they are no evidence for other formats. The status is

    * 'declared' if the standard parser accepts the cell, which is never overridden;
    * 'recovered' if there is exactly one candidate date;
    * 'ambiguous' if the column's votes chose between several candidates;
    * 'unreadable' otherwise, including partial dates such as a month without a day.
    """
    value_counts = cells_df.groupBy(*group_cols, text_col).agg(
        F.count("*").alias("_cells")
    )
    candidates_df = checkpoint(_with_candidate_dates(value_counts, text_col))
    candidate_exprs = [
        f"""nvl2({order}, struct(
                array({", ".join(f"_by_{name}.{order}" for name in _VOTE_GROUPINGS)}) AS votes,
                {-index} AS precedence, '{order}' AS name, {order} AS date), NULL)"""
        for index, order in enumerate(FIELD_ORDERS)
    ]
    resolved_df = (
        _with_field_order_votes(candidates_df, group_cols, text_col)
        .withColumn("_best", F.expr(f"greatest({', '.join(candidate_exprs)})"))
        .selectExpr(
            *group_cols,
            text_col,
            "coalesce(_declared, _best.date) AS parsed_date",
            f"""CASE WHEN _declared IS NULL THEN _best.name
                     WHEN contains({text_col}, '/') THEN 'month_first'
                     ELSE 'year_first' END AS field_order""",
            """CASE WHEN _declared IS NOT NULL THEN 'declared'
                    WHEN _best IS NULL THEN 'unreadable'
                    WHEN size(array_distinct(_dates)) = 1 THEN 'recovered'
                    ELSE 'ambiguous' END AS status""",
        )
    )
    return lookup_join(
        cells_df, resolved_df, [*group_cols, text_col], find_hot_keys=True
    ).select(*cells_df.columns, "parsed_date", "field_order", "status")


def _with_field_order_votes(
    candidates_df: DataFrame, group_cols: Sequence[str], text_col: str
) -> DataFrame:
    """Add one struct per vote grouping, holding the vote count for each field order."""
    can_vote = "size(_dates) = 1 AND NOT startswith(_shape, '99')"
    sum_exprs = (
        f"sum(if({can_vote} AND {o} IS NOT NULL, _cells, 0)) AS {o}"
        for o in FIELD_ORDERS
    )
    vote_counts = F.struct(*map(F.expr, sum_exprs))
    result_df = candidates_df
    for name, format_cols in _VOTE_GROUPINGS.items():
        keys = [*group_cols, *format_cols]
        votes_df = candidates_df.groupBy(*keys).agg(vote_counts.alias(f"_by_{name}"))
        result_df = checkpoint(
            lookup_join(
                result_df, votes_df, keys, "inner", salt_by=text_col, find_hot_keys=True
            )
        )
    return result_df


def _with_candidate_dates(df: DataFrame, text_col: str) -> DataFrame:
    """Add the `_declared` date, a candidate per field order, and the non-null candidate `_dates`."""
    date_text = F.regexp_replace(F.lower(text_col), _TIME, "")
    parts = F.split(F.regexp_replace(date_text, _COMPACT, "$1-$2-$3"), _SEPARATOR)
    pattern = F.regexp_replace(
        F.regexp_replace(date_text, "[a-z]+", "a"), r"\d\d?", "9"
    )
    return (
        df.withColumns(
            {"_declared": parse_date(text_col), "_parts": parts, "_shape": pattern}
        )
        .withColumn("_separators", F.translate("_shape", "a9", ""))
        .withColumns(
            {
                order: _parse_date_parts(*indexes)
                for order, indexes in FIELD_ORDERS.items()
            }
        )
        .withColumn("_dates", F.array_compact(F.array(*FIELD_ORDERS)))
        .drop("_parts")
    )


def _parse_date_parts(year_index: int, month_index: int, day_index: int) -> Column:
    """Parse the three `_parts` as a date in the given field order, returning null if invalid."""
    year, month, day = (
        f"get(_parts, {index})" for index in (year_index, month_index, day_index)
    )
    century = f"if({year} <= '{_TWO_DIGIT_YEAR_PIVOT}', '20', '19')"
    full_year = f"if(length({year}) = 2, {century} || {year}, {year})"
    map_entries = ", ".join(
        f"'{name}', '{number}'" for name, number in _MONTH_NUMBERS.items()
    )
    month_lookup = f"coalesce(map({map_entries})[{month}], '0')"
    month_number = rf"if({month} RLIKE r'^\d\d?\z', {month}, {month_lookup})"
    return F.expr(
        rf"""CASE WHEN size(_parts) = 3
                   AND {year} RLIKE r'^(19|20)?\d\d\z' AND {day} RLIKE r'^\d\d?\z'
                  THEN try_cast(concat_ws('-', {full_year}, {month_number}, {day}) AS date) END"""
    )
