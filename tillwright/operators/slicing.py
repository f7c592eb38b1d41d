"""Match rows against many slices (saved filter settings) at once."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import MAXYEAR, MINYEAR

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.operators.joins import lookup_join

# Broadcast threshold for the slices, measured as JSON. Above it, a salted shuffle join is used.
BROADCAST_BYTES = 8 << 20
# An IN filter with more values than this is not worth pushing down to the scan.
MAX_IN_LITERALS = 1_000


def explode_by_slice(
    rows: DataFrame,
    slices: DataFrame,
    filters: Mapping[str, str],
    years_of: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return each row once per matching slice, tagged with its `slice_id`.

    `filters` maps an array column of `slices` to the column of `rows` that it filters. A null
    or empty array matches everything; otherwise the value must equal an element, so nulls never
    match. `years_of` maps a year column to the date column that it is derived from.

    If every slice filters a column, the union of their values is pushed down to the scan as a
    literal filter. Each slice is then equi-joined on the first column that it filters, and its
    remaining filters are applied after the join. Only a slice with no filters is therefore
    joined to every row.
    """
    active_filters = [
        F.when(~_is_unrestricted(filter_name), filter_name) for filter_name in filters
    ]
    slices = slices.select(
        "slice_id", *filters, F.coalesce(*active_filters, F.lit("*")).alias("_lead")
    )
    size_bytes, join_filters, *pushdown_flags = slices.agg(
        F.expr("nvl(sum(octet_length(to_json(struct(*)))), 0)"),
        F.collect_set("_lead"),
        *(F.every(~_is_unrestricted(filter_name)) for filter_name in filters),
    ).first()
    for (filter_name, column), can_push_down in zip(
        filters.items(), pushdown_flags, strict=True
    ):
        if can_push_down:
            values_df = slices.select(F.explode(filter_name)).dropna().distinct()
            rows = _filter_by_values(
                rows, column, values_df, (years_of or {}).get(column)
            )

    row_keys = [F.lit("*")]
    slice_keys = F.array(F.lit("*"))
    for filter_name, column in filters.items():
        if filter_name in join_filters:
            row_keys.append(_make_key_builder(filter_name)(F.col(column)))
            filter_keys = F.transform(
                F.array_distinct(filter_name), _make_key_builder(filter_name)
            )
            slice_keys = F.when(F.col("_lead") == filter_name, filter_keys).otherwise(
                slice_keys
            )
    keyed_df = rows.withColumn("_key", F.explode(F.array(*row_keys)))
    slice_keys_df = slices.select("slice_id", F.explode(slice_keys).alias("_key"))
    if size_bytes <= BROADCAST_BYTES:
        matched_df = keyed_df.join(F.broadcast(slice_keys_df), "_key").join(
            F.broadcast(slices), "slice_id"
        )
    else:
        matched_df = lookup_join(
            keyed_df, slice_keys_df, "_key", "inner", find_hot_keys=True
        )
        matched_df = lookup_join(
            matched_df, slices, "slice_id", "inner", find_hot_keys=True
        )
    for filter_name, column in filters.items():
        matched_df = matched_df.filter(
            _is_unrestricted(filter_name) | F.array_contains(filter_name, F.col(column))
        )
    return matched_df.select("slice_id", *rows.columns)


def _filter_by_values(
    rows: DataFrame, column: str, values_df: DataFrame, day: str | None
) -> DataFrame:
    literals = [value for (value,) in values_df.take(MAX_IN_LITERALS + 1)]
    if len(literals) > MAX_IN_LITERALS:
        return rows
    if day and literals and MINYEAR <= min(literals) and max(literals) <= MAXYEAR:
        start_date = f"DATE '{min(literals):04}-01-01'"
        end_date = f"DATE '{max(literals):04}-12-31'"
        rows = rows.filter(f"{day} >= {start_date} AND {day} <= {end_date}")
    return rows.filter(F.col(column).isin(literals))


def _is_unrestricted(filter_name: str) -> Column:
    return F.coalesce(F.array_size(filter_name), F.lit(0)) == 0


def _make_key_builder(filter_name: str) -> Callable[[Column], Column]:
    return lambda value: F.concat(F.lit(f"{filter_name}="), value.cast("string"))
