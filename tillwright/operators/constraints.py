"""Enforce value limits and key uniqueness on typed tables.

Rows with an over-limit cell are quarantined first. The rest are deduplicated by trimmed key,
keeping the row with the lowest position. Rows with a blank key are never treated as duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillwright.functions.cells import trim_to_null
from tillwright.operators.coercion import OVER_LIMIT, cast_rows
from tillwright.operators.frames import union_by_name
from tillwright.operators.joins import (
    MIN_HOT_KEY_ROWS,
    lookup_join,
    annotate_hot_keys_from_counts,
)
from tillwright.operators.key_filter import KeyBloomFilter
from tillwright.operators.ranking import first_per_group
from tillwright.schemas import SHEET_ROW, Sheet
from tillwright.session import checkpoint_table

VIOLATION_OVER_LIMIT = "over limit"
VIOLATION_DUPLICATE_KEY = "repeated key"

# Spark can broadcast up to this many duplicate keys directly, without a Bloom filter.
FEW_REPEATED_KEYS = 10_000


def loadable_rows(raw: DataFrame, sheet: Sheet) -> DataFrame:
    """Return the typed, trimmed rows that satisfy the constraints, in one scan and one shuffle."""
    null_key_row_id = F.when(F.isnull(sheet.key), F.col(SHEET_ROW))
    # Over-limit rows sort last, so one ranks first only if its key has no valid row.
    deduped_df = first_per_group(
        cast_rows(raw, sheet, trim=True),
        [sheet.key, null_key_row_id],
        [OVER_LIMIT, SHEET_ROW],
    )
    return deduped_df.filter(f"NOT {OVER_LIMIT}").drop(OVER_LIMIT)


def cast_with_raw_cells(raw: DataFrame, sheet: Sheet, trim: bool = False) -> DataFrame:
    """Apply `cast_rows`, keeping the raw values in a `cells` struct in case of quarantine."""
    return cast_rows(raw.withColumn("cells", F.struct(*sheet.columns)), sheet, trim)


def with_row_key(raw: DataFrame, sheet: Sheet) -> DataFrame:
    """Add the trimmed key as `row_key`."""
    return raw.withColumn("row_key", trim_to_null(sheet.key))


def first_positions(keyed_df: DataFrame, sheet: Sheet, position: Column) -> DataFrame:
    """Return the `first_position` of each `row_key`, ignoring over-limit rows."""
    valid_position = F.when(~F.col(OVER_LIMIT), position).alias("place")
    return (
        cast_rows(keyed_df, sheet)
        .select("row_key", valid_position)
        .groupBy("row_key")
        .agg(F.min("place").alias("first_position"))
    )


def with_violation_reason(typed_df: DataFrame, is_repeat: Column) -> DataFrame:
    """Add a quarantine `reason` to `cast_with_raw_cells` output; null out `cells` on valid rows."""
    reason = F.when(F.col(OVER_LIMIT), VIOLATION_OVER_LIMIT).when(
        is_repeat, VIOLATION_DUPLICATE_KEY
    )
    raw_cells = F.when(reason.isNotNull(), F.col("cells"))
    return typed_df.withColumns({"reason": reason, "cells": raw_cells}).drop(OVER_LIMIT)


def tag_faults(
    raw: DataFrame,
    sheet: Sheet,
    position: Sequence[str] = (SHEET_ROW,),
    provisional: bool = False,
) -> DataFrame:
    """Cast all rows and tag constraint violations with a `reason` and their raw `cells`.

    A window partitioned by key would send all rows of a hot key to one task. Instead, keys are
    counted separately, and only duplicate candidates are cast twice to find the first occurrence.
    A small set of duplicate keys is broadcast; otherwise only Bloom filter matches are shuffled.

    `provisional` saves a scan of `raw` by tagging every duplicate candidate as a duplicate.
    Materialize the result and pass the rows that have a `reason` to `resolve_violations`.
    """
    row_position = _place(position)
    keyed_df = with_row_key(raw, sheet)
    is_duplicate = F.lit(False)
    observation = Observation()
    has_duplicates = F.expr("count > 1 AND row_key IS NOT NULL")
    metrics = (
        F.sum("count").alias("total"),
        F.count_if(has_duplicates).alias("keys"),
        F.max(F.when(has_duplicates, F.col("count"))).alias("most"),
    )
    key_counts = keyed_df.groupBy("row_key").count().observe(observation, *metrics)
    duplicate_keys = checkpoint_table(key_counts.filter(has_duplicates))
    if observation.get["keys"]:
        if observation.get["most"] >= MIN_HOT_KEY_ROWS:
            keyed_df = annotate_hot_keys_from_counts(
                keyed_df, "row_key", duplicate_keys, observation.get["total"]
            )
        can_broadcast = observation.get["keys"] <= FEW_REPEATED_KEYS
        if provisional:
            flagged_df = _flag_duplicate_candidates(
                keyed_df, duplicate_keys, can_broadcast, position[0]
            )
            return _cast_and_tag(flagged_df, sheet, position, F.col("is_rival"))
        if can_broadcast:
            unique_dfs = []
            candidates_df = lookup_join(
                keyed_df, duplicate_keys, "row_key", "left_semi", salt_by=position[0]
            )
        else:
            bloom_filter = KeyBloomFilter(duplicate_keys, "row_key")
            unique_dfs = [bloom_filter.ruled_out(keyed_df)]
            candidates_df = keyed_df = checkpoint_table(bloom_filter.possible(keyed_df))
        first_positions_df = checkpoint_table(
            first_positions(candidates_df, sheet, row_position)
        )
        keyed_df = union_by_name(
            [
                *unique_dfs,
                lookup_join(
                    keyed_df, first_positions_df, "row_key", salt_by=position[0]
                ),
            ]
        )
        is_duplicate = row_position > F.col("first_position")
    return _cast_and_tag(keyed_df, sheet, position, is_duplicate)


def resolve_violations(
    quarantined_df: DataFrame, sheet: Sheet, position: Sequence[str] = (SHEET_ROW,)
) -> DataFrame:
    """Revalidate provisionally quarantined rows from their raw `cells` and assign final tags."""
    keyed_df = with_row_key(quarantined_df.select(*position, "cells.*"), sheet)
    row_position = _place(position)
    first_positions_df = first_positions(
        keyed_df, sheet, row_position
    ).withColumnRenamed("row_key", "first_key")
    # Including the position in the join key spreads a hot key's rows across all tasks.
    is_first = (F.col("row_key") == F.col("first_key")) & (
        row_position == F.col("first_position")
    )
    is_duplicate = (
        F.isnotnull("row_key") & row_position.isNotNull() & F.isnull("first_key")
    )
    return _cast_and_tag(
        keyed_df.join(first_positions_df, is_first, "left"),
        sheet,
        position,
        is_duplicate,
    )


def _place(position: Sequence[str]) -> Column:
    return F.struct(*position) if len(position) > 1 else F.col(position[0])


def _flag_duplicate_candidates(
    keyed_df: DataFrame, repeated: DataFrame, can_broadcast: bool, row_id_col: str
) -> DataFrame:
    """Add `is_rival`, which is true for all rows with a duplicate key and may have false positives."""
    if can_broadcast:
        flagged_keys = repeated.selectExpr("row_key", "true AS is_rival")
        return lookup_join(keyed_df, flagged_keys, "row_key", salt_by=row_id_col)
    return KeyBloomFilter(repeated, "row_key").marked(keyed_df, "is_rival")


def _cast_and_tag(
    keyed_df: DataFrame, sheet: Sheet, position: Sequence[str], is_repeat: Column
) -> DataFrame:
    tagged_df = with_violation_reason(cast_with_raw_cells(keyed_df, sheet), is_repeat)
    return tagged_df.selectExpr(*position, *sheet.columns, "reason", "cells")
