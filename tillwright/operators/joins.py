"""Many-to-one joins that handle data skew from hot keys and null keys."""

from __future__ import annotations

import copy
import json
import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwright.operators.key_filter import KeyBloomFilter
from tillwright.session import shuffle_partitions

# A key is hot if it would fill half a shuffle partition by itself and has at least this many rows.
MIN_HOT_KEY_ROWS = 1_000
MAX_HOT_KEYS = 256
SALTS_PER_PARTITION = 8

_HOT_KEYS_METADATA_KEY = "hot_key_shares"
_ROUTING_COLUMN = "_route"


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    salt_by: str | None = None,
    find_hot_keys: bool = False,
) -> DataFrame:
    """Inner, left, semi or anti join `df` to a `lookup_df` of any size with one or a few rows per key.

    No broadcast is forced; Spark broadcasts the lookup table if it is small enough. Otherwise both
    sides are shuffled by the join key and a salt, which is 0 for most rows and so compresses well:

    * Rows with a hot or null key are salted, and lookup rows for hot keys are replicated to every
      salt. Hot keys are read from the column metadata set by `annotate_hot_keys`, or detected
      here if `find_hot_keys` is set, which costs an extra pass over `df`.
    * The salt is derived from `salt_by`, the row id column. Without one, the Spark partition id
      is used, which distributes rows as evenly but blocks predicate pushdown through the join.
    * Undetected skew is left to adaptive query execution (AQE), which splits a partition only if
      both sides come directly from a shuffle and no downstream step relies on their partitioning.
      Nothing else is partitioned by key and salt, so this holds anywhere in the query plan.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.xxhash64(*join_keys)
    if find_hot_keys:
        (hot_key_shares,) = _estimate_hot_key_shares(df, [key_hash])
    else:
        hot_key_shares = df.schema[join_keys[0]].metadata.get(_HOT_KEYS_METADATA_KEY)

    salt_source = F.xxhash64(salt_by) if salt_by else F.spark_partition_id()
    # Spark would optimize a literal 0 out of the join keys.
    salt = lookup_salt = (key_hash == 0).cast("long")
    if hot_key_shares:
        num_salts = _salt_count(
            key_hash, hot_key_shares, shuffle_partitions(df.sparkSession)
        )
        salt = F.pmod(salt_source, num_salts)
        lookup_salt = F.explode(F.sequence(F.lit(0), num_salts - 1))
    if how in ("left", "left_anti"):
        salt = F.when(F.isnull(join_keys[0]), salt_source).otherwise(salt)
    return (
        df.withColumn(_ROUTING_COLUMN, salt)
        .join(
            lookup_df.withColumn(_ROUTING_COLUMN, lookup_salt),
            [*join_keys, _ROUTING_COLUMN],
            how,
        )
        .drop(_ROUTING_COLUMN)
    )


def annotate_hot_keys(
    df: DataFrame, columns: Sequence[str], measured_on: DataFrame | None = None
) -> DataFrame:
    """Detect hot keys in one pass over the join columns and record them for later `lookup_join`s.

    Hot keys are stored as column metadata, so they propagate through joins and into saved tables.
    The metadata only affects partitioning: stale or missing metadata never changes a result. If
    `df` is expensive to compute, pass a cheaper DataFrame with a similar key distribution as
    `measured_on`. Columns that are already annotated are skipped.
    """
    columns = [
        name
        for name in columns
        if _HOT_KEYS_METADATA_KEY not in df.schema[name].metadata
    ]
    if not columns:
        return df
    column_shares = _estimate_hot_key_shares(
        measured_on or df, [F.xxhash64(name) for name in columns]
    )
    for name, shares in zip(columns, column_shares, strict=True):
        df = df.withMetadata(name, {_HOT_KEYS_METADATA_KEY: shares}) if shares else df
    return df


def observe_hot_keys(
    df: DataFrame, key_exprs: Mapping[str, Column]
) -> tuple[DataFrame, Callable[[StructType], StructType]]:
    """Like `annotate_hot_keys`, but observe the hot keys while the returned DataFrame is written.

    `key_exprs` maps each column name to its join key expression. After the write, call the
    returned function to add the hot key metadata to a schema.
    """
    observation = Observation()
    hashed_df = df.withColumns(
        {f"_hash_{name}": F.xxhash64(key_exprs[name]) for name in key_exprs}
    )
    sketches = [
        F.expr(f"to_json(approx_top_k(_hash_{name}, {MAX_HOT_KEYS})) AS {name}")
        for name in key_exprs
    ]

    def annotate_schema(schema: StructType) -> StructType:
        annotated_schema = copy.deepcopy(schema)
        total_rows = observation.get["total"]
        for name in key_exprs:
            counts = [
                (entry["item"], entry["count"])
                for entry in json.loads(observation.get[name])
            ]
            annotated_schema[name].metadata = {
                _HOT_KEYS_METADATA_KEY: _hot_key_shares_from_counts(
                    df, counts, total_rows
                )
            }
        return annotated_schema

    observed_df = hashed_df.observe(observation, F.count("*").alias("total"), *sketches)
    return observed_df.select(*df.columns), annotate_schema


def annotate_hot_keys_from_counts(
    df: DataFrame, column: str, counts_df: DataFrame, total_rows: int
) -> DataFrame:
    """Like `annotate_hot_keys`, but use a precomputed `count` per key instead of scanning `df`."""
    hot_keys_df = counts_df.filter(
        F.col("count") >= _hot_key_threshold(df, total_rows)
    ).orderBy(F.desc("count"))
    top_counts = hot_keys_df.select(F.xxhash64(column), "count").take(MAX_HOT_KEYS)
    return df.withMetadata(
        column,
        {
            _HOT_KEYS_METADATA_KEY: _hot_key_shares_from_counts(
                df, top_counts, total_rows
            )
        },
    )


def _hot_key_shares_from_counts(
    df: DataFrame, counts: Sequence[tuple[int, int]], total_rows: int
) -> dict[str, float]:
    threshold = _hot_key_threshold(df, total_rows)
    return {
        str(key_hash): count / total_rows
        for key_hash, count in counts
        if count >= threshold
    }


def _hot_key_threshold(df: DataFrame, total_rows: int) -> float:
    return max(total_rows / shuffle_partitions(df.sparkSession) / 2, MIN_HOT_KEY_ROWS)


def _estimate_hot_key_shares(
    df: DataFrame, key_hashes: Sequence[Column]
) -> list[dict[str, float]]:
    """Estimate each hash column's hot values and their share of rows, using fixed-size sketches."""
    hashes_df = df.select(
        *(column.alias(f"_{index}") for index, column in enumerate(key_hashes))
    )
    total_rows, *sketches = hashes_df.selectExpr(
        "count(*)",
        *(f"approx_top_k({name}, {MAX_HOT_KEYS})" for name in hashes_df.columns),
    ).first()
    return [_hot_key_shares_from_counts(df, sketch, total_rows) for sketch in sketches]


def _salt_count(
    key_hash: Column, shares: Mapping[str, float], num_partitions: int
) -> Column:
    """Return a salt count proportional to the key's share, keeping total salts per partition low."""
    map_entries = ", ".join(
        f"{value}L, {math.ceil(share * num_partitions * SALTS_PER_PARTITION)}"
        for value, share in shares.items()
    )
    is_hot = key_hash.isin([int(value) for value in shares])
    return F.when(is_hot, F.expr(f"map({map_entries})")[key_hash]).otherwise(1)


def filter_by_batch_keys(
    table_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Filter a large table to the rows whose key appears in a batch.

    Spark cannot broadcast the batch as the left side of an outer or anti join, and would shuffle
    the whole table. This semi join can broadcast a small batch, so the table is only scanned.
    For a larger batch, only the rows that pass its `KeyBloomFilter` are shuffled.
    """
    candidates_df = KeyBloomFilter(batch_df, key).possible(table_df)
    return candidates_df.join(batch_df.select(key).distinct(), key, "left_semi")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
