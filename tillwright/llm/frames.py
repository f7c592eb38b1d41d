"""Helpers for document keys, checkpointing, and salted joins based on exact key counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillwright.session import checkpoint_table, shuffle_partitions

DOC_KEY_FIELD = "doc struct<doc_id: long, text_hash: long>"
MIN_ROWS_PER_SALT = 100

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def document_key(docs: DataFrame) -> Column:
    """Build a non-null join key that distinguishes different texts with the same ID.

    A third of a corpus may have no ID, and a 32-bit hash would collide at about 100,000 such texts.
    """
    doc_id = docs["doc_id"].cast("long")
    text_hash = F.xxhash64(docs["text"])
    return F.struct(doc_id.alias("doc_id"), text_hash.alias("text_hash"))


def select_keyed_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only the `doc` key, non-null `text` and `extra_cols`, avoiding name collisions."""
    text = F.coalesce(F.make_valid_utf8(docs["text"]), F.lit(""))
    return docs.select(document_key(docs).alias("doc"), text.alias("text"), *extra_cols)


def prepare_hash_join_side(df: DataFrame) -> DataFrame:
    """Materialize narrow per-document rows as the build side of a shuffle hash join to the texts.

    They grow with the corpus, so they are not broadcast. A hash join avoids sorting the texts.
    """
    return materialize_and_cleanup(df).hint("shuffle_hash")


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop rows of `docs` whose key appears in `excluded.doc`, preserving all columns."""
    keys = prepare_hash_join_side(excluded.select("doc").distinct())
    return docs.join(keys, document_key(docs) == keys["doc"], "left_anti")


def materialize_and_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage and delete the shuffle files used to compute it.

    Shuffle files otherwise remain until garbage collection and accumulate on disk across job steps.
    If the session already configures shuffle cleanup, that setting is respected.
    """
    conf = df.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_CONF, None) is not None:
        return checkpoint_table(df)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return checkpoint_table(df)
    finally:
        conf.unset(_SHUFFLE_CLEANUP_CONF)


class KeyCounts:
    """A materialized table with one row per `key` and its frequency in `n_rows`.

    Joins salt each key according to its frequency to spread skewed keys across tasks.
    """

    def __init__(self, counts: DataFrame, key: str):
        observation = Observation()
        metrics = F.sum("n_rows").alias("total"), F.max("n_rows").alias("most")
        self.table = materialize_and_cleanup(counts.observe(observation, *metrics))
        self.key = key
        self.total = observation.get["total"] or 0
        self.most = observation.get["most"] or 0
        n_buckets = 4 * shuffle_partitions(counts.sparkSession)
        rows_per_salt = max(self.total / n_buckets, MIN_ROWS_PER_SALT)

        self._salts = F.lit(1)
        if self.most > rows_per_salt:
            # Each hot key has over 1/n_buckets of the rows, which bounds the number collected.
            hot_keys = self.table.filter(F.col("n_rows") > rows_per_salt)
            tiers = hot_keys.groupBy(F.ceil(F.log2(F.col("n_rows") / rows_per_salt)))
            for exponent, hashes in tiers.agg(
                F.collect_list(F.xxhash64(key))
            ).collect():
                hash_literals = ", ".join(f"{value}L" for value in hashes)
                in_tier = F.expr(f"xxhash64({key}) IN ({hash_literals})")
                self._salts = F.when(in_tier, 2**exponent).otherwise(self._salts)

    def join(
        self, df: DataFrame, salt_by: str, other: DataFrame | None = None
    ) -> DataFrame:
        """Inner join `df` on the salted key to the counts table, or to `other` if provided."""
        salted = df.withColumn("_salt", F.pmod(F.hash(salt_by), self._salts))
        all_salts = F.explode(F.sequence(F.lit(0), self._salts - 1))
        replicated = (self.table if other is None else other).withColumn(
            "_salt", all_salts
        )
        return salted.join(replicated, [self.key, "_salt"]).drop("_salt")
