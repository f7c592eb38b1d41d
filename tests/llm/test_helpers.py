"""Tests for word hashing, spans, document keys and salted joins."""

import pyarrow as pa
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import settings
from tests.llm.corpora import documents, split_words
from tillwright.llm.batches import slices, flatten_text_bytes
from tillwright.llm.frames import KeyCounts, select_keyed_text, exclude_documents
from tillwright.llm.hashing import is_space, hash_words
from tillwright.llm.spans import merged
from tillwright.session import checkpoint


@examples(database=None, deadline=None)
@given(st.lists(st.text("aaab é\x00\n ", max_size=40), min_size=1, max_size=6))
def test_hashes_match_iff_words_match(texts):
    data, offsets = flatten_text_bytes(pa.array(["skipped", *texts]).slice(1))
    hashes, word_offsets = hash_words(data, offsets, is_space(data))
    words = [word for text in texts for word in split_words(text)]
    assert list(word_offsets[1:] - word_offsets[:-1]) == [
        len(split_words(text)) for text in texts
    ]
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


def test_slices_preserve_whole_rows_and_order():
    texts = ["x" * size for size in (0, 3, 3, 50, 0, 4, 4, 4)]
    batches = [
        batch["text"].to_pylist()
        for batch in slices([pa.record_batch({"text": texts})], 5)
    ]
    assert sum(batches, []) == texts
    assert all(len("".join(batch[:-1])) < 5 for batch in batches)


def test_merges_adjacent_and_nested_spans():
    assert merged([(7, 9), (0, 5), (1, 2), (5, 6)]) == [(0, 6), (7, 9)]


def test_null_id_documents_have_distinct_keys_despite_32_bit_hash_collision(spark):
    docs = documents(
        spark, [(None, "note number 256838"), (None, "note number 298595")]
    )
    assert docs.select(F.hash("text")).distinct().count() == 1
    remaining_df = exclude_documents(
        docs, select_keyed_text(docs).filter("text = 'note number 256838'")
    )
    assert [row.text for row in remaining_df.collect()] == ["note number 298595"]


def test_salted_join_spreads_skewed_key_across_partitions(spark):
    large_cluster_conf = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.enabled": False,
    }
    skewed_df = spark.range(60_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id DIV 2) AS key"
    )
    with settings(spark, large_cluster_conf):
        key_counts = KeyCounts(
            skewed_df.groupBy("key").agg(F.count("*").alias("n_rows")), "key"
        )
        partition_counts = (
            checkpoint(key_counts.join(skewed_df, "id"))
            .groupBy(F.spark_partition_id())
            .count()
        )
        partition_sizes = [size for _, size in partition_counts.collect()]
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 6_000
