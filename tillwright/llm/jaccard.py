"""Exact Jaccard self-join on word shingles, using prefix filtering with multiple global orderings.

If two sets meet the similarity threshold, their prefixes overlap under *any* global ordering.
Candidate pairs are generated from prefixes ordered by ascending frequency, then pruned with
additional independent orderings before the full sets are compared (Rong et al., "Efficient and
scalable processing of string similarity join", TKDE 2013).

Three optimizations keep the cost linear on heavily duplicated data. Identical sets collapse into
one node. Sets with too many shingles that occur in no other set are pruned early. Each bucket is
compared against a few of its members (hubs) at a time, so already connected pairs are skipped.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tillwright.llm.batches import to_list_array, map_batches, flatten_text_bytes
from tillwright.llm.components import find_connected_components
from tillwright.llm.frames import (
    DOC_KEY_FIELD,
    KeyCounts,
    document_key,
    prepare_hash_join_side,
    select_keyed_text,
    materialize_and_cleanup,
)
from tillwright.llm.hashing import is_space, mix64, hash_windows, hash_words
from tillwright.operators.joins import lookup_join, annotate_hot_keys
from tillwright.operators.ranking import first_per_group

# Multiplier applied to the number of hubs per bucket after each pass.
HUB_GROWTH_FACTOR = 64
# Extra fraction of a set that early pruning samples, beyond the fraction a match may be missing.
SPARE_SHARE = 0.1

_SET_SCHEMA = f"{DOC_KEY_FIELD}, set_id struct<high: long, low: long>, size long"


@dataclass(frozen=True)
class JaccardSimilarity:
    """Match texts whose sets of `words`-word shingles have a Jaccard index of at least `percent`%.

    Text is split on ASCII whitespace and only A-Z is lowercased. A text shorter than `words` words
    is a single shingle. Shingles are compared by 64-bit hash. `orders` affects only performance.
    """

    words: int = 5
    percent: int = 80
    orders: int = 3

    def needed(self) -> Column:
        """Return the minimum overlap a set of `size` shingles must have with any matching set."""
        return F.expr(f"(size * {self.percent} + 99) DIV 100")

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Return whether two sets with the given sizes and `overlap` meet the threshold."""
        return (
            overlap.cast("long") * (100 + self.percent)
            >= (size + other_size) * self.percent
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct shingle hashes of each text in ascending order."""
        data, offsets = flatten_text_bytes(pc.ascii_lower(texts))
        word_hashes, offsets = hash_words(data, offsets, is_space(data))
        shingles = mix64(hash_windows(word_hashes, self.words))
        sets = []
        for start, end in pairwise(offsets.tolist()):
            if end - start < self.words:
                sets.append(mix64(hash_windows(word_hashes[start:end], end - start)))
            else:
                hashes = np.sort(shingles[start : end - self.words + 1])
                sets.append(
                    np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
                )
        return sets


def cluster_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Assign each row to a near-duplicate cluster (a connected component of matching texts).

    Returns `doc`, `n_shingles`, `component_id` (the smallest id in the cluster), `class_size` (the
    cluster's row count) and `first` (the key of the row with that id). No match is missed, and no
    cluster or bucket is collected into a single task.

    Null texts and texts without words match nothing. Repeated rows count as duplicates. Rows with
    a null id are matched normally; `component_id` is null only if every id in the cluster is null.
    """
    texts = select_keyed_text(docs)
    rows = _compute_set_ids(texts, similarity)
    non_empty_rows = rows.filter("size > 0")
    nodes = _select_candidate_nodes(texts, non_empty_rows, similarity)
    labels = _assign_components(_find_shared_shingles(nodes, similarity), similarity)

    set_labels = (
        nodes.select("node", "set_id").join(labels, "node").drop("node").distinct()
    )
    members = lookup_join(
        non_empty_rows, set_labels, "set_id", salt_by="doc", find_hot_keys=True
    )
    label = F.struct(
        "component", F.when(F.isnull("component"), F.col("set_id")).alias("set_id")
    )
    members = materialize_and_cleanup(
        members.select("doc", "size", label.alias("label"))
    )
    canonical_doc = F.min_by("doc", F.struct(F.isnull("doc.doc_id"), "doc")).alias(
        "first"
    )
    clusters = members.groupBy("label").agg(F.count("*").alias("n_rows"), canonical_doc)
    clustered_rows = KeyCounts(clusters, "label").join(members, "doc").drop("label")
    empty_rows = rows.filter("size = 0").selectExpr(
        "doc", "size", "1L AS n_rows", "doc AS first"
    )
    return clustered_rows.unionByName(empty_rows).selectExpr(
        "doc",
        "size AS n_shingles",
        "first.doc_id AS component_id",
        "n_rows AS class_size",
        "first",
    )


def find_similar_pairs(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets and the document-to-set mapping.

    Each pair appears once, with `left_set`, `right_set` and their `jaccard` index. The mapping has
    a `doc_id` and `set_id` for each row with at least one word. Unlike the clustering output, the
    number of pairs grows quadratically with the size of a near-duplicate group.
    """
    texts = select_keyed_text(docs)
    rows = _compute_set_ids(texts, similarity).filter("size > 0")
    nodes = _select_candidate_nodes(texts, rows, similarity)
    sets = _find_shared_shingles(nodes, similarity)
    postings = _build_postings(sets, similarity)
    buckets = _get_pending_buckets(postings, n_hubs=1)
    members = materialize_and_cleanup(buckets.join(postings, "node"))
    pairs = _generate_candidate_pairs(
        buckets, members, members.filter("draw IS NOT NULL"), similarity
    )
    edges = annotate_hot_keys(
        materialize_and_cleanup(_verified(pairs, sets, similarity)), ["a", "b"]
    )
    for node_col, set_col in (("a", "left_set"), ("b", "right_set")):
        set_ids = nodes.select("node", "set_id").toDF(node_col, set_col)
        edges = lookup_join(
            edges, set_ids, node_col, "inner", salt_by="b" if node_col == "a" else "a"
        )
    pair_exprs = (
        "least(left_set, right_set) AS left_set",
        "greatest(left_set, right_set) AS right_set",
    )
    distinct_pairs = (
        edges.filter("left_set != right_set")
        .selectExpr(*pair_exprs, "jaccard")
        .distinct()
    )
    return distinct_pairs, rows.select("doc.doc_id", "set_id")


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, preserving all columns.

    Rows with the same id and text are deduplicated too. Full rows are shuffled once, and are
    sorted only if such duplicates exist.
    """
    clusters = cluster_near_duplicates(docs, similarity)
    canonical_keys = prepare_hash_join_side(
        clusters.filter("doc = first").groupBy("doc").count()
    )
    # The window and the join share a shuffle only if the key type exactly matches the stored keys.
    key = document_key(docs).cast(canonical_keys.schema["doc"].dataType)
    keyed_rows = docs.select(key.alias("doc"), F.struct("*").alias("row"))
    if not canonical_keys.filter("count > 1").isEmpty():
        keyed_rows = first_per_group(keyed_rows, ["doc"], ["doc"])
    return keyed_rows.join(canonical_keys, "doc").select("row.*")


def _compute_set_ids(texts: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    return materialize_and_cleanup(
        map_batches(
            texts, lambda batch: _shingle_batch(batch, similarity)[:3], _SET_SCHEMA
        )
    )


def _shingle_batch(batch: pa.RecordBatch, similarity: JaccardSimilarity) -> list:
    """Return the `_SET_SCHEMA` columns for a batch, followed by the shingle arrays."""
    sets = similarity.shingle_sets(batch["text"])
    high, low = (
        np.frombuffer(b"".join(map(xxh3_128_digest, sets)), np.int64).reshape(-1, 2).T
    )
    set_ids = pa.StructArray.from_arrays([high, low], ["high", "low"])
    shingles = to_list_array([hashes.view(np.int64) for hashes in sets])
    return [batch["doc"], set_ids, [len(hashes) for hashes in sets], shingles]


def _select_candidate_nodes(
    texts: DataFrame, rows: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return a `node` id and the `shingles` of each distinct set that could have a match.

    Shingles in the lowest hash range are counted across the corpus. A set is pruned if more of
    these are exclusive to it than a matching set may be missing. This eliminates most of a corpus.
    """
    max_hash = min(int((1 - similarity.percent / 100 + SPARE_SHARE) * 2**64), 2**64 - 1)

    def sample_shingles(batch: pa.RecordBatch) -> list:
        _, set_ids, sizes, shingles = _shingle_batch(batch, similarity)
        hashes = shingles.flatten().to_numpy()
        mask = hashes.view(np.uint64) <= max_hash
        # Truncate hashes to reduce shuffle size. Collisions count as shared, so no match is lost.
        return [
            hashes[mask] >> 8,
            np.repeat(set_ids.field("high").to_numpy(), sizes)[mask],
        ]

    by_shingle = map_batches(
        texts, sample_shingles, "shingle long, holder long"
    ).groupBy("shingle")
    exclusive_counts = by_shingle.agg(
        F.min("holder").alias("holder"), F.max("holder").alias("last")
    )
    exclusive_counts = materialize_and_cleanup(
        exclusive_counts.filter("holder = last").groupBy("holder").count()
    )
    sets = rows.groupBy("set_id", "size").agg(F.min("doc").alias("doc"))
    sets = sets.join(
        exclusive_counts, F.col("set_id.high") == F.col("holder"), "left"
    ).fillna(0, ["count"])
    candidates = sets.filter(
        F.col("size") - F.col("count") >= similarity.needed()
    ).select("doc")
    nodes = map_batches(
        texts.join(prepare_hash_join_side(candidates), "doc", "left_semi"),
        lambda batch: _shingle_batch(batch, similarity),
        f"{_SET_SCHEMA}, shingles array<long>",
    )
    return materialize_and_cleanup(
        nodes.drop("doc").withColumn("node", F.monotonically_increasing_id())
    )


def _find_shared_shingles(nodes: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return each node's shared `shingles`, rarest first, and one prefix column per ordering.

    Unshared shingles sort first in every ordering, so they take up prefix positions but never match.
    The first prefix is ordered by frequency and the others by seeded hashes.
    """
    node_shingles = nodes.select("node", "size", F.explode("shingles").alias("shingle"))
    counts = (
        node_shingles.groupBy("shingle")
        .agg(F.count("*").alias("n_rows"))
        .filter("n_rows > 1")
    )
    shingles_by_frequency = F.sort_array(F.collect_list(F.struct("n_rows", "shingle")))[
        "shingle"
    ]
    shared = (
        KeyCounts(counts, "shingle")
        .join(node_shingles, "node")
        .repartition("node")
        .groupBy("node", "size")
        .agg(shingles_by_frequency.alias("shingles"))
        .withColumn(
            "length", (F.size("shingles") - similarity.needed() + 1).cast("int")
        )
        .filter("length > 0")
    )
    hash_orderings = [
        f"sort_array(transform(shingles, shingle -> xxhash64({seed}, shingle)))"
        for seed in range(1, similarity.orders)
    ]
    prefix_exprs = (
        f"slice({ordering}, 1, length) AS prefix_{i}"
        for i, ordering in enumerate(["shingles", *hash_orderings])
    )
    return materialize_and_cleanup(
        shared.selectExpr("node", "size", "shingles", *prefix_exprs)
    )


def _assign_components(sets: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Label each `node` with its connected `component`.

    A bucket holds the nodes whose first prefix contains a given shingle. Each pass selects hubs
    from every bucket, compares them with all members in other components, and removes them. A
    bucket is complete when its members are all in one component or no hub candidates remain.
    """
    postings = _build_postings(sets, similarity)
    labels = sets.selectExpr("node", "node AS component")
    n_hubs = 1

    while (buckets := _get_pending_buckets(postings, n_hubs)).total:
        members = materialize_and_cleanup(buckets.join(postings, "node"))
        is_hub = F.expr("(merit = best_merit OR draw < last_draw) IS TRUE")
        pairs = _generate_candidate_pairs(
            buckets, members, members.filter(is_hub), similarity
        )
        edges = materialize_and_cleanup(
            _verified(pairs, sets, similarity).select("a", "b")
        )
        postings = members.filter(~is_hub).select(*postings.columns)
        if n_edges := edges.count():
            component_map = find_connected_components(edges, n_edges).toDF(
                "component", "merged"
            )
            postings = _relabel_components(postings, component_map)
            labels = _relabel_components(labels, component_map)
        n_hubs *= HUB_GROWTH_FACTOR
    return labels


def _build_postings(sets: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Build an inverted index of the first prefixes, with one row per node and bucket.

    `rest` counts the shingles from the current one onward, which bounds the overlap of two sets
    whose first common shingle is this one. In a matching pair, the smaller set has enough left to
    match a set of its own size, so only such postings are hub candidates.

    Candidates get a pseudorandom `draw` and a `merit` score. The one with the largest remaining
    fraction is the most likely to match all other members and is always selected as a hub.
    """
    postings = sets.select(
        "node", "size", "shingles", F.posexplode("prefix_0").alias("place", "shingle")
    ).selectExpr(
        "shingle", "node", "node AS component", "size", "size(shingles) - place AS rest"
    )
    is_hub_candidate = similarity.reached(F.col("rest"), F.col("size"), F.col("size"))
    random_draw = F.when(is_hub_candidate, F.xxhash64("node") / 2.0**64 + 0.5)
    return postings.withColumns(
        {"draw": random_draw, "merit": F.expr("rest / size") + random_draw * 1e-6}
    )


def _get_pending_buckets(postings: DataFrame, n_hubs: int) -> KeyCounts:
    """Return incomplete buckets, each with a `last_draw` cutoff that samples about `n_hubs` hubs."""
    buckets = postings.groupBy("shingle").agg(
        F.count("*").alias("n_rows"),
        F.max("merit").alias("best_merit"),
        F.try_divide(F.lit(n_hubs - 1.0), F.count("draw")).alias("last_draw"),
        (F.min("component") != F.max("component")).alias("divided"),
    )
    return KeyCounts(buckets.filter("divided AND last_draw IS NOT NULL"), "shingle")


def _generate_candidate_pairs(
    buckets: KeyCounts,
    members: DataFrame,
    hubs: DataFrame,
    similarity: JaccardSimilarity,
) -> DataFrame:
    hub_exprs = (
        f"{name} AS hub_{name}" for name in ("node", "component", "size", "rest")
    )
    joined = buckets.join(members, "node", hubs.selectExpr("shingle", *hub_exprs))
    can_match = similarity.reached(
        F.least("rest", "hub_rest"), F.col("size"), F.col("hub_size")
    )
    endpoints = (
        F.struct("node", "component"),
        F.struct(
            F.col("hub_node").alias("node"), F.col("hub_component").alias("component")
        ),
    )
    pairs = joined.filter(
        (F.col("component") != F.col("hub_component")) & can_match
    ).select(F.least(*endpoints).alias("low"), F.greatest(*endpoints).alias("high"))
    pairs = pairs.selectExpr(
        "low.node AS left",
        "high.node AS right",
        "low.component AS a",
        "high.component AS b",
    )
    return annotate_hot_keys(
        materialize_and_cleanup(pairs.distinct()), ["left", "right"]
    )


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Verify candidate pairs against the remaining prefix filters and the similarity threshold.

    Returns the components `a` and `b` and the `jaccard` index of each matching pair.
    """

    def join_both_sides(pairs: DataFrame, *columns: str) -> DataFrame:
        for side in ("left", "right"):
            lookup = sets.selectExpr(
                f"node AS {side}", *(f"{c} AS {side}_{c}" for c in columns)
            )
            other_side = "right" if side == "left" else "left"
            pairs = lookup_join(pairs, lookup, side, "inner", salt_by=other_side)
        return pairs

    prefix_cols = [f"prefix_{i}" for i in range(1, similarity.orders)]
    candidates = join_both_sides(pairs, *prefix_cols)
    for prefix in prefix_cols:
        candidates = candidates.filter(
            F.arrays_overlap(f"left_{prefix}", f"right_{prefix}")
        )
    set_pairs = join_both_sides(candidates.select(*pairs.columns), "size", "shingles")
    overlap = F.size(F.array_intersect("left_shingles", "right_shingles"))
    is_match = similarity.reached(overlap, F.col("left_size"), F.col("right_size"))
    jaccard = overlap / (F.col("left_size") + F.col("right_size") - overlap)
    return set_pairs.filter(is_match).select("a", "b", jaccard.alias("jaccard"))


def _relabel_components(rows: DataFrame, component_map: DataFrame) -> DataFrame:
    joined = lookup_join(
        rows, component_map, "component", salt_by="node", find_hot_keys=True
    )
    return materialize_and_cleanup(
        joined.withColumn("component", F.coalesce("merged", "component")).drop("merged")
    )
