"""Tests for Jaccard near-duplicate clustering against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from tests.helpers import get_executed_plan
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sorted_rows, prose, split_words
from tillwright.llm import components, jaccard
from tillwright.llm.jaccard import (
    JaccardSimilarity,
    drop_near_duplicates,
    cluster_near_duplicates,
)


def shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_clusters(rows, similarity: JaccardSimilarity) -> list[tuple]:
    shingle_sets = [shingles(row[1], similarity.words) for row in rows]
    clusters = [{index} for index in range(len(rows))]
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(a & b)
        if overlap and 100 * overlap >= similarity.percent * (
            len(a) + len(b) - overlap
        ):
            merged_cluster = clusters[i] | clusters[j]
            for member in merged_cluster:
                clusters[member] = merged_cluster
    member_ids = [
        [rows[member][0] for member in cluster if rows[member][0] is not None]
        for cluster in clusters
    ]
    return sorted_rows(
        (r[0], len(s), min(ids, default=None))
        for r, s, ids in zip(rows, shingle_sets, member_ids)
    )


def collect_clusters(spark, rows, similarity: JaccardSimilarity) -> list[tuple]:
    clusters_df = cluster_near_duplicates(documents(spark, rows), similarity)
    return sorted_rows(
        clusters_df.select("doc.doc_id", "n_shingles", "component_id").collect()
    )


def make_near_duplicates(n_docs: int) -> list[tuple]:
    """Generate texts by chaining small edits, so many pairs are near the similarity threshold."""
    rng = random.Random(5)
    texts = [prose(n, size).split() for n, size in enumerate((12, 30, 60, 60, 120))]
    texts += [texts[2] + prose(("tail", n), n).split() for n in range(1, 20)]
    while len(texts) < n_docs:
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(2)] = rng.choices(
                ["the", "of"], k=rng.randrange(3)
            )
        texts.append(words)
    return list(
        zip(rng.sample(range(n_docs), n_docs), map(" ".join, texts), strict=True)
    )


@pytest.mark.parametrize(
    "similarity",
    [JaccardSimilarity(3, 90), JaccardSimilarity(5, 80, orders=1)],
    ids=str,
)
def test_clusters_match_brute_force(spark, similarity):
    base_words = prose("limit", 22).split()
    texts = [" ".join(base_words), " ".join(base_words[:20]), " ".join(base_words[:17])]
    texts += ["Two Words", "two\nwords", "Élan", "élan", "a a a a", "a a a a a a a"]
    rows = [*make_near_duplicates(300), *enumerate(texts, 1000), *EDGE_CASE_ROWS]
    assert collect_clusters(spark, rows, similarity) == brute_force_clusters(
        rows, similarity
    )


def test_similarity_join_returns_each_pair_of_distinct_sets_once(spark):
    rows = [*make_near_duplicates(150), *EDGE_CASE_ROWS[6:]]
    pairs_df, members_df = jaccard.find_similar_pairs(
        documents(spark, rows + rows[:20])
    )
    set_id_by_doc = dict(members_df.collect())
    expected = {
        (*sorted([set_id_by_doc[left], set_id_by_doc[right]]), len(a & b) / len(a | b))
        for (left, a), (right, b) in combinations(
            [(r[0], shingles(r[1], 5)) for r in rows], 2
        )
        if a != b and 100 * len(a & b) >= 80 * len(a | b)
    }
    assert len(expected) > 100
    assert sorted(map(tuple, pairs_df.collect())) == sorted(expected)


def test_large_near_duplicate_cluster_avoids_quadratic_comparisons(spark, monkeypatch):
    original_verify = jaccard._verified
    pair_counts = []

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_verified", count_and_verify)
    words = prose("template", 200).split()
    rows = [
        (n, " ".join([*words[: n % 200], str(n), *words[n % 200 :]]))
        for n in range(1_500)
    ]
    assert {
        row[2] for row in collect_clusters(spark, rows, JaccardSimilarity(3, 90))
    } == {0}
    assert sum(pair_counts) < 10 * len(rows)


@pytest.mark.parametrize("links_per_task", [7, 100])
def test_each_chain_is_one_component_regardless_of_partitioning(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    edges_df = spark.range(20).selectExpr("id + 2 AS a", "id AS b")
    labels = dict(components.find_connected_components(edges_df, 20).collect())
    assert labels == {node: labels[node % 2] for node in range(22)}
    assert labels[0] != labels[1]


def test_keeps_one_row_per_cluster(spark):
    text = prose("original", 200)
    docs = documents(
        spark, [*EDGE_CASE_ROWS, (None, text), (5, f"{text} more"), (7, text)]
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = [*set(EDGE_CASE_ROWS), (5, f"{text} more", "en", "web")]
    assert sorted_rows(row[:4] for row in deduped_df.collect()) == sorted_rows(expected)


@pytest.mark.parametrize("copies", [1, 3])
def test_deduplication_shuffles_full_rows_once(spark, copies):
    deduped_df = drop_near_duplicates(
        documents(spark, [(n, prose(n, 20)) for n in range(5)] * copies)
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == list(range(5))
    plan = get_executed_plan(deduped_df)
    assert (
        plan.count("Exchange hashpartitioning") == 2
    ), "one for the rows and one for the keys"
    assert ("Sort " in plan) == (copies > 1)


def test_handles_empty_input(spark):
    assert collect_clusters(spark, [], JaccardSimilarity()) == []
