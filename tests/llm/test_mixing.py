"""Tests that source mixing meets exactly computed targets and interleaves sources evenly."""

import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from tests.helpers import get_executed_plan, sorted_table_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sorted_rows, prose, split_words
from tillwright.llm.mixing import cyclic_weights, fixed_weights, plan_mix

SOURCES = (
    ["a"] * 2 + ["B"] * 60 + ["c"] * 15 + ["é"] + ["\U0001f600"] * 9 + ["￿", None] * 5
)
ROWS = [(n, prose(n, 1 + n * 7 % 90), "en", name) for n, name in enumerate(SOURCES)]
ROWS += [row for row in EDGE_CASE_ROWS if row[3] != "books"]
BLOCK_WORDS = 16


def expected_targets(rows) -> dict:
    word_counts = Counter()
    for _, text, _, source in rows:
        word_counts[source] += len(split_words(text))
    source_names = sorted(word_counts, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[n % 3] for n, name in enumerate(source_names)}
    capped_targets = {}
    while True:
        scale = Fraction(
            word_counts.total() - sum(capped_targets.values()), sum(weights.values())
        )
        over_cap = [
            name for name in weights if weights[name] * scale > 3 * word_counts[name]
        ]
        if not over_cap:
            return capped_targets | {
                name: weight * scale for name, weight in weights.items()
            }
        for name in over_cap:
            capped_targets[name] = 3 * word_counts[name]
            del weights[name]


@pytest.fixture(scope="module")
def mix(spark):
    return plan_mix(
        documents(spark, ROWS), cyclic_weights((5, 2, 1)), block_words=BLOCK_WORDS
    )


def test_each_source_meets_its_capped_target(mix):
    usage = mix.usage().collect()
    expected = expected_targets(ROWS)
    sampled_words = Counter()
    assert sorted_rows((row.doc.doc_id, row.size) for row in usage) == sorted_rows(
        (row[0], len(split_words(row[1]))) for row in ROWS
    )
    for row in usage:
        assert row.target == pytest.approx(float(expected[row.source]))
        epochs = row.target / (row.source_size or 1)
        assert int(epochs) * row.size <= row.taken <= min(int(epochs) + 1, 3) * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[name] - target) <= 0.5 for name, target in expected.items()
    )


def test_blocks_have_equal_size_and_every_prefix_approximates_target_mix(mix):
    slots = defaultdict(list)
    for piece in mix.pieces.orderBy("slot", "slot_offset").collect():
        assert piece.slot_offset == sum(
            previous.n_words for previous in slots[piece.slot]
        )
        slots[piece.slot].append(piece)
    partial_block_sources = [
        block[0].source
        for block in slots.values()
        if sum(p.n_words for p in block) != BLOCK_WORDS
    ]
    assert len(partial_block_sources) == len(set(partial_block_sources))

    schedule = [block[0].source for block in slots.values()]
    for name, total in Counter(schedule).items():
        deviations = (
            schedule[:n].count(name) - n * total / len(schedule)
            for n in range(len(schedule))
        )
        assert max(map(abs, deviations)) < 4


def test_mix_is_independent_of_row_order_and_avoids_python_udfs(spark, mix):
    reordered_mix = plan_mix(
        documents(spark, ROWS[::-1]), cyclic_weights((5, 2, 1)), block_words=BLOCK_WORDS
    )
    columns = "slot", "slot_offset", "doc.doc_id", "first_word", "n_words"
    assert sorted_table_rows(
        reordered_mix.pieces.select(*columns)
    ) == sorted_table_rows(mix.pieces.select(*columns))
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian", get_executed_plan(reordered_mix.usage())
    )


def test_upsamples_and_downsamples_whole_documents(spark):
    rows = [(n, prose(n, 10), "en", "rare" if n < 2 else "common") for n in range(12)]
    docs = documents(spark, [*rows, EDGE_CASE_ROWS[5]])
    mix = plan_mix(
        docs, fixed_weights({"rare": 1, "common": 1}), budget_share=80 / 90_120
    )
    mixed_df = mix.documents(docs)
    assert mixed_df.columns == docs.columns
    assert sorted(Counter(row.doc_id for row in mixed_df.collect()).values()) == [
        1,
        1,
        1,
        1,
        2,
        2,
    ]


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS[:3]])
def test_empty_or_blank_corpus_has_zero_usage(spark, rows):
    usage = plan_mix(documents(spark, rows), cyclic_weights((5, 2, 1))).usage()
    assert sorted_table_rows(usage.select("target", "taken")) == [(0.0, 0)] * len(rows)
