"""Tests for spaced-seed decontamination against a brute-force comparison of all window pairs."""

import random
import re

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sorted_rows,
    prose,
    with_conflicting_columns,
)
from tillwright.llm.decontamination import (
    SeedFamily,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from tillwright.llm.spans import merged
from tillwright.operators.frames import literal_frame


def benchmark(spark, items):
    return with_conflicting_columns(
        literal_frame(spark, items, "item_id long, text string")
    )


def brute_force_overlaps(doc_text: str, item_text: str) -> list[tuple]:
    doc_words, item_words = (
        re.findall(r"[^\W_]+", text.lower()) for text in (doc_text, item_text)
    )
    width, max_mismatches = (13, 3) if len(item_words) >= 13 else (len(item_words), 0)
    return merged(
        (i, i + width)
        for i in range(len(doc_words) - width + 1)
        for j in range(len(item_words) - width + 1)
        if width >= 7
        and sum(doc_words[i + n] != item_words[j + n] for n in range(width))
        <= max_mismatches
    )


def test_finds_all_windows_with_up_to_three_substitutions(spark):
    rng = random.Random(3)
    items = list(
        enumerate(prose(("item", size), size) for size in (6, 7, 12, 13, 14, 25, 40))
    )
    rows = []
    for doc_id in range(250):
        substitution_rate = rng.choice([0, 0.1, 0.25, 0.4])
        words = rng.choice(items)[1].split()[rng.choice([0, 0, 2]) :]
        words = [
            "other" if rng.random() < substitution_rate else word for word in words
        ]
        passage = rng.choice([" ", ",\n", "”  "]).join(words).replace("a", "A")
        rows.append(
            (
                doc_id,
                f"{prose(doc_id, doc_id % 5)} {passage} {prose(-doc_id, doc_id % 3)}",
            )
        )
    expected = [
        (doc_id, item_id, *span)
        for doc_id, doc_text in rows
        for item_id, item_text in items
        for span in brute_force_overlaps(doc_text, item_text)
    ]
    actual = find_overlaps(documents(spark, rows), benchmark(spark, items))
    assert len(expected) > 60
    assert sorted_rows(
        actual.select("doc.doc_id", "item_id", "start", "end").collect()
    ) == sorted_rows(expected)


def test_rejects_lossy_seed_family():
    with pytest.raises(ValueError, match="No mask"):
        SeedFamily(masks=("1111111",))


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    tail = " ".join(EDGE_CASE_ROWS[5][1].split()[-20:])
    items = [
        (1, tail),
        (1, tail),
        (None, EDGE_CASE_ROWS[6][1]),
        (2, None),
        (3, ""),
        (4, EDGE_CASE_ROWS[8][1]),
    ]
    docs = documents(spark, EDGE_CASE_ROWS)
    benchmark_df = benchmark(spark, items)
    flagged = flag_contaminated(docs, benchmark_df).collect()
    assert len(flagged) == len(EDGE_CASE_ROWS)
    assert sorted_rows(
        (row.doc_id, *span) for row in flagged for span in row.overlaps
    ) == [
        (9006, 89_980, 90_000, 1),
        *[(9007, 0, 90, None)] * 2,
        (9008, 0, 90, 4),
    ]
    clean_df = drop_contaminated(docs, benchmark_df)
    assert clean_df.columns == docs.columns
    assert sorted_rows(row[:4] for row in clean_df.collect()) == sorted_rows(
        EDGE_CASE_ROWS[:5] + EDGE_CASE_ROWS[9:]
    )


def test_handles_empty_inputs(spark):
    docs = documents(spark, EDGE_CASE_ROWS[6:])
    benchmark_df = benchmark(spark, [(1, prose(1, 20))])
    assert flag_contaminated(docs.limit(0), benchmark_df).count() == 0
    assert drop_contaminated(docs, benchmark_df.limit(0)).count() == docs.count()
