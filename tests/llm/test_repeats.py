"""Test repeated-substring detection and removal against a brute-force sliding-window count."""

import random
from collections import Counter, defaultdict

import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents, sorted_rows, prose, split_words
from tillwright.llm.queries import maximal_repeats
from tillwright.llm.repeats import remove_repeats, find_repeat_groups
from tillwright.llm.suffix_arrays import build_lcp_array, lcp_intervals


def brute_force_repeats(rows, width: int) -> list[tuple]:
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    windows = [
        [hash(t[i : i + width]) for i in range(len(t) - width + 1)] for _, t in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = []
    for (doc_id, text), doc_windows in zip(texts, windows, strict=True):
        repeat_offsets = {
            i + n
            for i, window in enumerate(doc_windows)
            if counts[window] > 1
            for n in range(width)
        }
        retained_bytes = bytes(
            byte for i, byte in enumerate(text) if i not in repeat_offsets
        )
        results.append(
            (
                doc_id,
                len(text),
                retained_bytes,
                sum(i - 1 not in repeat_offsets for i in repeat_offsets),
            )
        )
    return sorted_rows(results)


def removed(spark, rows, *options) -> list[tuple]:
    results = remove_repeats(documents(spark, rows), *options).collect()
    return sorted_rows(
        (r.doc_id, r.n_bytes, bytes(r.kept), len(r.removed)) for r in results
    )


def make_repetitive_rows(count: int) -> list[tuple]:
    """Generate periodic texts and mutated substrings of one text over a 3-character alphabet."""
    rng = random.Random(1)
    base = rng.choices("ab\x00", k=300)
    texts = ["a" * 90, "a" * 24, "ab" * 40, "abc" * 9, "é" * 13]
    for _ in range(count):
        segment = base[rng.randrange(150) :][: rng.randrange(200)]
        texts.append(
            "".join(rng.choice("abé") if rng.random() < 0.04 else c for c in segment)
        )
    return list(enumerate(texts))


@pytest.mark.parametrize("bucket_variants", [1_000, 3])
def test_removes_overlapping_repeats_with_and_without_bucket_splitting(
    spark, bucket_variants
):
    rows = make_repetitive_rows(80)
    assert removed(spark, rows, 24, bucket_variants) == brute_force_repeats(rows, 24)


def test_length_threshold_is_exact_and_edge_cases_are_handled(spark):
    passage = prose("passage", 200).encode().decode("ascii", "ignore")
    texts = [
        *(f"1{passage[:400]}1", f"2{passage[:400]}2"),
        *(f"3{passage[400:799]}3", f"4{passage[400:799]}4"),
        *(passage[800:1050], passage[1050:1300], passage[800:1300]),
        *("x" * 400, "y" * 401, "word " * 30_000),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    assert removed(spark, rows) == brute_force_repeats(rows, 400)
    assert removed(spark, []) == []


def test_passages_of_over_50_words_are_counted_even_if_too_short_to_remove(
    spark, tmp_path
):
    over_limit, at_limit = (
        [f"{letter}{n}" for n in range(size)] for letter, size in (("a", 51), ("b", 50))
    )
    texts = [
        *(
            " ".join(["one", *over_limit, "two"]),
            "\n".join(["three", *over_limit, "four"]),
        ),
        *(
            " ".join(["five", *at_limit, "six"]),
            " ".join(["seven", *at_limit, "eight"]),
        ),
    ]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = maximal_repeats(spark, str(tmp_path))[
        "doc_id", "n_removed", "n_repeated_words"
    ]
    assert sorted_rows(result_df.collect()) == [
        (0, 0, 51),
        (1, 0, 51),
        (2, 0, 0),
        (3, 0, 0),
    ]


def test_repeated_word_counts_match_brute_force_without_affecting_text(spark):
    rows = [
        *((doc_id, " ".join(text)) for doc_id, text in make_repetitive_rows(60)),
        *EDGE_CASE_ROWS,
    ]
    words = [tuple(split_words(row[1])) for row in rows]
    windows = [
        [doc_words[i : i + 12] for i in range(len(doc_words) - 11)]
        for doc_words in words
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    expected = [
        (
            row[0],
            len(
                {
                    i + n
                    for i, window in enumerate(doc_windows)
                    if counts[window] > 1
                    for n in range(12)
                }
            ),
        )
        for row, doc_windows in zip(rows, windows, strict=True)
    ]
    actual = remove_repeats(documents(spark, rows), passage_words=12).collect()
    assert sorted_rows((r.doc_id, r.n_repeated_words) for r in actual) == sorted_rows(
        expected
    )
    deduplicated = sorted_rows(
        (r.doc_id, r.n_bytes, bytes(r.kept), len(r.removed)) for r in actual
    )
    assert deduplicated == brute_force_repeats(rows, 400)
    assert remove_repeats(documents(spark, []), passage_words=12).collect() == []


def test_lcp_intervals_find_exactly_the_maximal_repeats():
    text = b"xabcyabcwabcyz mississippi"
    suffix_array = sorted(range(len(text)), key=lambda i: text[i:])
    lcp = build_lcp_array([text[i:] for i in suffix_array])
    repeat_counts = {
        text[suffix_array[start] :][:depth]: stop - start
        for depth, start, stop, left_diverse in lcp_intervals(
            lcp, [text[i - 1] for i in suffix_array]
        )
        if left_diverse and depth
    }
    assert repeat_counts == {
        b"abc": 3,
        b"abcy": 2,
        b"i": 4,
        b"issi": 2,
        b"p": 2,
        b"s": 4,
    }


def test_long_passage_forms_one_group_with_all_occurrences(spark):
    passage = prose("shared", 500)
    rows = [(n, f"{'#' * n}{n}{passage}{n}") for n in range(5)]
    groups = find_repeat_groups(documents(spark, rows)).collect()
    assert len({row.repeat_id for row in groups}) == 1
    assert sorted(row[1:] for row in groups) == [
        (len(passage.encode()), 5, n, n + 1) for n in range(5)
    ]


def test_groups_list_all_occurrences_and_cover_all_repeated_bytes(spark):
    rows = make_repetitive_rows(25)
    texts = {doc_id: text.encode() for doc_id, text in rows}
    groups = defaultdict(list)
    covered_offsets = defaultdict(set)
    for row in find_repeat_groups(documents(spark, rows), 24).collect():
        groups[row.repeat_id, row.n_bytes].append((row.doc_id, row.start))
        covered_offsets[row.doc_id].update(range(row.start, row.start + row.n_bytes))
    for (_, n_bytes), occurrences in groups.items():
        repeat = texts[occurrences[0][0]][occurrences[0][1] :][:n_bytes]
        assert sorted(occurrences) == [
            (doc_id, offset)
            for doc_id, text in texts.items()
            for offset in range(len(text))
            if text.startswith(repeat, offset)
        ]
    for doc_id, n_bytes, retained_bytes, _ in brute_force_repeats(rows, 24):
        assert len(covered_offsets[doc_id]) == n_bytes - len(retained_bytes)
