"""Test quality metrics against a Python reference, and test cutoff calibration."""

import math
from collections import Counter
from fractions import Fraction

import pytest

from tests.helpers import sorted_table_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sorted_rows,
    prose,
    table,
    split_words,
)
from tillwright.llm.quality import (
    POOLED_STRATUM,
    max_allowed_errors,
    assess_quality,
    calibrate_cutoffs,
    drop_low_quality,
    apply_quality_rules,
    compute_quality_metrics,
)
from tillwright.operators.frames import literal_frame
from tillwright.sources.inputs import read_input

LABEL_SCHEMA = "doc_id long, quality int"


def expected_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = len(
        {i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)}
    )
    symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 10 or 100 * repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        repeated,
        failed,
    )


def test_metrics_match_python_reference(spark, small_shop):
    texts = [
        *(
            "a a a a a",
            "a a a a a a",
            "a b c",
            "d e a b c d e",
            "x\n\nx\r\n \n \nx\n#<|>",
        ),
        *(f"1 2 3 4 5 {prose(1, n_words)} 1 2 3 4 5" for n_words in (39, 40)),
        *(prose(2, 9), prose(2, 10)),
    ]
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        *table(small_shop, "documents", "doc_id", "text"),
    ]
    names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    actual = (
        compute_quality_metrics(documents(spark, rows))
        .select("doc.doc_id", *names)
        .collect()
    )
    assert sorted_rows(actual) == sorted_rows(
        (row[0], *expected_counts(row[1])) for row in rows
    )


@pytest.mark.parametrize("trials", [0, 1, 134, 135, 600, 2_500])
def test_binomial_bound_is_exact(trials):
    def binomial_cdf(errors: int) -> Fraction:
        terms = (math.comb(trials, k) * 19 ** (trials - k) for k in range(errors + 1))
        return Fraction(sum(terms), 20**trials)

    max_errors = max_allowed_errors(trials, 0.05, 0.001)
    assert binomial_cdf(max_errors) <= Fraction(1, 1000) < binomial_cdf(max_errors + 1)


def test_rule_applies_only_to_strata_where_it_passes_calibration(spark):
    # Document counts per stratum: good plain text, good symbol-heavy text, bad symbol-heavy text.
    strata = {
        "prose": (400, 0, 30),
        "code": (360, 40, 300),
        "rare": (20, 0, 20),
        None: (300, 0, 5),
    }
    rows, labels = [], [(None, 1), (0, None)]
    for stratum, sizes in strata.items():
        for size, separator, quality in zip(
            sizes, (" ", "### ", "### "), (1, 1, 0), strict=True
        ):
            for _ in range(size):
                labels.append((len(rows), quality))
                rows.append(
                    (len(rows), prose(len(rows), 12).replace(" ", separator), stratum)
                )
    rows.append((-1, rows[-1][1], "unlabelled"))
    metrics_df = compute_quality_metrics(documents(spark, rows))
    calibration = calibrate_cutoffs(
        metrics_df, literal_frame(spark, labels * 2, LABEL_SCHEMA)
    )
    cutoffs_by_stratum = {
        row.tested_as: (row.n_good, row.cutoffs) for row in calibration.collect()
    }
    assert cutoffs_by_stratum == {
        '["prose"]': (400, {"symbols_per_word": 1.0}),
        "[null]": (300, {"symbols_per_word": 1.0}),
        '["code"]': (400, cutoffs_by_stratum['["code"]'][1]),
        POOLED_STRATUM: (20, {}),
    }
    assert "symbols_per_word" not in cutoffs_by_stratum['["code"]'][1]
    rejected = apply_quality_rules(metrics_df, calibration).filter(
        "NOT kept AND stratum NOT LIKE '%code%'"
    )
    assert sorted_table_rows(rejected.groupBy("stratum").count()) == [
        ('["prose"]', 30),
        ("[null]", 5),
    ]


def test_cutoffs_generalize_to_held_out_labels(spark, medium_shop):
    docs, labels = (
        read_input(spark, medium_shop, name) for name in ("documents", "labels")
    )
    assessed = assess_quality(docs, labels.filter("doc_id % 4 > 0")).filter(
        "NOT base_failed"
    )
    held_out = assessed.select("doc.doc_id", "kept").join(
        labels.filter("doc_id % 4 = 0"), "doc_id"
    )
    confusion_matrix = Counter((row.quality, row.kept) for row in held_out.collect())
    assert confusion_matrix[1, False] <= 0.05 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] > 3 * confusion_matrix[0, True]


def test_only_base_rule_applies_without_labels(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    labels = literal_frame(spark, [], LABEL_SCHEMA)
    filtered_df = drop_low_quality(docs, labels)
    assert filtered_df.columns == docs.columns
    assert sorted_rows(row[:4] for row in filtered_df.collect()) == sorted_rows(
        EDGE_CASE_ROWS[5:]
    )
    assert assess_quality(docs.limit(0), labels).count() == 0
