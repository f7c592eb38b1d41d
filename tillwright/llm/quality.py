"""Quality filters with cutoffs calibrated to bound the false rejection rate.

Cutoff selection follows "Learn then Test" (Angelopoulos et al., 2021). Each combination of cutoffs
is a hypothesis, evaluated with an exact binomial test on a stratum's documents labelled as good.
The significance level is Bonferroni-corrected across all combinations and strata, so the bound
holds for all passing combinations simultaneously and the best can be selected on the same labels.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.llm.batches import map_batches, map_rows, flatten_text_bytes
from tillwright.llm.frames import (
    DOC_KEY_FIELD,
    select_keyed_text,
    materialize_and_cleanup,
    exclude_documents,
)
from tillwright.llm.hashing import (
    GOLDEN_GAMMA,
    is_space,
    position_text_indices,
    hash_windows,
    hash_words,
)
from tillwright.operators.joins import lookup_join


class QualityRule(NamedTuple):
    """Rejects documents whose SQL `score` exceeds a cutoff. `cutoffs` run from loosest to strictest."""

    name: str
    score: str
    cutoffs: tuple[float, ...]


RULES = (
    QualityRule("symbols_per_word", "try_divide(n_symbols, n_words)", (1.0, 0.3, 0.1)),
    QualityRule(
        "duplicate_line_share", "try_divide(n_dup_lines, n_lines)", (0.7, 0.5, 0.3)
    ),
    QualityRule("capital_share", "try_divide(n_capitals, word_chars)", (0.6, 0.4, 0.2)),
    QualityRule(
        "doubled_word_share", "try_divide(n_doubled_words, n_words)", (0.5, 0.3, 0.15)
    ),
    QualityRule(
        "mean_word_length", "try_divide(word_chars, n_words)", (20.0, 14.0, 10.0)
    ),
)
BASE_FAILURE_CONDITION = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"
SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 5
POOLED_STRATUM = "pool of small strata"

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_repeat_words",
    "n_doubled_words",
    "n_lines",
    "n_dup_lines",
)
_CALIBRATION_SCHEMA = (
    "tested_as string, cutoffs map<string, double>, "
    "n_good long, good_rejected long, good_allowed long, n_bad long, bad_rejected long"
)


def compute_quality_metrics(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Return `doc`, the JSON-encoded `stratum`, `COUNT_COLUMNS` and `base_failed` for each row.

    Metrics cover the full text. Words are delimited by ASCII whitespace. Only non-blank lines are
    counted, and a line is a duplicate if it equals an earlier one. Repeat words belong to a 5-gram
    that occurs at least twice in the text, and a doubled word equals the preceding word. Null or
    empty text has zero counts and fails the base rule.
    """
    stratum_json = F.to_json(F.array(F.col(stratum).cast("string"))).alias("stratum")
    schema = ", ".join(
        [DOC_KEY_FIELD, "stratum string", *(f"{name} long" for name in COUNT_COLUMNS)]
    )
    metrics = map_batches(select_keyed_text(docs, stratum_json), _count_batch, schema)
    return metrics.withColumn("base_failed", F.expr(BASE_FAILURE_CONDITION))


def calibrate_cutoffs(
    metrics: DataFrame,
    labels: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    risk: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Calibrate `cutoffs` for each `stratum` using all `labels` (`doc_id`, `quality` 1 or 0).

    With probability `confidence`, in all strata simultaneously, the combined rules reject at most
    a fraction `risk` of the good documents that pass the base rule. This assumes the labelled
    documents are a random sample. Among the combinations that meet this bound, the one with the
    fewest errors on the labels is selected, with ties going to the loosest. Strata with too few
    labels to reach significance are pooled, and the guarantee applies to the pool as a whole. If
    no combination passes the test, no cutoffs are applied.

    Label rows containing nulls are ignored. A document is good if any of its labels is 1.
    """
    doc_labels = labels.filter("quality IS NOT NULL").groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max(F.col("quality").cast("int") == 1).alias("good"))
    scored = metrics.filter("NOT base_failed").select(
        "doc.doc_id", "stratum", _count_passed_cutoffs(rules)
    )
    cells = scored.join(doc_labels, "doc_id").distinct().groupBy("stratum", "leeway")
    cells = materialize_and_cleanup(
        cells.agg(*_label_counts(F.count_if, F.col("good"), ~F.col("good")))
    )

    strata = cells.groupBy("stratum").agg(F.sum("good").alias("n_good"))
    alpha = (1 - confidence) / math.prod(len(rule.cutoffs) + 1 for rule in rules)
    alpha /= 1 + strata.filter(F.col("n_good") >= math.log(alpha, 1 - risk)).count()
    has_enough_labels = F.col("n_good") >= math.log(alpha, 1 - risk)
    tested_as = F.when(has_enough_labels, F.col("stratum")).otherwise(POOLED_STRATUM)
    strata = strata.select("stratum", tested_as.alias("tested_as"))

    # Each histogram has at most one cell per cutoff combination, regardless of the label count.
    histograms = (
        cells.join(strata, "stratum")
        .groupBy("tested_as", "leeway")
        .agg(*_label_counts(F.sum, F.col("good"), F.col("bad")))
        .groupBy("tested_as")
        .agg(F.collect_list(F.struct("leeway", "good", "bad")).alias("cells"))
    )
    selected_cutoffs = map_rows(
        histograms,
        lambda name, cells: [(name, *_select_cutoffs(cells, rules, risk, alpha))],
        _CALIBRATION_SCHEMA,
    )
    return materialize_and_cleanup(
        lookup_join(strata, selected_cutoffs, "tested_as", "inner", salt_by="stratum")
    )


def apply_quality_rules(
    metrics: DataFrame, calibration: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Add the `broken_rules` and `kept` columns. Uncalibrated strata use only the base rule."""
    cutoffs = calibration.select("stratum", "cutoffs")
    joined = lookup_join(metrics, cutoffs, "stratum", salt_by="doc", find_hot_keys=True)
    violations = F.array(
        *(
            F.when(F.expr(rule.score) > F.col("cutoffs")[rule.name], rule.name)
            for rule in rules
        )
    )
    joined = joined.withColumn("broken_rules", F.array_compact(violations)).drop(
        "cutoffs"
    )
    return joined.withColumn(
        "kept", F.expr("NOT base_failed AND size(broken_rules) = 0")
    )


def assess_quality(
    docs: DataFrame, labels: DataFrame, stratum: str = "lang"
) -> DataFrame:
    """Compute metrics, calibrate cutoffs on the labelled documents, and apply them to every row."""
    metrics = materialize_and_cleanup(compute_quality_metrics(docs, stratum))
    return apply_quality_rules(metrics, calibrate_cutoffs(metrics, labels))


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, stratum: str = "lang"
) -> DataFrame:
    """Return the rows of `docs` that pass `assess_quality`, preserving all columns."""
    return exclude_documents(
        docs, assess_quality(docs, labels, stratum).filter("NOT kept")
    )


def max_allowed_errors(trials: int, risk: float, alpha: float) -> int:
    """Return the largest k with P(Binomial(trials, risk) <= k) <= alpha, or -1 if none exists."""
    mean = trials * risk
    # Probabilities more than 40 standard deviations below the mean underflow a double.
    k = max(0, int(mean - 40 * math.sqrt(mean)))
    cdf = 0.0
    while k <= trials:
        log_comb = (
            math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1)
        )
        cdf += math.exp(
            log_comb + k * math.log(risk) + (trials - k) * math.log1p(-risk)
        )
        if cdf > alpha:
            break
        k += 1
    return k - 1


def _label_counts(agg_fn, good, bad) -> tuple:
    return agg_fn(good).alias("good"), agg_fn(bad).alias("bad")


def _count_passed_cutoffs(rules: Sequence[QualityRule]):
    """Build an array column with the number of cutoffs a document passes for each rule."""
    pass_counts = (
        sum(
            F.when(F.expr(rule.score) > cutoff, 0).otherwise(1)
            for cutoff in rule.cutoffs
        )
        for rule in rules
    )
    return F.array(*pass_counts).alias("leeway")


def _select_cutoffs(
    cells: list[dict], rules: Sequence[QualityRule], risk: float, alpha: float
) -> tuple:
    """Grid-search the cutoffs. On each rule's axis, 0 disables it and i applies its i-th cutoff."""
    shape = [len(rule.cutoffs) + 1 for rule in rules]

    def count_rejections(label: str) -> tuple[int, np.ndarray]:
        pass_counts = np.zeros(shape, np.int64)
        for cell in cells:
            pass_counts[
                tuple(slice(n_passed + 1) for n_passed in cell["leeway"])
            ] += cell[label]
        return pass_counts.flat[0], pass_counts.flat[0] - pass_counts

    (n_good, good_rejected), (n_bad, bad_rejected) = count_rejections(
        "good"
    ), count_rejections("bad")
    max_errors = max_allowed_errors(n_good, risk, alpha)
    feasible = map(tuple, np.argwhere(good_rejected <= max_errors))
    best = min(
        feasible,
        key=lambda idx: (good_rejected[idx] - bad_rejected[idx], sum(idx)),
        default=(0,) * len(rules),
    )
    cutoffs = {
        rule.name: rule.cutoffs[i - 1] for rule, i in zip(rules, best, strict=True) if i
    }
    return cutoffs, n_good, good_rejected[best], max_errors, n_bad, bad_rejected[best]


def _count_batch(batch: pa.RecordBatch) -> list:
    data, text_offsets = flatten_text_bytes(batch["text"])
    space_mask = is_space(data)
    word_hashes, word_offsets = hash_words(data, text_offsets, space_mask)
    # Salt each hash with its text index so that words only match within the same text.
    word_hashes += position_text_indices(word_offsets).view(np.uint64) * GOLDEN_GAMMA

    def count_per_text(
        mask: np.ndarray, offsets: np.ndarray = text_offsets
    ) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))

    texts = batch["text"].cast(pa.large_binary()).to_pylist()
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    return [
        batch["doc"],
        batch["stratum"],
        np.diff(word_offsets),
        np.diff(text_offsets) - count_per_text(space_mask | (data & 0xC0 == 0x80)),
        count_per_text(np.isin(np.arange(256), list(SYMBOLS)).take(data)),
        count_per_text(data - np.uint8(ord("A")) < 26),
        count_per_text(_in_repeated_window(word_hashes), word_offsets),
        count_per_text(word_hashes[1:] == word_hashes[:-1], word_offsets),
        [len(lines) for lines in lines_per_text],
        [len(lines) - len(set(lines)) for lines in lines_per_text],
    ]


def _in_repeated_window(word_hashes: np.ndarray) -> np.ndarray:
    window_hashes = hash_windows(word_hashes, REPEAT_WORDS)
    sorted_hashes = np.sort(window_hashes)
    duplicates = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    repeat_mask = np.zeros(len(word_hashes), bool)
    if len(duplicates):
        is_repeated = (
            duplicates.take(np.searchsorted(duplicates, window_hashes), mode="clip")
            == window_hashes
        )
        for shift in range(REPEAT_WORDS):
            repeat_mask[shift : shift + len(window_hashes)] |= is_repeated
    return repeat_mask
