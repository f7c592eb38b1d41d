"""Detect credentials and use corpus-wide ownership to distinguish leaks from copied examples."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.llm.batches import map_batches
from tillwright.llm.frames import (
    DOC_KEY_FIELD,
    KeyCounts,
    select_keyed_text,
    materialize_and_cleanup,
)


class Detector(NamedTuple):
    """A regex detector. `shortest` is the minimum length of the `value` group (or whole match)."""

    kind: str
    pattern: str
    shortest: int


# Matches from these detectors are always reported.
BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"(?P<value>[A-Za-z0-9+/_.=-]+)",
        6,
    ),
    Detector("access", r"AKIA[A-Z0-9]+", 20),
    Detector("hex", r"[0-9a-f]{24,}", 24),
)
# Any long token may be a key. It is reported only if it looks random and is not widely copied.
OPAQUE_DETECTOR = Detector("opaque", r"[A-Za-z0-9+_-]{20,}", 20)
KINDS = [detector.kind for detector in (*BASE_DETECTORS, OPAQUE_DETECTOR)]

# Keywords that mark a value as a placeholder, and the minimum entropy expected of a real secret.
PLACEHOLDER_PATTERN = re.compile(
    "changeme|dummy|example|password|placeholder|redacted|sample|xxxx|your"
)
MIN_ENTROPY_BITS_PER_CHAR = 2.5

_CANDIDATE_TYPE = (
    "struct<start: long, end: long, kind: string, digest: binary, looks_live: boolean>"
)
_SCAN_SCHEMA = f"{DOC_KEY_FIELD}, repository string, owner string, candidates array<{_CANDIDATE_TYPE}>"


def scan_secrets(
    docs: DataFrame,
    repository_col: str = "doc_id",
    owner_col: str = "source",
    *,
    example_owners: int = 3,
    example_repositories: int = 10,
) -> DataFrame:
    """Return each row's `doc_id` and its `findings`, sorted by start and then in `KINDS` order.

    A finding has `start` and `end` offsets in code points, a `kind`, counts of the distinct
    repositories and owners with the same value anywhere in the corpus, and a `verdict`:

    * `example`: the value has at least `example_owners` owners, or has multiple owners and
      appears in at least `example_repositories` repositories.
    * `placeholder`: it has low entropy or contains a keyword such as "example".
    * `shared`: it looks live and has a few owners, for example after a fork.
    * `live`: it looks live and has a single owner.

    Texts are read once. Values leave the task only as SHA-256 digests, and hot keys are handled
    with staged aggregation and a salted join.

    Null or empty text has no findings. Null counts as a distinct owner or repository.
    Duplicate rows each produce an output row but are counted once.
    """
    ownership_cols = F.col(repository_col).cast("string"), F.col(owner_col).cast(
        "string"
    )
    texts = select_keyed_text(
        docs, ownership_cols[0].alias("repository"), ownership_cols[1].alias("owner")
    )
    scanned = map_batches(texts, _scan_batch, _SCAN_SCHEMA)
    scanned = materialize_and_cleanup(
        scanned.withColumn("row", F.monotonically_increasing_id())
    )
    candidates = scanned.select("row", "repository", "owner", F.inline("candidates"))

    n_owners = F.col("n_owners")
    n_repositories = F.col("n_repositories")
    is_example = (n_owners >= example_owners) | (
        (n_owners > 1) & (n_repositories >= example_repositories)
    )
    verdict = (
        F.when(is_example, "example")
        .when(~F.col("looks_live"), "placeholder")
        .when(n_owners > 1, "shared")
        .otherwise("live")
    )
    with_ownership = KeyCounts(_aggregate_ownership(candidates), "digest").join(
        candidates, "row"
    )
    reported = with_ownership.withColumn("verdict", verdict).filter(
        (F.col("kind") != OPAQUE_DETECTOR.kind)
        | F.col("verdict").isin("live", "shared")
    )
    finding = F.struct("start", "end", "kind", "verdict", "n_repositories", "n_owners")
    sortable_finding = F.struct(
        "start", F.array_position(F.lit(KINDS), F.col("kind")), finding.alias("it")
    )
    findings = F.sort_array(F.collect_list(sortable_finding))["it"]
    findings_by_row = reported.groupBy("row").agg(findings.alias("findings"))
    return scanned.join(findings_by_row, "row", "left").select(
        "doc.doc_id", F.coalesce("findings", F.array()).alias("findings")
    )


def _aggregate_ownership(candidates: DataFrame) -> DataFrame:
    """Count the occurrences, distinct repositories and distinct owners of each digest."""
    repository_counts = candidates.groupBy("digest", "owner", "repository").count()
    owner_counts = repository_counts.groupBy("digest", "owner").agg(
        F.sum("count").alias("count"), F.count("*").alias("repositories")
    )
    return owner_counts.groupBy("digest").agg(
        F.sum("count").alias("n_rows"),
        F.sum("repositories").alias("n_repositories"),
        F.count("*").alias("n_owners"),
    )


def _scan_batch(batch: pa.RecordBatch) -> list:
    texts = batch["text"]
    matches_by_row: list[list[tuple]] = [[] for _ in range(len(batch))]
    for detector in (*BASE_DETECTORS, OPAQUE_DETECTOR):
        pattern = re.compile(detector.pattern, re.ASCII)
        group = pattern.groupindex.get("value", 0)
        # Prefilter with Arrow's regex engine, which rules out most texts far faster than `re`.
        has_match = pc.match_substring_regex(texts, detector.pattern)
        for row in np.flatnonzero(has_match.to_numpy(zero_copy_only=False)):
            for match in pattern.finditer(texts[row].as_py()):
                if len(value := match[group]) >= detector.shortest:
                    digest = hashlib.sha256(value.encode()).digest()
                    matches_by_row[row].append(
                        (*match.span(), detector.kind, digest, value)
                    )
    return [
        batch["doc"],
        batch["repository"],
        batch["owner"],
        list(map(_build_candidates, matches_by_row)),
    ]


def _build_candidates(matches: list[tuple]) -> list[tuple]:
    """Convert matches to candidates, replacing each raw value with its `looks_live` flag.

    Opaque tokens are dropped if they do not look random or a base detector already matched them.
    """
    base_digests = {
        digest for _, _, kind, digest, _ in matches if kind != OPAQUE_DETECTOR.kind
    }
    return [
        (start, end, kind, digest, _looks_live(value))
        for start, end, kind, digest, value in matches
        if kind != OPAQUE_DETECTOR.kind
        or (digest not in base_digests and _looks_random(value))
    ]


def _looks_live(value: str) -> bool:
    probabilities = (count / len(value) for count in Counter(value).values())
    entropy = -sum(p * math.log2(p) for p in probabilities)
    return entropy >= MIN_ENTROPY_BITS_PER_CHAR and not PLACEHOLDER_PATTERN.search(
        value.lower()
    )


def _looks_random(value: str) -> bool:
    """Check that uppercase, lowercase and digits all occur and alternate more than in an identifier."""
    has_all_classes = all(
        re.search(char_class, value) for char_class in ("[A-Z]", "[a-z]", "[0-9]")
    )
    return (
        has_all_classes
        and len(re.findall("[A-Z]?[a-z]+|[A-Z]+|[0-9]+", value)) >= len(value) / 3
    )
