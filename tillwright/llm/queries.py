"""Jobs that run the corpus operators with production settings on a folder of Parquet tables.

The folder contains `documents` (doc_id, text, lang, source), `pages` (page_id, url, html), `labels`
(doc_id, quality) and `benchmark` (item_id, text). Each job returns one row per document or page.
"""

from __future__ import annotations

import os
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.llm.chunk_dedup import remove_duplicate_chunks
from tillwright.llm.decontamination import flag_contaminated
from tillwright.llm.extraction import extract_articles
from tillwright.llm.jaccard import JaccardSimilarity, cluster_near_duplicates
from tillwright.llm.mixing import MixPlan, cyclic_weights, plan_mix
from tillwright.llm.pseudonyms import pseudonymize
from tillwright.llm.quality import assess_quality
from tillwright.llm.repeats import remove_repeats
from tillwright.llm.secret_scan import BASE_DETECTORS, OPAQUE_DETECTOR, scan_secrets
from tillwright.llm.token_files import read_token_files, write_token_files
from tillwright.session import scratch_folder
from tillwright.sources.inputs import read_input

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER, END_ID = "word_bpe_49k.json", 1
PSEUDONYM_KEY_ENV_VAR = "TILLWRIGHT_PSEUDONYM_KEY"
DEMO_KEY = "public key for trial runs"


def article_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each page, stripping its host's boilerplate."""
    articles = extract_articles(read_input(spark, source, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's word count in the standard mix, along with its source's target."""
    usage = standard_mix(_read_documents(spark, source)).usage()
    return usage.select(
        "doc.doc_id", "size", "source_size", "target", "taken", "source"
    )


def maximal_repeats(spark: SparkSession, source: str) -> DataFrame:
    """Remove repeated substrings of at least 400 bytes and report per-document statistics.

    `n_repeated_words` counts words in repeated passages of over 50 words, whether removed or not.
    """
    return remove_repeats(
        _read_documents(spark, source), min_bytes=400, passage_words=51
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(removed) AS LONG) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "n_repeated_words",
    )


def secret_ownership(spark: SparkSession, source: str) -> DataFrame:
    """Report the secrets detected in each document, with counts by kind and verdict."""

    def count_findings(field: str, value: str) -> Column:
        matches = F.filter("findings", lambda finding: finding[field] == value)
        return F.size(matches).cast("long").alias(f"n_{value}")

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    base_findings = F.filter(
        "findings", lambda finding: finding["kind"] != OPAQUE_DETECTOR.kind
    )
    return scan_secrets(_read_documents(spark, source)).select(
        "doc_id",
        *(count_findings("kind", detector.kind) for detector in BASE_DETECTORS),
        F.sha2(format_spans(base_findings), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
        *(
            count_findings("verdict", verdict)
            for verdict in ("live", "shared", "example", "placeholder")
        ),
    )


def risk_controlled_quality(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality metrics and filter result, calibrating cutoffs per language."""
    assessed = assess_quality(
        _read_documents(spark, source), read_input(spark, source, "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return assessed.select(
        "doc.doc_id", *count_columns, "base_failed", "kept", "broken_rules"
    )


def feistel_pseudonyms(
    spark: SparkSession, source: str, key: str | None = None
) -> DataFrame:
    """Pseudonymize the personal numbers, addresses and dates in each document.

    The key defaults to the `TILLWRIGHT_PSEUDONYM_KEY` environment variable. If neither is set, the
    public demo key is used and a warning is issued, since anyone could reverse those pseudonyms.
    """
    key = key or os.environ.get(PSEUDONYM_KEY_ENV_VAR)
    if not key:
        warnings.warn(
            f"{PSEUDONYM_KEY_ENV_VAR} is not set; anyone can undo these pseudonyms.",
            stacklevel=2,
        )
    pseudonymized = pseudonymize(
        _read_documents(spark, source), (key or DEMO_KEY).encode()
    )
    return pseudonymized.withColumn("n_replaced", F.size("spans").cast("long"))


def spaced_seed_overlaps(spark: SparkSession, source: str) -> DataFrame:
    """Whether each document holds 13 words of a benchmark item, up to three of them replaced."""
    flagged = flag_contaminated(
        _read_documents(spark, source), read_input(spark, source, "benchmark")
    )
    n_items = F.size(F.array_distinct("overlaps.item_id")).cast("long")
    return flagged.select(
        "doc_id", "contaminated", n_items.alias("n_items"), "overlaps"
    )


def gear_chunk_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate chunks across the corpus, keeping the first occurrence of each."""
    return remove_duplicate_chunks(_read_documents(spark, source)).selectExpr(
        "doc_id",
        "text",
        "n_bytes",
        "n_bytes - octet_length(text) AS n_removed",
        "CAST(size(removed) AS LONG) AS n_spans",
    )


def bit_plane_tokens(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write all documents to token files and read them back for verification."""
    return export_tokens(_read_documents(spark, source), target)


def multi_order_jaccard(spark: SparkSession, source: str) -> DataFrame:
    """Cluster near-duplicate documents at 90% Jaccard similarity over three-word shingles."""
    clusters = cluster_near_duplicates(
        _read_documents(spark, source), JaccardSimilarity(words=3, percent=90)
    )
    return clusters.select("doc.doc_id", "n_shingles", "component_id", "class_size")


def standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix with a word budget equal to the size of `docs`.

    Source weights cycle through `SOURCE_WEIGHTS`, and each source is capped at three epochs.
    """
    return plan_mix(
        docs, cyclic_weights(SOURCE_WEIGHTS), budget_share=1.0, max_epochs=3
    )


def export_tokens(
    docs: DataFrame, target: str | None = None, tokenizer_folder: str | None = None
) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum.

    `target` defaults to a new scratch folder, and `tokenizer_folder` defaults to the
    `TOKENIZER_DIR` environment variable.
    """
    target = target or scratch_folder(docs.sparkSession, "tokens")
    tokenizer_path = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    write_token_files(docs, target, tokenizer_path, END_ID, by_word=True)
    tokens = read_token_files(docs.sparkSession, target)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _read_documents(spark: SparkSession, source: str) -> DataFrame:
    return read_input(spark, source, "documents")
