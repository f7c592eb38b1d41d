"""Turn raw documents into token files: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
`labels` and `benchmark` tables. All but the last return input rows with the schema unchanged.

The first stage drops null and empty texts, and the second drops duplicate rows. Rows with a null
id, language or source are processed like any other, and empty input yields empty output throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwright.llm.decontamination import drop_contaminated
from tillwright.llm.frames import materialize_and_cleanup
from tillwright.llm.jaccard import JaccardSimilarity, drop_near_duplicates
from tillwright.llm.quality import drop_low_quality
from tillwright.llm.queries import export_tokens, standard_mix
from tillwright.sources.inputs import read_input


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rule or the thresholds calibrated on `labels`."""
    return drop_low_quality(docs, read_input(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs, JaccardSimilarity(words=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that overlap a benchmark item."""
    return drop_contaminated(docs, read_input(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents so that each source meets its target."""
    return standard_mix(docs).documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files to the shared directory and return each row's offset and checksum."""
    return export_tokens(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each result as Parquet to the shared directory."""
    docs = read_input(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_cleanup(stage(spark, docs, sf_dir))
    return docs
