"""Extract the main text of web pages by wrapper induction."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.llm.batches import slices
from tillwright.llm.frames import materialize_and_cleanup
from tillwright.llm.html_trees import parse_page
from tillwright.llm.wrappers import Wrapper

# Split cohorts that exceed this many HTML characters to bound task memory.
COHORT_CHARS = 8 << 20
MAX_SPLIT_HOSTS = 100_000

_HOST_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_RESULT_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "text": pa.string()}
)


def extract_articles(pages: DataFrame, cohort_pages: int = 64) -> DataFrame:
    """Extract each page's article, mapping (`page_id`, `url`, `html`) to (`page_id`, `url`, `text`).

    Pages from the same host are aligned in cohorts of `cohort_pages` to twice that size, and each
    page contributes to the wrapper used to extract it. Nodes that are constant across a cohort
    are treated as template. The article is the variable region containing the headline and most
    of the prose, excluding elements marked as menus, ads, forms or comments. Character references
    are decoded, whitespace within a block is collapsed, and blocks are joined by a blank line.

    The HTML is shuffled once and parsed once. Large hosts are salted by page hash, so the result
    does not depend on input partitioning.

    Null or empty pages yield empty text. A page with no host, or the only page on its host, is
    extracted using its own markup alone. Duplicate rows are preserved; other columns are ignored.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_PATTERN, 1))
    pages = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        host.alias("host"),
        F.coalesce(F.make_valid_utf8("html"), F.lit("")).alias("text"),
    )
    host_counts = materialize_and_cleanup(pages.groupBy("host").count())
    total_pages = host_counts.agg(F.sum("count")).first()[0] or 0
    # Only hosts with over total_pages / MAX_SPLIT_HOSTS pages are salted, bounding the broadcast.
    n_salts = F.ceil(
        F.col("count") / max(total_pages / MAX_SPLIT_HOSTS, 2 * cohort_pages)
    )
    split_hosts = F.broadcast(
        host_counts.select("host", n_salts.alias("lanes")).filter("lanes > 1")
    )
    salt = F.pmod(F.xxhash64("page_id", "url", "text"), F.coalesce("lanes", F.lit(1)))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in slices(batches) for row in batch.to_pylist())
        for (hostname, _), group in groupby(rows, itemgetter("host", "lane")):
            cohorts = (
                _split_into_cohorts(group, cohort_pages)
                if hostname
                else ([row] for row in group)
            )
            yield from map(_extract_cohort_articles, cohorts)

    return (
        pages.join(split_hosts, "host", "left")
        .select(*pages.columns, salt.alias("lane"))
        .repartition("host", "lane")
        .sortWithinPartitions("host", "lane", "url", "page_id", F.hash("text"))
        .mapInArrow(process_partition, "page_id long, url string, text string")
    )


def _split_into_cohorts(rows: Iterable[dict], cohort_size: int) -> Iterator[list[dict]]:
    """Yield cohorts of consecutive rows, flushing half of each full buffer to avoid a tiny tail."""
    buffer, n_chars = [], 0
    for row in rows:
        buffer.append(row)
        n_chars += len(row["text"])
        if len(buffer) >= 2 * cohort_size or (
            n_chars > COHORT_CHARS and len(buffer) > 3
        ):
            yield buffer[: len(buffer) // 2]
            buffer = buffer[len(buffer) // 2 :]
            n_chars = sum(len(page["text"]) for page in buffer)
    yield buffer


def _extract_cohort_articles(rows: list[dict]) -> pa.RecordBatch:
    pages = [parse_page(row["text"]) for row in rows]
    wrapper = Wrapper(pages)
    texts = ("\n\n".join(wrapper.article(*page)) for page in pages)
    extracted = [row | {"text": text} for row, text in zip(rows, texts, strict=True)]
    return pa.RecordBatch.from_pylist(extracted, _RESULT_SCHEMA)
