"""Substring deduplication using content-defined chunking.

A rolling gear hash determines chunk boundaries (Xia et al., "FastCDC", ATC 2016). An insertion
therefore affects only nearby chunks, and a passage is split at the same boundaries regardless of
its position.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tillwright.llm.batches import map_batches, flatten_text_bytes
from tillwright.llm.frames import (
    DOC_KEY_FIELD,
    KeyCounts,
    select_keyed_text,
    materialize_and_cleanup,
)
from tillwright.llm.hashing import RANDOM_ODD_TABLE
from tillwright.llm.spans import Span, remove_spans, merged

# With 96 bits, the probability of a collision among 10^12 chunks is 1 in 100,000.
DIGEST_BYTES = 12
GEAR_BITS = 16
GEAR_TABLE = (RANDOM_ODD_TABLE >> np.uint64(64 - GEAR_BITS)).astype(np.uint16)

_MAX_DOC_ID = (1 << 63) - 1
_CHUNK_SCHEMA = f"{DOC_KEY_FIELD}, start int, length int, digest binary, again boolean"


@dataclass(frozen=True)
class Chunker:
    """Split text at UTF-8 character boundaries where the top `mask_bits` gear hash bits are 0.

    Chunks average about `min_bytes` + 2^`mask_bits` bytes and are capped at `max_bytes`.
    """

    min_bytes: int = 16
    mask_bits: int = 5
    max_bytes: int = 256

    def borders(
        self, data: np.ndarray, text_offsets: np.ndarray
    ) -> Iterator[list[int]]:
        """For each text in `data`, yield its chunk start offsets followed by its end offset."""
        hashes, shift = GEAR_TABLE.take(data), 1
        while shift < GEAR_BITS:
            # The recurrence h = (h << 1) + GEAR_TABLE[byte], unrolled by doubling.
            hashes[shift:] += hashes[:-shift] << np.uint16(shift)
            shift *= 2
        is_continuation_byte = np.append(data & 0xC0 == 0x80, False)
        hits = np.flatnonzero(hashes < 1 << (GEAR_BITS - self.mask_bits)) + 1
        hits = hits[~is_continuation_byte[hits]]
        # A shorter chunk would end where the hash still depends on bytes before the chunk.
        min_length = max(self.min_bytes, GEAR_BITS)

        hit_offsets = np.searchsorted(hits, text_offsets).tolist()
        hits = hits.tolist()
        for i, (start, end) in enumerate(pairwise(text_offsets.tolist())):
            cuts = [last_cut := start]
            for hit in (*hits[hit_offsets[i] : hit_offsets[i + 1]], end):
                while hit - last_cut > self.max_bytes:
                    last_cut += self.max_bytes
                    while is_continuation_byte[last_cut]:
                        last_cut -= 1
                    cuts.append(last_cut)
                if hit - last_cut >= min_length or hit == end > last_cut:
                    cuts.append(last_cut := hit)
            yield cuts


def chunks(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Return one row per chunk with `doc`, `start`, `length`, `digest` and `again`.

    `again` is true if the same chunk occurs earlier in the document.
    """
    return map_batches(
        select_keyed_text(docs), partial(_chunk_batch, chunker=chunker), _CHUNK_SCHEMA
    )


def remove_duplicate_chunks(
    docs: DataFrame, chunker: Chunker = Chunker(), min_copied_bytes: int = 64
) -> DataFrame:
    """Deduplicate chunks, keeping the first occurrence by `doc_id` and position.

    Returns `doc_id`, `n_bytes`, the remaining `text` and the `removed` byte spans for each row.
    Common phrases cause short chunks to match by chance, so a run of duplicate chunks is removed
    only if at least `min_copied_bytes` consecutive bytes come from a single document. Grouping
    uses only digests, with partial aggregation, and frequent digests are salted to avoid skew.

    Null text is treated as empty and null IDs rank last. Rows with the same ID have equal rank,
    so they are not deduplicated against each other.
    """
    rank = F.coalesce("doc.doc_id", F.lit(_MAX_DOC_ID))
    counts = chunks(docs, chunker).groupBy("digest")
    counts = counts.agg(F.count("*").alias("n_rows"), F.min(rank).alias("owner"))
    duplicate_counts = KeyCounts(counts.filter("n_rows > 1"), "digest")
    duplicates = duplicate_counts.join(chunks(docs, chunker), "doc").filter(
        F.col("again") | (rank != F.col("owner"))
    )
    spans = materialize_and_cleanup(
        duplicates.selectExpr("doc", "start", "start + length AS end", "owner")
    )
    deduped = remove_spans(
        select_keyed_text(docs),
        spans,
        partial(_find_duplicate_runs, least=min_copied_bytes),
    )
    return deduped.select(
        "doc_id", "n_bytes", F.col("kept").cast("string").alias("text"), "removed"
    )


def _chunk_batch(batch: pa.RecordBatch, chunker: Chunker) -> list:
    data, text_offsets = flatten_text_bytes(batch["text"])
    content = data.tobytes()
    counts = []
    starts = []
    digests = []
    is_duplicate = []
    for cuts in chunker.borders(data, text_offsets):
        doc_digests = [
            xxh3_128_digest(content[start:end])[:DIGEST_BYTES]
            for start, end in pairwise(cuts)
        ]
        first_seen: dict[bytes, int] = {}
        is_duplicate += [
            first_seen.setdefault(digest, i) != i
            for i, digest in enumerate(doc_digests)
        ]
        counts.append(len(doc_digests))
        starts += cuts[:-1]
        digests += doc_digests
    rows = np.repeat(np.arange(len(batch)), counts)
    starts = np.array(starts, np.int64)
    lengths = np.diff(starts, append=len(data))
    return [
        batch["doc"].take(rows),
        starts - text_offsets[rows],
        lengths,
        digests,
        is_duplicate,
    ]


def _find_duplicate_runs(
    marks: Iterable[tuple[int, int, int]], least: int
) -> list[Span]:
    """Return runs of duplicate chunks with `least` or more consecutive bytes from one source."""
    marks = sorted(marks)
    source_spans = (
        span
        for _, source_chunks in groupby(marks, itemgetter(2))
        for span in merged(chunk[:2] for chunk in source_chunks)
    )
    match_starts = [start for start, end in source_spans if end - start >= least]
    runs = merged(chunk[:2] for chunk in marks)
    return [
        run
        for run in runs
        if bisect_left(match_starts, run[0]) < bisect_left(match_starts, run[1])
    ]
