"""Detect benchmark contamination in a corpus using spaced seeds, allowing word substitutions.

A mask selects a subset of the words in a short span, so substitutions at the other positions do
not affect its hash (Ma, Tromp and Li, "PatternHunter", 2002). Benchmark and corpus hashes are
joined, and each candidate match is verified by comparing the surrounding words.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.llm.batches import map_batches, flatten_text_bytes
from tillwright.llm.frames import (
    DOC_KEY_FIELD,
    KeyCounts,
    select_keyed_text,
    materialize_and_cleanup,
    exclude_documents,
)
from tillwright.llm.hashing import RANDOM_ODD_TABLE, hash_words
from tillwright.llm.spans import merge_span_rows

# Cap the Bloom filter at 2^22 8-byte blocks. Saturation only adds false positives to the join.
MAX_BLOOM_INDEX_BITS = 22
# Offsets of the 6-bit hash fields that select which bits to set in a block.
_BLOOM_PROBE_SHIFTS = (8, 14, 20, 26)
_SEED_SCHEMA = (
    f"{DOC_KEY_FIELD}, seed long, position int, n_words int, context array<int>"
)


@dataclass(frozen=True)
class SeedFamily:
    """Seed masks that detect every `window`-word match with up to `substitutions` mismatches."""

    masks: tuple[str, ...] = (
        "1111101",
        "101110011",
        "110100111",
        "11010001011",
        "110001001011",
    )
    window: int = 13
    substitutions: int = 3

    def __post_init__(self):
        shifted_masks = [
            {shift + i for i, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(positions.isdisjoint(mismatches) for positions in shifted_masks):
                raise ValueError(f"No mask avoids substitutions at {mismatches}.")
        if self.lead + self.window > 62:
            raise ValueError("The window is too long.")

    @property
    def shortest(self) -> int:
        """The length of the shortest mask."""
        return min(map(len, self.masks))

    @property
    def lead(self) -> int:
        """The maximum number of words that can precede a seed hit in its window."""
        return self.window - self.shortest


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, family: SeedFamily = SeedFamily()
) -> DataFrame:
    """Find the maximal word spans (`start`, `end`) in each `doc` that match a benchmark `item_id`.

    Spans are merged from windows that match a window of the item's `text` within the allowed
    substitutions, with no false negatives. Words are case-insensitive alphanumeric sequences.
    Items shorter than the window must match exactly and in full. Null items and items shorter
    than every mask never match. Duplicate items count once.

    The corpus is scanned once. A size-capped Bloom filter drops most of its hashes before the
    join, so there is no limit on benchmark size.
    """
    items = select_keyed_text(
        benchmark.select(F.col("item_id").alias("doc_id"), "text")
    ).distinct()
    item_seeds = materialize_and_cleanup(
        map_batches(items, partial(_extract_seeds, family=family), _SEED_SCHEMA)
    )
    extract_hits = partial(
        _extract_seeds, family=family, select=_build_bloom_filter(item_seeds)
    )
    hits = materialize_and_cleanup(
        map_batches(select_keyed_text(docs), extract_hits, _SEED_SCHEMA)
    )

    seed_counts = KeyCounts(
        hits.groupBy("seed").agg(F.count("*").alias("n_rows")), "seed"
    )
    item_seeds = item_seeds.join(seed_counts.table, "seed").selectExpr(
        "seed",
        "n_rows",
        "doc.doc_id AS item_id",
        *(f"{name} AS item_{name}" for name in ("position", "n_words", "context")),
    )
    windows = _verified(seed_counts.join(hits, "doc", item_seeds), family)
    return merge_span_rows(windows.distinct(), ["doc", "item_id"])


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, family: SeedFamily = SeedFamily()
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag and the sorted `overlaps` for each row."""
    spans = F.sort_array(F.collect_list(F.struct("start", "end", "item_id")))
    overlaps = (
        find_overlaps(docs, benchmark, family)
        .groupBy("doc")
        .agg(spans.alias("overlaps"))
    )
    return (
        select_keyed_text(docs)
        .join(overlaps, "doc", "left")
        .select(
            "doc.doc_id",
            F.col("overlaps").isNotNull().alias("contaminated"),
            F.coalesce("overlaps", F.array()).alias("overlaps"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, family: SeedFamily = SeedFamily()
) -> DataFrame:
    """Drop documents that overlap the benchmark, preserving all columns."""
    return exclude_documents(docs, find_overlaps(docs, benchmark, family))


def _verified(candidate_pairs: DataFrame, family: SeedFamily) -> DataFrame:
    """Return the span around each hit covered by windows within the substitution limit."""
    lead, window = family.lead, family.window
    match_mask_sql = " + ".join(
        f"IF(context[{i}] = item_context[{i}], {1 << i}L, 0L)"
        for i in range(lead + window)
    )
    compared = candidate_pairs.selectExpr(
        "*",
        f"{match_mask_sql} AS equal",
        f"least(item_n_words, {window}) AS width",
        f"IF(item_n_words < {window}, 0, {family.substitutions}) AS tolerated",
    )
    match_offsets_sql = f"""filter(sequence(0, least({lead}, position, item_position)), back ->
        position - back + width <= n_words AND item_position - back + width <= item_n_words
        AND bit_count(shiftright(equal, {lead} - back) & (shiftleft(1L, width) - 1))
            >= width - tolerated)"""
    return (
        compared.withColumn("backs", F.expr(match_offsets_sql))
        .selectExpr(
            "doc",
            "item_id",
            "position - array_max(backs) AS start",
            "position - array_min(backs) + width AS end",
        )
        .filter("start IS NOT NULL")
    )


def _build_bloom_filter(seeds: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Broadcast a Bloom filter of `seeds` and return a function giving possible match indices."""
    index_bits = min((4 * seeds.count() + 1).bit_length(), MAX_BLOOM_INDEX_BITS)
    mask_sql = " | ".join(
        f"shiftleft(1L, CAST(shiftright(seed, {shift}) & 63 AS INT))"
        for shift in _BLOOM_PROBE_SHIFTS
    )
    block_index = F.shiftrightunsigned("seed", 64 - index_bits).alias("cell")
    block_masks = (
        seeds.groupBy(block_index)
        .agg(F.bit_or(F.expr(mask_sql)).alias("bits"))
        .toArrow()
    )
    blocks = np.zeros(1 << index_bits, np.int64)
    blocks[block_masks["cell"].to_numpy()] = block_masks["bits"].to_numpy()
    broadcast_blocks = seeds.sparkSession.sparkContext.broadcast(blocks.view(np.uint64))

    def probe_filter(hashes: np.ndarray) -> np.ndarray:
        masks = broadcast_blocks.value.take(
            (hashes >> np.uint64(64 - index_bits)).view(np.int64)
        )
        indices = np.flatnonzero(masks != 0)
        for shift in _BLOOM_PROBE_SHIFTS:
            bit = hashes[indices] >> np.uint64(shift) & np.uint64(63)
            indices = indices[masks[indices] >> bit & np.uint64(1) == 1]
        return indices

    return probe_filter


def _extract_seeds(
    batch: pa.RecordBatch, family: SeedFamily, select: Callable | None = None
) -> list:
    data, offsets = flatten_text_bytes(pc.utf8_lower(batch["text"]))
    words, offsets = hash_words(data, offsets, _separators(data))
    if not len(words):
        return []
    padded = np.pad(words, (family.lead, family.window))
    weighted = [
        padded[family.lead + i :][: len(words)] * RANDOM_ODD_TABLE[i]
        for i in range(max(map(len, family.masks)))
    ]
    seeds = []
    for mask in family.masks:
        hashes = sum(weighted[i] for i, bit in enumerate(mask) if bit == "1")
        positions = select(hashes) if select else np.arange(len(words))
        rows = np.searchsorted(offsets, positions, "right") - 1
        in_bounds = positions + len(mask) <= offsets[rows + 1]
        seeds.append(
            (rows[in_bounds], positions[in_bounds], hashes[positions[in_bounds]])
        )

    rows, positions, hashes = map(np.concatenate, zip(*seeds, strict=True))
    width = family.lead + family.window
    contexts = np.lib.stride_tricks.sliding_window_view(padded.astype(np.int32), width)[
        positions
    ]
    return [
        batch["doc"].take(rows),
        hashes.view(np.int64),
        positions - offsets[rows],
        np.diff(offsets)[rows],
        pa.ListArray.from_arrays(np.arange(len(rows) + 1) * width, contexts.ravel()),
    ]


def _separators(data: np.ndarray) -> np.ndarray:
    """Flag separator bytes: ASCII except a-z and 0-9, U+0080 to U+00BF, and U+2000 to U+207F."""
    mask = (
        (data < 128)
        & (data - np.uint8(ord("a")) >= 26)
        & (data - np.uint8(ord("0")) >= 10)
    )
    latin1 = np.flatnonzero(data == 0xC2)
    punctuation = np.flatnonzero(data == 0xE2)
    punctuation = punctuation[data[punctuation + 1] <= 0x81]
    mask[
        np.concatenate(
            [latin1, latin1 + 1, punctuation, punctuation + 1, punctuation + 2]
        )
    ] = True
    return mask
