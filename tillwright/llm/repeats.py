"""Find and remove long repeated substrings using a suffix array partitioned by content.

1. Each window of `min_bytes` bytes is anchored at its minimizer. Identical windows have the same
   anchor at the same offset. Consecutive windows that share an anchor form a *segment*.
2. Segments are grouped by anchor into *buckets*, where identical ones are deduplicated into one
   *variant*. So far only hashes are shuffled. Text is fetched for buckets with multiple variants.
3. Buckets with too many variants are split on progressively longer keys, preserving every window.
4. A stack-based traversal of each bucket's enhanced suffix array yields its maximal repeats.

Word-level repeats use the same pipeline, with each word encoded as its hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tillwright.llm.batches import map_batches, map_rows, flatten_text_bytes
from tillwright.llm.frames import (
    DOC_KEY_FIELD,
    KeyCounts,
    prepare_hash_join_side,
    select_keyed_text,
    materialize_and_cleanup,
)
from tillwright.llm.hashing import (
    GOLDEN_GAMMA,
    RANDOM_ODD_TABLE,
    is_space,
    hash_windows,
    hash_words,
)
from tillwright.llm.spans import remove_spans, merge_span_rows, merged
from tillwright.llm.suffix_arrays import find_maximal_repeats

MAX_BUCKET_VARIANTS = 1_000
# Windows per part at each successive level of splitting an oversized bucket's segments.
_PART_WINDOWS = (64, 8, 1)
_BLOCK_BYTES = 1 << 15
_WORD_BYTES = 8

_SEGMENT_SCHEMA = f"{DOC_KEY_FIELD}, bucket long, variant binary, start long, length int, lead int, times int"
_PART_SCHEMA = "parent binary, shift int, n_copies long, bucket long, variant binary, lead int, text binary"
_MATCH_SCHEMA = "variant binary, repeat binary, offset int, n_bytes int"
_VARIANT_COLUMNS = ("variant", "n_copies", "lead", "text")

RepeatReporter = Callable[..., Iterator[tuple]]


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    max_variants: int = MAX_BUCKET_VARIANTS,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove all occurrences of every repeated substring of at least `min_bytes` UTF-8 bytes.

    Returns `doc_id`, `n_bytes`, the `kept` bytes and the maximal `removed` spans for each row.
    Spans may split a multi-byte character. Occurrences may overlap or be in the same document, but
    never cross document boundaries. Nothing is removed from null or short texts. Duplicate rows
    count as repeats of each other.

    If `passage_words` is set, `n_repeated_words` counts the input words in repeated passages of at
    least that many words, ignoring whitespace. This reveals duplicates too short to be removed.
    """
    texts = texts_with_counts = select_keyed_text(docs)
    if passage_words:
        counts = prepare_hash_join_side(
            _count_repeated_words(texts, passage_words, max_variants)
        )
        texts_with_counts = texts.join(counts, "doc", "left").na.fill(
            0, "n_repeated_words"
        )
    return remove_spans(
        texts_with_counts, _find_repeated_spans(texts, min_bytes, max_variants)
    )


def find_repeat_groups(
    docs: DataFrame, min_bytes: int = 400, max_variants: int = MAX_BUCKET_VARIANTS
) -> DataFrame:
    """Return one row per repeat occurrence: `repeat_id`, `n_bytes`, `n_places`, `doc_id`, `start`.

    Each group lists all occurrences of its substring, and together the groups cover the spans that
    `remove_repeats` removes. If part of a repeat also occurs elsewhere, that part forms its own
    group, and the longer repeat may be reported as the fragments on either side of it.
    """
    matches = _find_occurrences(
        select_keyed_text(docs), _emit_repeat_members, min_bytes, max_variants
    )
    starts = F.expr("explode(sequence(start, start + (times - 1) * stride, stride))")
    occurrences = materialize_and_cleanup(
        matches.select("repeat", "n_bytes", "doc", starts.alias("start"))
    )
    first_occurrence = F.min(F.struct("doc", "start")).alias("first")
    fragments = KeyCounts(
        occurrences.groupBy("repeat").agg(first_occurrence, _row_count()), "repeat"
    )
    occurrences = materialize_and_cleanup(fragments.join(occurrences, "doc"))

    # Fragments of the same repeat occur in the same documents at the same relative offsets.
    relative_offset = F.col("start") - F.col("first.start")
    layout_hash = F.sum(F.xxhash64("doc", relative_offset).cast("decimal(20)")).alias(
        "layout"
    )
    spans = (
        occurrences.groupBy("repeat", "n_bytes", "first")
        .agg(layout_hash)
        .selectExpr("repeat", "layout", "first.*", "first.start + n_bytes AS end")
    )
    first_fragment = F.min(F.struct("start", "repeat"))["repeat"].alias("repeat")
    merged_repeats = merge_span_rows(
        spans, ["layout", "doc"], first_fragment
    ).selectExpr("repeat", "end - start AS n_bytes")
    groups = merged_repeats.join(fragments.table.select("repeat", "n_rows"), "repeat")
    return fragments.join(
        occurrences.select("repeat", "doc", "start"), "doc", groups
    ).selectExpr(
        "hex(repeat) AS repeat_id",
        "n_bytes",
        "n_rows AS n_places",
        "doc.doc_id",
        "start",
    )


def _row_count() -> Column:
    return F.count("*").alias("n_rows")


def _find_repeated_spans(
    texts: DataFrame, min_bytes: int, max_variants: int
) -> DataFrame:
    """Return possibly overlapping byte spans that cover the repeats in each document."""
    matches = _find_occurrences(texts, _emit_covered_spans, min_bytes, max_variants)
    return matches.selectExpr(
        "doc", "start", "start + n_bytes + (times - 1) * stride AS end"
    )


def _count_repeated_words(
    texts: DataFrame, min_words: int, max_variants: int
) -> DataFrame:
    """Count the words in repeated passages per document, omitting documents that have none."""
    encoded = map_batches(
        texts, _encode_as_word_hashes, f"{DOC_KEY_FIELD}, text binary"
    )
    # Trim to word boundaries, as a match may extend into a differing word's hash on either side.
    word_spans = _find_repeated_spans(
        encoded, min_words * _WORD_BYTES, max_variants
    ).selectExpr(
        "doc",
        f"(start + {_WORD_BYTES - 1}) div {_WORD_BYTES} AS start",
        f"end div {_WORD_BYTES} AS end",
    )
    passages = merge_span_rows(word_spans.distinct(), ["doc"])
    return passages.groupBy("doc").agg(F.expr("sum(end - start) AS n_repeated_words"))


def _encode_as_word_hashes(batch: pa.RecordBatch) -> list:
    data, text_offsets = flatten_text_bytes(batch["text"])
    hashes, word_offsets = hash_words(data, text_offsets, is_space(data))
    return [
        batch["doc"],
        [doc_hashes.tobytes() for doc_hashes in np.split(hashes, word_offsets[1:-1])],
    ]


def _find_occurrences(
    texts: DataFrame, reporter: RepeatReporter, min_bytes: int, max_variants: int
) -> DataFrame:
    """Run `reporter` on the buckets and map each match to its `start` in the source documents.

    In periodic text, one row represents `times` identical segments spaced `stride` bytes apart.
    """
    segments = materialize_and_cleanup(
        map_batches(
            texts, partial(_extract_segments, min_bytes=min_bytes), _SEGMENT_SCHEMA
        )
    )
    bucket_sizes = segments.groupBy("bucket").agg(F.sum("times").alias("n_rows"))
    candidate_buckets = KeyCounts(bucket_sizes.filter("n_rows > 1"), "bucket")
    segments = materialize_and_cleanup(
        candidate_buckets.join(segments, "doc").withColumnRenamed(
            "n_rows", "bucket_size"
        )
    )

    variants = segments.groupBy(
        "bucket", "bucket_size", "variant", "length", "lead"
    ).agg(
        F.sum("times").alias("n_rows"), F.min(F.struct("doc", "start")).alias("first")
    )
    variants = KeyCounts(variants, "variant")
    # In a single-variant bucket the entire segment repeats, so there is no need to fetch its text.
    is_only_variant = F.col("n_rows") == F.col("bucket_size")
    full_matches = variants.table.filter(is_only_variant).selectExpr(
        "variant", "variant AS repeat", "0 AS offset", "length AS n_bytes"
    )
    variants_to_scan = _with_variant_text(
        variants.table.filter(~is_only_variant), texts
    )
    matches = _scan(variants_to_scan, reporter, min_bytes, max_variants, _PART_WINDOWS)
    return variants.join(segments, "doc", matches.unionByName(full_matches)).selectExpr(
        "doc",
        "repeat",
        "start + offset AS start",
        "n_bytes",
        "times",
        f"length - {min_bytes - 1}L AS stride",
    )


def _with_variant_text(variants: DataFrame, texts: DataFrame) -> DataFrame:
    """Extract each variant's text from the first document that contains it."""
    request = F.struct("bucket", "variant", "n_rows", "lead", "first.start", "length")
    requests = variants.groupBy(F.col("first.doc").alias("doc")).agg(
        F.collect_list(request).alias("wanted")
    )
    extract_expr = """inline(transform(wanted, v -> struct(
        v.bucket, v.variant, v.n_rows AS n_copies, v.lead,
        substring(bytes, CAST(v.start + 1 AS INT), v.length) AS text)))"""
    documents = texts.select("doc", F.col("text").cast("binary").alias("bytes"))
    return materialize_and_cleanup(
        documents.join(requests, "doc").selectExpr(extract_expr)
    )


def _scan(
    variants: DataFrame,
    reporter: RepeatReporter,
    min_bytes: int,
    max_variants: int,
    part_windows: Sequence[int],
) -> DataFrame:
    """Scan buckets for repeats, recursively splitting those larger than `max_variants`."""
    bucket_sizes = KeyCounts(variants.groupBy("bucket").agg(_row_count()), "bucket")
    if bucket_sizes.most <= max_variants or not part_windows:
        return _scan_buckets(variants, reporter, min_bytes)

    with_sizes = bucket_sizes.join(variants, "variant")
    matches = _scan_buckets(
        with_sizes.filter(F.col("n_rows") <= max_variants), reporter, min_bytes
    )
    split = partial(_split_segment, min_bytes=min_bytes, windows=part_windows[0])
    parts = materialize_and_cleanup(
        map_rows(
            with_sizes.filter(F.col("n_rows") > max_variants).select(*_VARIANT_COLUMNS),
            split,
            _PART_SCHEMA,
        )
    )
    distinct_parts = parts.groupBy("bucket", "variant", "lead", "text").agg(
        F.sum("n_copies").alias("n_copies"), _row_count()
    )
    distinct_parts = KeyCounts(distinct_parts, "variant")
    part_matches = _scan(
        distinct_parts.table.drop("n_rows"),
        reporter,
        min_bytes,
        max_variants,
        part_windows[1:],
    )
    parent_matches = distinct_parts.join(
        parts.select("parent", "shift", "variant"), "parent", part_matches
    )
    return matches.unionByName(
        parent_matches.selectExpr(
            "parent AS variant", "repeat", "shift + offset AS offset", "n_bytes"
        )
    )


def _scan_buckets(
    variants: DataFrame, reporter: RepeatReporter, min_bytes: int
) -> DataFrame:
    def scan_bucket(
        names: list, copy_counts: list, leads: list, texts: list
    ) -> Iterator[tuple]:
        # Include duplicated variants twice, which is enough for them to match themselves.
        members = [
            i for i, count in enumerate(copy_counts) for _ in range(min(count, 2))
        ]
        stretches = find_maximal_repeats(
            [(texts[i], leads[i]) for i in members], min_bytes
        )
        return reporter(
            stretches, [names[i] for i in members], [texts[i] for i in members]
        )

    buckets = variants.groupBy("bucket").agg(
        F.collect_list(F.struct(*_VARIANT_COLUMNS)).alias("members")
    )
    bucket_arrays = buckets.selectExpr(
        *(f"members.{name} AS {name}_list" for name in _VARIANT_COLUMNS)
    )
    return materialize_and_cleanup(map_rows(bucket_arrays, scan_bucket, _MATCH_SCHEMA))


def _emit_repeat_members(
    stretches, names: list[bytes], texts: list[bytes]
) -> Iterator[tuple]:
    """Yield one row for each occurrence of a repeat in a variant."""
    for positions, repeats in stretches:
        for depth, first, stop, _ in repeats:
            member, offset = positions[first]
            repeat_id = xxh3_128_digest(texts[member][offset : offset + depth])
            yield from {
                (names[i], repeat_id, start, depth)
                for i, start in positions[first:stop]
            }


def _emit_covered_spans(
    stretches, names: list[bytes], texts: list[bytes]
) -> Iterator[tuple]:
    """Yield one row per repeated span in a variant, merging nested repeats within the task."""
    spans_by_variant: dict[bytes, list] = {variant: [] for variant in names}
    for positions, repeats in stretches:
        max_depths = [0] * len(positions)
        for depth, first, stop, _ in reversed(repeats):
            max_depths[first:stop] = [depth] * (stop - first)
        for (member, offset), depth in zip(positions, max_depths, strict=True):
            if depth:
                spans_by_variant[names[member]].append((offset, offset + depth))
    for variant, spans in spans_by_variant.items():
        yield from ((variant, None, start, end - start) for start, end in merged(spans))


def _anchor_bytes(min_bytes: int) -> int:
    return min(64, (min_bytes + 1) // 2)


def _extract_segments(batch: pa.RecordBatch, min_bytes: int) -> list:
    data, text_offsets = flatten_text_bytes(batch["text"])
    long_enough = np.diff(text_offsets) >= min_bytes
    if not long_enough.any():
        return []
    change_points, anchors = _find_minimizers(data, min_bytes)
    text_starts = text_offsets[:-1]
    window_stops = text_offsets[1:] - min_bytes + 1
    boundaries = np.unique(
        np.concatenate(
            [change_points, text_starts[long_enough], window_stops[long_enough]]
        )
    )
    rows = np.searchsorted(text_offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < window_stops[rows]
    rows = rows[in_bounds]
    starts = boundaries[:-1][in_bounds]
    ends = boundaries[1:][in_bounds] + min_bytes - 1
    anchors = anchors[np.searchsorted(change_points, starts, "right") - 1]

    view = memoryview(data)
    anchor_width = _anchor_bytes(min_bytes)
    spans = zip(starts.tolist(), ends.tolist(), strict=True)
    digests = np.array(
        [xxh3_128_digest(view[start:end]) for start, end in spans], object
    )
    run_starts = np.flatnonzero(
        np.r_[True, (digests[1:] != digests[:-1]) | (rows[1:] != rows[:-1])]
    )
    return [
        batch["doc"].take(rows[run_starts]),
        [
            xxh3_64_intdigest(view[pos : pos + anchor_width]) >> 1
            for pos in anchors[run_starts].tolist()
        ],
        digests[run_starts],
        (starts - text_offsets[rows])[run_starts],
        (ends - starts)[run_starts],
        (anchors - starts)[run_starts],
        np.diff(run_starts, append=len(rows)),
    ]


def _find_minimizers(data: np.ndarray, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the anchor changes and the new anchor positions.

    Ties are broken in favour of the leftmost minimum.
    """
    anchor_width = _anchor_bytes(min_bytes)
    n_candidates = min_bytes - anchor_width + 1
    prev_anchor = -1
    position_mask = np.uint64((1 << (_BLOCK_BYTES + min_bytes).bit_length()) - 1)
    change_points, anchors = [], []
    for block_start in range(0, len(data) - min_bytes + 1, _BLOCK_BYTES):
        block = data[block_start : block_start + _BLOCK_BYTES + min_bytes - 1]
        ranks = (
            hash_windows(RANDOM_ODD_TABLE.take(block), anchor_width) * GOLDEN_GAMMA
            & ~position_mask
        )
        ranks |= np.arange(len(ranks), dtype=np.uint64)
        n_covered = 1
        while step := min(n_covered, n_candidates - n_covered):
            ranks = np.minimum(ranks[:-step], ranks[step:])
            n_covered += step
        block_anchors = (ranks & position_mask).view(np.int64) + block_start
        change_indices = np.flatnonzero(np.diff(block_anchors, prepend=prev_anchor))
        change_points.append(change_indices + block_start)
        anchors.append(block_anchors[change_indices])
        prev_anchor = block_anchors[-1]
    return np.concatenate(change_points), np.concatenate(anchors)


def _split_segment(
    variant: bytes, n_copies: int, lead: int, text: bytes, min_bytes: int, windows: int
) -> Iterator[tuple]:
    """Split a segment into parts by the distance from each window's start to the anchor.

    A part's bucket key is the hash of the bytes common to all windows in its distance range, so
    identical windows are assigned to the same bucket.
    """
    for min_dist in range(0, lead + 1, windows):
        max_dist = min(min_dist + windows - 1, min_bytes - _anchor_bytes(min_bytes))
        first = max(lead - max_dist, 0)
        last = min(lead - min_dist, len(text) - min_bytes)
        if first <= last:
            bucket = (
                xxh3_64_intdigest(
                    text[lead - min_dist : lead - max_dist + min_bytes], min_dist
                )
                >> 1
            )
            part = text[first : last + min_bytes]
            yield variant, first, n_copies, bucket, xxh3_128_digest(
                part
            ), lead - first, part
