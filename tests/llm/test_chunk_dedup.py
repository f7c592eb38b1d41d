"""Tests for content-defined chunking (against a reference Gear hash) and chunk deduplication."""

from itertools import pairwise

import pyarrow as pa

from tests.llm.corpora import EDGE_CASE_ROWS, documents, sorted_rows, prose
from tillwright.llm.batches import flatten_text_bytes
from tillwright.llm.chunk_dedup import GEAR_TABLE, Chunker, remove_duplicate_chunks


def chunk_texts(*texts: str) -> list[list[bytes]]:
    data, offsets = flatten_text_bytes(pa.array(texts))
    return [
        [data[start:end].tobytes() for start, end in pairwise(boundaries)]
        for boundaries in Chunker().borders(data, offsets)
    ]


def reference_chunks(text: bytes) -> list[bytes]:
    chunks, start, gear_hash = [], 0, 0
    for end, byte in enumerate(text, 1):
        gear_hash = (gear_hash * 2 + int(GEAR_TABLE[byte])) % 2**16
        if (
            (end - start >= 16 and gear_hash < 2**11)
            or end - start == 256
            or end == len(text)
        ):
            chunks.append(text[start:end])
            start = end
    return chunks


def test_chunks_match_reference_rolling_hash():
    texts = [prose(n, 70 * n).encode("ascii", "ignore") for n in range(6)] + [
        b"a" * 1000,
        b"b",
    ]
    assert chunk_texts(*(text.decode() for text in texts)) == [
        reference_chunks(text) for text in texts
    ]


def test_chunks_are_valid_utf8_and_reconstruct_text():
    for text in (prose(1, 3000), "語" * 999, "a😀" * 999):
        assert "".join(chunk.decode() for chunk in chunk_texts(text)[0]) == text


def test_insertion_changes_only_nearby_chunks():
    text = prose("shifted", 3000)
    before, after = chunk_texts(text, f"{text[:50]}inserted{text[50:]}")
    assert len(before) > 300
    assert len(set(before) - set(after)) <= 4


def test_keeps_first_occurrence_and_removes_duplicates(spark):
    passage = prose("passage", 120)
    repeated_text = prose("inner", 120)
    rows = [(n, f"{prose(n, 100 + n)} {passage} {prose(-n, 50)}") for n in range(1, 30)]
    rows += [
        (40, rows[0][1]),
        (None, rows[0][1]),
        (41, f"{repeated_text} between {repeated_text}"),
    ]
    actual = {
        row.doc_id: row
        for row in remove_duplicate_chunks(documents(spark, rows)).collect()
    }
    assert actual[1].text == rows[0][1]
    assert actual[40].text == actual[None].text == ""
    assert actual[41].text.startswith(repeated_text) and len(
        actual[41].text
    ) < 1.4 * len(repeated_text)
    for doc_id, text in rows[1:29]:
        ((start, end),) = actual[doc_id].removed
        passage_start = text.encode().index(passage.encode())
        assert (
            passage_start - 3 <= start
            and end <= passage_start + len(passage.encode()) + 3
        )
        assert end - start > 0.6 * len(passage)
        assert (
            actual[doc_id].text.encode() == text.encode()[:start] + text.encode()[end:]
        )


def test_preserves_edge_case_rows_and_common_phrases(spark):
    phrase = "as everybody knows and has always known since then"
    rows = [
        *EDGE_CASE_ROWS,
        *((n, f"{prose(n, 30)} {phrase} {prose(-n, 30)}") for n in range(1, 50)),
    ]
    actual = (
        remove_duplicate_chunks(documents(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    assert sorted_rows(actual) == sorted_rows((row[0], row[1] or "") for row in rows)
    assert remove_duplicate_chunks(documents(spark, [])).count() == 0
