"""Test that token files round-trip the exact IDs produced by tokenizing each full text."""

import os
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_ROWS, documents, sorted_rows, prose, table
from tillwright.llm.token_files import (
    from_planes,
    read_token_files,
    to_planes,
    write_token_files,
)
from tillwright.llm.tokenizing import Encoder


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def encoders():
    return [
        Encoder(Path(tokenizer_file()).read_text("utf-8"), by_word)
        for by_word in (True, False)
    ]


@settings(database=None, deadline=None, max_examples=300)
@given(texts=st.lists(st.text() | st.text(" \n\x1c\x85 ́Σa's1<|>İ"), min_size=1))
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    by_word, full_text = (
        encoder.encode(pa.array(["cut off", *texts])[1:]) for encoder in encoders
    )
    assert [array.tolist() for array in by_word] == [
        array.tolist() for array in full_text
    ]


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_bit_and_byte_planes_round_trip(plane_bits):
    ids = np.array([0, 1, 255, 256, 70_000, 2**24 - 1, 5, 6, 7], "<u4")
    planes = to_planes(ids, 3, plane_bits)
    assert len(planes) == 24 // plane_bits
    assert from_planes(planes, len(ids), plane_bits).tolist() == ids.tolist()


@pytest.mark.parametrize(
    ("name", "by_word", "plane_bits"),
    [("word_bpe_49k.json", True, 8), ("byte_bpe_50k.json", False, 1)],
)
def test_round_trip_in_doc_id_order(
    spark, small_shop, tmp_path, name, by_word, plane_bits
):
    rows = [*EDGE_CASE_ROWS, *table(small_shop, "documents", "doc_id", "text")[::-1]]
    target = f"{tmp_path}/token files"
    options = {"by_word": by_word, "chunk_ids": 1_000, "plane_bits": plane_bits}
    write_token_files(
        documents(spark, rows), target, tokenizer_file(name), 1, **options
    )
    actual = read_token_files(spark, target).orderBy("start").collect()

    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    assert sorted_rows(
        (r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in actual
    ) == sorted_rows(
        (row[0], [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 1])
        for row in rows
    )
    assert [r.doc_id for r in actual] == [
        *sorted(r[0] for r in rows if r[0] is not None),
        None,
    ]
    assert [r.start for r in actual] == [
        0,
        *accumulate(r.n_tokens for r in actual[:-1]),
    ]


def test_chunks_support_random_access_and_corruption_is_detected(spark, target):
    text = prose("chunks", 500)
    write_token_files(
        documents(spark, [(1, text)]), target, tokenizer_file(), 1, chunk_ids=100
    )
    (stripe,) = pq.read_table(f"{target}/index").to_pylist()
    chunk = stripe["chunks"][3]
    file = Path(target, stripe["file"])
    content = bytearray(file.read_bytes())
    low_bytes = zstandard.decompress(
        content[chunk["offset"] :][: chunk["plane_sizes"][0]]
    )
    ids = Tokenizer.from_file(tokenizer_file()).encode(text).ids
    assert list(low_bytes) == [token % 256 for token in ids[300:400]]

    content[chunk["offset"] + 20] ^= 1
    file.write_bytes(content)
    with pytest.raises(PythonException, match="Damaged chunk|ZstdError"):
        read_token_files(spark, target).collect()


def test_empty_input_round_trips_and_existing_output_raises(spark, target):
    write_token_files(documents(spark, []), target, tokenizer_file(), 1)
    assert read_token_files(spark, target).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), target, tokenizer_file(), 1)
