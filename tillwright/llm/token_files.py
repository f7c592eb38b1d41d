"""Store token ids as compressed bit or byte planes.

A token directory contains `data/*.planes` and a Parquet `index`. A data file is a sequence of
*stripes*, each holding the token ids of whole documents. A stripe is split into fixed-size
*chunks*; the last may be shorter. Each chunk is transposed into planes, least significant first,
so the high bits of all its ids are contiguous. Each plane is compressed as one Zstandard frame.

The index has one row per stripe: `file`, `start` (the corpus-wide offset of its first token),
`doc_ids` with their `n_tokens`, `plane_bits`, and each chunk's byte `offset`, `n_ids`, `crc32` of
the ids and `plane_sizes`. This allows any chunk to be read independently.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwright.llm.batches import slices
from tillwright.llm.frames import select_keyed_text, materialize_and_cleanup
from tillwright.llm.tokenizing import broadcast_encoder
from tillwright.operators.ranking import scan_in_order
from tillwright.session import shuffle_partitions
from tillwright.sources.files import Folder

STRIPE_TEXT_BYTES = 4 << 20

_STRIPE_SCHEMA = """task int, stripe int, file string, plane_bits int, n_ids long,
    doc_ids array<long>, n_tokens array<long>,
    chunks array<struct<offset: long, n_ids: int, crc32: long, plane_sizes: array<int>>>"""
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def to_planes(ids: np.ndarray, id_bytes: int, plane_bits: int) -> list[bytes]:
    """Transpose ids of `id_bytes` bytes into planes of 1 or 8 bits per id."""
    planes = ids.astype("<u4").view(np.uint8).reshape(-1, 4).T[:id_bytes]
    if plane_bits == 1:
        planes = [np.packbits(plane >> bit & 1) for plane in planes for bit in range(8)]
    return [plane.tobytes() for plane in planes]


def from_planes(planes: Sequence[bytes], n_ids: int, plane_bits: int) -> np.ndarray:
    """Reconstruct token ids from the planes produced by `to_planes`."""
    ids = np.zeros(n_ids, "<u4")
    for plane_index, plane in enumerate(planes):
        values = np.frombuffer(plane, np.uint8)
        values = np.unpackbits(values, count=n_ids) if plane_bits == 1 else values
        ids |= values.astype("<u4") << np.uint32(plane_index * plane_bits)
    return ids


def write_token_files(
    docs: DataFrame,
    target: str,
    tokenizer_file: str,
    eos_id: int,
    *,
    by_word: bool = False,
    chunk_ids: int = 1 << 16,
    plane_bits: int = 8,
) -> None:
    """Tokenize each document, append `eos_id`, and write to `target` in ascending `doc_id` order.

    `target` must be on a shared filesystem that PyArrow supports and must not already contain an
    index. See `Encoder` for `by_word`. Documents are range-partitioned by id in a single shuffle,
    and each task writes its own file. Every task attempt uses a unique file name and the index is
    written last, so a lost executor leaves at worst an orphaned file.

    Null or empty text produces only the EOS token. Null ids sort last. Rows with duplicate ids
    are all written, ordered by text hash. Empty input produces an empty index.
    """
    if plane_bits not in (1, 8):
        raise ValueError("Planes have 1 or 8 bits per id.")
    folder = Folder(docs.sparkSession, target)
    if folder.exists("index"):
        raise FileExistsError(folder.path("index"))
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_file, by_word)
    uri = folder.uri()
    schema = to_arrow_schema(StructType.fromDDL(_STRIPE_SCHEMA))

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stripes = slices(batches, STRIPE_TEXT_BYTES)
        if (first_stripe := next(stripes, None)) is None:
            return
        encoder = get_encoder()
        partition_id = TaskContext.get().partitionId()
        id_bytes = (max(encoder.vocabulary_size - 1, eos_id).bit_length() + 7) // 8
        fs, root = _resolve_filesystem(uri)
        fs.create_dir(f"{root}/data")
        path = f"data/{partition_id:06}-{uuid.uuid4().hex}.planes"
        with fs.open_output_stream(f"{root}/{path}") as file:
            for stripe_index, stripe in enumerate(chain([first_stripe], stripes)):
                ids, offsets = encoder.encode(stripe["text"])
                ids = np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False)
                chunks = [
                    _write_chunk(
                        file, ids[start : start + chunk_ids], id_bytes, plane_bits
                    )
                    for start in range(0, len(ids), chunk_ids)
                ]
                doc_fields = stripe["doc_id"].to_pylist(), np.diff(offsets) + 1
                row = (
                    partition_id,
                    stripe_index,
                    path,
                    plane_bits,
                    len(ids),
                    *doc_fields,
                    chunks,
                )
                yield pa.record_batch([[value] for value in row], schema=schema)

    sort_keys = F.asc_nulls_last("doc_id"), "text_hash"
    texts = (
        select_keyed_text(docs).select("doc.*", "text").repartitionByRange(*sort_keys)
    )
    stripe_metadata = materialize_and_cleanup(
        texts.sortWithinPartitions(*sort_keys).mapInArrow(
            write_partition, _STRIPE_SCHEMA
        )
    )
    with_offsets = scan_in_order(
        stripe_metadata, [], ["task", "stripe"], totals={"end": "n_ids"}
    )
    index = with_offsets.withColumn("start", F.col("end") - F.col("n_ids")).drop(
        "task", "stripe", "end"
    )
    index.write.parquet(folder.path("index"))


def read_token_files(spark: SparkSession, source: str) -> DataFrame:
    """Read one row per document with `doc_id`, `start`, `n_tokens` and `ids`.

    `ids` holds little-endian uint32 bytes. The read fails on any chunk checksum mismatch.
    """
    folder = Folder(spark, source)
    uri = folder.uri()
    schema = to_arrow_schema(StructType.fromDDL(_DOCUMENT_SCHEMA))

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _resolve_filesystem(uri)
        for stripe in (row for batch in slices(batches) for row in batch.to_pylist()):
            with fs.open_input_file(f"{root}/{stripe['file']}") as file:
                ids = np.concatenate(
                    [_read_chunk(file, stripe, c) for c in stripe["chunks"]]
                )
            offsets = np.cumsum([0, *stripe["n_tokens"]])
            ids_per_doc = [part.tobytes() for part in np.split(ids, offsets[1:-1])]
            starts = stripe["start"] + offsets[:-1]
            columns = [stripe["doc_ids"], starts, stripe["n_tokens"], ids_per_doc]
            yield pa.record_batch(columns, schema=schema)

    index = spark.read.parquet(folder.path("index"))
    return index.repartition(shuffle_partitions(spark), "start").mapInArrow(
        read_partition, _DOCUMENT_SCHEMA
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _write_chunk(
    file: pa.NativeFile, ids: np.ndarray, id_bytes: int, plane_bits: int
) -> tuple:
    offset = file.tell()
    frames = [
        zstandard.compress(plane) for plane in to_planes(ids, id_bytes, plane_bits)
    ]
    file.write(b"".join(frames))
    return offset, len(ids), zlib.crc32(ids), [len(frame) for frame in frames]


def _read_chunk(file: pa.NativeFile, stripe: dict, chunk: dict) -> np.ndarray:
    reader = pa.BufferReader(file.read_at(sum(chunk["plane_sizes"]), chunk["offset"]))
    planes = [zstandard.decompress(reader.read(size)) for size in chunk["plane_sizes"]]
    ids = from_planes(planes, chunk["n_ids"], stripe["plane_bits"])
    if zlib.crc32(ids) != chunk["crc32"]:
        raise OSError(f"Damaged chunk at byte {chunk['offset']} of {stripe['file']}")
    return ids
