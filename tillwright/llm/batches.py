"""Apply Python functions to Arrow batches of bounded byte size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 19


def slices(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices that exceed `size` bytes by at most one row."""
    for batch in filter(len, batches):
        if "text" in batch.schema.names:
            row_bytes = pc.binary_length(batch["text"]).to_numpy()
        else:
            row_bytes = np.full(len(batch), batch.nbytes // len(batch))
        byte_offsets = np.cumsum(row_bytes) - row_bytes
        boundaries = (np.flatnonzero(np.diff(byte_offsets // size)) + 1).tolist()
        for start, end in zip([0, *boundaries], [*boundaries, len(batch)], strict=True):
            yield batch.slice(start, end - start)


def map_batches(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Apply `batch_fn` to each Arrow slice of `df`. It must return columns in `schema` order."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            if columns := list(batch_fn(batch)):
                yield pa.record_batch(columns, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_rows(
    df: DataFrame, row_fn: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map `df` via `map_batches`; `row_fn` takes one row's values and yields output rows."""

    def process_batch(batch: pa.RecordBatch) -> list[tuple]:
        rows = zip(*(column.to_pylist() for column in batch.columns), strict=True)
        return list(
            zip(
                *(output_row for row in rows for output_row in row_fn(*row)),
                strict=True,
            )
        )

    return map_batches(df, process_batch, schema)


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, from 0 to the total length."""
    _, offset_buffer, data = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Build an Arrow list array with one list per input array. Requires at least one array."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays))
