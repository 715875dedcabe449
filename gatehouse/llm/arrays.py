"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

Item = TypeVar("Item")

# 64-bit golden ratio constant: an odd multiplier that spreads low bits across the whole word.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_ROWS_PER_SLICE = 256


def make_struct_udf(
    row_fn: Callable[..., tuple], schema_ddl: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``row_fn`` to each row and returns a struct matching ``schema_ddl``."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = [
            pa.array([row_fn(*row) for row in rows], arrow_type)
            for rows in _iter_row_slices(columns)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return F.arrow_udf(process_batch, schema)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows from Arrow batches as tuples, converting one small slice at a time."""
    for batch in batches:
        for rows in _iter_row_slices(batch.columns):
            yield from rows


def chunked(
    items: Iterable[Item], target_size: int, size_fn: Callable[[Item], int] = len
) -> Iterator[list[Item]]:
    """Group consecutive items into chunks, yielding each as soon as its total size reaches ``target_size``."""
    chunk, size = [], 0
    for item in items:
        chunk.append(item)
        size += size_fn(item)
        if size >= target_size:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def changes(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of values that differ from the previous value. The first element is always true."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def groups(is_group_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and size of each contiguous group, given a mask of group starts."""
    starts = np.flatnonzero(is_group_start)
    return starts, np.append(starts[1:], len(is_group_start))[: len(starts)] - starts


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2] - edges[::2]


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + counts[i])``."""
    return np.arange(counts.sum()) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )


def sliding_uint64_view(data: bytes, padding: int = 0) -> np.ndarray:
    """Return a view of the eight bytes at each offset as a big-endian uint64, zero-padded past the end."""
    return np.ndarray(
        len(data) + padding, ">u8", data + bytes(padding + 8), strides=(1,)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to 64-bit integers."""
    product = (values ^ values >> np.uint64(32)) * GOLDEN_RATIO_64
    return product ^ product >> np.uint64(29)


def _iter_row_slices(columns: Iterable[pa.Array]) -> Iterator[Iterator[tuple]]:
    columns = list(columns)
    for start in range(0, len(columns[0]), _ROWS_PER_SLICE):
        yield zip(
            *(column.slice(start, _ROWS_PER_SLICE).to_pylist() for column in columns)
        )
