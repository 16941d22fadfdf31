"""Process texts with NumPy in chunks, so that task memory does not grow with the batch size.

Texts are never split across chunks, so a chunk may exceed its size limit by at most one text.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

CHUNK_BYTES = 2**20


def chunk_by_size(sizes: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Split a sequence into slices whose total size, excluding the last item, fits `chunk_size`."""
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // chunk_size
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def chunk_texts(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split an array of non-null texts into slices of about `chunk_bytes` bytes."""
    return chunk_by_size(pc.binary_length(texts).to_numpy(), chunk_bytes)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the texts as UTF-8 byte strings."""
    return texts.cast(pa.large_binary()).to_pylist()


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + size) into one array."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


def to_binary_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Wrap consecutive slices of `values` as a zero-copy Arrow binary array."""
    offsets = (values.itemsize * np.append(0, np.cumsum(sizes))).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def map_texts(
    text: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Map each non-null text to one value with an Arrow UDF. Other columns never leave the JVM."""

    @arrow_udf(return_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in chunk_texts(texts, chunk_bytes)]
        )

    return apply_in_chunks(text)
