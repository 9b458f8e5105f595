"""Lossless compression of numeric arrays for broadcasts and shuffles, both of which are written to disk."""

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike

from hoplake.llm.arrays import aligned_empty

_HEADER_BYTES = 8
_VALUES_PER_CHUNK = 1 << 17

# A lookup table is several times faster than NumPy's float16 conversion.
_FLOAT16_TO_FLOAT32 = (
    np.arange(1 << 16, dtype=np.uint16).view(np.float16).astype(np.float32)
)


def compress(values: np.ndarray) -> bytes:
    """Compress an array with zstd, first grouping bytes by significance because the high bytes vary little."""
    byte_planes = values.ravel().view(np.uint8).reshape(-1, values.itemsize).T.ravel()
    return values.nbytes.to_bytes(_HEADER_BYTES) + pa.compress(
        byte_planes, "zstd", asbytes=True
    )


def decompress(compressed: bytes, dtype: DTypeLike) -> np.ndarray:
    """Decompress the output of ``compress`` into a flat array of its original ``dtype``."""
    byte_planes = pa.decompress(
        compressed[_HEADER_BYTES:],
        int.from_bytes(compressed[:_HEADER_BYTES]),
        "zstd",
        asbytes=True,
    )
    return (
        np.column_stack(
            np.split(np.frombuffer(byte_planes, np.uint8), np.dtype(dtype).itemsize)
        )
        .view(dtype)
        .ravel()
    )


def widen(values: np.ndarray) -> np.ndarray:
    """Upcast float16 values to float32, leaving other dtypes unchanged."""
    return (
        _FLOAT16_TO_FLOAT32.take(values.view(np.uint16))
        if values.dtype == np.float16
        else values
    )


class CompressedArray:
    """An array wrapper that pickles in compressed form and unpickles as an array of the original dtype.

    ``stored`` is the storage dtype and defaults to the array's own. Both directions convert in chunks
    to avoid holding a second full copy in memory.
    """

    def __init__(self, values: np.ndarray, stored: type | None = None) -> None:
        stored, dtype = stored or values.dtype, values.dtype
        self._parts = (
            [compress(chunk.astype(stored)) for chunk in _split_chunks(values)],
            stored,
            values.shape,
            dtype,
        )

    def __reduce__(self) -> tuple:
        return _decompress_array, self._parts


def _split_chunks(values: np.ndarray) -> list[np.ndarray]:
    return np.split(
        values.ravel(), range(_VALUES_PER_CHUNK, values.size, _VALUES_PER_CHUNK)
    )


def _decompress_array(
    compressed: list[bytes], stored: DTypeLike, shape: tuple[int, ...], dtype: DTypeLike
) -> np.ndarray:
    values = aligned_empty(shape, dtype)
    for chunk, compressed_chunk in zip(_split_chunks(values), compressed):
        decompressed = decompress(compressed_chunk, stored)
        chunk[:] = widen(decompressed) if values.dtype == np.float32 else decompressed
    return values
