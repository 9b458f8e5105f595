"""Helpers for passing text from Spark to NumPy as Arrow batches, processed in slices of bounded size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from hoplake.llm.arrays import iter_row_slices
from hoplake.shipping import ship_package

# Controls worker memory usage: intermediate arrays take tens of bytes per byte of text.
SLICE_BYTES = 1 << 19

type ArrayFunction = Callable[[pa.Array], pa.Array]


def sanitise_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, as every operator expects."""
    return make_valid_utf8(coalesce(text, lit("")))


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' UTF-8 bytes, and the row offsets into it."""
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, up to ``slice_bytes`` each. An oversized text gets its own slice."""
    texts = texts.cast(pa.large_string())
    for row_slice in iter_row_slices(get_utf8_buffers(texts)[1], slice_bytes):
        yield texts[row_slice]
    # Workers are reused across operators, and Arrow's pool would otherwise retain each operator's peak memory.
    pa.default_memory_pool().release_unused()


def map_values(
    column: Column | str, function: ArrayFunction, return_type: str
) -> Column:
    """Apply ``function`` to a column as an Arrow UDF."""

    def apply(values: pa.Array) -> pa.Array:
        return function(values)

    ship_package(SparkSession.active())
    return arrow_udf(apply, return_type)(column)


def map_texts(
    text: Column | str,
    function: ArrayFunction,
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Like ``map_values``, but ``function`` receives slices of non-null texts and returns one value per text."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                function(text_slice)
                for text_slice in iter_text_slices(texts, slice_bytes)
            ]
        )

    return map_values(sanitise_text(text), apply_to_slices, return_type)


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to the Arrow batches of each partition and return the resulting rows."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(function, schema)
