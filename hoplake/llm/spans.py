"""Helpers for finding labelled spans in a text column, masking them and formatting them for reports."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, concat_ws, transform

from hoplake.llm.batches import map_texts

_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class Span(NamedTuple):
    """A labelled range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


type Finder = Callable[[str], list[Span]]


def replace_non_ascii(text: str) -> str:
    """Replace each non-ASCII character with ``?`` so that case conversion preserves offsets."""
    return text.encode("ascii", "replace").decode()


def find_spans(text: Column | str, finder: Finder) -> Column:
    """Return an array of ``kind``, ``start`` and ``end`` for each text. Null text gives an empty array."""
    return map_texts(
        text,
        lambda texts: pa.array(map(finder, texts.to_pylist()), _SPANS_ARROW_TYPE),
        "array<struct<kind: string, start: long, end: long>>",
    )


def mask(text: str, spans: Sequence[Span]) -> str:
    """Replace each span with ``<KIND>``. Overlapping spans merge and take the kind of the earliest, then longest."""
    parts, position = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= position:
            parts += [text[position:start], f"<{kind.upper()}>"]
        position = max(position, end)
    return "".join([*parts, text[position:]])


def mask_spans(text: Column | str, finder: Finder) -> Column:
    """Mask the spans in each text. Nulls and texts without spans are returned unchanged."""

    def mask_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                mask(value, spans) if (spans := finder(value)) else None
                for value in texts.to_pylist()
            ],
            pa.string(),
        )

    return coalesce(map_texts(text, mask_batch, "string"), text)


def filter_spans_by_kind(spans: Column | str, *kinds: str) -> Column:
    """Keep only spans of the given kinds, preserving their order."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def listed(spans: Column | str) -> Column:
    """Format the spans as a comma-separated string of ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", *(span[f] for f in Span._fields))),
        ",",
    )
