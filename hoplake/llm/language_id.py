"""Language identification using a convolutional network over UTF-8 bytes.

Texts are split into overlapping fixed-length windows, so texts of any size fit into dense batches.
Window probabilities are averaged, weighted by letter count. The network is only tens of kilobytes
and is serialised in the task closure, so prediction needs no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    length,
    lit,
    regexp_like,
    struct,
    substr,
    when,
    xxhash64,
)

from hoplake.functions.logic import draw
from hoplake.llm.arrays import expand_counts
from hoplake.llm.batches import map_texts, get_utf8_buffers, sanitise_text
from hoplake.llm.byte_cnn import ByteCnn, CnnSettings, train_cnn
from hoplake.llm.selection import balanced_sample, count_by_label

UNDETERMINED = "und"
WINDOW_BYTES = 128

# This byte never occurs in UTF-8.
_PADDING_BYTE = 0xFF
_IS_LETTER_BYTE = np.array(
    [
        chr(byte).isalpha() if byte < 0x80 else byte != _PADDING_BYTE
        for byte in range(256)
    ]
)


@dataclass(frozen=True)
class LanguageClassifier:
    """Language labels and the network trained to predict them. ``network`` is None if there are no labels."""

    languages: tuple[str, ...]
    network: ByteCnn | None

    def predict(self, text: Column | str = "text") -> Column:
        """Return a struct of the full text's most likely language (``lang``) and its mean probability (``score``).

        The result is ``und`` with score 0 if the text is null or has no letters, or if the classifier
        has no languages. Ties go to the language that sorts first. Other columns and rows have no effect.
        """
        undetermined = struct(lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score"))
        if not self.languages:
            return undetermined
        prediction = map_texts(text, self.predict_array, "lang string, score double")
        return when(_has_letter(text), prediction).otherwise(undetermined)

    def predict_array(self, texts: pa.Array) -> pa.StructArray:
        """Predict the language and score of each text in an Arrow array."""
        row_indices, windows = extract_byte_windows(texts, self.network.width)
        letter_counts = _count_letters(windows)
        weighted_probs = self.network.probabilities(windows) * letter_counts[:, None]
        totals = np.stack(
            [
                np.bincount(row_indices, column, len(texts))
                for column in weighted_probs.T
            ],
            axis=1,
        )
        scores = totals.max(axis=1) / np.maximum(totals.sum(axis=1), 1e-9)
        # Round the scores because the last digits of float32 products vary with batch size.
        fields = [pa.array(self.languages).take(totals.argmax(axis=1)), scores.round(4)]
        return pa.StructArray.from_arrays(fields, ["lang", "score"])


def train_language_classifier(
    docs: DataFrame,
    max_rows: int = 8_000,
    excerpt_chars: int = 1_000,
    settings: CnnSettings = CnnSettings(),
) -> LanguageClassifier:
    """Train a classifier on documents with a non-null ``lang`` and at least one letter in their text.

    Training runs in a single process on a sample of at most ``max_rows`` documents, balanced across
    languages, using ``excerpt_chars`` characters from a random offset in each. Ids only affect
    sampling and may be null or duplicated; other columns are ignored.
    """
    labelled_df = docs.select(
        "doc_id", "text", col("lang").cast("string").alias("label")
    ).filter(isnotnull("label"))
    excerpt_start = 1 + draw(
        ["doc_id", "text"], greatest(length("text") - excerpt_chars + 1, lit(1)), seed=1
    )
    excerpts_df = labelled_df.select(
        "label",
        xxhash64("doc_id", "text").alias("identity"),
        sanitise_text(substr("text", excerpt_start, lit(excerpt_chars))).alias(
            "excerpt"
        ),
    )
    sample_df = balanced_sample(
        excerpts_df, count_by_label(labelled_df), ["identity"], max_rows
    ).filter(_has_letter("excerpt"))
    table = sample_df.toArrow().sort_by([("turn", "ascending"), ("label", "ascending")])
    if not table.num_rows:
        return LanguageClassifier((), None)

    languages, labels = np.unique(
        np.array(table["label"].to_pylist(), object), return_inverse=True
    )
    row_indices, windows = extract_byte_windows(
        table["excerpt"].combine_chunks(), max(settings.widths)
    )
    has_letters = _count_letters(windows) > 0
    row_indices = row_indices[has_letters]
    windows = windows[has_letters]
    # Truncate every third window to a random length so that the network also learns to classify short texts.
    lengths = 4 * (WINDOW_BYTES / 4) ** np.random.default_rng(settings.seed).random(
        (len(windows) // 3, 1)
    )
    windows[2::3][np.arange(WINDOW_BYTES) >= lengths] = _PADDING_BYTE
    return LanguageClassifier(
        tuple(languages),
        train_cnn(windows, labels[row_indices], len(languages), settings),
    )


def extract_byte_windows(
    texts: pa.Array, filter_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's source row index and padded bytes. Windows overlap so filters cover every byte n-gram."""
    data, offsets = get_utf8_buffers(texts)
    stride = WINDOW_BYTES - filter_width + 1
    row_indices, window_indices = expand_counts(-(-np.diff(offsets) // stride))
    starts = offsets[row_indices] + window_indices * stride
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(data, (0, WINDOW_BYTES)), WINDOW_BYTES
    )[starts]
    windows[np.arange(WINDOW_BYTES) >= (offsets[row_indices + 1] - starts)[:, None]] = (
        _PADDING_BYTE
    )
    return row_indices, windows


def _count_letters(windows: np.ndarray) -> np.ndarray:
    """Count the ASCII letters and non-ASCII bytes in each window, excluding padding."""
    return np.count_nonzero(_IS_LETTER_BYTE.take(windows), axis=1)


def _has_letter(text: Column | str) -> Column:
    return regexp_like(text, lit(r"\p{L}"))
