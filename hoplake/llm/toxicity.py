"""Toxicity scores from sparse logistic regression over hashed word n-grams and skip-grams.

FTRL-proximal leaves all but a few weights at exactly 0. This keeps the model small enough to serialise with
every task, while its hash space is large enough that benign words rarely collide with its features.
Scoring requires no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, xxhash64

from hoplake.llm.arrays import lengths_to_offsets, offsets_to_row_indices
from hoplake.llm.batches import map_texts
from hoplake.llm.ftrl import FtrlSettings, fit_ftrl, sigmoid
from hoplake.llm.selection import balanced_sample, count_by_label
from hoplake.llm.words import hash_words
from hoplake.scratch import stage

# Relative word offsets for each feature type: 1-, 2- and 3-grams, and bigrams that skip 1 or 2 words.
TEMPLATES = ((0,), (0, 1), (0, 1, 2), (0, 2), (0, 3))

_MULTIPLIERS = np.random.default_rng(0).integers(
    0, 2**64, (len(TEMPLATES), 3), np.uint64
) | np.uint64(1)
_PREFILTER_BITS = 18


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse model of sorted 32-bit feature hashes, their non-zero weights and an intercept in log odds."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str = "text") -> Column:
        """Return a column with the probability that each full text is toxic.

        Features are binary, so an insult is not diluted in a long text. Null or empty texts are scored
        from the intercept alone. The score does not depend on any other column or row.
        """
        return map_texts(
            text, lambda texts: pa.array(self.probabilities(texts)), "double"
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the toxicity probability of each text in an Arrow array."""
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[self.features >> (32 - _PREFILTER_BITS)] = True
        row_indices, features = _extract_distinct_features(texts, prefilter)
        is_found, feature_indices = _look_up_features(features, self.features)
        return sigmoid(
            self.intercept
            + np.bincount(
                row_indices[is_found], self.weights[feature_indices], len(texts)
            )
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 10_000,
    max_features: int = 12_000_000,
    settings: FtrlSettings = FtrlSettings(),
) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` has a non-null ``toxic`` label (0 or 1) in ``labels``.

    FTRL is sequential, so it runs on the driver, on a sample of at most ``max_rows`` full texts with
    at most ``max_features`` features in total. The sample is class-balanced, and the intercept is
    corrected for that bias. Duplicate rows and texts are merged into one example, which is toxic if any
    of its labels is. Null IDs and other columns are ignored. With no training examples, every score is 1/3.
    """
    valid_labels = labels.filter(isnotnull("doc_id") & isnotnull("toxic"))
    doc_labels = stage(
        valid_labels.groupBy("doc_id").agg(
            F.max(col("toxic").cast("int") > 0).alias("label")
        )
    )
    label_counts = count_by_label(doc_labels)
    sampled_labels = balanced_sample(doc_labels, label_counts, ["doc_id"], max_rows)
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    distinct_texts = sampled_docs.groupBy("text").agg(
        F.min("turn").alias("turn"), F.max("label").alias("label")
    )
    features = map_texts("text", feature_lists, "array<int>").alias("features")
    sample = _take_examples(
        stage(distinct_texts.select("turn", "label", features)), max_rows, max_features
    )

    shuffled_indices = np.argsort(sample["tie"].to_numpy())
    examples = [
        sample["features"][row].values.to_numpy().view(np.uint32)
        for row in shuffled_indices
    ]
    is_toxic = sample["label"].to_numpy()[shuffled_indices]
    repeated_features = _find_repeated_features(
        np.concatenate([np.empty(0, np.uint32), *examples])
    )
    indexed_examples = [
        _look_up_features(example, repeated_features)[1].astype(np.int32)
        for example in examples
    ]
    weights, intercept = fit_ftrl(
        indexed_examples, is_toxic, len(repeated_features), settings
    )

    sampling_rates = {
        label: (np.sum(is_toxic == label) + 1) / (label_counts.get(label, 0) + 1)
        for label in (False, True)
    }
    sampling_bias = (
        np.log(sampling_rates[True] / sampling_rates[False]) if len(is_toxic) else 0.0
    )
    return ToxicityModel(
        repeated_features[weights != 0],
        weights[weights != 0],
        intercept - sampling_bias,
    )


def _take_examples(examples: DataFrame, max_rows: int, max_features: int) -> pa.Table:
    """Collect the examples with the lowest ``turn``, staying within ``max_rows`` and ``max_features``."""
    examples = examples.withColumn("tie", xxhash64("features", "turn"))
    ranked_rows = (
        examples.select("turn", "tie", F.size("features"))
        .orderBy("turn", "tie")
        .limit(max_rows)
        .collect()
    )
    within_budget = ranked_rows[
        : np.searchsorted(
            np.cumsum([size for *_, size in ranked_rows]), max_features, "right"
        )
    ]
    cutoff_rank, cutoff_tiebreaker, _ = (
        within_budget[-1] if within_budget else (-1, 0, 0)
    )
    rank = col("turn")
    return examples.filter(
        (rank < cutoff_rank) | (rank == cutoff_rank) & (col("tie") <= cutoff_tiebreaker)
    ).toArrow()


def _find_repeated_features(features: np.ndarray) -> np.ndarray:
    """Return the features found in multiple examples. Most occur in only one and so cannot generalise."""
    features.sort()
    return np.unique(features[1:][features[1:] == features[:-1]])


def feature_lists(texts: pa.Array) -> pa.ListArray:
    """Return each text's distinct features, reinterpreted as int32 because Spark has no unsigned types."""
    row_indices, features = _extract_distinct_features(
        texts, np.ones(1 << _PREFILTER_BITS, bool)
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(row_indices, minlength=len(texts))),
        features.view(np.int32),
    )


def _extract_distinct_features(
    texts: pa.Array, prefilter: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (row index, feature) pairs for the features whose high bits pass the prefilter."""
    words = hash_words(texts)
    row_indices = offsets_to_row_indices(words.offsets)
    pairs = []
    for template, multipliers in zip(TEMPLATES, _MULTIPLIERS):
        n_windows = max(len(row_indices) - template[-1], 0)
        ngram_hashes = sum(
            words.hashes[offset : offset + n_windows] * factor
            for offset, factor in zip(template, multipliers)
        )
        features = (ngram_hashes >> np.uint64(32)).view(np.int64)
        starts = np.flatnonzero(prefilter[features >> (32 - _PREFILTER_BITS)])
        starts = starts[row_indices[starts] == row_indices[starts + template[-1]]]
        pairs.append(row_indices[starts] << 32 | features[starts])
    sorted_pairs = np.sort(np.concatenate(pairs))
    distinct_pairs = sorted_pairs[np.diff(sorted_pairs, prepend=-1) > 0]
    return distinct_pairs >> 32, distinct_pairs.astype(np.uint32)


def _look_up_features(
    features: np.ndarray, known_features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Search the sorted ``known_features``, returning a membership mask and the index of each match."""
    indices = np.searchsorted(known_features, features)
    is_found = indices < len(known_features)
    is_found[is_found] = known_features[indices[is_found]] == features[is_found]
    return is_found, indices[is_found]
