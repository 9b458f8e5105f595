"""Training vocabulary of a language model, stored so that no process has to load all of it.

Frequent words are listed in the broadcast tree. If the vocabulary exceeds the broadcast limit, rare words
stay in a staged table and their leaf positions are joined to each text. A word has the same leaf either way.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    concat_ws,
    desc,
    explode,
    lit,
    row_number,
    sha2,
    shiftrightunsigned,
    struct,
    unhex,
    when,
    xxhash64,
)

from hoplake.llm.arrays import lengths_to_offsets
from hoplake.llm.batches import map_texts, sanitise_text
from hoplake.llm.compression import CompressedArray
from hoplake.llm.maxent import (
    HASH_BITS,
    NUM_SINGLETON_CELLS,
    WordTree,
    compute_word_keys,
)
from hoplake.llm.terms import Splitter
from hoplake.scratch import stage

_RARE_WORDS_SCHEMA = "array<struct<key: long, place: int>>"


@dataclass(frozen=True)
class Lexicon:
    """The words with singleton cells, the broadcast tree, and an optional ``key``/``place`` table of rare words."""

    commonest: pa.Array
    tree: Broadcast[WordTree]
    rare: DataFrame | None

    def with_rare_words(self, docs: DataFrame, splitter: Splitter) -> DataFrame:
        """Add each text's rare words as ``rare``, one output row per input row. Shuffles if the tree has rare words."""
        if self.rare is None:
            return docs.withColumn("rare", lit(None).cast(_RARE_WORDS_SCHEMA))
        top_words, tree = self.commonest, self.tree

        def get_unlisted_keys(texts: pa.Array) -> pa.Array:
            return _get_rare_or_unseen_keys(splitter(texts), top_words, tree.value)

        # Ids may be duplicated or null, so the join key hashes the text. The id salts it to spread duplicate texts.
        digest = unhex(
            sha2(concat_ws(" ", xxhash64("doc_id"), sanitise_text()), 256)
        ).alias("digest")
        doc_keys = docs.select(
            digest, map_texts("text", get_unlisted_keys, "array<long>").alias("keys")
        )
        matched = doc_keys.select(
            "digest", explode(array_distinct("keys")).alias("key")
        ).join(self.rare, "key")
        rare_by_digest = matched.groupBy("digest").agg(
            collect_set(struct("key", "place")).alias("rare")
        )
        return (
            docs.select("*", digest)
            .join(rare_by_digest, "digest", "left")
            .drop("digest")
        )


def build_lexicon(word_counts: DataFrame, n_texts: int, max_listed: int) -> Lexicon:
    """Build a lexicon from a staged ``term``/``occurrences`` table. Its tree lists at most ``max_listed`` words."""
    ranked = word_counts.orderBy(desc("occurrences"), "term").limit(NUM_SINGLETON_CELLS)
    top_words = pa.array([row.term for row in ranked.collect()], pa.large_string())
    key = map_texts(
        "term",
        lambda words: pa.array(compute_word_keys(words, top_words).view(np.int64)),
        "long",
    )
    key_counts = word_counts.select(key.alias("key"), "occurrences")

    rare_words, rare_counts = None, ()
    if cutoff := _find_frequency_cutoff(word_counts, max_listed):
        leaf_positions = stage(
            _assign_leaf_positions(key_counts.filter(col("occurrences") <= cutoff))
        )
        rare_words = leaf_positions.select("key", "place")
        rare_counts = np.column_stack(
            _collect_numpy_columns(
                leaf_positions.groupBy("cell", "occurrences").count()
            )
        )
    keys, occurrences = _collect_numpy_columns(
        key_counts.filter(col("occurrences") > cutoff)
    )
    tree = WordTree.grow(keys.view(np.uint64), occurrences, n_texts, rare_counts)
    del keys, occurrences
    tree_bc = word_counts.sparkSession.sparkContext.broadcast(
        WordTree(*map(CompressedArray, vars(tree).values()))
    )
    pa.default_memory_pool().release_unused()
    return Lexicon(top_words, tree_bc, rare_words)


def _find_frequency_cutoff(word_counts: DataFrame, max_listed: int) -> int:
    """Return the lowest occurrence count that at most ``max_listed`` words exceed."""
    for occurrences, n_words in sorted(
        word_counts.groupBy("occurrences").count().collect(), reverse=True
    ):
        max_listed -= n_words
        if max_listed < 0:
            return occurrences
    return 0


def _assign_leaf_positions(rare_words: DataFrame) -> DataFrame:
    """Number each cell's words in reverse leaf order. Words in singleton cells need no extra leaf and get 0."""
    window = Window.partitionBy("cell").orderBy("occurrences", desc("key"))
    position = when(
        col("cell") > NUM_SINGLETON_CELLS, row_number().over(window)
    ).otherwise(0)
    return rare_words.withColumn(
        "cell", shiftrightunsigned("key", HASH_BITS)
    ).withColumn("place", position)


def _collect_numpy_columns(df: DataFrame) -> list[np.ndarray]:
    columns = [column.to_numpy() for column in df.toArrow().columns]
    pa.default_memory_pool().release_unused()
    return columns


def _get_rare_or_unseen_keys(
    words: pa.LargeListArray, top_words: pa.Array, tree: WordTree
) -> pa.ListArray:
    """Return the keys of the rare or unseen words in each text."""
    encoded = words.values.dictionary_encode()
    keys = compute_word_keys(encoded.dictionary, top_words)
    indices = encoded.indices.to_numpy()
    is_unlisted = ~tree.lists(keys)[indices]
    offsets = lengths_to_offsets(is_unlisted)[words.offsets.to_numpy()]
    return pa.ListArray.from_arrays(offsets, keys.view(np.int64)[indices[is_unlisted]])
