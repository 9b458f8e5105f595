"""Train a maximum-entropy language model on the corpus and score documents by log probability.

Texts are ASCII-lowercased, split on ASCII whitespace, and terminated with one end-of-text token.

Training uses iterative parameter mixing (McDonald, Hall and Mann, "Distributed Training Strategies for
the Structured Perceptron", 2010). Each step broadcasts the weights, tasks run gradient descent on their
partition of that step's texts, and Spark averages the updates to each row. Every text is used in exactly
one step. The weights have a fixed size and are sent as compressed float16, and a task decompresses only
its working copy. A step's updates are deleted from disk when it ends. The word tree is broadcast once.
Texts are shuffled only if the vocabulary is too large to list in the tree.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from math import log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from hoplake.functions.logic import draw
from hoplake.llm.arrays import aligned_empty, iter_row_slices, lengths_to_offsets
from hoplake.llm.batches import (
    SLICE_BYTES,
    map_batches,
    get_utf8_buffers,
    sanitise_text,
)
from hoplake.llm.compression import CompressedArray, compress, decompress, widen
from hoplake.llm.lexicon import Lexicon, build_lexicon
from hoplake.llm.maxent import NUM_CELLS, WIDTH, MaxentModel
from hoplake.llm.terms import BROADCAST_BYTES, count_terms, sum_over_terms
from hoplake.scratch import stage, staged_briefly
from hoplake.session import SHUFFLE_CLEANUP_CONF, session_defaults
from hoplake.shipping import ship_package

# Spark's default batches hold thousands of texts and take tens of MB each. An executor keeps several copies per
# task: on-heap, off-heap and in the Python worker, where the weight table needs the memory.
_SESSION_SETTINGS = {
    **SHUFFLE_CLEANUP_CONF,
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "128",
}

# The weight table is split into this many blocks, each averaged by one task.
_NUM_BLOCKS = 256
_UPDATES_SCHEMA = "block long, visits binary, change binary"

# Averaged updates are collected in this many parts, since collect() holds several copies of a result at once.
_NUM_PARTS = 4


@dataclass(frozen=True)
class TrainingSettings:
    """The weight table has ``2 ** table_bits`` rows of 128 bytes. Each of the ``steps`` scans the corpus once.

    Every task writes its weight updates to the shuffle, so partitions are coalesced until each task
    trains on at least about ``tokens_per_task`` tokens per step, with at most ``max_tasks`` tasks.

    At most ``broadcast_words`` words are broadcast, at 12 bytes each. Rarer words are joined
    to the texts, which is slower but produces the same model.
    """

    table_bits: int = 20
    steps: int = 3
    rate: float = 0.4
    tokens_per_task: int = 4_800_000
    max_tasks: int = 8_192
    broadcast_words: int = 4_000_000


@dataclass(frozen=True)
class LanguageModel:
    """A model's lexicon and weights, with the staged word counts and text, token and type totals from training."""

    word_counts: DataFrame
    n_texts: int
    n_tokens: int
    n_types: int
    lexicon: Lexicon
    weights: np.ndarray

    @property
    def maxent(self) -> MaxentModel:
        """The model for use in this process."""
        return MaxentModel(
            self.lexicon.commonest, self.lexicon.tree.value, self.weights
        )

    def score(
        self, docs: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``base_score`` and ``score`` per text.

        ``score`` is the model's log10 probability of the whole text, and ``base_score`` is the unigram
        baseline with add-one smoothing. For unseen words, the baseline reserves one pseudocount and the
        model one per cell.

        Each input row produces one output row, including duplicates and null ids, and empty input gives
        empty output. A null or empty text is scored as a single end-of-text token. Other columns are ignored.
        """
        spark = docs.sparkSession
        top_words = self.lexicon.commonest
        tree = self.lexicon.tree
        weights_bc = spark.sparkContext.broadcast(
            CompressedArray(self.weights, np.float16)
        )

        def compute_gains(texts: pa.Array, rare_words: pa.Array) -> pa.Array:
            model = MaxentModel(top_words, tree.value, weights_bc.value)
            slices = _iter_word_slices(
                [pa.record_batch({"text": texts, "rare": rare_words})]
            )
            return pa.array(
                np.concatenate([model.gains(words, rare) for words, rare in slices])
            )

        ship_package(spark)
        gain = arrow_udf(compute_gains, "double")(sanitise_text(), "rare")
        texts = self.lexicon.with_rare_words(docs.select("doc_id", "text"), split_words)
        log_counts = self.word_counts.withColumn(
            "value", F.log10(col("occurrences") + 1)
        )
        with session_defaults(spark, _SESSION_SETTINGS):
            sums = sum_over_terms(
                texts,
                ["doc_id", gain.alias("gain")],
                split_words,
                log_counts,
                broadcast_bytes,
            )
        weights_bc.destroy()
        n_tokens = col("n_terms") + 1

        def unigram_score(unseen_types: int) -> Column:
            smoothed_total = self.n_tokens + self.n_types + unseen_types
            return (
                col("total")
                + log10(self.n_texts + 1)
                - n_tokens * log10(smoothed_total)
            )

        return sums.select(
            "doc_id",
            n_tokens.alias("n_tokens"),
            (col("n_found") + min(self.n_texts, 1)).alias("n_known"),
            unigram_score(1).alias("base_score"),
            (
                unigram_score(NUM_CELLS - min(self.n_texts, 1)) + col("gain") / log(10)
            ).alias("score"),
        )


def split_words(texts: pa.Array) -> pa.LargeListArray:
    """ASCII-lowercase each text and split it on ASCII whitespace, dropping empty tokens."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
    return pa.LargeListArray.from_arrays(
        offsets, tokens.values.filter(pa.array(is_word))
    )


def train_language_model(
    docs: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> LanguageModel:
    """Train on the full text of every row, including duplicates. Null texts are treated as empty.

    Word counts are exact, and frequency ties are broken lexicographically. The weights depend slightly
    on the input partitioning. Empty input gives a uniform distribution over cells.
    """
    with session_defaults(docs.sparkSession, _SESSION_SETTINGS):
        model = _build_unigram_model(docs, settings)
        tasks = min(
            1 + model.n_tokens // (settings.steps * settings.tokens_per_task),
            settings.max_tasks,
        )
        visits = np.zeros(len(model.weights), np.int64)
        for step in range(settings.steps):
            step_docs = docs.select("doc_id", "text").filter(
                draw(["doc_id", "text"], settings.steps) == step
            )
            _run_training_step(
                _partition_texts(step_docs, model.lexicon, tasks),
                model,
                visits,
                settings.rate,
            )
    return model


def _build_unigram_model(docs: DataFrame, settings: TrainingSettings) -> LanguageModel:
    """Build the initial model, whose zero weights ignore the context."""
    word_counts = stage(count_terms(docs, split_words))
    n_texts = docs.count()
    n_words, n_types = word_counts.agg(
        zeroifnull(F.sum("occurrences")), count("*")
    ).first()
    lexicon = build_lexicon(word_counts, n_texts, settings.broadcast_words)
    weights = np.zeros((1 << settings.table_bits, WIDTH), np.float32)
    return LanguageModel(
        word_counts,
        n_texts,
        n_words + n_texts,
        n_types + min(n_texts, 1),
        lexicon,
        weights,
    )


def _partition_texts(docs: DataFrame, lexicon: Lexicon, tasks: int) -> DataFrame:
    """Coalesce the texts and attach their ``rare`` words, restoring partitioning and row order after any join."""
    tagged = docs.coalesce(tasks).withColumns(
        {"task": spark_partition_id(), "turn": monotonically_increasing_id()}
    )
    texts = lexicon.with_rare_words(tagged, split_words)
    if lexicon.rare is not None:
        texts = texts.repartitionById(tasks, "task").sortWithinPartitions("turn")
    return texts.select(sanitise_text().alias("text"), "rare")


def _iter_word_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.LargeListArray, pa.StructArray]]:
    """Yield words and rare words for size-limited slices of whole texts, regardless of Spark's batch boundaries."""
    slices = []
    for batch in batches:
        # Cast before slicing: Arrow lowercases the wrong bytes if texts are cast after slicing.
        cast_batch = pa.record_batch(
            {"text": batch["text"].cast(pa.large_string()), "rare": batch["rare"]}
        )
        rows = pa.concat_batches([*slices[-1:], cast_batch])
        slices = [
            rows[row_slice]
            for row_slice in iter_row_slices(
                get_utf8_buffers(rows["text"])[1], SLICE_BYTES
            )
        ]
        yield from map(_extract_words, slices[:-1])
    yield from map(_extract_words, slices[-1:])
    pa.default_memory_pool().release_unused()


def _extract_words(rows: pa.RecordBatch) -> tuple[pa.LargeListArray, pa.StructArray]:
    return split_words(rows["text"]), rows["rare"].flatten()


def _run_training_step(
    texts: DataFrame, model: LanguageModel, visits: np.ndarray, learning_rate: float
) -> None:
    """Update each weight row by the mean delta across tasks, weighted by each task's visit count for that row."""
    spark = texts.sparkSession
    top_words = model.lexicon.commonest
    tree = model.lexicon.tree
    shape = model.weights.shape
    fp16 = (block.astype(np.float16) for block in np.split(model.weights, _NUM_BLOCKS))
    state_bc = spark.sparkContext.broadcast(
        list(zip(map(compress, np.split(visits, _NUM_BLOCKS)), map(compress, fp16)))
    )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local = MaxentModel(top_words, tree.value, aligned_empty(shape, np.float32))
        return _descend(batches, local, state_bc.value, learning_rate)

    updates = (
        map_batches(texts, train_partition, _UPDATES_SCHEMA)
        .repartition("block")
        .sortWithinPartitions("block")
    )
    with staged_briefly(
        spark, map_batches(updates, _average_updates, _UPDATES_SCHEMA)
    ) as averaged:
        state_bc.destroy()
        for part in range(_NUM_PARTS):
            for block, max_visits, delta in averaged.filter(
                col("block") % _NUM_PARTS == part
            ).collect():
                model.weights.reshape(_NUM_BLOCKS, -1)[block] += widen(
                    decompress(delta, np.float16)
                )
                visits.reshape(_NUM_BLOCKS, -1)[block] += decompress(
                    max_visits, np.int64
                )


def _descend(
    batches: Iterator[pa.RecordBatch],
    local: MaxentModel,
    start: list[tuple[bytes, bytes]],
    learning_rate: float,
) -> Iterator[pa.RecordBatch]:
    """Load the compressed visit counts and weights from ``start``, train ``local``, and yield per-block updates."""
    visits = np.empty(len(local.weights), np.int64)
    blocks = list(
        zip(
            visits.reshape(_NUM_BLOCKS, -1),
            local.weights.reshape(_NUM_BLOCKS, -1),
            start,
        )
    )
    for block_visits, weights, (start_visits, start_weights) in blocks:
        block_visits[:], weights[:] = decompress(start_visits, np.int64), widen(
            decompress(start_weights, np.float16)
        )
    local.learn(_iter_word_slices(batches), visits, learning_rate)
    for block, (block_visits, weights, (start_visits, start_weights)) in enumerate(
        blocks
    ):
        if (new_visits := block_visits - decompress(start_visits, np.int64)).any():
            yield _serialise_block_update(
                block,
                new_visits,
                weights - widen(decompress(start_weights, np.float16)),
            )


def _average_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.columns))
    for block, task_updates in groupby(rows, key=lambda row: row[0].as_py()):
        weighted_sum = total_visits = max_visits = 0
        for _, compressed_visits, delta in task_updates:
            visits = decompress(compressed_visits.as_py(), np.int64)[:, None]
            weighted_sum += visits * widen(
                decompress(delta.as_py(), np.float16)
            ).reshape(len(visits), -1)
            total_visits = total_visits + visits
            max_visits = np.maximum(max_visits, visits)
        yield _serialise_block_update(
            block, max_visits, weighted_sum / np.maximum(total_visits, 1)
        )


def _serialise_block_update(
    block: int, visits: np.ndarray, change: np.ndarray
) -> pa.RecordBatch:
    record = {
        "block": block,
        "visits": compress(visits),
        "change": compress(change.astype(np.float16)),
    }
    return pa.RecordBatch.from_pylist([record])
