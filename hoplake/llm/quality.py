"""Quality filtering based on a text's similarity to trusted documents versus the raw corpus.

Word unigrams and bigrams are hashed into buckets, and each corpus defines a multinomial over them
(Xie et al., "Data Selection for Language Models via Importance Resampling", 2023). A text's score
is the mean log-likelihood ratio over its n-grams. Only built-in Spark expressions are used.
Counting shuffles one hash per text, the duplicate texts, and one row per bucket per task. Scoring
requires no shuffle.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    length,
    lit,
    ln,
    percentile,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from hoplake.functions.logic import is_distinct_from, let
from hoplake.llm.selection import deduplicate_texts
from hoplake.scratch import stage

NUM_BUCKETS = 1 << 17

# Fixed-point units per nat. Log ratios are stored as integers so that sums are exact and results deterministic.
_FIXED_POINT_SCALE = 1000

# Minimum gap, in nats, between the median trusted score and the threshold, even if trusted scores barely vary.
_MIN_TOLERANCE = 0.15

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_WINDOW_SIZE = 3
_LOW_32_BITS_MASK = 0xFFFFFFFF


@dataclass(frozen=True)
class QualityRules:
    """The word count, repetition and score thresholds that a text must meet to be kept.

    If ``min_score`` is None, the threshold the model derived from its trusted texts is used.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_score: float | None = None


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket log ratios of trusted to raw probability, and the default score threshold."""

    log_ratios: tuple[int, ...] = field(repr=False)
    min_score: float

    def assess(
        self, text: Column | str = "text", rules: QualityRules = QualityRules()
    ) -> Column:
        """Return a struct with the quality metrics and filter result for each full text.

        Words are delimited by ASCII whitespace. The fields are ``n_words``; ``word_chars``, the code
        points in words; ``n_symbols``, the characters in ``#*$%&|<>``; ``n_dup_lines``, non-blank
        lines that duplicate an earlier line; ``n_repeat_words``, words in a three-word window that
        occurs more than once; ``base_failed``, too short or too repetitive; ``score``, in nats per
        n-gram; and ``kept``.

        Null text is treated as empty, so its metrics and score are 0. The score threshold is inclusive.
        The result depends only on the row's text, so duplicate rows get identical results.
        """
        text = coalesce(text, lit(""))
        min_score = self.min_score if rules.min_score is None else rules.min_score

        def compute_metrics(words: Column, hashes: Column) -> Column:
            counts = {
                "n_words": size(words),
                "word_chars": length(array_join(words, "")),
                "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
                "n_dup_lines": _count_duplicate_lines(text),
                "n_repeat_words": _words_in_repeated_windows(words, hashes),
            }
            count_columns = (
                count.cast("long").alias(name) for name, count in counts.items()
            )
            return struct(*count_columns, self._score(hashes).alias("score"))

        def apply_rules(metrics: Column) -> Column:
            is_repetitive = (
                100 * metrics.n_repeat_words
                > rules.max_repeat_percent * metrics.n_words
            )
            base_failed = (metrics.n_words < rules.min_words) | is_repetitive
            passed = ~base_failed & (metrics.score >= min_score)
            return metrics.withField("base_failed", base_failed).withField(
                "kept", passed
            )

        return let(
            let(
                _extract_words(text),
                lambda words: let(
                    _hash_words(words), lambda hashes: compute_metrics(words, hashes)
                ),
            ),
            apply_rules,
        )

    def _score(self, hashes: Column) -> Column:
        log_ratios = _long_array_literal(self.log_ratios)
        total = aggregate(
            _hash_ngrams(hashes),
            lit(0).cast("long"),
            lambda acc, ngram: acc + get(log_ratios, pmod(ngram, len(self.log_ratios))),
        )
        return total / (2.0 * _FIXED_POINT_SCALE * greatest(size(hashes), lit(1)))


def fit_quality_model(
    trusted: DataFrame,
    raw: DataFrame,
    num_buckets: int = NUM_BUCKETS,
    prior_count: float = 8.0,
) -> QualityModel:
    """Count the n-grams of both corpora, and derive the threshold from the scores of all trusted texts.

    Null texts have no n-grams. Each corpus is deduplicated first, so duplicates do not affect the result.

    Raw counts are scaled to the size of the trusted corpus, and both are then smoothed by adding
    ``prior_count`` to every bucket. A bucket that is rare in both therefore has a ratio near 1,
    regardless of corpus sizes. If either corpus has no words, every score is 0 and only the length
    and repetition rules reject texts.
    """
    trusted = stage(deduplicate_texts(trusted))
    raw = deduplicate_texts(raw)
    texts = trusted.select("text", lit(1).alias("trusted")).union(
        raw.select("text", lit(0))
    )
    ngrams = texts.select(
        "trusted",
        explode(let(_hash_words(_extract_words(col("text"))), _hash_ngrams)).alias(
            "gram"
        ),
    )
    bucket_counts = ngrams.groupBy(pmod("gram", num_buckets)).agg(
        F.sum("trusted"), F.count("*") - F.sum("trusted")
    )
    trusted_counts = [0] * num_buckets
    raw_counts = [0] * num_buckets
    for bucket, *counts in bucket_counts.collect():
        trusted_counts[bucket], raw_counts[bucket] = counts
    if not any(trusted_counts) or not any(raw_counts):
        return QualityModel((0,) * num_buckets, min_score=0.0)

    scale = sum(trusted_counts) / sum(raw_counts)
    ratios = (
        (n_trusted + prior_count) / (n_raw * scale + prior_count)
        for n_trusted, n_raw in zip(trusted_counts, raw_counts)
    )
    scores = trusted.select(
        _leave_one_out_score(trusted_counts, raw_counts, prior_count).alias("score")
    )
    return QualityModel(
        tuple(round(_FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios),
        _compute_threshold(scores),
    )


def _leave_one_out_score(
    trusted_counts: Sequence[int], raw_counts: Sequence[int], prior_count: float
) -> Column:
    """Score a trusted text with its own n-grams excluded from the trusted counts; null if it has no words.

    Including them would inflate its score relative to unlabelled texts of equal quality.
    """
    trusted_array = _long_array_literal(trusted_counts)
    raw_array = _long_array_literal(raw_counts)

    def mean_log_ratio(sorted_buckets: Column) -> Column:
        scale = (lit(sum(trusted_counts)) - size(sorted_buckets)) / sum(raw_counts)
        run_ends = transform(
            sorted_buckets,
            lambda bucket, index: when(
                is_distinct_from(bucket, get(sorted_buckets, index + 1)), index
            ),
        )

        def add_run(acc: Column, run_end: Column) -> Column:
            bucket = get(sorted_buckets, run_end)
            run_length = run_end - acc["last"]
            n_trusted = get(trusted_array, bucket) - run_length
            n_raw_scaled = get(raw_array, bucket) * scale
            total = acc["total"] + run_length * ln(
                (n_trusted + prior_count) / (n_raw_scaled + prior_count)
            )
            return struct(run_end.alias("last"), total.alias("total"))

        initial = struct(lit(-1).alias("last"), lit(0.0).alias("total"))
        return try_divide(
            aggregate(array_compact(run_ends), initial, add_run)["total"],
            size(sorted_buckets),
        )

    ngrams = let(_hash_words(_extract_words(col("text"))), _hash_ngrams)
    return let(
        sort_array(transform(ngrams, lambda ngram: pmod(ngram, len(raw_counts)))),
        mean_log_ratio,
    )


def _compute_threshold(scores: DataFrame) -> float:
    """Return Tukey's lower outlier fence for the scores, capped at their median minus ``_MIN_TOLERANCE``."""
    # Rounded scores have low cardinality, so exact quartiles need little memory.
    quartiles = percentile(
        F.round(col("score") * _FIXED_POINT_SCALE), [0.25, 0.5, 0.75]
    )
    q1, median, q3 = (
        quartile / _FIXED_POINT_SCALE for quartile in scores.agg(quartiles).first()[0]
    )
    return min(q1 - 1.5 * (q3 - q1), median - _MIN_TOLERANCE)


def _long_array_literal(values: Sequence[int]) -> Column:
    # The optimiser constant-folds this string into one array; a literal per bucket would overload the planner.
    return split(lit(",".join(map(str, values))), ",").cast("array<long>")


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def _hash_words(words: Column) -> Column:
    return transform(words, lambda word: F.hash(word))


def _hash_ngrams(hashes: Column) -> Column:
    """Return a unigram and a bigram hash for each word. The last word is paired with the end of the text."""
    return concat(
        hashes,
        transform(
            hashes, lambda word_hash, index: F.hash(word_hash, get(hashes, index + 1))
        ),
    )


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
    )
    return let(non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines)))


def _filter_repeated_keys(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the elements whose key occurs more than once. ``key`` must preserve the elements' sort order."""

    def keep_duplicates(sorted_values: Column) -> Column:
        def has_adjacent_duplicate(value: Column, index: Column) -> Column:
            return (key(value) == key(get(sorted_values, index - 1))) | (
                key(value) == key(get(sorted_values, index + 1))
            )

        return F.filter(sorted_values, has_adjacent_duplicate)

    return let(sort_array(values), keep_duplicates)


def _words_in_repeated_windows(words: Column, hashes: Column) -> Column:
    """Count the words covered by repeated windows.

    A numeric sort finds the few windows with duplicate hashes; only those are compared as strings.
    """

    def pack_hash_and_index(_: Column, index: Column) -> Column:
        window_hash = F.hash(
            *(get(hashes, index + offset) for offset in range(_WINDOW_SIZE))
        )
        return shiftleft(window_hash.cast("long"), 32).bitwiseOR(index)

    def resolve_window(packed: Column) -> Column:
        index = packed.bitwiseAND(_LOW_32_BITS_MASK).cast("int")
        window = concat_ws(
            " ", *(get(words, index + offset) for offset in range(_WINDOW_SIZE))
        )
        return struct(window.alias("window"), index.alias("place"))

    starts = F.slice(hashes, 1, greatest(size(hashes) - (_WINDOW_SIZE - 1), lit(0)))
    candidates = _filter_repeated_keys(
        transform(starts, pack_hash_and_index), lambda packed: shiftright(packed, 32)
    )
    repeated = _filter_repeated_keys(
        transform(candidates, resolve_window), lambda entry: entry["window"]
    )
    covered_indices = flatten(
        transform(
            repeated,
            lambda entry: sequence(entry.place, entry.place + _WINDOW_SIZE - 1),
        )
    )
    return size(array_distinct(covered_indices))
