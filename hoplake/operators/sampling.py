"""Deterministic sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, lit, xxhash64

from hoplake.operators.counting import count_by
from hoplake.operators.dedup import top_per_key
from hoplake.operators.joins import null_safe_join


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: str, sample_size: int, seed: int = 0
) -> DataFrame:
    """Sample ``sample_size`` rows uniformly from each stratum. Smaller strata are kept in full.

    Adds ``pick_no``, ``stratum_size`` and ``weight``, the number of rows that each sampled row represents.
    The sample depends only on the unique ``key`` and the seed.
    """
    sample = top_per_key(
        df, strata, [xxhash64(lit(seed), key), key], sample_size, "pick_no"
    )
    sample_with_sizes = null_safe_join(
        sample, count_by(df, strata, "stratum_size"), strata
    )
    return sample_with_sizes.withColumn(
        "weight", col("stratum_size") / least("stratum_size", lit(sample_size))
    )
