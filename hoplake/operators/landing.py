"""Convert batches and typed rows to JSON records for the bronze layer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode, struct, to_json

from hoplake.functions.json_text import LOSSLESS_JSON_OPTIONS, array_elements


def explode_batches(batches: DataFrame, body_col: str) -> DataFrame:
    """Explode a column of JSON arrays into one row per element, with ``element_no`` and ``record_json``.

    Null and unknown fields are preserved. A body that is not a well-formed array produces no rows.
    """
    elements = posexplode(array_elements(col(body_col))).alias(
        "element_no", "record_json"
    )
    return batches.select("*", elements).drop(body_col)


def serialise_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Serialise the columns to a single-line JSON object in ``record_json``, including null fields."""
    return df.withColumn(
        "record_json", to_json(struct(*columns), LOSSLESS_JSON_OPTIONS)
    )
