"""The user events entity, which also serves as a template for adding other record types to the lake."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    TimestampNTZType,
)

from hoplake.entity import Entity, build_schema
from hoplake.operators import cleaning

_FIELDS = {
    "event_id": LongType(),
    "ts": TimestampNTZType(),
    "user_id": LongType(),
    "event_type": StringType(),
    "value": DoubleType(),
    "props": StringType(),
}


def clean(events: DataFrame) -> DataFrame:
    """Lower-case the event type, convert empty strings to null and add ``event_date``."""
    return (
        events.transform(cleaning.lower_case, ["event_type"])
        .transform(cleaning.empty_to_null)
        .withColumn("event_date", to_date("ts"))
    )


EVENTS = Entity(
    record_schema=build_schema(**_FIELDS),
    key=("event_id",),
    precedence=("ts", "user_id", "event_type", "value", "props"),
    clean=clean,
    required=("ts", "user_id", "event_type"),
    silver_schema=build_schema(**_FIELDS, event_date=DateType()),
    partition_by=(),
    dimensions=("event_date", "event_type"),
    count_name="total_events",
)
