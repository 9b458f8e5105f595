"""Brewery listing schemas, cleaning rules, and sighting transformations shared across jobs.

A *sighting* is one fetched snapshot of a listing: the record fields plus ``sighting_id``,
``fetched_at`` and ``landed_at``. Rows with the same ``sighting_id`` are duplicate deliveries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, trim
from pyspark.sql.types import BooleanType, DoubleType, StringType

from hoplake.entity import Entity, build_schema
from hoplake.functions.logic import all_of
from hoplake.operators import cleaning
from hoplake.operators.dedup import keep_greatest

# Raw listing fields, in the order returned by the source API.
RECORD_SCHEMA = build_schema(
    id=StringType(),
    name=StringType(),
    brewery_type=StringType(),
    address_1=StringType(),
    address_2=StringType(),
    address_3=StringType(),
    city=StringType(),
    state_province=StringType(),
    postal_code=StringType(),
    country=StringType(),
    longitude=DoubleType(),
    latitude=DoubleType(),
    phone=StringType(),
    website_url=StringType(),
    state=StringType(),
    street=StringType(),
)

# Fields that the source API also returns under a legacy name.
LEGACY_COLUMN_ALIASES = {"address_1": "street", "state_province": "state"}

# Derived silver columns, mapped to their source fields.
PRESENCE_FLAGS = {
    "has_website": ["website_url"],
    "has_phone": ["phone"],
    "has_geolocation": ["latitude", "longitude"],
}
DIGIT_COLUMNS = {"cleaned_phone": "phone", "cleaned_postal_code": "postal_code"}

SILVER_SCHEMA = build_schema(
    **{
        field.name: field.dataType
        for field in RECORD_SCHEMA
        if field.name not in LEGACY_COLUMN_ALIASES.values()
    },
    **dict.fromkeys(PRESENCE_FLAGS, BooleanType()),
    **dict.fromkeys(DIGIT_COLUMNS, StringType()),
)

RECORD_FIELDS = tuple(RECORD_SCHEMA.names)
SILVER_COLUMNS = tuple(SILVER_SCHEMA.names)
STATE_KEY = ("country", "state_province")
CITY_KEY = (*STATE_KEY, "city")

# Sort key that orders a listing's sightings from earliest to latest.
RECENCY_COLUMNS = ("fetched_at", "sighting_id")


def normalise(records: DataFrame) -> DataFrame:
    """Apply all cleaning rules except the final conversion of empty strings to null."""
    return (
        records.transform(cleaning.lower_case, ["brewery_type"])
        .transform(cleaning.flag_present, PRESENCE_FLAGS)
        .transform(cleaning.fill_from, LEGACY_COLUMN_ALIASES)
        .transform(cleaning.title_case, CITY_KEY)
        .transform(cleaning.keep_digits, DIGIT_COLUMNS)
        .drop(*LEGACY_COLUMN_ALIASES.values())
    )


def clean(records: DataFrame) -> DataFrame:
    """Apply the silver cleaning rules.

    Empty strings are converted to null last, so an empty phone leaves ``has_phone`` true, and an
    empty ``state_province`` is not filled from ``state``.
    """
    return cleaning.empty_to_null(normalise(records))


def required_field_checks() -> dict[str, Column]:
    """Return a predicate per required silver field, true if its raw value will be non-null after cleaning."""
    required_columns = {
        "id": col("id"),
        "name": col("name"),
        "country": trim("country"),
        "state_province": trim(coalesce("state_province", "state")),
    }
    return {
        name: column.isNotNull() & (column != "")
        for name, column in required_columns.items()
    }


def is_complete() -> Column:
    """Return a predicate that is true if a raw record will be valid after cleaning. Never null."""
    return all_of(required_field_checks().values())


LISTINGS = Entity(
    record_schema=RECORD_SCHEMA,
    key=("id",),
    precedence=("folder_date", *RECORD_FIELDS[1:]),
    clean=clean,
    required=("id", "name", *STATE_KEY),
    silver_schema=SILVER_SCHEMA,
    partition_by=STATE_KEY,
    dimensions=(*CITY_KEY, "brewery_type"),
    count_name="total_breweries",
    screen=is_complete,
)


def filter_valid_ids(sightings: DataFrame) -> DataFrame:
    """Return the rows whose id is neither null nor empty."""
    return sightings.filter(col("id") != "")


def get_latest_listings(sightings: DataFrame) -> DataFrame:
    """Return each listing's latest sighting as a silver row, dropping the listing if that sighting is incomplete."""
    return LISTINGS.refine(sightings, RECENCY_COLUMNS).select(*SILVER_COLUMNS)


def get_latest_valid_listings(sightings: DataFrame) -> DataFrame:
    """Return each listing's latest complete sighting as a silver row, converting blanks to null first."""
    complete_df = cleaning.blank_to_null(sightings).filter(is_complete())
    return clean(keep_greatest(complete_df, LISTINGS.key, RECENCY_COLUMNS)).select(
        *SILVER_COLUMNS, "sighting_id"
    )
