"""Reports on listing change history, which silver's single row per listing does not capture."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    explode,
    expr,
    isnotnull,
    isnull,
    lead,
    max_by,
    sequence,
    struct,
    when,
)

from hoplake.functions.dates import week_start
from hoplake.functions.logic import any_of, is_distinct_from, concat_matching_names
from hoplake.listings import (
    LISTINGS,
    RECENCY_COLUMNS,
    SILVER_COLUMNS,
    STATE_KEY,
    clean,
    filter_valid_ids,
)
from hoplake.operators.changes import find_changed_rows
from hoplake.operators.counting import count_by
from hoplake.operators.dedup import keep_greatest
from hoplake.operators.sequences import sessionize, with_next_row

# A change in any of these columns starts a new version of a listing.
TRACKED_COLUMNS = (
    "name",
    "brewery_type",
    "city",
    "state_province",
    "country",
    "cleaned_phone",
    "website_url",
)

# These columns are forward-filled independently in a listing's golden record.
FORWARD_FILL_COLUMNS = (
    "name",
    "brewery_type",
    "address_1",
    "city",
    "state_province",
    "postal_code",
    "country",
    "cleaned_phone",
    "website_url",
)


def build_version_history(sightings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 listing history. Each version is valid from its first sighting until the next starts."""
    valid_sightings = LISTINGS.clean_valid(sightings).select(
        "id", *RECENCY_COLUMNS, *TRACKED_COLUMNS
    )
    is_changed = any_of(
        is_distinct_from(name, f"next.{name}") for name in TRACKED_COLUMNS
    )
    sessions = sessionize(valid_sightings, ["id"], RECENCY_COLUMNS, is_changed)
    return sessions.groupBy(
        "id", col("spell_no").cast("int").alias("version_no"), *TRACKED_COLUMNS
    ).agg(
        F.min("fetched_at").alias("valid_from"),
        F.max(when(col("ends_spell"), col("next.fetched_at"))).alias("valid_to"),
        count("*").alias("sightings"),
    )


def transitions(sightings: DataFrame) -> DataFrame:
    """Count brewery type changes between consecutive sightings, by the later sighting's week and country."""
    sightings_with_type = LISTINGS.clean_valid(sightings).filter(
        isnotnull("brewery_type")
    )
    consecutive_pairs = with_next_row(
        sightings_with_type.select("id", *RECENCY_COLUMNS, "country", "brewery_type"),
        ["id"],
        RECENCY_COLUMNS,
    )
    return (
        consecutive_pairs.filter(col("brewery_type") != col("next.brewery_type"))
        .groupBy(
            week_start("next.fetched_at").alias("week_start"),
            col("next.country").alias("country"),
            col("brewery_type").alias("from_type"),
            col("next.brewery_type").alias("to_type"),
        )
        .agg(count("*").alias("transitions"), count_distinct("id").alias("listings"))
    )


def compute_weekly_counts(sightings: DataFrame) -> DataFrame:
    """Count listings per state and type as of the end of each week.

    A listing's last sighting in a week is valid until the week of its next sighting. Listings are
    pre-aggregated by validity interval, so only the counts are exploded into one row per week.
    """
    group_cols = [*STATE_KEY, "brewery_type"]
    count_col = LISTINGS.count_name
    sightings_with_week = sightings.withColumn("first_week", week_start("fetched_at"))
    final_week = sightings.select(week_start(F.max("fetched_at"))).scalar()
    # Each window partition has at most one row per week for a listing.
    next_week = lead("first_week").over(Window.partitionBy("id").orderBy("first_week"))
    intervals = keep_greatest(
        sightings_with_week, ["id", "first_week"], RECENCY_COLUMNS
    ).withColumn("last_week", date_sub(next_week, 7))

    weeks = sequence("first_week", "last_week", expr("INTERVAL 7 DAYS"))
    return (
        count_by(
            LISTINGS.clean_valid(intervals),
            [*group_cols, "first_week", "last_week"],
            count_col,
        )
        .withColumn("last_week", coalesce("last_week", final_week))
        .withColumn("week_start", explode(weeks))
        .groupBy("week_start", *group_cols)
        .agg(F.sum(count_col).alias(count_col))
    )


def build_golden_records(sightings: DataFrame) -> DataFrame:
    """Return each listing with the latest non-null value of every field. Coordinates are selected as a pair."""

    def get_latest_value(value: Column | str, is_present: Column) -> Column:
        return max_by(value, when(is_present, struct(*RECENCY_COLUMNS)))

    sightings_with_id = filter_valid_ids(sightings)
    latest_values = [
        get_latest_value(name, isnotnull(name)).alias(name)
        for name in FORWARD_FILL_COLUMNS
    ]
    position = get_latest_value(
        struct("longitude", "latitude"), col("has_geolocation")
    ).alias("position")
    golden_records = (
        clean(sightings_with_id).groupBy("id").agg(*latest_values, position)
    )
    # Count separately; otherwise the wide rows would be shuffled once per sighting instead of once per listing.
    sighting_counts = sightings_with_id.groupBy("id").agg(
        count_distinct("sighting_id").alias("sightings")
    )
    return golden_records.join(sighting_counts, "id").select(
        "id", *FORWARD_FILL_COLUMNS, "position.*", "sightings"
    )


def build_change_feed(old_snapshot: DataFrame, new_snapshot: DataFrame) -> DataFrame:
    """Return the inserts, deletes and updates between two silver snapshots, with old and new locations."""
    compare_cols = [name for name in SILVER_COLUMNS if name not in LISTINGS.key]
    change_type = (
        when(isnull("old"), "insert").when(isnull("new"), "delete").otherwise("update")
    )
    changed_cols = concat_matching_names(
        {name: is_distinct_from(f"old.{name}", f"new.{name}") for name in compare_cols}
    )
    return find_changed_rows(
        old_snapshot, new_snapshot, LISTINGS.key, compare_cols, deletes=True
    ).select(
        "id",
        change_type.alias("change_type"),
        when(change_type == "update", changed_cols).alias("changed_columns"),
        *(
            col(f"{side}.{name}").alias(f"{side}_{name}")
            for side in ("old", "new")
            for name in STATE_KEY
        ),
    )
