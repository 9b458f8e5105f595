"""Distribution of silver listings by location and type. Reports pre-aggregate counts before deriving metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    isnotnull,
    lit,
    try_divide,
    when,
)

from hoplake.functions.logic import all_of
from hoplake.functions.text import url_host
from hoplake.listings import CITY_KEY, LISTINGS, PRESENCE_FLAGS, STATE_KEY
from hoplake.operators.counting import count_by, most_frequent, total
from hoplake.operators.dedup import top_per_key
from hoplake.operators.joins import salted_join


def rollup_counts(gold: DataFrame) -> DataFrame:
    """Roll up gold counts at each ``depth`` from grand total (0) to city and type (4), with share of parent."""
    dimensions = list(LISTINGS.dimensions)
    count_col = LISTINGS.count_name
    depth = (len(dimensions) - bit_count(grouping_id())).alias("depth")
    grouping_sets = [dimensions[:length] for length in range(1, len(dimensions) + 1)]
    subtotals = gold.groupingSets(grouping_sets, *dimensions).agg(
        depth, total(count_col).alias(count_col)
    )
    # Aggregate the grand total separately, because a grouping set returns no row for an empty table.
    grand_total = gold.agg(lit(0).alias("depth"), total(count_col).alias(count_col))
    totals = subtotals.unionByName(grand_total, allowMissingColumns=True)

    hierarchy_path = array(*dimensions)
    parents = totals.filter(col("depth") < len(dimensions)).select(
        F.slice(hierarchy_path, 1, col("depth")).alias("parent"),
        col(count_col).alias("parent_total"),
    )
    children = totals.withColumn(
        "parent", when(col("depth") > 0, F.slice(hierarchy_path, 1, col("depth") - 1))
    )
    share = (col(count_col) / col("parent_total")).alias("share_of_parent")
    return salted_join(children, parents, ["parent"], dimensions, "left").select(
        "depth", *dimensions, count_col, share
    )


def compute_type_shares(listings: DataFrame) -> DataFrame:
    """Compute each type's share of a state and of its country; ``concentration`` is the ratio of the two."""
    type_counts = count_by(listings, [*STATE_KEY, "brewery_type"], "listings")
    # These windows run over pre-aggregated data: one row per state and type.
    state_total, country_type_total, country_total = (
        F.sum("listings").over(Window.partitionBy(*partition_cols))
        for partition_cols in (STATE_KEY, ["country", "brewery_type"], ["country"])
    )
    shares = type_counts.withColumns(
        {
            "state_share": col("listings") / state_total,
            "country_share": country_type_total / country_total,
        }
    )
    return shares.withColumn("concentration", col("state_share") / col("country_share"))


def get_top_cities(listings: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each state's top cities by listing count, with their state share and most frequent type."""
    cities = (
        count_by(listings, [*CITY_KEY, "brewery_type"], "listings")
        .groupBy(*CITY_KEY)
        .agg(
            F.sum("listings").alias("listings"),
            most_frequent("brewery_type", "listings").alias("top_type"),
        )
    )
    top_cities = top_per_key(
        cities.filter(isnotnull("city")),
        STATE_KEY,
        [desc("listings"), "city"],
        top_n,
        "city_rank",
    )
    share = (col("listings") / col("state_listings")).alias("state_share")
    ranked = top_cities.join(
        count_by(listings, STATE_KEY, "state_listings"), list(STATE_KEY)
    )
    return ranked.select(*STATE_KEY, "city_rank", "city", "listings", share, "top_type")


def coverage(listings: DataFrame) -> DataFrame:
    """Count listings with a website, phone, coordinates and all three: by country, type, both and overall."""
    flags = {flag.replace("has_", "with_"): col(flag) for flag in PRESENCE_FLAGS}
    measures = {"listings": lit(True), **flags, "with_all": all_of(flags.values())}
    group_cols = ["country", "brewery_type"]
    base_counts = listings.groupBy(*group_cols).agg(
        *(count_if(condition).alias(name) for name, condition in measures.items())
    )

    sums = [total(name).alias(name) for name in measures]
    grain = lit(["country_type", "country", "type"])[grouping_id()].alias("grain")
    subtotals = base_counts.groupingSets(
        [group_cols, ["country"], ["brewery_type"]], *group_cols
    ).agg(grain, *sums)
    grand_total = base_counts.agg(lit("all").alias("grain"), *sums)
    complete_share = try_divide("with_all", "listings").alias("complete_share")
    return subtotals.unionByName(grand_total, allowMissingColumns=True).select(
        "grain", *group_cols, *measures, complete_share
    )


def find_shared_hosts(listings: DataFrame, min_cities: int = 2) -> DataFrame:
    """Return the website hosts shared by listings in at least ``min_cities`` cities."""
    listings_with_host = listings.withColumn("host", url_host("website_url")).filter(
        isnotnull("host")
    )
    host_stats = (
        count_by(listings_with_host, ["host", *CITY_KEY], "listings")
        .groupBy("host")
        .agg(
            F.sum("listings").alias("listings"),
            count("city").alias("cities"),
            count_distinct("country").alias("countries"),
        )
    )
    return host_stats.filter(col("cities") >= min_cities)
