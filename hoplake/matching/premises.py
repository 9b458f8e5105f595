"""Record linkage for listings that describe the same premises under different IDs.

Listings in the same city are compared on six fields. The combinations of matching fields that identify a
duplicate are learned from the table itself. Each learned rule is then applied as an equality, so matching
takes a few aggregations and no pairwise comparisons, regardless of city size. Every match shares an address
or a grid cell, so these serve as blocking keys, and adding rules does not increase shuffle volume.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    create_map,
    floor,
    inline,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    to_json,
    transform,
    when,
)

from hoplake.functions.logic import all_not_null
from hoplake.functions.sphere import to_cartesian, has_valid_location, position
from hoplake.functions.text import (
    letters_and_digits,
    null_if_empty,
    url_site,
    usable_phone,
    extract_words,
)
from hoplake.listings import CITY_KEY, LISTINGS, STATE_KEY
from hoplake.operators.components import (
    connected_components,
    add_connected_groups,
    shared_value_edges_by_block,
)
from hoplake.operators.counting import count_by, most_frequent
from hoplake.operators.edit_distance import find_similar_text_pairs
from hoplake.operators.joins import salted_join
from hoplake.operators.linkage import learn_rules
from hoplake.scratch import stage

log = logging.getLogger(__name__)

MATCH_FIELDS = ("name", "address", "spot", "postal_code", "phone", "site")

# Branches of a chain share names, phone numbers and websites, so a match must also agree on one of these fields.
BLOCKING_FIELDS = frozenset({"address", "spot"})

# These fields locate a listing on their own, so rules that use one also apply when the city is missing or misspelt.
LOCATION_FIELDS = frozenset({"spot", "postal_code"})

# Side length of a cubic cell (``spot``) in each of four grids, staggered by a quarter cell along all axes. Each axis
# can separate two nearby points in only one grid, so points within a quarter of this length always share a cell.
GRID_CELL_KM = 0.24
_GRID_CELL_COLUMNS = ("spot", "spot_1", "spot_2", "spot_3")

# Standard street address abbreviations.
ADDRESS_ABBREVIATIONS = {
    "avenue": "ave",
    "boulevard": "blvd",
    "court": "ct",
    "drive": "dr",
    "highway": "hwy",
    "lane": "ln",
    "place": "pl",
    "road": "rd",
    "square": "sq",
    "street": "st",
    "suite": "ste",
    "north": "n",
    "east": "e",
    "south": "s",
    "west": "w",
}

# Names of at least this length match transitively, with up to this many edits per link.
MIN_FUZZY_LENGTH = 8
MAX_NAME_EDITS = 2


def _grid_cell_key(shift: float) -> Column:
    cell_indices = (
        floor(coordinate / GRID_CELL_KM + shift)
        for coordinate in to_cartesian(position()).values()
    )
    return when(has_valid_location(), concat_ws("/", *cell_indices))


def _address_key(address_col: str) -> Column:
    """Build a key from an address's numbers, then its abbreviated words, so ``12 Main Street`` equals ``Main St., 12``."""
    abbreviations = create_map(
        *(lit(word) for pair in ADDRESS_ABBREVIATIONS.items() for word in pair)
    )
    numbers = array_join(regexp_extract_all(address_col, lit(r"\p{Nd}+"), 0), " ")
    return concat(
        numbers,
        array_join(
            transform(
                extract_words(address_col),
                lambda word: coalesce(abbreviations[word], word),
            ),
            "",
        ),
    )


def _normalize_match_fields(listings: DataFrame) -> DataFrame:
    """Normalize each listing's match fields so they can be compared by equality."""
    field_exprs = {
        "name": letters_and_digits(regexp_replace("name", r"(?i)\A\s*the\s", "")),
        "address": _address_key("address_1"),
        **{
            name: _grid_cell_key(shift=grid_index / len(_GRID_CELL_COLUMNS))
            for grid_index, name in enumerate(_GRID_CELL_COLUMNS)
        },
        "postal_code": when(
            isnotnull("cleaned_postal_code"), letters_and_digits("postal_code")
        ),
        "phone": usable_phone(col("cleaned_phone")),
        "site": url_site("website_url"),
    }
    columns = [null_if_empty(expr).alias(field) for field, expr in field_exprs.items()]
    return stage(_canonicalize_names(stage(listings.select("id", *CITY_KEY, *columns))))


def _canonicalize_names(normalized: DataFrame) -> DataFrame:
    """Map all variants of a name within a city to one canonical spelling, keeping the original as ``own_name``."""
    names = (
        normalized.filter(length("name") >= MIN_FUZZY_LENGTH)
        .select(*CITY_KEY, "name")
        .dropna()
        .distinct()
    )
    endpoints = [
        struct(*CITY_KEY, col(f"text_{side}").alias("name")).alias(side)
        for side in ("a", "b")
    ]
    components = connected_components(
        find_similar_text_pairs(names, CITY_KEY, "name", MAX_NAME_EDITS).select(
            *endpoints
        )
    )
    canonical_names = components.select(
        "node.*", col("component.name").alias("spelling")
    )
    joined = salted_join(
        normalized, canonical_names, [*CITY_KEY, "name"], ["id"], "left"
    )
    return joined.withColumns(
        {"own_name": col("name"), "name": coalesce("spelling", "name")}
    ).drop("spelling")


def _drop_redundant_rules(rules: Sequence[frozenset[str]]) -> list[frozenset[str]]:
    """Drop rules that are strict supersets of another rule."""
    return [rule for rule in rules if not any(other < rule for other in rules)]


def _explode_blocking_keys(normalized: DataFrame) -> DataFrame:
    """Explode each listing to one row per non-null blocking key (``place``): its address and its cell in each grid."""
    address = struct(col("address").alias("place"), lit(False).alias("is_spot"))
    grid_cells = [
        struct(
            concat(lit(f"{grid_index}:"), name).alias("place"),
            lit(True).alias("is_spot"),
        )
        for grid_index, name in enumerate(_GRID_CELL_COLUMNS)
    ]
    return (
        normalized.select("*", inline(array(address, *grid_cells)))
        .filter(isnotnull("place"))
        .drop(*_GRID_CELL_COLUMNS)
    )


def _match_keys(rules: Sequence[frozenset[str]]) -> Column:
    """Build match keys such that two listings share a key in some block if and only if a rule matches them."""
    city_rules = [rule.union(CITY_KEY) for rule in rules]
    state_rules = [
        frozenset("own_name" if field == "name" else field for field in rule).union(
            STATE_KEY
        )
        for rule in rules
        if rule & LOCATION_FIELDS
    ]

    def build_key(fields: frozenset[str]) -> Column:
        columns = ["place" if field == "spot" else field for field in sorted(fields)]
        applies_to_block = col("is_spot") == ("spot" in fields)
        return when(applies_to_block & all_not_null(columns), to_json(struct(*columns)))

    return array(*map(build_key, _drop_redundant_rules(city_rules + state_rules))).cast(
        "array<string>"
    )


def _build_match_edges(
    normalized: DataFrame, rules: Sequence[frozenset[str]]
) -> DataFrame:
    """Build edges connecting all listings matched by the rules. Each rule must include ``address`` or ``spot``."""
    return shared_value_edges_by_block(
        _explode_blocking_keys(normalized),
        "id",
        [*STATE_KEY, "place"],
        _match_keys(rules),
    )


def match_premises(listings: DataFrame, min_probability: float = 0.9) -> DataFrame:
    """Add ``premises_id`` (the smallest listing ID at the premises) and ``premises_size`` to each listing."""
    normalized = _normalize_match_fields(listings)
    learned_rules = learn_rules(
        normalized.filter(isnotnull("city")), CITY_KEY, MATCH_FIELDS, min_probability
    )
    rules = [rule for rule in learned_rules if rule & BLOCKING_FIELDS and len(rule) > 1]
    log.info(
        "Listings match if they agree on any of: %s",
        [sorted(rule) for rule in _drop_redundant_rules(rules)],
    )
    matched = add_connected_groups(
        listings, "id", _build_match_edges(normalized, rules)
    )
    return matched.withColumnsRenamed(
        {"group_id": "premises_id", "group_size": "premises_size"}
    )


def merge_premises(matched: DataFrame) -> DataFrame:
    """Return one row per premises, with its ``listings`` count and most frequent city and brewery type."""
    premises_key = ["premises_id", *STATE_KEY]
    mode_cols = ["city", "brewery_type"]
    # Pre-aggregating leaves few rows even for the largest premises, so both modes can be computed in one shuffle.
    counts = count_by(
        matched.dropna(subset=premises_key), [*premises_key, *mode_cols], "votes"
    ).repartition(*premises_key)
    frequencies = {
        f"{name}_votes": F.sum("votes").over(Window.partitionBy(*premises_key, name))
        for name in mode_cols
    }
    modes = [most_frequent(name, f"{name}_votes").alias(name) for name in mode_cols]
    return (
        counts.withColumns(frequencies)
        .groupBy(*premises_key)
        .agg(*modes, F.sum("votes").alias("listings"))
    )


def count_premises(premises: DataFrame) -> DataFrame:
    """Count distinct premises and their underlying listings by the gold dimensions."""
    return premises.groupBy(*LISTINGS.dimensions).agg(
        count("*").alias("total_premises"), F.sum("listings").alias("total_listings")
    )
