"""Tests that compare the matching operators with brute-force results on synthetic names and graphs."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, when

from hoplake.matching.names import find_similar_name_pairs
from hoplake.matching.premises import MATCH_FIELDS, match_premises, merge_premises
from hoplake.matching.queries import gold_distinct_premises, learned_listing_matching
from hoplake.matching.spelling import resolve_canonical_cities
from hoplake.operators.components import (
    add_connected_groups,
    shared_value_edges,
    shared_value_edges_by_block,
)
from hoplake.operators.edit_distance import find_similar_text_pairs
from hoplake.operators.linkage import count_patterns
from hoplake.scratch import stage_with_count
from hoplake.session import session_defaults
from tests.support import assert_rows, brute_force_connected_components
from tests.tables import make_table_df, make_listing, write_tables


def get_shuffle_write_bytes(spark):
    """Return the total shuffle bytes written by the session."""
    spark_context = spark._jsc.sc()
    spark_context.listenerBus().waitUntilEmpty()
    return spark_context.statusStore().executorList(True).head().totalShuffleWrite()


def edit_distance(a, b):
    costs = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        previous_costs, costs = costs, [i]
        for j, char_b in enumerate(b):
            costs.append(
                min(
                    previous_costs[j + 1] + 1,
                    costs[-1] + 1,
                    previous_costs[j] + (char_a != char_b),
                )
            )
    return costs[-1]


def add_typo(text, rng, alphabet="abé초🍺"):
    position = rng.randrange(len(text) + 1)
    return (
        text[:position]
        + rng.choice(["", *alphabet])
        + text[position + rng.randrange(2) :]
    )


def test_connected_components_handle_long_chains_stars_and_cycles(spark):
    rng = random.Random(3)
    nodes = rng.sample(range(5_000), 900)
    edges = [
        *pairwise(nodes[:400]),
        *((nodes[400], leaf) for leaf in nodes[400:600]),
        *(tuple(rng.choices(nodes[600:], k=2)) for _ in range(170)),
    ]
    nodes_df = spark.createDataFrame([(node,) for node in nodes], "id int")
    components_df = add_connected_groups(
        nodes_df, "id", spark.createDataFrame(edges + edges[:9], "a int, b int")
    )
    assert_rows(components_df, brute_force_connected_components(nodes, edges))


def test_skewed_value_produces_one_edge_per_matching_row(spark):
    nodes_df = spark.range(150_000)
    values = array(
        when(col("id") % 3 == 0, -1), when(col("id") < 6, floor(col("id") / 2))
    )
    edges_df = shared_value_edges(nodes_df, "id", values)
    assert edges_df.count() == 50_006
    components_df = (
        add_connected_groups(nodes_df, "id", edges_df)
        .filter("group_size > 1")
        .groupBy("group_id", "group_size")
        .count()
    )
    assert_rows(components_df, [(0, 50_002, 50_002), (4, 2, 2)])


@pytest.mark.parametrize("rows_per_piece", [1, 20, 10_000])
def test_shared_values_link_rows_in_normal_and_skewed_blocks(spark, rows_per_piece):
    rng = random.Random(8)
    blocks = [0] * 200 + [None] * 5 + rng.choices(range(1, 150), k=300)
    rows = [
        (
            row_id,
            block,
            [
                rng.choice([None, f"{block} {rng.randrange(150 if block == 0 else 4)}"])
                for _ in "ab"
            ],
        )
        for row_id, block in enumerate(blocks)
    ]
    linked_pairs = [
        (a[0], b[0]) for a, b in combinations(rows, 2) if set(a[2]) & set(b[2]) - {None}
    ]
    df = spark.createDataFrame(rows, "id int, block int, held array<string>")
    edges_df = shared_value_edges_by_block(
        df, "id", ["block"], col("held"), rows_per_piece
    )
    assert_rows(
        add_connected_groups(df.select("id"), "id", edges_df),
        brute_force_connected_components(range(len(rows)), linked_pairs),
    )


@pytest.mark.parametrize(("max_edits", "block_size"), [(1, 2), (2, 8), (2, 1_000)])
def test_finds_all_text_pairs_within_edit_distance(spark, max_edits, block_size):
    rng = random.Random(4)
    texts = {("long", "x" * 400 + suffix) for suffix in ["", "y", "yzz"]} | {
        ("short", "")
    }
    for group, base_text in [
        ("short", "ab"),
        ("crowded", "abéabrewing"),
        (None, "abéabrewing"),
    ]:
        variants = [base_text]
        for _ in range(70):
            variants.append(add_typo(rng.choice(variants), rng))
        texts |= {(group, text) for text in variants}
    expected = [
        (group, min(a, b), max(a, b), distance)
        for (group, a), (other_group, b) in combinations(texts, 2)
        if group == other_group and (distance := edit_distance(a, b)) <= max_edits
    ]
    df = spark.createDataFrame(list(texts), "city string, name string")
    assert_rows(
        find_similar_text_pairs(df, ["city"], "name", max_edits, block_size), expected
    )


def test_long_common_substring_preserves_pairs_without_staging_more_rows(
    spark, monkeypatch
):
    rng = random.Random(7)
    variants = {"".join(rng.choices("abcdefgh", k=8)) for _ in range(600)}
    variants |= {add_typo(variant, rng) for variant in sorted(variants)[:40]}
    similar_pairs = [
        (a, b, distance)
        for a, b in combinations(variants, 2)
        if (distance := edit_distance(a, b)) <= 2
    ]
    staged_row_counts = Counter()

    def stage_and_record_count(df):
        staged_df, row_count = stage_with_count(df)
        staged_row_counts[length] += row_count
        return staged_df

    monkeypatch.setattr("hoplake.operators.edit_distance.stage", stage_and_record_count)
    for length in (60, 3_000):
        common_text, offsets = "".join(rng.choices("ijklmnop", k=length)), (
            0,
            length // 2,
            length,
        )
        names = {
            (offset, variant): common_text[:offset] + variant + common_text[offset:]
            for offset in offsets
            for variant in variants
        }
        names_df = spark.createDataFrame(
            [(offset, name) for (offset, _), name in names.items()],
            "city int, name string",
        )
        expected = [
            (offset, *sorted([names[offset, a], names[offset, b]]), distance)
            for offset in offsets
            for a, b, distance in similar_pairs
        ]
        assert_rows(find_similar_text_pairs(names_df, ["city"], "name", 2), expected)
    assert staged_row_counts[3_000] <= staged_row_counts[60] < 100 * len(variants)


def test_high_frequency_name_yields_each_pair_once(spark):
    name_by_id = {
        f"id {i}": name
        for i, name in enumerate(["alderbrewing"] * 120 + ["alderbrewin"] * 9)
    }
    listings_df = make_table_df(
        spark,
        "silver_snapshot",
        [
            make_listing(listing_id, name=name)
            for listing_id, name in name_by_id.items()
        ],
    )
    expected = [
        (a, b, edit_distance(name_by_id[a], name_by_id[b]))
        for a, b in combinations(sorted(name_by_id), 2)
    ]
    assert_rows(find_similar_name_pairs(listings_df, tile_size=2), expected)


def test_small_text_groups_avoid_per_segment_shuffle(spark):
    rng = random.Random(8)
    rows = [
        (i % 100, "".join(rng.choices("abcdefghijklmnop", k=24))) for i in range(3_000)
    ]
    texts_df = spark.createDataFrame(
        [*rows, (0, rows[0][1] + "z")], "city int, name string"
    )
    with session_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        bytes_before = get_shuffle_write_bytes(spark)
        assert_rows(
            find_similar_text_pairs(texts_df, ["city"], "name", 2),
            [(*rows[0], rows[0][1] + "z", 1)],
        )
        assert 0 < get_shuffle_write_bytes(spark) - bytes_before < 300 * len(rows)


def test_canonical_city_spellings_resolve_transitively(spark):
    chain_rows = [("X", "Y", "a" * length, 100 + length) for length in range(1, 12)]
    tied_rows = [("X", "Z", "ab", 5), ("X", "Z", "aa", 5), ("X", "Z", "a", 1)]
    spellings_df = spark.createDataFrame(
        chain_rows + tied_rows, ["country", "state_province", "city", "sightings"]
    )
    expected = [(*row, "a" * 11, 11 - len(row[2])) for row in chain_rows]
    expected += [
        (*tied_rows[0], "ab", 0),
        (*tied_rows[1], "aa", 0),
        (*tied_rows[2], "aa", 1),
    ]
    assert_rows(resolve_canonical_cities(spellings_df), expected)


def test_agreement_pattern_counts_match_brute_force(spark):
    rng = random.Random(5)
    rows = [
        (rng.randrange(2), *rng.choices(["a", "b", "c", None], k=3)) for _ in range(80)
    ]
    expected = Counter(
        sum(2**bit for bit, (x, y) in enumerate(zip(a[1:], b[1:])) if x and x == y)
        for a, b in combinations(rows, 2)
        if a[0] == b[0]
    )
    df = spark.createDataFrame(rows, "city int, p string, q string, r string")
    assert list(count_patterns(df, ["city"], ["p", "q", "r"])) == [
        expected[mask] for mask in range(8)
    ]


@pytest.fixture(scope="module")
def planted_duplicates(tmp_path_factory):
    """Write listings with known duplicates, prefixing each listing ID with its ground-truth premises ID."""
    rng = random.Random(6)

    def make_premises_listing(premises_no):
        name = "".join(rng.choices("abcdefghijklmnop", k=9))
        return make_listing(
            f"{premises_no:04}",
            (10 + rng.random() / 10, 20 + rng.random() / 10),
            name=f"{name} Brewing",
            city=rng.choice(["Port Alder", "Elm-haven", "Birchwick"]),
            address_1=f"{premises_no} Main St",
            postal_code=(postal_code := str(rng.randrange(100, 110))),
            cleaned_postal_code=postal_code,
            cleaned_phone=f"55501{premises_no:04}",
            website_url=f"http://{name}.example",
        )

    rows = [make_premises_listing(premises_no) for premises_no in range(400)]
    for copy_no, original in enumerate(rng.choices(rows[:60], k=90)):
        null_fields = dict.fromkeys(
            rng.sample(["address_1", "cleaned_phone", "website_url", "brewery_type"], 2)
        )
        rows.append(
            original
            | null_fields
            | {
                "id": f"{original['id']} {copy_no}",
                "name": add_typo(original["name"], rng),
            }
        )
    for premises_no, head_office in enumerate(rows[100:115], start=500):
        shared_fields = {
            field: head_office[field]
            for field in ("name", "city", "cleaned_phone", "website_url")
        }
        rows.append(make_premises_listing(premises_no) | shared_fields)
    for original in rows[200:250]:
        nearby_coordinates = {
            "latitude": original["latitude"] + 0.0003,
            "longitude": original["longitude"] - 0.0003,
        }
        address_variant = (
            original["address_1"].replace("St", "Street")
            if rng.random() < 0.5
            else None
        )
        rows.append(
            original
            | nearby_coordinates
            | {"id": f"{original['id']} 47 m away", "address_1": address_variant}
        )
    rows += [
        rows[0] | {"id": "0000 typo", "city": "Prt Aldr"},
        rows[70] | {"id": "0070 no city", "city": None},
    ]
    rows += [make_listing("0900", city=None), make_listing("0901", name=" ")]
    return write_tables(tmp_path_factory.mktemp("duplicates"), silver_snapshot=rows)


def test_matching_merges_duplicates_but_not_branch_locations(spark, planted_duplicates):
    matched_rows = learned_listing_matching(spark, planted_duplicates).collect()
    assert len(matched_rows) == 559
    assert [row.id for row in matched_rows if row.premises_id != row.id[:4]] == []
    assert {row.brewery_type for row in matched_rows} == {"micro"}
    assert [row.id for row in matched_rows if row.city is None] == ["0900"]
    assert sum(row.is_counted for row in matched_rows) == 417


def test_shuffle_size_does_not_scale_with_rule_count(spark, monkeypatch):
    def make_unique_listing(index):
        unique_fields = dict.fromkeys(
            ["name", "address_1", "postal_code", "cleaned_postal_code"], str(index)
        )
        contact_fields = {
            "cleaned_phone": f"55501{index:04}",
            "website_url": f"http://{index}.example",
        }
        return make_listing(
            f"{index:04}", (10 + index / 100, 20.0), **unique_fields, **contact_fields
        )

    listings_df = make_table_df(
        spark, "silver_snapshot", [make_unique_listing(n) for n in range(3_000)]
    )
    spark_context = spark._jsc.sc()

    def get_total_shuffle_bytes():
        spark_context.listenerBus().waitUntilEmpty()
        return spark_context.statusStore().executorList(True).head().totalShuffleWrite()

    def measure_shuffle_bytes(rules):
        monkeypatch.setattr(
            "hoplake.matching.premises.learn_rules",
            lambda *_: list(map(frozenset, rules)),
        )
        bytes_before = get_total_shuffle_bytes()
        assert match_premises(listings_df).filter("premises_size = 1").count() == 3_000
        return get_total_shuffle_bytes() - bytes_before

    assert (
        0
        < measure_shuffle_bytes(list(combinations(MATCH_FIELDS, 3)))
        < 1.5 * measure_shuffle_bytes([MATCH_FIELDS])
    )


def test_premises_are_counted_once(spark, planted_duplicates):
    totals_df = gold_distinct_premises(spark, planted_duplicates).agg(
        F.sum("total_premises"), F.sum("total_listings")
    )
    assert_rows(totals_df, [(417, 559)])


def test_merge_selects_most_frequent_city_and_type_independently_in_one_scan(spark):
    city_type_pairs = (
        [("Ash", "micro")] * 2
        + [("Elm", "nano"), ("Elm", "bar"), ("Elm", None)]
        + [(None, "nano")] * 4
    )
    rows = [("1", "X", "Y", *pair) for pair in city_type_pairs]
    rows += [
        ("2", "X", "Y", "Elm", "bar"),
        ("2", "X", "Y", "Ash", "nano"),
        ("3", "X", "Y", None, None),
    ]
    columns = ["premises_id", "country", "state_province", "city", "brewery_type"]
    merged_df = merge_premises(spark.createDataFrame(rows, columns))
    plan = merged_df._jdf.queryExecution().executedPlan().toString()
    expected = [("1", "Elm", "nano", 9), ("2", "Ash", "bar", 2), ("3", None, None, 1)]
    assert_rows(merged_df.drop("country", "state_province"), expected)
    assert (plan.count("Scan "), plan.count("Exchange ")) == (1, 2)
