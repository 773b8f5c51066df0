import pytest
from pyspark.sql import functions as F

from riskframe.operators import categories, joins, lookup
from riskframe.sources import lookups, schemas
from tests.support import assert_rows_equal, make_df


@pytest.fixture
def no_broadcast(monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)


def run_skewed_join(spark, how):
    fact_rows = [
        (n, "hot" if n % 2 else [None, "cold", "absent"][n % 3]) for n in range(3000)
    ]
    lookup_df = make_df(
        spark, [("hot", 1), ("cold", None), ("unused", 3)], "key string, value int"
    )
    joined_df = joins.lookup_join(
        make_df(spark, fact_rows, "id bigint, key string"),
        lookup_df,
        ["key"],
        "id",
        how,
        found="found",
    )
    return joined_df, [
        (key, n, 1 if key == "hot" else None, key in ("hot", "cold"))
        for n, key in fact_rows
    ]


def test_broadcast_lookup_join_returns_expected_rows(spark):
    assert_rows_equal(*run_skewed_join(spark, "left"))


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_join_does_not_drop_or_duplicate_rows(spark, no_broadcast, how):
    joined_df, expected = run_skewed_join(spark, how)
    assert_rows_equal(joined_df, [row for row in expected if how == "left" or row[-1]])


def test_salting_spreads_hot_key_across_partitions(spark, no_broadcast):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 8)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    joined_df, _ = run_skewed_join(session, "left")
    assert (
        joined_df.withColumn("task", F.spark_partition_id())
        .filter("key = 'hot'")
        .select("task")
        .distinct()
        .count()
        > 4
    )


@pytest.fixture(params=["as an expression", "by a join"])
def matching(request, monkeypatch):
    if request.param == "by a join":
        monkeypatch.setattr(lookup, "MAX_INLINE_PATTERNS", 1)


def test_capacity_lookup_uses_highest_priority_match(spark, matching):
    patterns = [
        (3, "Lark", 1),
        (1, "Lark Heavy II", 2),
        (2, "étoile", 0),
        (4, "X.4'\\", 7),
    ]
    expected = [
        ("lark heavy III", 2, "Lark Heavy II", 2, True),
        ("Lark Heavy I", 1, "Lark", 1, True),
        ("SuperÉTOILE", 1, "étoile", 0, True),
        ("x.4'\\", 1, "X.4'\\", 7, True),
        ("X-4'\\", 0, None, 1, False),
        ("e\u0301toile", 0, None, 1, False),
        ("", 0, None, 1, False),
        (None, 0, None, 1, False),
    ]
    families_df = make_df(spark, [row[:1] for row in expected], "rocket_family string")
    capacity_lookup = lookup.CapacityLookup(
        make_df(spark, patterns, schemas.CAPACITY_PATTERNS)
    )
    assert_rows_equal(capacity_lookup.add_to(families_df, "rocket_family"), expected)


def test_empty_facility_lookup_returns_nulls(spark):
    facility_lookup = lookup.FacilityLookup(make_df(spark, [], schemas.FACILITIES))
    assert_rows_equal(
        facility_lookup.add_to(make_df(spark, [("Pad",)], "location string")),
        [("Pad", None, None, None)],
    )


def test_built_in_lookups_add_capacity_and_site_key(spark):
    rows = [
        ("Delta III", "ELA-3, Kourou, Guiana Space Centre"),
        ("new shepard", None),
        ("Nova", "WALLOPS Island"),
    ]
    launches_df = make_df(spark, rows, "rocket_family string, location string")
    enriched_df = lookup.FacilityLookup(lookups.facilities(spark)).add_to(launches_df)
    enriched_df = lookup.CapacityLookup(lookups.capacity_patterns(spark)).add_to(
        enriched_df
    )
    assert_rows_equal(
        enriched_df.select("payload_capacity_kg", "payload_capacity_known", "site_key"),
        [
            (6100, True, "Guiana Space Centre"),
            (0, True, None),
            (10750, False, "Wallops"),
        ],
    )


def values(spark, counts):
    column_values = [value for value, count in counts.items() for _ in range(count)]
    return make_df(spark, enumerate(column_values), "launch_id bigint, kind string")


def test_groups_categories_with_fewer_than_ten_rows_and_preserves_nulls(spark):
    grouped_df = categories.group_rare_categories(
        values(spark, {"nine": 9, "ten": 10, "": 11, None: 1}), ["kind"]
    )
    expected = [("nine", "other"), ("ten", "ten"), ("", ""), (None, None)]
    assert_rows_equal(grouped_df.select("kind", "kind_grouped").distinct(), expected)


def test_cardinality_counts_existing_other_category_once(spark):
    cardinality_df = categories.compare_cardinality(
        values(spark, {"other": 12, "a": 10, "b": 2, "c": 1}), ["kind"]
    )
    assert_rows_equal(cardinality_df, [("kind", 4, 2, 3)])


def test_category_codes_round_trip_and_unused_other_gets_last_code(spark):
    codes_df = categories.assign_category_codes(
        categories.count_grouped_values(values(spark, {"z": 10, "Z": 10}), ["kind"])
    )
    assert_rows_equal(
        codes_df.drop("column_name"), [("Z", 0, 10), ("z", 1, 10), ("other", 2, 0)]
    )
    input_df = make_df(
        spark, enumerate(["z", "z ", None]), "launch_id bigint, kind_grouped string"
    )
    encoded_df = categories.encode(input_df, codes_df, {"kind_grouped": "kind_code"})
    assert_rows_equal(encoded_df, [(0, "z", 1), (1, "other", 2), (2, "other", 2)])
    encoded_input_df = make_df(
        spark, enumerate([0, 2, 99]), "launch_id bigint, kind_code int"
    )
    decoded_df = categories.decode(
        encoded_input_df, codes_df, {"kind_grouped": "kind_code"}
    )
    assert_rows_equal(decoded_df, [(0, 0, "Z"), (1, 2, "other"), (2, 99, "other")])
