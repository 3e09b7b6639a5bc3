"""Check that operators for skewed or ordered data distribute the work and return exact results."""

import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate, combinations

import pytest

from tests.support import rows_of
from twoarm.analysis.approximations import audience_overlap
from twoarm.analysis.resampling import assign_blocks
from twoarm.frames import (
    broadcast_if_small,
    collect_small,
    estimated_bytes,
    create_local_df,
)
from twoarm.operators.components import connected_components
from twoarm.operators.ordering import Ordered, RunningAggregate
from twoarm.operators.overlaps import find_similar_pairs, overlaps
from twoarm.operators.skew import HotKeys, join_to_users, look_up, repeat_rows
from twoarm.operators.touches import with_last_touch


def largest_partition_share(df):
    partition_sizes = Counter(
        df.selectExpr("spark_partition_id()").toArrow()[0].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture
def unaided(spark):
    """Return a session with auto-broadcast and AQE disabled so that neither can mask join skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


@pytest.mark.parametrize(
    "hot_time", ["id", "0"], ids=["many seconds", "copies of one row"]
)
def test_join_distributes_hot_user_across_partitions(unaided, hot_time):
    events_df = unaided.range(600_000, numPartitions=64).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS user_key",
        f"if(id % 3 = 0, {hot_time}, id) AS ts",
    )
    users_df = unaided.range(5000).selectExpr("id AS user_key")
    joined_df = join_to_users(events_df, users_df)

    assert largest_partition_share(events_df.join(users_df, "user_key")) > 1 / 3
    assert largest_partition_share(joined_df) < 1 / 10
    assert joined_df.count() == 600_000


def test_hot_key_detection_ignores_nulls_and_small_inputs(unaided):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    events_df = unaided.range(600_000).selectExpr(key_expr)
    assert list(HotKeys.find(events_df, "key").parts) == [7]
    assert not HotKeys.find(events_df.limit(3000), "key").parts
    assert not HotKeys.find(events_df.limit(0), "key").parts


def test_detects_hot_key_in_highly_compressed_input(unaided, tmp_path):
    unaided.range(2_000_000).selectExpr("7L AS key").write.parquet(
        str(tmp_path / "flood")
    )
    skewed_df = unaided.read.parquet(str(tmp_path / "flood"))
    assert estimated_bytes(skewed_df) < 100_000
    assert list(HotKeys.find(skewed_df, "key").parts) == [7]


def test_lookup_too_large_to_broadcast_is_salted(unaided):
    skewed_df = unaided.range(300_000, numPartitions=16).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = unaided.range(0, 300_000, 2).selectExpr("id AS key")
    salted_df = look_up(skewed_df, lookup_df, "key", by="id", max_rows=1000)
    assert largest_partition_share(salted_df) < 1 / 10
    assert (
        salted_df.count()
        == look_up(skewed_df, lookup_df, "key", by="id").count()
        == 200_000
    )


def test_audience_pairs_are_distributed_across_partitions(spark):
    members_df = spark.range(1000).selectExpr(
        "string(id % 100) AS audience", "string(id) AS user_id"
    )
    pairs_df = audience_overlap(members_df)
    assert pairs_df.count() == 4950 and largest_partition_share(pairs_df) < 1 / 2


def test_block_count_scales_with_each_pools_cell_count(spark):
    pool_expr = "if(id < 3000, 'large', string(id % 50)) AS pool"
    cells_df = assign_blocks(
        spark.range(8000).selectExpr(pool_expr, "id AS revenue_micros"), replicates=1000
    )
    assert cells_df.select("pool", "stream").distinct().count() == 3 + 50


def test_repeat_rows_distributes_output_across_partitions(unaided):
    counts = [("many", 100_001), ("one", 1), ("none", 0)]
    counts_df = create_local_df(unaided, counts, "x string, n bigint")
    repeated_df = repeat_rows(counts_df, "n")
    assert rows_of(repeated_df.groupBy("x").count()) == [("many", 100_001), ("one", 1)]
    assert largest_partition_share(repeated_df) < 1 / 4


def test_collect_and_broadcast_enforce_row_limits(unaided):
    def is_broadcast(max_rows):
        joined_df = unaided.range(100).join(
            broadcast_if_small(unaided.range(10), max_rows), "id"
        )
        return "BroadcastHashJoin" in joined_df._jdf.queryExecution().toString()

    assert is_broadcast(max_rows=10) and not is_broadcast(max_rows=9)
    assert len(collect_small(unaided.range(10), "numbers", max_rows=10)) == 10
    with pytest.raises(ValueError, match="more than 9 numbers"):
        collect_small(unaided.range(10), "numbers", max_rows=9)


def test_running_aggregates_span_range_partitions(strained_spark):
    values = random.Random(0).choices(range(-50, 50), k=300)
    df = create_local_df(strained_spark, enumerate(values), "place int, value bigint")
    ordered = Ordered.by(df, "place").with_running(
        total=RunningAggregate("sum", "value"),
        highest=RunningAggregate("max", "value - place"),
        lowest_ahead=RunningAggregate("min", "value - place", "onward"),
        everything=RunningAggregate("sum", "value", "all"),
    )

    shifted_values = [value - position for position, value in enumerate(values)]
    expected = zip(
        range(300),
        accumulate(values),
        accumulate(shifted_values, max),
        list(accumulate(shifted_values[::-1], min))[::-1],
        [sum(values)] * 300,
    )
    assert rows_of(ordered.rows.drop("value", "band")) == list(expected)
    assert ordered.rows.select("band").distinct().count() == 4


def test_last_touch_matches_brute_force_search(spark):
    randrange = random.Random(0).randrange
    touches = [(randrange(3), randrange(-150, 150), randrange(3)) for _ in range(90)]
    purchases = [
        (user, purchase_ts) for user in range(4) for purchase_ts in range(-160, 160)
    ]

    expected = []
    for user, purchase_ts in purchases:
        candidates = [
            (-ts, id_)
            for touch_user, ts, id_ in touches
            if touch_user == user and 1 <= purchase_ts - ts <= 10
        ]
        if candidates:
            expected.append(
                (user, purchase_ts, -min(candidates)[0], min(candidates)[1])
            )

    matched_df = with_last_touch(
        create_local_df(spark, purchases, "user_key bigint, ts bigint"),
        create_local_df(
            spark, touches, "user_key bigint, ts bigint, campaign_id bigint"
        ),
        lookback_seconds=10,
        details=["campaign_id"],
    )
    assert rows_of(matched_df) == expected


def test_overlaps_are_exact_when_bots_are_in_every_set(spark):
    rng = random.Random(0)
    sizes = (0, 1, 8, 30)
    user_sets = {
        item: set(rng.sample(range(10, 300), rng.choice(sizes))) for item in range(30)
    }
    for item, users in user_sets.items():
        users.update({1, 2} if item % 3 else {1})
    expected = [
        (a, b, len(user_sets[a]), len(user_sets[b]), len(user_sets[a] & user_sets[b]))
        for a, b in combinations(user_sets, 2)
    ]
    expected_similar = [
        pair for pair in expected if 10 * pair[4] >= pair[2] + pair[3] - pair[4]
    ]

    rows = [(user, item) for item, users in user_sets.items() for user in users]
    members_df = create_local_df(spark, rows, "user_key bigint, item bigint")
    assert rows_of(overlaps(members_df, chunk_size=4)) == expected
    assert (
        rows_of(find_similar_pairs(members_df, Fraction(1, 10), chunk_size=4))
        == expected_similar
    )
    assert 0 < len(expected_similar) < len(expected)


@pytest.mark.parametrize("links_per_task", [15, 1000])
def test_connected_components_handles_long_chains(spark, links_per_task):
    chain = random.Random(0).sample(range(100, 200), 100)
    edges = [*zip(chain, chain[1:]), (1, 2), (2, 3), (3, 1), (3, 1), (-4, 9), (7, 7)]
    edges_df = create_local_df(spark, edges, "a bigint, b bigint")
    labels = dict(connected_components(edges_df, links_per_task).collect())
    assert labels == dict.fromkeys(chain, 100) | {1: 1, 2: 1, 3: 1, -4: -4, 9: -4}
    assert connected_components(
        create_local_df(spark, [], "a bigint, b bigint")
    ).isEmpty()
