"""Test lockstep detection against a brute-force comparison of all event pairs."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from ringlink.operators import lockstep
from ringlink.operators.lockstep import lockstep_components, lockstep_links
from ringlink.sources.literals import literal_table
from tests.support import (
    assert_rows_equal,
    count_shuffled_rows,
    settings,
    reference_connected_components,
)

EVENT_SCHEMA = "member_id bigint, item string, second bigint"
SECONDS_PER_DAY = 86_400


def brute_force_find_lockstep_groups(events, window_seconds, min_degree):
    dates_by_pair = defaultdict(set)
    for (a, item, second), (b, other_item, other_second) in combinations(
        sorted(events), 2
    ):
        if (
            a != b
            and item == other_item
            and abs(second - other_second) < window_seconds
        ):
            dates_by_pair[a, b].add(min(second, other_second) // SECONDS_PER_DAY)
    links = [pair for pair, dates in dates_by_pair.items() if len(dates) > 1]
    degrees = Counter(member for link in links for member in link)
    return [
        (member, label, degrees[member] >= min_degree)
        for member, label in reference_connected_components(links).items()
    ]


@pytest.mark.parametrize(
    ("members", "spread", "min_degree", "tile_side"),
    [(400, 45, 6, 512), (150, 25, 2, 8)],
)
def test_components_and_degrees_match_brute_force(
    spark, members, spread, min_degree, tile_side
):
    rng = random.Random(members)
    events = [
        (
            member,
            rng.choice("aaab"),
            rng.randrange(-1, 2) * SECONDS_PER_DAY + int(rng.gauss(0, spread)),
        )
        for member in range(members)
        for _ in range(rng.randrange(1, 4) if member % 100 else 12)
    ]
    expected = brute_force_find_lockstep_groups(events, 10, min_degree)
    assert {has_min_degree for *_, has_min_degree in expected} == {True, False}
    assert len({label for _, label, _ in expected}) > 1
    assert_rows_equal(
        lockstep_components(
            literal_table(spark, events * 2, EVENT_SCHEMA), 10, min_degree, tile_side
        ),
        expected,
    )


def test_cooccurrence_uses_exclusive_window_and_date_of_earlier_event(spark):
    times_by_pair = {
        (1, 2): [(0, 299), (SECONDS_PER_DAY + 100, SECONDS_PER_DAY + 399)],
        (3, 4): [(0, 299), (SECONDS_PER_DAY + 100, SECONDS_PER_DAY + 400)],
        (5, 6): [(0, 1), (SECONDS_PER_DAY - 1, SECONDS_PER_DAY + 1)],
        (7, 8): [
            (SECONDS_PER_DAY + 1, SECONDS_PER_DAY - 1),
            (SECONDS_PER_DAY + 9000, SECONDS_PER_DAY + 9000),
        ],
    }
    events = [
        (member, str(pair), ts)
        for pair, time_pairs in times_by_pair.items()
        for times in time_pairs
        for member, ts in zip(pair, times)
    ]
    assert_rows_equal(
        lockstep_links(literal_table(spark, events, EVENT_SCHEMA), 300, min_degree=1),
        [(1, 2), (7, 8)],
    )
    assert lockstep_components(literal_table(spark, [], EVENT_SCHEMA), 300).isEmpty()
    with pytest.raises(ValueError, match="divide a day"):
        lockstep_components(literal_table(spark, events, EVENT_SCHEMA), 7)


def test_flash_sale_cost_scales_linearly_with_buyers_and_ring_size(spark, monkeypatch):
    products = []
    original_product = lockstep.group_product
    monkeypatch.setattr(
        lockstep,
        "group_product",
        lambda *args: products.append(original_product(*args)) or products[-1],
    )

    def measure_cost(num_buyers):
        # All members buy in the first sale. Even IDs buy again together; odd IDs each buy again on a different day.
        seconds_expr = f"explode(array(id % 250, if(id % 2 = 0, 1, id + 1) * {SECONDS_PER_DAY} + id * 7 % 251)) AS second"
        events = spark.range(num_buyers).selectExpr(
            "id AS member_id", "'tea' AS item", seconds_expr
        )
        components = lockstep_components(events, 300, min_degree=6)
        assert_rows_equal(
            components.groupBy("component_id", "has_min_degree").count(),
            [(0, True, num_buyers // 2)],
        )
        return (
            sum(df.count() for df in products[-2:]),
            lockstep_links(events, 300, min_degree=6).count(),
        )

    assert all(
        doubled < 2.5 * baseline
        for baseline, doubled in zip(measure_cost(4000), measure_cost(8000))
    )


def test_events_in_single_member_time_slots_are_shuffled_once(spark):
    events = spark.range(300).selectExpr(
        "id AS member_id", "string(id) AS item", "id * 7 AS second"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            count_shuffled_rows(
                spark, lambda: lockstep_links(events, 300, min_degree=1)
            )
            < 3 * 300
        )
