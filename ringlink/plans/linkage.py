"""Link members by shared key values."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ringlink.operators.held_keys import KEY_COLUMNS, HeldKeys
from ringlink.operators.joins import skew_join, with_group_size
from ringlink.operators.pair_census import count_shared_keys
from ringlink.operators.scaling import sample_deviations
from ringlink.plans.cleaning import MEMBER_TIME_COLUMNS
from ringlink.plans.identities import key_value
from ringlink.rules import RingRules
from ringlink.sources.scratch import materialise

_HAS_MEMBER_TIMES = " AND ".join(
    f"{column} IS NOT NULL" for column in MEMBER_TIME_COLUMNS
)
_LINK_COLUMNS = ("ring_id", "member_a", "member_b", "total_points")


def link_keys(features: DataFrame, rules: RingRules) -> DataFrame:
    """Return keys above the sharing threshold as ``dimension``, ``key_value``, ``member_id`` and ``key_size``.

    Only members with non-null registration, first sale and last sale times can be linked.
    """
    thresholds = {kind.name: str(rules.shared_above) for kind in rules.scoring.kinds}
    stddevs = sample_deviations(
        features, [f"n_{name}" for name in rules.common_dimensions]
    )
    for name, stddev in zip(rules.common_dimensions, stddevs.values()):
        thresholds[name] = f"{stddev!r}D" if stddev else "NULL"
    stack_args = ", ".join(
        f"'{name}', if(n_{name} > {threshold}, {key_value(name)}, NULL), n_{name}"
        for name, threshold in thresholds.items()
    )
    return (
        features.where(_HAS_MEMBER_TIMES)
        .selectExpr(
            f"stack({len(thresholds)}, {stack_args}) AS (dimension, key_value, key_size)",
            "member_id",
        )
        .where("key_value IS NOT NULL")
        .distinct()
    )


def member_traits(features: DataFrame, rules: RingRules) -> DataFrame:
    """Return one row per linkable member with the traits compared for the behaviour bonus.

    Deduplicating with a group-by on ``member_id`` leaves the rows already partitioned for joins on that key.
    """
    traits = expr(
        f"collect_set(struct({', '.join(test.column for test in rules.scoring.tests)})) AS traits"
    )
    return (
        features.where(_HAS_MEMBER_TIMES)
        .groupBy("member_id")
        .agg(traits)
        .selectExpr("member_id", "inline(traits)")
    )


def explain_links(
    links: DataFrame, rings: DataFrame, keys: HeldKeys, traits: DataFrame
) -> DataFrame:
    """Return one row per shared value and per passed behaviour test for each link with an endpoint in a ring.

    A dimension's points are assigned to its first shared value only, so a link's rows sum to its total points.
    """
    endpoints = (
        keys.rows.groupBy("member_id")
        .count()
        .join(rings.select("member_id", "ring_id"), "member_id", "left")
    )
    endpoints = endpoints.join(
        traits.selectExpr("member_id", *keys.scoring.trait_columns), "member_id"
    )
    for side in "ab":
        links = skew_join(
            links,
            endpoints.selectExpr(f"member_id AS member_{side}", f"struct(*) AS {side}"),
            f"member_{side}",
        )
    links = materialise(
        links.selectExpr("*", "coalesce(a.ring_id, b.ring_id) AS ring_id").where(
            "ring_id IS NOT NULL"
        )
    )
    return _explain_shared_values(links, keys).union(_explain_passed_tests(links, keys))


def _explain_shared_values(links: DataFrame, keys: HeldKeys) -> DataFrame:
    """Find each link's shared values by expanding the endpoint with fewer keys and semi-joining to the other's keys."""
    endpoints_expr = (
        "if(a.count <= b.count, array(member_a, member_b), array(member_b, member_a))"
    )
    probes = links.selectExpr(
        *_LINK_COLUMNS,
        f"{endpoints_expr}[0] AS member_id",
        f"{endpoints_expr}[1] AS partner",
    )
    candidates = skew_join(probes, keys.rows, "member_id")
    shared_keys = skew_join(
        candidates,
        keys.rows.selectExpr("member_id AS partner", *KEY_COLUMNS),
        ["partner", *KEY_COLUMNS],
        "left_semi",
    )
    is_first = "row_number() OVER (PARTITION BY member_a, member_b, kind ORDER BY key_value) = 1"
    points_expr = f"if({is_first}, {keys.scoring.mask_points('shiftleft(1L, kind)')}, 0) AS points"
    reason_expr = f"{keys.scoring.kind_name('kind')} AS reason"
    return shared_keys.selectExpr(
        *_LINK_COLUMNS, reason_expr, "key_value", "key_size AS key_members", points_expr
    ).selectExpr(
        *_LINK_COLUMNS,
        "'shared' AS kind",
        "reason",
        "key_value",
        "key_members",
        "double(NULL) AS distance",
        "points",
    )


def _explain_passed_tests(links: DataFrame, keys: HeldKeys) -> DataFrame:
    tests = keys.scoring.tests
    stack_args = (
        f"'{t.column}', abs(a.{t.column} - b.{t.column}), {t.points}, {t.passed}"
        for t in tests
    )
    return (
        links.selectExpr(
            *_LINK_COLUMNS,
            f"stack({len(tests)}, {', '.join(stack_args)}) AS (reason, distance, points, passed)",
        )
        .where("passed")
        .selectExpr(
            *_LINK_COLUMNS,
            "'behaviour'",
            "reason",
            "NULL",
            "NULL",
            "distance",
            "points",
        )
    )


def shared_device_pairs(sign_ins: DataFrame, sharing_threshold: int) -> DataFrame:
    """Count shared devices per member pair, considering only devices with more than ``sharing_threshold`` members."""
    device_members = sign_ins.select("device_id", "member_id").distinct()
    shared_devices = materialise(
        with_group_size(
            device_members, ["device_id"], "key_size", above=sharing_threshold
        )
    )
    return count_shared_keys(shared_devices, ["device_id"], "shared_devices")
