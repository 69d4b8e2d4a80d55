"""Legacy model: group buyers by their similarity across seventeen attributes."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ringlink.functions.measures import LINE_DISCOUNT, to_cents, floor_mean
from ringlink.operators.held_keys import HeldKeys
from ringlink.operators.joins import skew_join, with_group_size
from ringlink.operators.pair_scoring import ProximityTest, KeyKind, PairScoring
from ringlink.operators.shared_keys import HOT_KEY_MIN_ROWS, filter_shared_key_rows
from ringlink.operators.threshold_join import ThresholdJoin
from ringlink.operators.tiles import TILE_SIDE
from ringlink.plans.behaviour import CLAIM_DELAY_EXPR
from ringlink.plans.cleaning import MEMBER_TIME_COLUMNS, member_purchases
from ringlink.sources.scratch import materialise

# Points (in tenths) for an exact match on each column, grouped by identity part.
EQUAL_VALUE_POINTS = {
    "device": {"device_id": 20, "ip": 5},
    "receiver": {
        "recept_address_detail": 10,
        "recept_name": 10,
        "recept_phone": 10,
        "street": 5,
    },
    "account": {"mobile": 10},
}
_IDENTITY_PARTS = ("device", "receiver")
_IDENTITY_COLUMNS = [
    column for part in _IDENTITY_PARTS for column in EQUAL_VALUE_POINTS[part]
]
# Points for proximity matches. Values are integer seconds or cents, so "at most 10 apart" is an exclusive distance of 11.
CLOSE_VALUE_TESTS = (
    ProximityTest("register_time", distance=11, points=2),
    ProximityTest("online_first_sale_time", distance=11, points=1),
    ProximityTest("online_last_sale_time", distance=11, points=1),
    ProximityTest("first_coupon_time", distance=11, points=1),
    ProximityTest("last_coupon_time", distance=11, points=1),
    ProximityTest("claim_seconds", distance=10, points=3, ceiling=20),
    ProximityTest("total_need_cents", distance=1000, points=3),
    ProximityTest("price_cents", distance=1000, points=2),
    ProximityTest("discount_cents", distance=1000, points=2),
    ProximityTest("coupon_use_cents", distance=1001, points=1),
)
POINTS_THRESHOLD = 20
GROUP_SIZE_THRESHOLD = 5

# A member pair is scored by its best-matching pair of identity rows. A member's rows are the cross product of its
# devices and receivers, so the best score is the best device match plus the best receiver match. Within a part, the
# best match is the highest-scoring set of columns on which two rows are equal. Each such column set is a key kind.
_COLUMN_SETS = [
    (part, columns)
    for part, points in EQUAL_VALUE_POINTS.items()
    for size in range(1, len(points) + 1)
    for columns in combinations(points, size)
]
SIMILARITY_SCORING = PairScoring(
    kinds=tuple(
        KeyKind(
            f"set{set_index}",
            sum(EQUAL_VALUE_POINTS[part][column] for column in columns),
            group=part,
        )
        for set_index, (part, columns) in enumerate(_COLUMN_SETS)
    ),
    tests=CLOSE_VALUE_TESTS,
)


def spend_profiles(
    orders: DataFrame, lines: DataFrame, members: DataFrame, coupons: DataFrame
) -> DataFrame:
    """Build each buyer's timestamp, spending and coupon features for comparison, in whole cents and seconds."""
    purchases = (
        member_purchases(orders)
        .where("order_no IS NOT NULL")
        .selectExpr("order_no", "member_id", f"{to_cents('ticket_money')} AS ticket")
        .distinct()
    )
    line_amounts = lines.selectExpr(
        "order_no",
        "order_detail_no",
        f"{to_cents('sale_price')} AS price",
        f"{to_cents(LINE_DISCOUNT)} AS discount",
    )
    spending = (
        skew_join(line_amounts, purchases, "order_no")
        .distinct()
        .drop("ticket")
        .unionByName(purchases, allowMissingColumns=True)
        .groupBy("member_id")
        .agg(
            *(
                expr(f"{floor_mean(amount)} AS {amount}_cents")
                for amount in ("price", "discount", "ticket")
            )
        )
    )
    claims = coupons.groupBy("member_id").agg(
        expr("min(acquire_time) AS first_coupon_time"),
        expr("max(acquire_time) AS last_coupon_time"),
        expr(f"{floor_mean(CLAIM_DELAY_EXPR)} AS claim_seconds"),
    )
    return (
        spending.join(members, "member_id", "left")
        .join(claims, "member_id", "left")
        .selectExpr(
            "member_id",
            "mobile",
            *MEMBER_TIME_COLUMNS,
            "first_coupon_time",
            "last_coupon_time",
            f"{to_cents('online_total_need_amt')} AS total_need_cents",
            "price_cents",
            "discount_cents",
            "discount_cents - ticket_cents AS coupon_use_cents",
            "claim_seconds",
        )
    )


def _encode_shared_values(identities: DataFrame, hot_key_min_rows: int) -> DataFrame:
    """Encode the compared identity columns as numeric IDs and materialise the result.

    Values unique to one member become null. This prunes most column sets, since a set can only match if all of its
    columns do. Each value is encoded as the lowest ``identity_id`` that has it, so later stages shuffle no strings.
    """
    unpivot_expr = f"posexplode(array({', '.join(_IDENTITY_COLUMNS)})) AS (place, text)"
    values_df = identities.selectExpr("member_id", "identity_id", unpivot_expr)
    shared_df = filter_shared_key_rows(
        values_df.dropna(),
        ["text", "place"],
        {"value_id": "min(identity_id)"},
        hot_rows=hot_key_min_rows,
    )
    pivot_exprs = (
        expr(f"max(if(place = {i}, value_id, NULL)) AS {name}")
        for i, name in enumerate(_IDENTITY_COLUMNS)
    )
    return materialise(shared_df.groupBy("member_id", "identity_id").agg(*pivot_exprs))


def _shared_column_set_keys(encoded_df: DataFrame, hot_key_min_rows: int) -> DataFrame:
    """Build keys for the column sets on which identities of multiple members match.

    A set is dropped as redundant if all identities sharing it also match on another column, because the superset links
    the same members with more points. A group sharing one receiver therefore gets one key rather than one per
    combination of the four receiver columns.

    Each identity is shuffled once per column, as a packed row representing all sets that start with that column.
    """
    all_columns = _IDENTITY_COLUMNS
    slots = range(max(len(EQUAL_VALUE_POINTS[part]) for part in _IDENTITY_PARTS))
    key_columns = [f"inside_{slot}" for slot in slots]
    non_key_columns = [f"outside_{slot}" for slot in slots]

    def stack_row_sql(set_index: int, part: str, columns: tuple[str, ...]) -> str:
        other_columns = [
            column for column in EQUAL_VALUE_POINTS[part] if column not in columns
        ]
        condition = " AND ".join(
            [
                f"leader = {all_columns.index(columns[0])}",
                *(f"{name} IS NOT NULL" for name in columns),
            ]
        )
        if "recept_address_detail" in columns and "street" not in columns:
            # An address match implies a street match, so the set that includes street covers addresses that have one.
            condition += " AND street IS NULL"
        key_exprs = [*columns, *["0L"] * len(slots)]
        non_key_exprs = [*other_columns, *["bigint(NULL)"] * len(slots)]
        return ", ".join(
            [
                f"if({condition}, {set_index}, NULL)",
                *key_exprs[: len(slots)],
                *non_key_exprs[: len(slots)],
            ]
        )

    stack_rows = [
        stack_row_sql(set_index, *column_set)
        for set_index, column_set in enumerate(_COLUMN_SETS)
        if column_set[0] in _IDENTITY_PARTS
    ]
    stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (kind, {', '.join([*key_columns, *non_key_columns])})"

    def unpack(df: DataFrame) -> DataFrame:
        return (
            df.selectExpr("*", stack_expr)
            .where("kind IS NOT NULL")
            .drop("leader", *all_columns)
        )

    packed_rows_sql = ", ".join(
        ", ".join(
            [
                str(all_columns.index(leading_column)),
                *(name if name in columns else "bigint(NULL)" for name in all_columns),
            ]
        )
        for columns in (EQUAL_VALUE_POINTS[part] for part in _IDENTITY_PARTS)
        for leading_column in columns
    )
    packed_df = encoded_df.selectExpr(
        "member_id",
        "identity_id",
        f"stack({len(all_columns)}, {packed_rows_sql}) AS (leader, {', '.join(all_columns)})",
    )
    leading_id = f"array({', '.join(all_columns)})[leader]"
    packed_df = packed_df.where(f"{leading_id} IS NOT NULL")
    packed_by = f"leader, {leading_id}"

    aggregates = {"set_id": "min(identity_id)", "holders": "count(*)"}
    aggregates |= {
        f"{agg_func}_{column}": f"{agg_func}({column})"
        for column in non_key_columns
        for agg_func in ("min", "max", "count")
    }
    is_redundant = " OR ".join(
        f"(count_{column} = holders AND min_{column} = max_{column})"
        for column in non_key_columns
    )
    group_columns = ["kind", *key_columns]
    return (
        filter_shared_key_rows(
            packed_df,
            group_columns,
            aggregates,
            packed_by=packed_by,
            unpack=unpack,
            once_per_member=True,
            hot_rows=hot_key_min_rows,
        )
        .where(f"NOT ({is_redundant})")
        .selectExpr(
            "member_id",
            "kind",
            "string(set_id) AS key_value",
            "member_count AS key_size",
        )
    )


def similarity_keys(
    identities: DataFrame, profiles: DataFrame, hot_key_min_rows: int = HOT_KEY_MIN_ROWS
) -> DataFrame:
    """Build the ``SIMILARITY_SCORING`` keys that can affect a pair's points, in the schema :class:`HeldKeys` expects."""
    member_mobiles = profiles.select("member_id", "mobile").dropna()
    shared_mobiles = filter_shared_key_rows(
        member_mobiles, ["mobile"], once_per_member=True, hot_rows=hot_key_min_rows
    )
    mobile_kind = _COLUMN_SETS.index(("account", ("mobile",)))
    account_keys = shared_mobiles.selectExpr(
        "member_id", f"{mobile_kind} AS kind", "mobile", "member_count"
    )
    keys = _shared_column_set_keys(
        _encode_shared_values(identities, hot_key_min_rows), hot_key_min_rows
    ).union(account_keys)
    return keys.selectExpr(
        "member_id",
        f"{SIMILARITY_SCORING.kind_name('kind')} AS dimension",
        "key_value",
        "key_size",
    )


def similarity_search(
    identities: DataFrame, profiles: DataFrame, tile_side: int = TILE_SIDE
) -> ThresholdJoin:
    """Build the threshold join for buyer pairs scoring above ``POINTS_THRESHOLD``. Both inputs should be materialised."""
    keys = HeldKeys(
        similarity_keys(identities, profiles), SIMILARITY_SCORING, tile_side
    )
    return ThresholdJoin(keys, profiles, min_total=POINTS_THRESHOLD + 1)


def similarity_rings(threshold_join: ThresholdJoin) -> DataFrame:
    """Return ``ring_id``, ``ring_size`` and ``member_id`` for connected components larger than ``GROUP_SIZE_THRESHOLD``."""
    members = threshold_join.components().selectExpr(
        "component_id AS ring_id", "member_id"
    )
    rings = with_group_size(
        members, ["ring_id"], "ring_size", above=GROUP_SIZE_THRESHOLD
    )
    return materialise(rings.select("ring_id", "ring_size", "member_id"))
