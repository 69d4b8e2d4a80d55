"""Legacy ring scores for the similarity model, and legacy member tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ringlink.concurrency import stage
from ringlink.functions.measures import PAID_SHARE, second_of_day
from ringlink.functions.moments import Moments
from ringlink.operators.joins import bitmap_prefilter, skew_join
from ringlink.operators.scaling import scale_min_max
from ringlink.operators.tiles import group_product
from ringlink.plans.cleaning import member_purchases
from ringlink.plans.identities import (
    IDENTITY_COLUMNS,
    count_members_per_key,
    unpivot_keys,
)
from ringlink.plans.scoring import RING_COLUMNS
from ringlink.sources.scratch import materialise, materialise_all

# Weight of each scaled score in the blended score.
BLEND_WEIGHTS = {"register_score": 0.2, "coupon_score": 0.3, "money_score": 0.5}
# Fallback standard deviation, in seconds, for a date on which only one member registered.
_SINGLE_MEMBER_SPREAD = 9999

_MEMBER_COLUMNS = (*RING_COLUMNS, "member_id", "register_time")
_ORDER_COLUMNS = ("sale_time", "need_money", "ticket_money")
_SALE_SECOND_MOMENTS = Moments("sale_second")


class LegacyScoring:
    """Compute registration, payment and coupon scores per ring.

    The scores are defined over :meth:`base_rows`, the Cartesian product of each member's devices, orders and coupon
    claims. Scoring avoids building that product: a fact that would appear n times is weighted by n instead.
    """

    def __init__(
        self,
        rings: DataFrame,
        identities: DataFrame,
        orders: DataFrame,
        members: DataFrame,
        coupons: DataFrame,
    ):
        identities, orders, members, coupons = (
            bitmap_prefilter(df, rings, "member_id")
            for df in (identities, orders, members, coupons)
        )
        self._ring_members = rings.join(
            members.select("member_id", "register_time", "mobile"), "member_id", "left"
        )
        self._identities = identities
        self._orders = orders
        self._coupons = coupons

    @stage
    def _facts(self) -> DataFrame:
        """Deduplicated devices, orders and claims of ring members, with the record type in ``fact``."""
        devices = self._identities.selectExpr(
            "member_id", "'device' AS fact", "device_id"
        )
        orders = member_purchases(self._orders).selectExpr(
            "member_id", "'order' AS fact", *_ORDER_COLUMNS
        )
        claims = self._coupons.selectExpr(
            "member_id", "'claim' AS fact", "acquire_time"
        ).dropna()
        facts = devices.unionByName(orders, allowMissingColumns=True).unionByName(
            claims, allowMissingColumns=True
        )
        return materialise(
            skew_join(facts, self._ring_members.drop("mobile"), "member_id").distinct()
        )

    def _facts_of(self, fact_type: str, *columns: str) -> DataFrame:
        return self._facts.where(f"fact = '{fact_type}'").selectExpr(*columns)

    @stage
    def _tallies(self) -> DataFrame:
        """Fact counts (the factors of the base row count) and statistical moments of sale time per ring member."""
        return self._facts.groupBy(*_MEMBER_COLUMNS).agg(
            expr("count_if(fact = 'device') AS devices"),
            expr("count_if(fact = 'order') AS orders"),
            expr("greatest(count_if(fact = 'claim'), 1) AS claims"),
            *_SALE_SECOND_MOMENTS.of(second_of_day("sale_time")),
        )

    def base_rows(self) -> DataFrame:
        """Cross join each ring member's devices, orders and claims, using a null claim for members with none."""
        devices = self._facts_of("device", *_MEMBER_COLUMNS, "device_id")
        with_claims = skew_join(
            self._facts_of("claim", "member_id", "acquire_time"), devices, "member_id"
        )
        without_claims = skew_join(
            devices,
            with_claims.select("member_id").distinct(),
            "member_id",
            "left_anti",
        )
        product = group_product(
            materialise(
                with_claims.unionByName(without_claims, allowMissingColumns=True)
            ),
            self._facts_of("order", "member_id", *_ORDER_COLUMNS),
            ["member_id"],
        )
        return product.selectExpr(
            *RING_COLUMNS,
            "member_id",
            "device_id",
            "register_time",
            "acquire_time",
            *_ORDER_COLUMNS,
        )

    def raw_register(self) -> DataFrame:
        """Score registrations: high for large rings with few devices that registered on few dates, close in time."""
        register_moments = Moments("second")
        daily_stats = (
            self._tallies.where("register_time IS NOT NULL")
            .groupBy(*RING_COLUMNS, expr("date(register_time)"))
            .agg(
                expr("count(*) AS members"),
                *register_moments.of(
                    second_of_day("register_time"),
                    "cast(devices AS decimal(19, 0)) * orders * claims",
                ),
            )
        )
        spreads = daily_stats.groupBy(*RING_COLUMNS).agg(
            expr("count(*) AS dates"),
            expr(
                f"avg(if(members = 1, {_SINGLE_MEMBER_SPREAD}, {register_moments.deviation()})) AS spread"
            ),
        )
        device_counts = (
            self._facts_of("device", *RING_COLUMNS, "device_id")
            .distinct()
            .groupBy(*RING_COLUMNS)
            .count()
        )
        return spreads.join(device_counts, list(RING_COLUMNS)).selectExpr(
            *RING_COLUMNS,
            "log10(ring_size) / ((count + dates) * if(spread = 0, 1, spread)) AS raw_score",
        )

    def raw_money(self) -> DataFrame:
        """Score payments: high when the share paid without coupons is large and similar across members each day."""
        orders = self._facts_of(
            "order",
            *RING_COLUMNS,
            "member_id",
            "date(sale_time) AS day",
            f"{PAID_SHARE} AS share",
        )
        return (
            orders.groupBy(*RING_COLUMNS, "day", "member_id")
            .agg(expr("avg(share) AS share"))
            .groupBy(*RING_COLUMNS, "day")
            .agg(expr("avg(share) AS mean"), expr("stddev_pop(share) AS deviation"))
            .groupBy(*RING_COLUMNS)
            .agg(expr("pow(2, avg(mean) - avg(deviation)) AS raw_score"))
        )

    def raw_coupon(self) -> DataFrame:
        """Score coupon claims: high when members claiming on the same date have similar claim and sale times of day."""
        claim_moments = Moments("claim_second")
        claims = skew_join(
            self._facts_of("claim", "member_id", "acquire_time"),
            self._tallies,
            "member_id",
        )
        daily_stats = claims.groupBy(*RING_COLUMNS, expr("date(acquire_time)")).agg(
            expr("count(DISTINCT member_id) AS members"),
            expr("count(DISTINCT acquire_time) AS moments"),
            *claim_moments.of(second_of_day("acquire_time"), weight="devices * orders"),
            *_SALE_SECOND_MOMENTS.merged(weight="devices"),
        )
        concentration_expr = " + ".join(
            f"avg(try_divide(members, {moments.deviation()}))"
            for moments in (claim_moments, _SALE_SECOND_MOMENTS)
        )
        return daily_stats.groupBy(*RING_COLUMNS).agg(
            expr(
                f"try_divide({concentration_expr}, avg(abs(members - moments))) AS raw_score"
            )
        )

    def ring_scores(self) -> DataFrame:
        """Return the three min-max scaled scores and their scaled weighted sum, for rings to which all three apply."""
        components = {
            "money": self.raw_money(),
            "register": self.raw_register(),
            "coupon": self.raw_coupon(),
        }
        money, register, coupon = (
            df.selectExpr(*RING_COLUMNS, f"struct(raw_score) AS {name}")
            for name, df in components.items()
        )
        raw_scores = materialise(
            money.join(register, list(RING_COLUMNS), "left").join(
                coupon, list(RING_COLUMNS), "left"
            )
        )
        scaled = scale_min_max(
            raw_scores,
            {f"{name}_score": f"{name}.raw_score" for name in components},
            if_constant=None,
        )
        complete = scaled.where("register IS NOT NULL AND coupon IS NOT NULL").drop(
            *components
        )
        blend_expr = " + ".join(
            f"{weight}D * {score}" for score, weight in BLEND_WEIGHTS.items()
        )
        return scale_min_max(
            complete, {"score": blend_expr}, if_constant=None, absolute_tolerance=1e-9
        )

    def result(self, ring_scores: DataFrame) -> DataFrame:
        """Join each ring's scores to all identities of its members."""
        scored_members = skew_join(
            self._ring_members, ring_scores.drop("ring_size"), "ring_id"
        )
        return skew_join(
            self._identities.selectExpr(*IDENTITY_COLUMNS, "street"),
            scored_members,
            "member_id",
        )


def with_scaled_score(raw_scores: DataFrame, output_column: str) -> DataFrame:
    """Add ``raw_score`` min-max scaled to [0, 1] across rings, or null if it is constant."""
    return scale_min_max(
        materialise(raw_scores), {output_column: "raw_score"}, if_constant=None
    )


def member_receivers(
    orders: DataFrame,
    shipments: DataFrame,
    members: DataFrame,
    order_devices: DataFrame,
) -> DataFrame:
    """Cross join each known member's order IPs and devices with their receivers and shipment phones."""
    shipped_orders = skew_join(
        orders.where("is_online").drop("recept_phone"), shipments.distinct(), "order_no"
    )
    receivers = shipped_orders.selectExpr(
        "member_id", "recept_name", "recept_phone", "recept_address_detail", "street"
    )
    devices = skew_join(
        order_devices.drop("sale_time"),
        members.select("member_id", "ecp_ind"),
        "member_id",
    )
    product = group_product(
        *materialise_all(receivers.distinct(), devices.distinct()), ["member_id"]
    )
    return product.selectExpr(*IDENTITY_COLUMNS, "street", "ecp_ind")


def order_key_member_counts(orders: DataFrame, order_devices: DataFrame) -> DataFrame:
    """Count members per device and IP ever used to order, and per delivery street of online orders."""
    streets = unpivot_keys(orders.where("is_online"), ["street"], "member_id")
    return count_members_per_key(
        unpivot_keys(order_devices, ["device", "ip"], "member_id").union(streets)
    )
