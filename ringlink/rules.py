"""Weights and thresholds for the ring detection model."""

from dataclasses import dataclass
from datetime import date, timedelta

from ringlink.operators.pair_scoring import ProximityTest, KeyKind, PairScoring
from ringlink.operators.tiles import TILE_SIDE

# Score weights, in hundredths, for a shared value in each link dimension and for behavioural similarity.
LINK_SCORING = PairScoring(
    kinds=(
        KeyKind("device", 40),
        KeyKind("phone", 30),
        KeyKind("ip", 20),
        KeyKind("street", 15),
        KeyKind("name", 5),
        KeyKind("device_name", 20),
        KeyKind("device_phone", 20),
        KeyKind("device_street", 20),
        KeyKind("ip_name", 15),
        KeyKind("ip_phone", 15),
        KeyKind("ip_street", 15),
    ),
    tests=(
        ProximityTest("register_time", distance=300, points=15),
        ProximityTest("online_first_sale_time", distance=300, points=10),
        ProximityTest("online_last_sale_time", distance=300, points=10),
        ProximityTest("last_coupon_time", distance=300, points=5),
        ProximityTest("online_total_sale_amt", distance=10, points=15),
        ProximityTest("online_first_sale_amt", distance=10, points=5),
        ProximityTest("online_last_sale_amt", distance=10, points=5),
        ProximityTest("online_total_discount_amt", distance=10, points=15),
        ProximityTest("online_first_discount_amt", distance=5, points=1),
        ProximityTest("online_last_discount_amt", distance=5, points=2),
        ProximityTest("coupon_count", distance=3, points=2),
        ProximityTest("last_coupon_type", distance=1, points=1),
    ),
)


@dataclass(frozen=True)
class RingRules:
    """Thresholds that define links, strong links and rings. Every ``*_above`` bound is exclusive."""

    scoring: PairScoring = LINK_SCORING
    window_days: int = 30
    """Lookback in days from the run day. Members are modelled through receivers used since the window start."""
    shared_above: int = 2
    """Member count a value must exceed to link its members; a couple sharing a phone is not suspicious."""
    common_dimensions: tuple[str, ...] = ("street", "name")
    """Unrelated members share these too, so a key's member count must instead exceed the counts' standard deviation."""
    min_base_points: int = 15
    total_above: int = 70
    bonus_above: int = 10
    degree_above: int = 5
    """Number of strong links a member must exceed to be retained."""
    size_above: int = 8
    """Number of retained members a component must exceed to qualify as a ring."""
    busy_above: int = 2
    """Number of active ring members a clock hour must exceed to qualify as a peak."""
    lockstep_seconds: int = 300
    """Two members' purchases of the same goods co-occur if less than this far apart. Must divide a day evenly."""
    tile_side: int = TILE_SIDE
    """Approximate maximum number of members compared with each other in one tile. Never affects results."""

    def window_start(self, run_day: date) -> date:
        return run_day - timedelta(days=self.window_days)


DEFAULT_RULES = RingRules()
