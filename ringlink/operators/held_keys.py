"""The member-to-key mapping, materialised once for the operators that generate member pairs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ringlink.operators.joins import bitmap_prefilter, skew_join
from ringlink.operators.pair_scoring import PairScoring
from ringlink.operators.tiles import TILE_SIDE
from ringlink.sources.scratch import materialise

KEY_COLUMNS = ("key_value", "kind")
# The probe is the member from whichever join side, ``a`` or ``b``, holds fewer hubs.
PROBE_EXPR = "if(a.hubs_held <= b.hubs_held, a.member_id, b.member_id) AS probe"

_HUB_SIZE_THRESHOLD = 48


class HeldKeys:
    """Member keys, split into small keys, whose holders are compared pairwise, and hubs (hot keys), handled separately.

    ``keys`` has one row per ``member_id``, ``dimension`` (the name of a kind) and ``key_value``. Its ``key_size`` is
    the same on all rows of a key and is an upper bound on that key's row count.

    Handling hubs separately adds several stages, so no key counts as a hub if all fit in a tile of ``tile_side``.
    Once any key exceeds that, the extra stages also pay off for keys with a few dozen members.
    """

    def __init__(
        self, keys: DataFrame, scoring: PairScoring, tile_side: int = TILE_SIDE
    ):
        self.scoring = scoring
        self.tile_side = tile_side
        kind_expr = f"{scoring.kind_number('dimension')} AS kind"
        self.rows = materialise(
            keys.selectExpr("member_id", kind_expr, "key_value", "key_size")
        )
        self.has_hubs = not self.rows.where(f"key_size > {tile_side}").isEmpty()
        self.is_hub = f"key_size > {min(_HUB_SIZE_THRESHOLD, tile_side) if self.has_hubs else tile_side}"

    @property
    def small(self) -> DataFrame:
        return self.rows.where(f"NOT {self.is_hub}")

    @property
    def hubs(self) -> DataFrame:
        return self.rows.where(self.is_hub)

    def between(self, parties: DataFrame) -> "HeldKeys":
        """Filter to the members in ``parties``, a materialised table, and to keys that span more than one ``party``."""
        party_keys = skew_join(
            bitmap_prefilter(self.rows.drop("key_size"), parties, "member_id"),
            parties,
            "member_id",
        )
        key_stats = party_keys.groupBy(*KEY_COLUMNS).agg(
            expr("count(*) AS key_size"), expr("min(party) < max(party) AS is_shared")
        )
        shared_keys = skew_join(party_keys, key_stats.where("is_shared"), KEY_COLUMNS)
        with_dimension = shared_keys.selectExpr(
            "*", f"{self.scoring.kind_name('kind')} AS dimension"
        )
        return HeldKeys(with_dimension, self.scoring, self.tile_side)


def merge_evidence(evidence: DataFrame) -> DataFrame:
    """Aggregate to one row per pair, with the bitwise OR of its ``kinds`` masks and, if present, one ``probe``."""
    agg_functions = {"kinds": "bit_or", "probe": "min"}
    return evidence.groupBy(
        *(column for column in evidence.columns if column not in agg_functions)
    ).agg(
        *(
            expr(f"{agg_functions[column]}({column}) AS {column}")
            for column in evidence.columns
            if column in agg_functions
        )
    )


def look_up_shared(pairs: DataFrame, keys: DataFrame) -> DataFrame:
    """Add ``found_kinds``, the bit mask of the kinds in which ``member_a`` and ``member_b`` share one of ``keys``.

    Only the keys of the pair's ``probe`` member are looked up for the other member. Probing from the member with
    fewer keys keeps the lookup cheap for pairs with an account that holds millions.
    """
    probe_keys = skew_join(
        pairs, keys.selectExpr("member_id AS probe", *KEY_COLUMNS), "probe", "left"
    )
    probe_keys = probe_keys.selectExpr(
        "*", "if(probe = member_a, member_b, member_a) AS partner"
    )
    partner_keys = keys.selectExpr(
        "member_id AS partner", *KEY_COLUMNS, "shiftleft(1L, kind) AS found"
    )
    joined = skew_join(probe_keys, partner_keys, ["partner", *KEY_COLUMNS], "left")
    return joined.groupBy(*pairs.columns).agg(
        expr("coalesce(bit_or(found), 0) AS found_kinds")
    )
