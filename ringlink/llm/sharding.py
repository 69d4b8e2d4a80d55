"""Assign documents to shards by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child draws an exponential value from a hash of its name and the document id, with its weight as
the rate, and the child with the smallest draw is selected (Weil et al., "CRUSH", SC 2006; Schindelhauer and Schomaker,
"Weighted distributed hash tables", SPAA 2005). A child's draw is independent of its siblings, so adding, removing or
reweighting a node moves documents only into or out of that node, and only within its parent.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    ceil,
    col,
    elt,
    least,
    lit,
    log,
    monotonically_increasing_id,
    nvl2,
    pmod,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from ringlink.llm.frames import (
    with_lookup_columns,
    materialise_to_parquet,
    temp_column_name,
)
from ringlink.operators.joins import broadcast_if_small


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree. Weights are relative to siblings; a weight of 0 drains a node."""

    number: int
    weight: float = 1.0

    @property
    def name(self) -> str:
        return f"shard-{self.number}"


@dataclass(frozen=True)
class Branch:
    """An internal node of the tree: the whole site, a region or a rack.

    Its weight is set independently, not summed from its children. A new shard therefore takes rows only from its own
    rack until the rack's weight is raised too.
    """

    name: str
    children: tuple["Branch | Shard", ...]
    weight: float = 1.0

    def __post_init__(self):
        weights = [child.weight for child in self.children]
        if not weights or min(weights) < 0 or max(weights) == 0:
            raise ValueError(
                f"{self.name} needs a child of positive weight, and none of negative weight"
            )
        numbers = list(self.shard_numbers())
        if len({child.name for child in self.children}) < len(weights) or len(
            set(numbers)
        ) < len(numbers):
            raise ValueError(f"{self.name} holds the same name or shard twice")

    def shard_numbers(self) -> Iterator[int]:
        for child in self.children:
            yield from (
                child.shard_numbers() if isinstance(child, Branch) else [child.number]
            )

    def with_shard(self, shard: Shard) -> "Branch":
        """Return a copy with ``shard`` in the rack with the highest per-shard load. Rows move only to the new shard."""
        if all(isinstance(child, Shard) for child in self.children):
            return replace(self, children=(*self.children, shard))
        branches = (child for child in self.children if isinstance(child, Branch))
        busiest = max(
            branches,
            key=lambda branch: branch.weight / len(list(branch.shard_numbers())),
        )
        children = (
            child.with_shard(shard) if child is busiest else child
            for child in self.children
        )
        return replace(self, children=tuple(children))


def build_balanced_tree(
    num_shards: int, num_regions: int = 2, racks_per_region: int = 2
) -> Branch:
    """Build a tree of equally weighted shards 0 to ``num_shards - 1``, assigned round-robin to racks and regions.

    Each branch's weight is the sum of its children's. To add a shard later without moving rows between the existing
    ones, use :meth:`Branch.with_shard`.
    """

    def make_branch(name: str, children: Sequence[Branch | Shard]) -> Branch:
        return Branch(name, tuple(children), sum(child.weight for child in children))

    racks = [
        make_branch(
            f"rack-{rack}",
            [
                Shard(number)
                for number in range(rack, num_shards, num_regions * racks_per_region)
            ],
        )
        for rack in range(min(num_shards, num_regions * racks_per_region))
    ]
    return make_branch(
        "site",
        [
            make_branch(f"region-{n}", racks[n::num_regions])
            for n in range(min(num_shards, num_regions))
        ],
    )


def shard_of(doc_id: Column, node: Branch | Shard, path: str = "") -> Column:
    """Return the shard number for ``doc_id`` under ``node``. Only the draws along the selected path are evaluated."""
    if isinstance(node, Shard):
        return lit(node.number)
    path = f"{path}/{node.name}"
    children = [child for child in node.children if child.weight > 0]
    draws = [
        struct(
            _exponential_draw(doc_id, f"{path}/{child.name}", child.weight).alias(
                "wait"
            ),
            lit(index).alias("place"),
        )
        for index, child in enumerate(children, 1)
    ]
    child_shards = [shard_of(doc_id, child, path).cast("string") for child in children]
    return elt(array_min(array(*draws))["place"], *child_shards).cast("int")


def _exponential_draw(doc_id: Column, name: str, rate: float) -> Column:
    uniform = (
        shiftrightunsigned(xxhash64(lit(name), doc_id.cast("bigint")), 11) + 1
    ) / float(2**53)
    return -log(uniform) / rate


def assign_shards(
    docs: DataFrame, tree: Branch, lanes: int = 1024, lane_copies: int = 100_000
) -> DataFrame:
    """Add ``shard`` and ``slot``, a gapless 0-based row number within the shard in deterministic pseudo-random order.

    The shard depends only on ``doc_id``, so rows with the same id, or a null id, share a shard; each has its own slot.
    To avoid numbering a whole shard in one task, rows are hashed into ``lanes`` buckets, which are counted and then
    numbered independently. A row with more than ``lane_copies`` duplicates is salted across extra, dedicated lanes.
    Empty input gives empty output. Texts are passed through unchanged and may have any length.
    """
    lane_col = temp_column_name()
    hash_col = temp_column_name()
    row_id_col = temp_column_name()
    sharded = docs.withColumn(hash_col, xxhash64(struct("*").cast("string")))
    sharded = sharded.withColumn("shard", shard_of(col("doc_id"), tree))
    sharded = materialise_to_parquet(
        sharded.withColumn(row_id_col, monotonically_increasing_id())
    )
    hot_keys = materialise_to_parquet(
        sharded.groupBy(col(hash_col).alias("content"))
        .count()
        .where(col("count") > lane_copies)
    )

    def choose_lane(hot_key: Column) -> dict[str, Column]:
        num_salts = least(ceil(hot_key["count"] / lane_copies), lit(lanes))
        salted_lane = (shiftrightunsigned(hash_col, 32) + 1) * lanes + pmod(
            xxhash64(row_id_col), num_salts
        )
        return {lane_col: nvl2(hot_key, salted_lane, pmod(hash_col, lit(lanes)))}

    sharded = with_lookup_columns(
        sharded, {"content": col(hash_col)}, broadcast_if_small(hot_keys), choose_lane
    ).drop(row_id_col)
    lane_sizes = sharded.groupBy("shard", col(lane_col).alias("lane")).count()
    lane_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("lane")
    ) - col("count")
    first_slots = broadcast_if_small(
        materialise_to_parquet(
            lane_sizes.select("shard", "lane", lane_offset.alias("slot"))
        )
    )
    index_in_lane = (
        row_number().over(
            Window.partitionBy("shard", lane_col).orderBy(hash_col, "doc_id")
        )
        - 1
    )
    join_keys = {"shard": col("shard"), "lane": col(lane_col)}
    return with_lookup_columns(
        sharded,
        join_keys,
        first_slots,
        lambda lookup_row: {"slot": lookup_row["slot"] + index_in_lane},
    ).drop(lane_col, hash_col)


def write_shards(docs: DataFrame, tree: Branch, folder: str) -> None:
    """Write Parquet files under ``folder/shard=N``, each with a sorted range of slots. The folder must not exist."""
    sharded = (
        assign_shards(docs, tree)
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
    )
    sharded.write.partitionBy("shard").parquet(folder)
