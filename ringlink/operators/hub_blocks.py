"""Split each hub into blocks of members whose pairs could reach the required bonus.

This is prefix filtering (Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity joins in data cleaning",
ICDE 2006). A pair that needs a large bonus must pass at least one of the first few closeness tests, so members are
blocked on the value cells of those tests only. Each member is assigned to its own cell and replicated to the next
as a "guest", so close values always share a cell. Every qualifying pair shares a block for the first test it passes.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringlink.operators.joins import bitmap_prefilter, skew_join
from ringlink.operators.pair_scoring import PairScoring
from ringlink.operators.shared_keys import HOT_KEY_MIN_ROWS
from ringlink.sources.scratch import materialise

# Deduplicate pairs: if ``a`` and ``b`` are both replicas for the same test, they also share the neighbouring cell.
BLOCK_PAIR_CONDITION = "(a.guest_tests & b.guest_tests) = 0"

_SAMPLE_MEMBERS = 64
_MAX_COMPARISON_GROWTH = 1.5

_BLOCK_AGGREGATES = {
    "block_size": "count(*)",
    "all_guests": "bit_and(guest_tests)",
    "mean_needed": "avg(needed)",
    "first_party": "min(party)",
    "last_party": "max(party)",
}
# A block can only yield pairs if it has several parties and its rows are not all replicas for the same test.
_HAS_CANDIDATE_PAIRS = "first_party < last_party AND all_guests = 0"


def hash_sample_sql(sample_size: int) -> str:
    """Return a SQL predicate that samples about ``sample_size`` members of each block by hash."""
    return f"abs(xxhash64(member_id) / pow(2, 63)) * block_size < {sample_size}"


def hub_blocks(
    holders: DataFrame, traits: DataFrame, scoring: PairScoring, tile_side: int
) -> DataFrame:
    """Assign the members of each hub to blocks for pairwise comparison.

    ``holders`` has ``member_id``, ``hub`` and ``needed``, the bonus required by any pair with that member in that hub.
    Members with the same ``party`` in ``traits`` need not be compared; without that column each is its own party.
    If ``holders`` has ``hub_size``, an upper bound on the hub's row count, all but the largest hubs are split in one
    shuffle. If it has ``party`` and the tested columns, the first split skips the join to ``traits``.

    Returns ``member_id``, ``block``, ``block_size`` and two bit masks: ``guest_tests`` (see
    :data:`BLOCK_PAIR_CONDITION`) and ``failed_tests``. A pair that passes any of the latter belongs to another block.

    A single value can skew a cell, such as the registration time of bulk-imported accounts. Such a block is split
    repeatedly by the next test its pairs must pass.
    """
    if "party" not in traits.columns:
        traits = traits.selectExpr("*", "member_id AS party")

    def split_blocks(df: DataFrame) -> DataFrame:
        return materialise(_with_block_sizes(_block_by_next_test(df, scoring))).drop(
            "party"
        )

    size_expr = "hub_size" if "hub_size" in holders.columns else "bigint(NULL)"
    initial_exprs = (
        "hub AS block",
        f"{size_expr} AS block_size",
        "0 AS next_test",
        "0L AS guest_tests",
        "0L AS failed_tests",
    )
    with_traits = (
        holders
        if "party" in holders.columns
        else skew_join(holders, traits, "member_id")
    )
    blocks = split_blocks(with_traits.selectExpr("*", *initial_exprs))
    finished_blocks = []
    while not (
        oversized := blocks.where(f"needs_more AND block_size > {tile_side}")
    ).isEmpty():
        blocks_to_split = materialise(
            _select_blocks_to_split(oversized, traits, scoring)
        )
        if blocks_to_split.isEmpty():
            break
        finished_blocks.append(skew_join(blocks, blocks_to_split, "block", "left_anti"))
        rows_to_split = skew_join(oversized, blocks_to_split, "block", "left_semi")
        blocks = split_blocks(
            skew_join(
                rows_to_split,
                bitmap_prefilter(traits, oversized, "member_id"),
                "member_id",
            )
        )
    blocks = reduce(DataFrame.union, finished_blocks, blocks)
    blocks = blocks.select(
        "member_id", "block", "block_size", "guest_tests", "failed_tests"
    )
    return materialise(blocks) if finished_blocks else blocks


def _block_by_next_test(members: DataFrame, scoring: PairScoring) -> DataFrame:
    """Assign each member to blocks for every test that one of its qualifying pairs could pass next.

    ``members`` must include the trait columns. A final catch-all test, with one cell and no points, covers members
    that may need no further bonus.
    """
    tests = [*((test.cell, test.points) for test in scoring.tests), ("0L", 0)]
    cells_sql = ", ".join(
        f"if({index} >= next_test AND {scoring.own_best_bonus(index)} >= needed, {cell}, NULL)"
        for index, (cell, _) in enumerate(tests)
    )
    return (
        members.selectExpr("*", f"posexplode(array({cells_sql})) AS (test, cell)")
        .where("cell IS NOT NULL")
        .selectExpr("*", "explode(array(0L, 1L)) AS away")
        .selectExpr(
            "member_id",
            "party",
            "block AS parent",
            "block_size AS parent_size",
            "xxhash64(block, test, cell + away) AS block",
            f"least(test + 1, {len(scoring.tests)}) AS next_test",
            f"needed - array({', '.join(str(points) for _, points in tests)})[test] AS needed",
            "guest_tests | shiftleft(away, test) AS guest_tests",
            "failed_tests | (shiftleft(1L, test) - shiftleft(1L, next_test)) AS failed_tests",
        )
    )


def _with_block_sizes(assignments: DataFrame) -> DataFrame:
    """Keep the rows of blocks that can yield a pair, adding ``block_size`` and the ``needs_more`` flag.

    No block is larger than its parent. Children of a moderately sized parent therefore use a window, which takes one
    shuffle, and only children of a very large parent use an aggregate and a join.
    """
    is_moderate = f"nvl(parent_size <= {HOT_KEY_MIN_ROWS}, false)"
    window_exprs = (
        f"{expr} OVER (PARTITION BY block) AS {name}"
        for name, expr in _BLOCK_AGGREGATES.items()
    )
    moderate = (
        assignments.where(is_moderate)
        .selectExpr("*", *window_exprs)
        .where(_HAS_CANDIDATE_PAIRS)
    )
    large = assignments.where(f"NOT {is_moderate}")
    block_stats = large.groupBy("block").agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in _BLOCK_AGGREGATES.items())
    )
    with_stats = moderate.unionByName(
        skew_join(large, block_stats.where(_HAS_CANDIDATE_PAIRS), "block")
    )
    # Keep ``party`` so that all three consumers of ``assignments`` read the same columns and reuse upstream shuffles.
    output_columns = (
        "member_id",
        "party",
        "block",
        "next_test",
        "needed",
        "guest_tests",
        "failed_tests",
    )
    return with_stats.selectExpr(
        *output_columns, "block_size", "mean_needed > 0 AS needs_more"
    )


def _select_blocks_to_split(
    oversized: DataFrame, traits: DataFrame, scoring: PairScoring
) -> DataFrame:
    """Return the blocks that can be split without inflating the number of comparisons.

    Splitting multiplies the comparisons among near-duplicates that pass every test. The growth is estimated from a
    small sample of members. No pair is lost whether or not a block is split.
    """
    sample = oversized.where(hash_sample_sql(_SAMPLE_MEMBERS))
    sample = skew_join(
        sample, bitmap_prefilter(traits, sample, "member_id"), "member_id"
    )
    counts_before = _count_comparisons(sample, "block")
    assignments = _block_by_next_test(sample, scoring)
    child_counts = _count_comparisons(assignments, "parent", "block").where(
        "all_guests = 0"
    )
    counts_after = child_counts.groupBy(F.expr("parent AS block")).agg(
        F.expr("sum(comparisons) AS cut")
    )
    blocks_to_split = counts_before.join(counts_after, "block", "left").where(
        f"coalesce(cut, 0) < {_MAX_COMPARISON_GROWTH} * comparisons"
    )
    return blocks_to_split.select("block")


def _count_comparisons(members: DataFrame, *block_columns: str) -> DataFrame:
    """Count the ordered pairs of members from different parties in each block."""
    party_stats = members.groupBy(*block_columns, "party").agg(
        F.expr("count(*) AS size"), F.expr("bit_and(guest_tests) AS guests")
    )
    return party_stats.groupBy(*block_columns).agg(
        F.expr("pow(sum(size), 2) - sum(pow(size, 2)) AS comparisons"),
        F.expr("bit_and(guests) AS all_guests"),
    )
