"""PageRank and label propagation on a materialised table of distinct, undirected ``member_a``, ``member_b`` edges.

Additional edges may be given as pairs of ``bundles``. Their members' messages are then summed per bundle and sent once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ringlink.operators.bundles import Bundles
from ringlink.operators.joins import broadcast_if_small, skew_join
from ringlink.session import clone_session
from ringlink.sources.scratch import (
    materialise,
    materialise_bucketed,
    collect_aggregates,
)

ARCS_PER_TASK = 2_000_000

_STEPS_PER_JOB = 8
_ARCS = "stack(2, member_a, member_b, member_b, member_a) AS (source, target)"

# Prevent replanning, which would break the co-partitioning of the rank contributions and the bucketed arcs.
_CO_PARTITION_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.sources.bucketing.enabled": "true",
}


class _BucketedArcs:
    """Arcs materialised once, bucketed by ``source``. High-degree sources are salted with a ``lane`` to avoid skew."""

    def __init__(
        self, arcs: DataFrame, session: SparkSession, arcs_per_salt: int | None
    ):
        self._hubs, self._key = None, ["source"]
        if arcs_per_salt:
            salt_counts = arcs.groupBy("source").agg(
                expr(f"int(ceil(count(*) / {arcs_per_salt})) AS lanes")
            )
            if not (hubs := materialise(salt_counts.where("lanes > 1"))).isEmpty():
                self._hubs = broadcast_if_small(hubs)
                self._key = ["source", "lane"]
                salt_expr = "pmod(hash(target), coalesce(lanes, 1)) AS lane"
                arcs = skew_join(arcs, self._hubs, "source", "left").selectExpr(
                    *arcs.columns, salt_expr
                )
        self._stored = materialise_bucketed(arcs, self._key, session)

    def send(self, values: DataFrame, *aggregates: str) -> DataFrame:
        """Send each source's values along its arcs and aggregate by target, renamed to ``source`` for the next hop."""
        if self._hubs is not None:
            salt_expr = "explode(sequence(0, coalesce(lanes, 1) - 1)) AS lane"
            salted = values.join(self._hubs, "source", "left").selectExpr(
                *values.columns, salt_expr
            )
            values = salted.repartition(*self._key)
        messages = self._stored.join(values.hint("shuffle_hash"), self._key)
        return (
            messages.groupBy("target")
            .agg(*map(expr, aggregates))
            .withColumnRenamed("target", "source")
        )


def page_rank(
    edges: DataFrame,
    bundles: Bundles | None = None,
    reset_probability: float = 0.15,
    tolerance: float = 0.001,
    arcs_per_task: int = ARCS_PER_TASK,
) -> DataFrame:
    """Return ``member_id``, ``page_rank`` and ``degree`` as soon as a step changes no rank by more than ``tolerance``.

    All ranks start at 1. The arcs are shuffled into buckets once, and each step shuffles only the rank contributions.
    Several steps run as one job, with a bit mask recording which of them had not converged. The last job is then rerun
    up to the first converged step.
    """
    vertices = _build_vertices(edges, bundles)
    hops = _build_hop_tables(edges, bundles, vertices)
    spark = edges.sparkSession
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    num_buckets = min(
        max(arcs.count() for arcs in hops) // arcs_per_task + 1, max_buckets
    )
    session = clone_session(
        spark,
        {**_CO_PARTITION_SETTINGS, "spark.sql.shuffle.partitions": str(num_buckets)},
    )
    bucketed_hops = [
        _BucketedArcs(
            arcs, session, arcs_per_task // 4 + 1 if num_buckets > 1 else None
        )
        for arcs in hops
    ]

    def run_steps(steps: int, ranks: DataFrame) -> DataFrame:
        ranks = ranks.selectExpr("source", "degree", "page_rank", "0 AS moved")
        for step in range(steps):
            ranks = _update_ranks(bucketed_hops, ranks, reset_probability).selectExpr(
                "source",
                "degree",
                "page_rank",
                f"moved | if(move > {tolerance}D, {1 << step}, 0) AS moved",
            )
        return materialise(ranks, read_in=spark)

    ranks = vertices.selectExpr("member_id AS source", "degree", "1D AS page_rank")
    while True:
        next_ranks = run_steps(_STEPS_PER_JOB, ranks)
        unconverged_mask = collect_aggregates(
            next_ranks, moved="coalesce(bit_or(moved), 0)"
        )["moved"]
        if (
            steps := (unconverged_mask ^ (unconverged_mask + 1)).bit_length()
        ) <= _STEPS_PER_JOB:
            final_ranks = (
                next_ranks if steps == _STEPS_PER_JOB else run_steps(steps, ranks)
            )
            return final_ranks.selectExpr("source AS member_id", "page_rank", "degree")
        ranks = next_ranks


def _update_ranks(
    hops: Sequence[_BucketedArcs], ranks: DataFrame, reset_probability: float
) -> DataFrame:
    contributions = ranks.selectExpr("source", "page_rank / degree AS share", "moved")
    mask_expr = "bit_or(moved) AS moved"
    for arcs in hops[:-1]:
        contributions = arcs.send(contributions, "sum(share) AS share", mask_expr)
    rank_expr = f"{reset_probability}D + {1 - reset_probability}D * sum(share * weight)"
    delta_expr = f"abs({rank_expr} - max(share * degree)) AS move"
    return hops[-1].send(
        contributions,
        "max(degree) AS degree",
        f"{rank_expr} AS page_rank",
        delta_expr,
        mask_expr,
    )


def _build_hop_tables(
    edges: DataFrame, bundles: Bundles | None, vertices: DataFrame
) -> list[DataFrame]:
    """Build an arc table for each hop of a PageRank step. With bundles, the hops go into, between and out of them.

    The last table has a ``weight`` per arc. Its self-loops, the only arcs with a ``degree``, give each vertex its own
    previous contribution, and subtract that contribution where a clique's sum includes it.
    """
    arcs = edges.selectExpr(_ARCS)
    self_loop_exprs = ("member_id AS target", "-int(in_clique) AS weight", "degree")
    if bundles is None:
        return [
            vertices.selectExpr("member_id AS source", *self_loop_exprs).union(
                arcs.selectExpr("*", "1", "NULL")
            )
        ]
    vertex_key = "string(member_id)"
    self_loop_key = "concat(member_id, ' itself')"
    senders = vertices.selectExpr("member_id", f"{vertex_key} AS name").union(
        bundles.memberships.drop("smallest")
    )
    senders = materialise(senders)
    self_loops = vertices.selectExpr(
        f"{vertex_key} AS source", f"{self_loop_key} AS target"
    )
    return [
        senders.toDF("source", "target"),
        self_loops.union(arcs.selectExpr("string(source)", "string(target)")).union(
            bundles.arcs.select("bundle", "other")
        ),
        vertices.selectExpr(f"{self_loop_key} AS source", *self_loop_exprs).union(
            senders.selectExpr("name", "member_id", "1", "NULL")
        ),
    ]


def propagate_labels(
    edges: DataFrame, bundles: Bundles | None = None, *, steps: int
) -> DataFrame:
    """Return ``member_id`` and ``label`` after ``steps`` rounds of synchronous label propagation.

    Every vertex starts with its own id as its label. In each round it takes the most frequent label among itself and
    its neighbours, and ties go to the smallest label.
    """
    vertices = _build_vertices(edges, bundles)
    # A clique's votes already include each member's own, so its members' self-loops carry no vote.
    self_loops = vertices.selectExpr(
        "member_id", "member_id AS target", "int(NOT in_clique) AS votes"
    )
    arcs = self_loops.union(edges.selectExpr(_ARCS, "1"))
    labels = vertices.selectExpr("member_id", "member_id AS label")
    for step in range(1, steps + 1):
        votes = (
            skew_join(arcs, labels, "member_id")
            .groupBy("target", "label")
            .agg(expr("sum(votes) AS votes"))
        )
        votes = votes.withColumnRenamed("target", "member_id")
        if bundles:
            votes = _add_bundle_votes(votes, labels, bundles)
        labels = votes.groupBy("member_id").agg(
            expr("min(struct(-votes, label)).label AS label")
        )
        if bundles or step == steps or step % _STEPS_PER_JOB == 0:
            labels = materialise(labels)
    return labels


def _add_bundle_votes(
    votes: DataFrame, labels: DataFrame, bundles: Bundles
) -> DataFrame:
    """Add the votes each member receives through bundles, only for labels that can win.

    Members of the same smallest bundle receive identical bundle votes. A member's winning label is therefore either
    that bundle's top label or one that the member also receives along an edge.
    """
    memberships = bundles.memberships
    label_counts = (
        skew_join(memberships, labels, "member_id")
        .groupBy(expr("bundle AS other"), "label")
        .count()
    )
    recipients = skew_join(
        bundles.arcs, memberships.select("bundle", "smallest").distinct(), "bundle"
    )
    bundle_votes = (
        skew_join(label_counts, recipients, "other")
        .groupBy("smallest", "label")
        .agg(expr("sum(count) AS heard"))
    )
    bundle_votes = materialise(bundle_votes.withColumnRenamed("smallest", "bundle"))
    top_labels = bundle_votes.groupBy("bundle").agg(
        expr("min(struct(-heard, label)).label"), expr("max(heard)")
    )
    edge_votes = skew_join(votes, bundles.placements, "member_id", "left")
    combined_votes = skew_join(edge_votes, bundle_votes, ["bundle", "label"], "left")
    totals = combined_votes.selectExpr(
        "member_id", "label", "votes + coalesce(heard, 0) AS votes"
    )
    return totals.union(
        skew_join(bundles.placements, top_labels, "bundle").drop("bundle")
    )


def _build_vertices(edges: DataFrame, bundles: Bundles | None) -> DataFrame:
    """Return each ``member_id`` with its ``degree`` and ``in_clique``: whether it is in a bundle paired with itself."""
    endpoints = edges.selectExpr(
        "explode(array(member_a, member_b)) AS member_id",
        "1L AS degree",
        "false AS in_clique",
    )
    aggregates = expr("sum(degree) AS degree"), expr("any(in_clique) AS in_clique")
    if bundles:
        arcs = bundles.arcs.selectExpr(
            "bundle", "partners AS degree", "bundle = other AS in_clique"
        )
        endpoints = endpoints.union(
            skew_join(
                bundles.memberships, arcs.groupBy("bundle").agg(*aggregates), "bundle"
            )[endpoints.columns]
        )
    return materialise(endpoints.groupBy("member_id").agg(*aggregates))
