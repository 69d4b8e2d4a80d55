"""Track ring lineage across runs by member overlap, since ring IDs are only valid within a single run."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ringlink.operators.joins import broadcast_if_small, skew_join
from ringlink.sources.scratch import materialise, materialise_all

_RING_KEY = ["run", "ring_id"]
_PARENT_KEY = ["run", "previous_ring_id"]

_CHANGE_TYPE_EXPR = """CASE
    WHEN previous_ring_id IS NULL THEN 'new'
    WHEN parents > 1 THEN 'merged'
    WHEN children > 1 THEN 'split'
    WHEN shared_members = greatest(ring_size, previous_ring_size) THEN 'same'
    WHEN ring_size > previous_ring_size THEN 'grown'
    WHEN ring_size < previous_ring_size THEN 'shrunk'
    ELSE 'changed' END"""

_REVISION_TYPE_EXPR = """CASE
    WHEN old_ring_id IS NULL THEN 'added'
    WHEN new_ring_id IS NULL THEN 'dropped'
    WHEN old_ring_id <> new_ring_id THEN 'moved'
    WHEN old_ring_size <> new_ring_size THEN 'resized' END"""


def ring_changes(history: DataFrame) -> DataFrame:
    """Classify each ring's change in ``history``, which has ``run_day`` (a string), ``ring_id`` and ``member_id``.

    Rings in consecutive runs are parent and child if they share a member. A ring's *previous* ring is the parent with
    the largest overlap, and its *origin* is the new ring at the root of that chain. A ring without a child is
    reported as ``gone`` in the next run.
    """
    run_days = history.select("run_day").distinct()
    runs = materialise(
        run_days.selectExpr("run_day", "row_number() OVER (ORDER BY run_day) AS run")
    )
    run_count = runs.count()
    runs = broadcast_if_small(runs)
    members = materialise(
        history.join(runs, "run_day").select(*_RING_KEY, "member_id").distinct()
    )
    previous_members = members.selectExpr(
        "run + 1 AS run", "ring_id AS previous_ring_id", "member_id"
    )
    rings, overlaps = materialise_all(
        members.groupBy(_RING_KEY).agg(expr("count(*) AS ring_size")),
        members.join(previous_members, ["run", "member_id"])
        .groupBy(*_RING_KEY, "previous_ring_id")
        .agg(expr("count(*) AS shared_members")),
    )

    parents = rings.selectExpr(
        "run + 1 AS run",
        "ring_id AS previous_ring_id",
        "ring_size AS previous_ring_size",
    )
    parents = parents.join(
        overlaps.groupBy(_PARENT_KEY).agg(expr("count(*) AS children")),
        _PARENT_KEY,
        "left",
    )
    primary_parents = overlaps.groupBy(_RING_KEY).agg(
        expr("count(*) AS parents"),
        expr("max(shared_members) AS shared_members"),
        expr(
            "min(struct(-shared_members, previous_ring_id)).previous_ring_id AS previous_ring_id"
        ),
    )
    active_rings = materialise(
        skew_join(
            rings.join(primary_parents, _RING_KEY, "left"), parents, _PARENT_KEY, "left"
        )
    )
    removed_rings = parents.where(
        f"children IS NULL AND run <= {run_count}"
    ).selectExpr("*", "'gone' AS change")
    changes = active_rings.selectExpr(
        "*", f"{_CHANGE_TYPE_EXPR} AS change"
    ).unionByName(removed_rings, allowMissingColumns=True)

    parent_origins = _resolve_origins(active_rings, run_count).selectExpr(
        "run + 1 AS run", "ring_id AS previous_ring_id", "origin"
    )
    return (
        skew_join(changes, parent_origins, _PARENT_KEY, "left")
        .selectExpr(
            "*",
            "nvl(origin.run, run) AS origin_run",
            "nvl(origin.ring_id, ring_id) AS origin_ring_id",
        )
        .join(runs, "run")
        .join(
            runs.selectExpr("run AS origin_run", "run_day AS origin_day"), "origin_run"
        )
        .fillna(0, ["ring_size", "previous_ring_size", "shared_members"])
        .drop("run", "parents", "children", "origin", "origin_run")
    )


def member_revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two results for the same run day, returning changed members with their old and new ring ID and size.

    ``revision`` is ``added``, ``dropped``, ``moved`` (ring ID changed) or ``resized`` (only ring size changed).
    """
    old, new = (
        result.selectExpr(
            "member_id",
            f"ring_id AS {prefix}_ring_id",
            f"ring_size AS {prefix}_ring_size",
        ).distinct()
        for result, prefix in ((before, "old"), (after, "new"))
    )
    joined = old.join(new, "member_id", "full")
    revisions = joined.selectExpr(
        "member_id", f"{_REVISION_TYPE_EXPR} AS revision", *joined.columns[1:]
    )
    return revisions.where("revision IS NOT NULL")


def _resolve_origins(rings: DataFrame, run_count: int) -> DataFrame:
    """Resolve each ring's ``origin`` by pointer jumping: each iteration doubles the number of runs a pointer spans."""
    parent_expr = "named_struct('run', run - 1, 'ring_id', previous_ring_id)"
    pointers = rings.selectExpr(
        *_RING_KEY,
        f"if(previous_ring_id IS NULL, struct(run, ring_id), {parent_expr}) AS origin",
    )
    for _ in range(max(run_count - 2, 0).bit_length()):
        targets = pointers.selectExpr(
            "struct(run, ring_id) AS origin", "origin AS further"
        )
        pointers = materialise(
            skew_join(pointers, targets, "origin").selectExpr(
                *_RING_KEY, "further AS origin"
            )
        )
    return pointers
