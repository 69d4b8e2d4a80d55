"""Use prefix filtering to split large groups of similar but non-matching shingle sets, such as templated pages.

With shingles sorted by ascending frequency, two sets have no overlap before their rarest shared shingle, so it must
appear in both prefixes for them to match (Xiao et al., "Efficient similarity joins for near duplicate detection", WWW
2008). Template shingles are the most frequent in the group and sort last, so they generate no candidate pairs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, explode, expr, row_number

from ringlink.llm.frames import materialise_to_parquet
from ringlink.operators.joins import broadcast_if_small


def rare_shingle_nodes(shingle_sets: DataFrame, threshold_percent: int) -> DataFrame:
    """Assign ``shingle_sets`` to one node per prefix shingle.

    Expects the columns ``doc_id``, ``version``, ``component_id``, ``n_shingles`` and ``shingles``. Any two sets from
    different components whose Jaccard similarity reaches ``threshold_percent`` share a ``node`` in which the smaller
    has ``is_leader`` set. Each row includes the node's number of ``leaders`` and its smallest leader as ``pivot``.
    """

    def can_meet_threshold(other_size_col: str) -> Column:
        return expr(
            f"{100 + threshold_percent} * overlap >= {threshold_percent} * (n_shingles + {other_size_col})"
        )

    prefixes = _with_max_overlap(shingle_sets).where(can_meet_threshold("overlap"))
    prefixes = materialise_to_parquet(
        prefixes.withColumn("is_leader", can_meet_threshold("n_shingles"))
    )
    nodes = prefixes.groupBy("node").agg(
        expr("min(struct(n_shingles, doc_id)) FILTER (WHERE is_leader) AS smallest"),
        expr("count_if(is_leader) AS leaders"),
        expr("min(component_id) < max(component_id) AS is_divided"),
    )
    nodes = broadcast_if_small(
        materialise_to_parquet(nodes.where("is_divided AND leaders > 0"))
    )
    members = prefixes.join(nodes, "node").where(
        can_meet_threshold("smallest.n_shingles")
    )
    return members.selectExpr(
        "node",
        "doc_id",
        "n_shingles",
        "is_leader",
        "leaders",
        "smallest.doc_id AS pivot",
    )


def _with_max_overlap(shingle_sets: DataFrame) -> DataFrame:
    """Explode shared shingles into ``node``, with the maximum ``overlap`` if that shingle is a pair's rarest match."""
    exploded = shingle_sets.withColumn("node", explode("shingles")).drop("shingles")
    shared_counts = broadcast_if_small(
        materialise_to_parquet(exploded.groupBy("node").count().where("count > 1"))
    )
    frequency_window = Window.partitionBy("doc_id", "version").orderBy(
        desc("count"), "node"
    )
    return exploded.join(shared_counts, "node").withColumn(
        "overlap", row_number().over(frequency_window).cast("bigint")
    )
