"""Map-side aggregation of link sets that are too large to materialise.

An account farm whose traits straddle the thresholds requires pairwise comparison, and most comparisons produce a link.
Degrees, components and counts do not require storing those links, so each task incrementally contracts its links into
a star forest and emits one row per member instead of one per link.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ringlink.concurrency import stage
from ringlink.operators.components import EDGES_PER_TASK, make_root_finder
from ringlink.session import scoped_settings
from ringlink.sources.scratch import materialise

_LINK_COLUMNS = ("member_a", "member_b", "total_points")


class LazyLinks:
    """A lazy query plan of distinct ``links``: ``member_a``, ``member_b``, ``base_points`` and ``total_points``.

    Each result executes the plan once, on first access, with ``settings`` applied.
    """

    def __init__(
        self, links: DataFrame, thresholds: Sequence[int], settings: Mapping[str, str]
    ):
        self._links = links
        self._totals = thresholds
        self._settings = settings

    @stage
    def stars(self) -> DataFrame:
        """The result of :func:`contract_to_stars` at each score threshold."""
        return self._stored(contract_to_stars(self._links, self._totals))

    @stage
    def tallies(self) -> DataFrame:
        """The number of ``links`` for each ``base_points`` and ``total_points``."""
        return self._stored(
            self._links.groupBy("base_points", "total_points").agg(
                expr("count(*) AS links")
            )
        )

    @stage
    def listed(self) -> DataFrame:
        """All links, materialised for graph traversals that read each link many times."""
        return self._stored(self._links.select(*_LINK_COLUMNS))

    def _stored(self, df: DataFrame) -> DataFrame:
        with scoped_settings(df.sparkSession, self._settings):
            return materialise(df)


def contract_to_stars(
    links: DataFrame, thresholds: Sequence[int], buffer_size: int = EDGES_PER_TASK
) -> DataFrame:
    """Contract the links meeting each ``min_total`` in ``thresholds`` into stars with the same connectivity.

    A star edge connects a ``member_id`` to a ``centre``. A member may have several, whose ``degree`` values sum to its
    degree. Links are read once and never shuffled. Each task buffers about ``buffer_size`` links and as many star
    edges, and emits one edge per member and threshold unless its members overflow the buffer.
    """
    thresholds, find_roots = sorted(set(thresholds)), make_root_finder()
    star_columns = ("member_id", "centre", "degree")

    def merge_links(star_edges: np.ndarray, endpoints: np.ndarray) -> np.ndarray:
        ids, indices = np.unique(
            np.hstack([star_edges[:2], endpoints]).ravel(), return_inverse=True
        )
        indices = indices.reshape(2, -1)
        num_star_edges = star_edges.shape[1]
        degrees = np.bincount(indices[:, num_star_edges:].ravel(), minlength=len(ids))
        degrees[indices[0, :num_star_edges]] += star_edges[2]
        return np.stack([ids, ids[find_roots(indices, len(ids))], degrees])

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        buffer, row_count = [], 0
        for batch in batches:
            buffer.append(
                np.stack(
                    [column.to_numpy() for column in batch.columns], dtype=np.int64
                )
            )
            if (row_count := row_count + len(batch)) >= buffer_size:
                yield np.hstack(buffer)
                buffer, row_count = [], 0
        if row_count:
            yield np.hstack(buffer)

    def to_record_batch(threshold: int, star_edges: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "min_total": np.full(star_edges.shape[1], threshold, np.int64),
                **dict(zip(star_columns, star_edges)),
            }
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        forests = {}
        empty_forest = np.empty((len(star_columns), 0), np.int64)
        for chunk in iter_chunks(batches):
            for threshold in thresholds:
                forests[threshold] = merge_links(
                    forests.get(threshold, empty_forest),
                    chunk[:2, chunk[2] >= threshold],
                )
                if forests[threshold].shape[1] * len(thresholds) >= buffer_size:
                    yield to_record_batch(threshold, forests.pop(threshold))
        yield from (
            to_record_batch(threshold, star_edges)
            for threshold, star_edges in forests.items()
        )

    star_edges = links.select(*_LINK_COLUMNS).mapInArrow(
        contract_partition,
        "min_total bigint, member_id bigint, centre bigint, degree bigint",
    )
    return star_edges.groupBy("min_total", "member_id", "centre").agg(
        expr("sum(degree) AS degree")
    )
