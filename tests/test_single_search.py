"""The link explanation query runs the pair search once and reuses the result to build the rings."""

from ringlink.operators.threshold_join import ThresholdJoin
from ringlink.queries.investigation import link_explanation
from tests.support import assert_matches_reference_sql


def test_link_explanation_runs_pair_search_once(spark, shop_dir, monkeypatch):
    calls, original_pairs = [], ThresholdJoin._pairs
    monkeypatch.setattr(
        ThresholdJoin,
        "_pairs",
        lambda join, hubs: calls.append(join) or original_pairs(join, hubs),
    )
    assert_matches_reference_sql(
        link_explanation(spark, shop_dir), shop_dir, "link_explanation"
    )
    assert len(calls) == 1
