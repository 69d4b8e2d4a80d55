"""Test that the ring stream avoids unnecessary shuffles of member key values."""

from ringlink.plans.identities import DIMENSIONS, unpivot_keys
from ringlink.sources.scratch import materialise
from ringlink.streaming.batch_table import BatchTable, sum_by_key
from ringlink.streaming.keyed import LookupKeys
from tests.support import assert_rows_equal, create_identity_df, count_shuffled_rows


def test_grouping_unpivoted_keys_reuses_member_partitioning(spark):
    identities = create_identity_df(
        spark, [(n, *[f"v{n}"] * 6) for n in range(100)]
    ).repartition("member_id")
    key_counts = (
        unpivot_keys(identities, DIMENSIONS, "member_id")
        .groupBy("key_value", "dimension", "member_id")
        .count()
    )
    assert count_shuffled_rows(spark, key_counts.collect) == 100
    assert key_counts.count() == 100 * len(DIMENSIONS)


def test_materialised_changes_are_indexed_in_ledger_and_readable_unmerged(
    spark, tmp_path
):
    ledger = BatchTable(
        spark,
        str(tmp_path / "ledger"),
        "k bigint, n bigint",
        sum_by_key(["k"], ["n"]),
        page_rows=2,
    )
    changes = materialise(spark.range(300).selectExpr("id AS k", "1L AS n"))
    for batch_id in (0, 0, 1):
        ledger.commit(batch_id, changes, is_stored=True)
    lookup_keys = LookupKeys(spark.range(7, 8).selectExpr("id AS k"), "k")
    assert (tmp_path / "ledger" / "batch=1" / "by_k").exists()
    assert_rows_equal(ledger.read_unmerged(lookup_keys), [(7, 1, 0), (7, 1, 1)])
    assert_rows_equal(ledger.read_matching(lookup_keys), [(7, 2)])
