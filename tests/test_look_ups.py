"""Test that lookups in large stored tables are correct and that rows scanned scale with batch size."""

import pytest

from ringlink.sources.literals import literal_table
from ringlink.sources.scratch import materialise
from ringlink.sources.warehouse import Warehouse
from ringlink.streaming import keyed
from ringlink.streaming.batch_table import BatchTable, sum_by_key
from ringlink.streaming.clusters import DeviceClusters
from ringlink.streaming.keyed import PAGE_ROWS, LookupKeys, StaticTable
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    rows_of,
    count_scanned_rows,
    settings,
)


def test_small_batch_lookup_avoids_shuffle_and_full_scan_of_static_table(spark):
    static_table = StaticTable(
        spark.range(300_000).selectExpr("string(id) AS device_id", "id AS member_id"),
        "device_id",
    )
    batch = materialise(
        literal_table(
            spark,
            [("7",), ("7",), ("49999",), ("unknown",), (None,)],
            "device_id string",
        )
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matched_df = static_table.matching(batch)
        plan = get_executed_plan(matched_df)
    assert_rows_equal(matched_df, [("7", 7), ("49999", 49999)])
    assert "Exchange hashpartitioning" not in plan
    assert 2 * PAGE_ROWS <= count_scanned_rows(spark, matched_df.count) < 3 * PAGE_ROWS


def test_rows_scanned_stay_bounded_when_table_size_doubles(spark):
    def measure_scanned_rows(num_orders):
        static_table = StaticTable(
            spark.range(num_orders).selectExpr("id AS order_no", "hash(id) AS device"),
            "order_no",
        )
        # 1% of the orders arrive late and are spread across the whole order history.
        order_no_expr = f"if(id % 100 = 0, id * {num_orders // 10_100}, {num_orders} - id) AS order_no"
        matched_df = static_table.matching(
            materialise(spark.range(10_000).selectExpr(order_no_expr))
        )
        assert matched_df.count() == 10_000
        return count_scanned_rows(spark, matched_df.count)

    assert all(
        10_000 < measure_scanned_rows(num_orders) < 125 * PAGE_ROWS
        for num_orders in (1_500_000, 3_000_000)
    )


@pytest.mark.parametrize(
    "key",
    ["concat(substr('é😀￮z', id % 4 + 1, 1), id)", "timestamp_seconds(id)", "-id"],
)
@pytest.mark.parametrize(
    "too_large", [None, "page", "k"], ids=["small", "large index", "many keys"]
)
def test_all_lookup_strategies_match_inner_join_with_hot_and_null_keys(
    spark, monkeypatch, key, too_large
):
    monkeypatch.setattr(
        keyed, "is_small", lambda stored_df: too_large not in stored_df.columns
    )
    ids = spark.range(3000).selectExpr(
        "id AS n", "CASE id % 3 WHEN 0 THEN 500 WHEN 1 THEN id END AS id"
    )
    df = ids.selectExpr(f"{key} AS k", "n")
    static_table = StaticTable(df, "k", page_rows=8)
    lookup_keys = spark.range(401, 900, 11).selectExpr(f"{key} AS k")
    assert_rows_equal(
        static_table.matching(lookup_keys), rows_of(df.join(lookup_keys, "k"))
    )
    assert static_table.matching(lookup_keys.limit(0)).isEmpty()


def test_ledger_lookup_by_component_uses_secondary_index(spark, tmp_path):
    def open_ledger():
        schema = "member_id bigint, component_id bigint, members bigint"
        key_columns = ["member_id", "component_id"]
        return BatchTable(
            spark,
            str(tmp_path),
            schema,
            sum_by_key(key_columns, ["members"]),
            key_columns,
            fold_every=2,
            page_rows=128,
        )

    initial_df = spark.range(60_000).selectExpr(
        "id AS member_id", "id % 6000 AS component_id", "1 AS members"
    )
    open_ledger().commit(0, initial_df)
    for batch_id, member in [(1, 6007), (2, 12_007), (3, 18_007)]:
        open_ledger().commit(
            batch_id,
            literal_table(
                spark, [(member, 7, -1), (member, 8, 1)], initial_df.schema.toDDL()
            ),
        )
    component = open_ledger().read_matching(
        LookupKeys(literal_table(spark, [(7,)], "component_id bigint"), "component_id")
    )
    assert_rows_equal(
        component, [(member, 7, 1) for member in (7, *range(24_007, 60_000, 6000))]
    )
    assert count_scanned_rows(spark, component.count) < 3 * 128
    with pytest.raises(ValueError, match="not indexed by members"):
        open_ledger().read_matching(LookupKeys(initial_df, "members"))


def test_cluster_merge_scans_small_fraction_of_state_even_with_hot_device(
    spark, tmp_path
):
    clusters = DeviceClusters(Warehouse(spark, str(tmp_path)), page_rows=64)
    device_expr = "if(id < 20000, 'hot', string(id div 2)) AS device_id"
    clusters.merge(0, spark.range(60_000).selectExpr("id AS member_id", device_expr))
    member_devices = [(30_001, "hot"), (50_001, "20000"), (70_000, "new")]
    batch = literal_table(spark, member_devices, "member_id bigint, device_id string")
    assert count_scanned_rows(spark, lambda: clusters.merge(1, batch)) < 6000
    changed_df = clusters.members().subtract(clusters.members(as_of=0))
    assert_rows_equal(
        changed_df,
        [
            (30_000, 0),
            (30_001, 0),
            (50_000, 40_000),
            (50_001, 40_000),
            (70_000, 70_000),
        ],
    )
