"""Test streaming jobs with late data, duplicate rows, crashes and restarts."""

import random
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from ringlink.plans.snapshot import Snapshot
from ringlink.queries.defaults import RUN_DAY, WINDOW_START
from ringlink.sources.catalog import Database
from ringlink.sources.literals import literal_table
from ringlink.sources.tables import CURRENT_BLOCK_LIST
from ringlink.sources.warehouse import Warehouse
from ringlink.streaming import rings as streaming_rings
from ringlink.streaming.batch_table import BatchTable, upsert_by_key, sum_by_key
from ringlink.streaming.clusters import DeviceClusters
from ringlink.streaming.orders import (
    LiveInterception,
    OrderDevices,
    OrderInterception,
    PurchaseBursts,
)
from ringlink.streaming.rings import RingRefresh
from ringlink.streaming.sign_ins import LatestDevices, SharedDeviceAlerts
from tests.shop import (
    INACTIVE_RING,
    SECOND_DEVICE_RING,
    UNRELATED_MEMBERS,
    ShopBuilder,
    build_seeded_shop,
    write_table,
)
from tests.support import (
    assert_matches_reference_sql,
    assert_rows_equal,
    collect_distinct_values,
)

JOBS = {
    "latest_tracked_devices": lambda warehouse, _: LatestDevices(warehouse),
    "shared_device_alerts": lambda warehouse, _: SharedDeviceAlerts(warehouse),
    "purchase_bursts": lambda warehouse, _: PurchaseBursts(warehouse),
    "order_devices": lambda warehouse, shop: OrderDevices(
        warehouse, shop.checkout_ips, shop.line_devices
    ),
    "blocked_orders": lambda warehouse, shop: OrderInterception(
        warehouse, shop.block_list(RUN_DAY), shop.line_devices
    ),
    "ring_members": lambda warehouse, shop: RingRefresh(warehouse, shop, WINDOW_START),
}


@pytest.mark.usefixtures("shared_stages")
@pytest.mark.parametrize("definition", JOBS)
def test_stream_matches_batch_result_after_crash_before_checkpoint(
    spark, shop_dir, tmp_path, definition
):
    def create_job():
        return JOBS[definition](
            Warehouse(spark, str(tmp_path / "outputs")), Snapshot.open(spark, shop_dir)
        )

    failing_job = create_job()
    rows = build_seeded_shop().tables[failing_job.source_table]
    random.Random(1).shuffle(rows)
    chunk_size = len(rows) // 3
    input_dir = tmp_path / "arrivals"
    original_process = failing_job.process

    def process_and_crash(batch_df, batch_id):
        original_process(batch_df, batch_id)
        raise OSError("stopped before the checkpoint")

    failing_job.process = process_and_crash
    write_table(
        failing_job.source_table, rows[: 2 * chunk_size], input_dir / "first.parquet"
    )
    with pytest.raises(StreamingQueryException, match="stopped before the checkpoint"):
        failing_job.drain(str(input_dir))

    write_table(
        failing_job.source_table, rows[chunk_size:], input_dir / "overlapping.parquet"
    )
    assert_matches_reference_sql(
        create_job().drain(str(input_dir)), shop_dir, definition
    )


def test_interception_uses_live_block_list_version_and_deduplicates_orders(
    spark, tmp_path
):
    warehouse = Warehouse(
        spark, Database.create(spark, str(tmp_path / "outputs")).location
    )
    shop = ShopBuilder()
    job = LiveInterception(
        warehouse,
        literal_table(spark, [(9003, "listed")], "order_no bigint, device_id string"),
    )
    orders = [
        shop.order(member_id, datetime(2018, 4, 17), "n", f"p{member_id}", None)
        for member_id in (1, 2, 1, 3, 1)
    ]

    def publish(**column_values):
        row = tuple(map(column_values.get, CURRENT_BLOCK_LIST.schema.names))
        warehouse.replace(
            CURRENT_BLOCK_LIST, literal_table(spark, [row], CURRENT_BLOCK_LIST.columns)
        )
        return warehouse.live_version(CURRENT_BLOCK_LIST)

    def screen_orders(*indices):
        write_table(
            "order_snap",
            [orders[i] for i in indices],
            tmp_path / "arrivals" / f"{indices[-1]}.parquet",
        )
        return job.drain(str(tmp_path / "arrivals")).select(
            "order_no", "by_member", "by_device", "list_version"
        )

    version_1 = publish(member_id=1)
    screen_orders(0, 1)
    version_2 = publish(member_id=2, device_id="listed")
    screen_orders(1, 2, 3)
    warehouse.restore(CURRENT_BLOCK_LIST, version_1)
    version_1_matches = [
        (order_no, True, False, version_1) for order_no in (9000, 9004)
    ]
    assert_rows_equal(
        screen_orders(0, 4),
        [
            *version_1_matches,
            (9001, True, False, version_2),
            (9003, False, True, version_2),
        ],
    )


def test_upserts_handle_replays_partial_writes_and_compaction(spark, tmp_path):
    table = BatchTable(
        spark, str(tmp_path), "k string, v int", merge=upsert_by_key("k"), fold_every=2
    )

    def commit(batch_id, **values):
        table.commit(batch_id, literal_table(spark, values.items(), "k string, v int"))

    assert table.read().isEmpty()
    commit(0, a=1, b=1)
    commit(1, b=2)
    commit(1, b=99)
    literal_table(spark, [("torn", 0)], "k string, v int").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(str(tmp_path / "batch=2"))
    assert_rows_equal(table.read(), [("a", 1), ("b", 2)])
    commit(2, c=3)
    commit(3, a=4)
    assert_rows_equal(table.read(), [("a", 4), ("b", 2), ("c", 3)])
    assert {file.split("/")[-2] for file in table.read().inputFiles()} == {
        "batch=2",
        "batch=3",
    }
    with pytest.raises(ValueError, match="needs batch 4"):
        commit(5, a=5)


def test_batch_directories_expire_after_next_compaction_unless_from_previous_run(
    spark, tmp_path
):
    def open_table():
        return BatchTable(
            spark,
            str(tmp_path),
            "k string, n bigint",
            sum_by_key(["k"], ["n"]),
            fold_every=2,
        )

    open_table().commit(
        0, literal_table(spark, [("a", 1), ("b", -5)], "k string, n bigint")
    )
    table = open_table()
    for batch_id in range(1, 8):
        table.commit(
            batch_id, literal_table(spark, [("a", 1), ("b", 1)], "k string, n bigint")
        )
    assert {batch_dir.name for batch_dir in tmp_path.iterdir()} == {
        f"batch={n}" for n in (0, 4, 5, 6, 7)
    }
    assert_rows_equal(table.read(), [("a", 8), ("b", 2)])
    assert_rows_equal(table.read(as_of=5), [("a", 6)])


def test_partial_compaction_preserves_deletes_and_limits_directories_scanned(
    spark, tmp_path
):
    table = BatchTable(
        spark,
        str(tmp_path),
        "k int, v int",
        upsert_by_key("k"),
        visible="v IS NOT NULL",
        fold_every=3,
    )
    rng, expected = random.Random(2), {}
    for batch_id in range(17):
        changes = {
            key: rng.choice([None, batch_id]) for key in rng.sample(range(30), 6)
        }
        table.commit(batch_id, literal_table(spark, changes.items(), "k int, v int"))
        expected |= changes
    assert_rows_equal(
        table.read(),
        [(key, value) for key, value in expected.items() if value is not None],
    )
    assert {file.split("/")[-2] for file in table.read().inputFiles()} == {
        f"batch={n}" for n in (9, 12, 15, 16)
    }


def test_ring_refresh_evaluates_only_members_affected_by_batch(
    spark, tmp_path, monkeypatch
):
    shop = build_seeded_shop()
    day = datetime(2018, 4, 10)
    for member_id in range(700, 703):
        shop.buyer(member_id, datetime(2017, 1, 1), day, 70.0, phone="barely shared")
    late_orders = [shop.tables["order_snap"].pop()]
    new_device_orders = [
        shop.order(member_id, day, f"n{member_id}", f"p{member_id}", None, device="new")
        for member_id in (150, 151)
    ]
    reactivation_orders = [
        shop.order(member_id, day, f"n{member_id}", f"p{member_id}", None)
        for member_id in INACTIVE_RING
    ]
    gateway_orders = [
        shop.order(
            UNRELATED_MEMBERS[0],
            datetime(2018, 4, 1),
            "another name",
            "another phone",
            None,
        )
    ]
    # Give each member a unique street so that no batch changes the street threshold.
    for order in (*shop.tables["order_snap"], *late_orders):
        order["recept_address_detail"] = f"{chr(0x4E00 + (order['member_id'] or 0))}路"
    initial_orders = [
        order
        for order in shop.tables["order_snap"]
        if order not in (*new_device_orders, *reactivation_orders, *gateway_orders)
    ]

    evaluated_members = []
    original_linked_members = streaming_rings.linked_members
    monkeypatch.setattr(
        streaming_rings,
        "linked_members",
        lambda keys, traits, rules: evaluated_members.append(
            collect_distinct_values(traits, "member_id")
        )
        or original_linked_members(keys, traits, rules),
    )
    static_snapshot = Snapshot.open(spark, shop.write(tmp_path / "standing"))
    job = RingRefresh(
        Warehouse(spark, str(tmp_path / "outputs")),
        static_snapshot,
        WINDOW_START,
        page_rows=1,
    )
    shop.tables["order_snap"] = []
    for batch_id, orders in enumerate(
        [
            initial_orders,
            reactivation_orders + late_orders,
            new_device_orders,
            gateway_orders,
        ]
    ):
        write_table("order_snap", orders, tmp_path / "arrivals" / f"{batch_id}.parquet")
        shop.tables["order_snap"] += orders
        rings_df = job.drain(str(tmp_path / "arrivals"))
        assert_matches_reference_sql(
            rings_df, shop.write(tmp_path / f"so far {batch_id}"), "ring_members"
        )
    assert collect_distinct_values(rings_df, "ring_id") == {100, 200, INACTIVE_RING[0]}
    assert evaluated_members[1:3] == [
        {*INACTIVE_RING, 700, 701, 702},
        set(SECOND_DEVICE_RING),
    ]
    # Other members on the same gateway are compared with the member who ordered, but not re-evaluated afterwards.
    assert evaluated_members[3:] == [set(UNRELATED_MEMBERS), {UNRELATED_MEMBERS[0]}]


def test_cluster_merge_links_through_existing_devices_and_is_idempotent(
    spark, tmp_path
):
    clusters = DeviceClusters(Warehouse(spark, str(tmp_path)))

    def merge(*edges):
        clusters.merge(
            clusters.next_delivery(),
            literal_table(spark, edges, "member_id bigint, device_id string"),
        )
        return dict(clusters.members().collect())

    assert merge((5, "a"), (6, "a"), (7, "b"), (8, "b"), (8, "c"), (9, "d")) == {
        5: 5,
        6: 5,
        7: 7,
        8: 7,
        9: 9,
    }
    assert merge((6, "c")) == {5: 5, 6: 5, 7: 5, 8: 5, 9: 9}
    for _ in range(2):
        assert merge((1, "b"), (10, "e")) == {
            1: 1,
            5: 1,
            6: 1,
            7: 1,
            8: 1,
            9: 9,
            10: 10,
        }
