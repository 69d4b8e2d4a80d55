"""Tests for link explanation, backtest and revision jobs on small datasets with hand-calculated expected values."""

from datetime import date, datetime, timedelta

from ringlink import cli
from ringlink.queries import investigation, publishing, rings
from ringlink.queries.defaults import EARLIER_RUN_DAY
from ringlink.sources import tables
from ringlink.sources.text import read_report
from ringlink.sources.warehouse import Warehouse
from tests.shop import ShopBuilder
from tests.support import assert_matches_reference_sql, assert_rows_equal, rows_of


def seed_ring(shop, members, sale_time, device):
    for member in members:
        shop.buyer(member, sale_time, sale_time, 100.0 * members[0], device=device)


def test_link_explanation_lists_shared_values_and_matched_behaviour_rules(
    spark, tmp_path
):
    shop, start = ShopBuilder(), datetime(2018, 4, 1)
    seed_ring(shop, range(1, 10), start, "farm")
    # Add a member outside the seeded ring with only two links: registered 299s later, bought a day later, spent 7 more.
    shop.buyer(10, start + timedelta(seconds=299), start + timedelta(days=1), 107.0)
    for member in (1, 2, 10):
        for phone in ("phone b", "phone a"):
            shop.order(member, start, f"n{member}", phone, "甲路1号")
    explanations = investigation.link_explanation(spark, shop.write(tmp_path)).collect()

    assert len({(row.member_a, row.member_b) for row in explanations}) == 9 * 8 // 2 + 2
    points_by_pair = {
        (row.member_a, row.member_b): row.total_points
        for row in explanations
        if row.ring_id == 1
    }
    assert [points_by_pair[pair] for pair in ((3, 4), (1, 2), (2, 10))] == [
        40 + 20 + 86,
        40 + 20 + 30 + 86,
        30 + 63,
    ]
    assert sorted(
        row[4:] for row in explanations if (row.member_a, row.member_b) == (1, 10)
    ) == [
        ("behaviour", "coupon_count", None, None, 0.0, 2),
        ("behaviour", "last_coupon_time", None, None, 299.0, 5),
        ("behaviour", "last_coupon_type", None, None, 0.0, 1),
        ("behaviour", "online_first_sale_amt", None, None, 7.0, 5),
        ("behaviour", "online_last_sale_amt", None, None, 7.0, 5),
        ("behaviour", "online_total_discount_amt", None, None, 7.0, 15),
        ("behaviour", "online_total_sale_amt", None, None, 7.0, 15),
        ("behaviour", "register_time", None, None, 299.0, 15),
        ("shared", "phone", "phone a", 3, None, 30),
        ("shared", "phone", "phone b", 3, None, 0),
    ]


def test_backtest_ignores_future_rings_and_exemptions(spark, tmp_path):
    shop = ShopBuilder()
    seed_ring(shop, range(1, 10), datetime(2018, 4, 14, 23, 59, 59), "early")
    seed_ring(shop, range(21, 30), datetime(2018, 4, 16), "late")
    shop.add("exemptions", entry_day="2018-04-15", member_id=2)
    for day, member, phone in [
        (15, 1, "p1"),
        (15, 50, "p3"),
        (15, 51, "p51"),
        (16, 2, "p2"),
        (16, 4, "p4"),
    ]:
        shop.order(
            member, datetime(2018, 4, day), f"n{member}", phone, f"甲路{member}号"
        )
    shop.order(
        1, datetime(2018, 4, 15, 12), "n1", "p1", "甲路1号", online_order_ind="0"
    )

    assert_rows_equal(
        publishing.block_list_backtest(spark, shop.write(tmp_path)),
        [
            # Member 1 is a true positive. Member 50 is a false positive: it uses a blocked phone but is in no ring.
            (date(2018, 4, 14), 9, 3, 2, 1, 1, 0.5, 1.0),
            # Only member 4 is blocked: member 2 is exempt, and the late ring has no history before its nine orders.
            (date(2018, 4, 15), 8, 11, 1, 11, 1, 1.0, 1 / 11),
            (date(2018, 4, 16), 17, 0, 0, 0, 0, None, None),
        ],
    )


def test_revision_reports_membership_changes_from_later_data_and_can_be_rolled_back(
    spark, tmp_path
):
    shop = ShopBuilder()
    later_sale_time = datetime(2018, 4, 9)
    seed_ring(shop, range(1, 11), datetime(2018, 3, 20), "loses its first")
    seed_ring(shop, range(21, 31), datetime(2018, 3, 22), "gains one")
    shop.tables["order_snap"][-1]["sale_time"] = str(later_sale_time)
    seed_ring(shop, range(41, 50), datetime(2018, 3, 24), "stays")
    shop.order(1, later_sale_time, "n1", "p1", "甲路1号", device="its own")
    source_dir = shop.write(tmp_path / "sources")
    output_dir = str(tmp_path / "outputs")

    revisions_df = rings.ring_revisions(spark, source_dir, output_dir)
    expected = [
        (1, "dropped", 1, 10, None, None),
        *((member, "moved", 1, 10, 2, 9) for member in range(2, 11)),
        *((member, "resized", 21, 9, 21, 10) for member in range(21, 30)),
        (30, "added", None, None, 21, 10),
    ]
    assert_rows_equal(revisions_df, expected)
    assert_matches_reference_sql(revisions_df, source_dir, "ring_revisions")

    warehouse = Warehouse(spark, output_dir)
    original_version, _ = warehouse.versions(tables.RING_RESULTS)
    changes_df = warehouse.changes_since(tables.RING_RESULTS, original_version.name)
    for command in ("diff", "restore"):
        cli.main(
            [
                command,
                "--output",
                output_dir,
                "--table",
                "ring_results",
                "--version",
                original_version.name,
            ]
        )
    assert_rows_equal(
        read_report(
            spark, warehouse.path("reports/changes/ring_results"), changes_df.schema
        ),
        rows_of(changes_df),
    )
    cli.main(
        [
            "revise",
            "--sources",
            source_dir,
            "--output",
            output_dir,
            "--run-day",
            str(EARLIER_RUN_DAY),
        ]
    )
    assert_rows_equal(
        read_report(
            spark,
            warehouse.path(f"reports/{EARLIER_RUN_DAY}/revisions"),
            revisions_df.schema,
        ),
        expected,
    )
