"""Tests that compare scores and reports with hand-calculated values. All members and orders are synthetic."""

from datetime import date, datetime, timedelta
from math import log10, sqrt

import pytest
from pyspark.sql.types import StructType

from ringlink.plans import (
    features,
    identities,
    investigation,
    lineage,
    linkage,
    lists,
    reports,
    scoring,
    similarity,
)
from ringlink.plans.legacy_scoring import LegacyScoring
from ringlink.queries import investigation as investigation_queries
from ringlink.queries import monitoring
from ringlink.rules import DEFAULT_RULES
from ringlink.sources import tables
from ringlink.sources.literals import literal_table
from ringlink.sources.warehouse import Warehouse
from tests import shop
from tests.support import assert_rows_equal, rows_of

NOON = datetime(2018, 4, 1, 12)
IDENTITY_SCHEMA = """member_id bigint, ip string, device_id string, recept_name string, recept_phone string,
    recept_address_detail string, street string, last_sale_time timestamp, identity_id bigint"""
RING_ORDER_SCHEMA = """ring_id bigint, ring_size bigint, member_id bigint, device_id string, register_time timestamp,
    sale_time timestamp, is_settled boolean, need_money double, discount_money_sum double"""
ORDER_SCHEMA = """order_no bigint, member_id bigint, is_valid boolean, is_online boolean, sale_time timestamp,
    need_money double, ticket_money double, discount_money_sum double"""
MEMBER_SCHEMA = """member_id bigint, mobile string, register_time timestamp, online_first_sale_time timestamp,
    online_last_sale_time timestamp, online_total_need_amt double"""
COUPON_SCHEMA = "member_id bigint, create_time timestamp, acquire_time timestamp"


def at(seconds=0, **offsets):
    return NOON + timedelta(seconds=seconds, **offsets)


@pytest.fixture
def table(spark):
    """Build a DataFrame from lists of column values. Scalars repeat in every row, and omitted columns are null."""

    def build(schema, **columns):
        num_rows = max(
            len(values) for values in columns.values() if isinstance(values, list)
        )
        column_values = (columns.get(name) for name in StructType.fromDDL(schema).names)
        return literal_table(
            spark,
            zip(*(v if isinstance(v, list) else [v] * num_rows for v in column_values)),
            schema,
        )

    return build


def test_busiest_hour_breaks_ties_by_earliest_and_requires_three_members(table):
    times = [at(hours=3)] * 3 + [at(hours=1)] * 3 + [at(days=1)] * 2
    ring_orders_df = table(
        RING_ORDER_SCHEMA, ring_id=1, member_id=[*range(8)], register_time=times
    )
    assert_rows_equal(
        scoring.busiest_hours(ring_orders_df, 2),
        [(1, "register", date(2018, 4, 1), 13, 3)],
    )


def test_registration_synchrony_weights_peak_hours_by_row_count(table):
    # Day one: four rows at 0, 0, 20, 20 s, stddev 10. Day two: six rows, half at 0 and half at 60 s, stddev 30.
    times = [
        at(0),
        at(0),
        at(20),
        at(20),
        *[at(0, days=1)] * 3,
        *[at(60, days=1)] * 3,
        at(hours=5),
    ]
    ring_orders_df = table(
        RING_ORDER_SCHEMA,
        ring_id=1,
        ring_size=10,
        member_id=[1, 2, 3, 4, 5, 5, 6, 7, 7, 7, 8],
        register_time=times,
    )
    result_df = scoring.synchrony(ring_orders_df, 2).select(
        "register_members", "register_deviation", "raw_register"
    )
    assert_rows_equal(result_df, [(7, 22.0, 7 / 220)])


def test_purchase_synchrony_counts_unsettled_peak_sales_and_handles_stddev_below_one(
    table,
):
    ring_orders_df = table(
        RING_ORDER_SCHEMA,
        ring_id=1,
        ring_size=10,
        member_id=[1, 2, 3, 4, 5, 6, 7],
        sale_time=[at(0), at(0), at(100), at(100), *[at(days=1)] * 3],
        is_settled=[True, True, True, False, True, True, False],
        need_money=[10.0, 10.0, 14.0, 14.0, 0.0, 0.0, 0.0],
        discount_money_sum=[1.0, 1.0, 2.0, 2.0, 0.0, 0.0, 0.0],
    )
    result_df = scoring.synchrony(ring_orders_df, 2).select(
        "sale_members", "raw_sale_time", "raw_paid", "raw_discount"
    )
    assert_rows_equal(result_df, [(4, 0.008, 0.2, 400.0)])


def test_device_concentration_is_squared_device_coverage_over_device_count(table):
    ring_orders_df = table(
        RING_ORDER_SCHEMA,
        ring_id=1,
        ring_size=10,
        member_id=[1, 2, 3, 3, 4],
        device_id=["a", "a", "a", "b", None],
    )
    assert_rows_equal(
        scoring.device_concentration(ring_orders_df), [(1, 10, 3, 2, 0.045)]
    )


def test_legacy_component_scores_and_weighted_score(table):
    members = [1, 2, 11, 12, 21, 22]
    legacy = LegacyScoring(
        table(
            RING_ORDER_SCHEMA,
            ring_id=[1, 1, 11, 11, 21, 21],
            ring_size=100,
            member_id=members,
        ).select(*scoring.RING_COLUMNS, "member_id"),
        table(
            IDENTITY_SCHEMA, member_id=members, device_id=["a", "a", "b", "c", "d", "d"]
        ),
        table(
            ORDER_SCHEMA,
            member_id=members,
            is_valid=True,
            sale_time=[at(0), at(20), at(0), at(8), at(0), at(4)],
            need_money=[10.0, 10.0, 5.0, 10.0, 0.0, 0.0],
            ticket_money=[0.0, 0.0, 5.0, 0.0, 10.0, 10.0],
        ),
        table(
            MEMBER_SCHEMA,
            member_id=members,
            register_time=[at(0), at(0), at(0), at(20), at(0), at(days=1)],
        ),
        table(
            COUPON_SCHEMA,
            member_id=members * 2,
            acquire_time=[at(0), at(10)] * 3 + [at(10), at(20)] * 3,
        ),
    )
    # log10(100) / ((devices + dates) * stddev), using 1 for a zero stddev and 9999 for a single member's stddev.
    register_scores = {1: log10(100) / (2 * 1), 11: 2 / (3 * 10), 21: 2 / (3 * 9999)}
    assert_rows_equal(legacy.raw_register().drop("ring_size"), register_scores.items())
    # 2 ** (mean - stddev) of the paid share; the exponents are 1 - 0, 0.75 - 0.25 and 0 - 0.
    assert_rows_equal(
        legacy.raw_money().drop("ring_size"), [(1, 2.0), (11, sqrt(2)), (21, 1.0)]
    )
    # Each ring's two members claim coupons at three timestamps (stddev sqrt(50)); sale time stddevs are 10, 4 and 2.
    claim_score = 2 / sqrt(50)
    assert_rows_equal(
        legacy.raw_coupon().drop("ring_size"),
        [(1, claim_score + 0.2), (11, claim_score + 0.5), (21, claim_score + 1.0)],
    )
    weighted_score = (
        0.2 * (register_scores[11] - register_scores[21]) / (1 - register_scores[21])
        + 0.3 * 0.375
        + 0.5 * (sqrt(2) - 1)
    )
    assert_rows_equal(
        legacy.ring_scores().select("ring_id", "score"),
        [(1, 1.0), (11, (weighted_score - 0.3) / 0.4), (21, 0.0)],
    )


def test_z_scores_use_sample_stddev_per_dimension(table):
    counts_df = table(
        "dimension string, member_count bigint",
        dimension=[*"aaabb"],
        member_count=[1, 4, 7, 2, 2],
    )
    expected = [
        ("a", 1, -1.0),
        ("a", 4, 0.0),
        ("a", 7, 1.0),
        ("b", 2, None),
        ("b", 2, None),
    ]
    assert_rows_equal(features.with_z_scores(counts_df), expected)


def test_null_key_count_falls_back_to_device_then_phone_count(table):
    identities_df = table(
        IDENTITY_SCHEMA,
        member_id=[1, 2, 3, 4],
        identity_id=[1, 2, 3, 4],
        ip=["i", None, None, None],
        device_id=["d", "d", None, "d"],
        recept_name="n",
        recept_phone=["p", "q", "r", "r"],
        recept_address_detail="1",
        last_sale_time=[NOON, NOON, NOON, at(days=-60)],
    )
    key_counts_df = features.with_key_counts(
        identities_df,
        features.materialise_shared_counts(identities_df),
        date(2018, 3, 18),
    )
    assert rows_of(key_counts_df, "member_id", "n_ip", "n_street", "n_name") == [
        (1, 1, 3, 4),
        (2, 3, 3, 4),
        (3, 2, 2, 4),
    ]


def test_street_is_a_link_key_only_if_its_count_exceeds_stddev(table):
    # The sample stddev of 1, 1, 2, 4, 7 is 2.55, and that of 2, 2, 4, 6, 6 is exactly 2.
    times = dict.fromkeys(
        ("register_time", "online_first_sale_time", "online_last_sale_time"), NOON
    )
    values = {
        "street": [*"abcde"],
        "n_street": [1, 1, 2, 4, 7],
        "recept_name": [*"vwxyz"],
        "n_name": [2, 2, 4, 6, 6],
    }
    features_df = table(
        tables.MEMBER_FEATURES.columns, member_id=[*range(5)], **times, **values
    )
    assert rows_of(linkage.link_keys(features_df, DEFAULT_RULES), "key_value") == [
        *zip("dexyz")
    ]


def test_spend_profiles_are_floored_means_in_cents_and_seconds(table):
    line_item_schema = "order_no bigint, order_detail_no bigint, sale_price double, sale_sum double, item_amount double"
    coupon_amounts = [5.0, 0.01, 0.01, 9.0]
    prices = [10.0, 0.05, 9.0]
    profiles_df = similarity.spend_profiles(
        table(
            ORDER_SCHEMA,
            order_no=[1, 2, 2, 3],
            member_id=7,
            is_valid=[True, True, True, False],
            ticket_money=coupon_amounts,
        ),
        table(
            line_item_schema,
            order_no=[1, 2, 3],
            order_detail_no=[1, 2, 3],
            sale_price=prices,
            sale_sum=2.0,
            item_amount=19.0,
        ),
        table(MEMBER_SCHEMA, member_id=[7], online_total_need_amt=12.345),
        table(
            COUPON_SCHEMA, member_id=7, create_time=at(10), acquire_time=[at(0), at(17)]
        ),
    )
    columns = (
        "total_need_cents",
        "price_cents",
        "discount_cents",
        "coupon_use_cents",
        "claim_seconds",
    )
    assert rows_of(profiles_df, *columns) == [(1235, 502, -895, -1145, -2)]


def test_buyer_similarity_requires_at_least_21_points(table):
    members = [1, 2, 3, 4, 5, 6]
    identities_df = table(
        IDENTITY_SCHEMA,
        member_id=members,
        identity_id=members,
        device_id=["a", "a", "b", "b", None, None],
        recept_name=[*"uvwxyy"],
        recept_phone=[*"uvwxyy"],
    )
    comparison_schema = ", ".join(
        f"{test.column} bigint" for test in similarity.CLOSE_VALUE_TESTS
    )
    profile_schema = f"member_id bigint, mobile string, {comparison_schema}"
    profiles_df = table(
        profile_schema, member_id=members, last_coupon_time=[0, 10, 0, 11, 50, 40]
    )
    pairs_df = similarity.similarity_search(identities_df, profiles_df).pairs()
    assert rows_of(pairs_df, "member_a", "member_b", "total_points") == [
        (1, 2, 21),
        (5, 6, 21),
    ]


def test_statistics_report_is_exported_in_chronological_order(spark, table, tmp_path):
    ring_results_df = table(
        f"{tables.RING_RESULTS.columns}, {tables.RING_RESULTS.partitions}",
        year=[2018, 2017, 2018, 2017, 2018],
        month=[10, 12, 4, 1, 4],
        member_id=[1, 1, 1, 2, 2],
        ring_id=[1, 1, 1, 2, 1],
        ring_size=[9, 10, 11, 12, 11],
    )
    periods = {
        "period_year": [2018, 2017, 2018],
        "period_month": [4, 99, 10],
        "member_count": [8, 4, 10],
    }
    statistics_df = reports.ring_statistics(
        ring_results_df, table(tables.MEMBERS_PER_PERIOD.columns, **periods)
    )
    Warehouse(spark, str(tmp_path)).export("statistics", statistics_df)
    part_files = sorted((tmp_path / "reports" / "statistics").glob("*.tsv"))
    lines = [
        line.replace("\t", " ")
        for part_file in part_files
        for line in part_file.read_text().splitlines()[1:]
    ]
    assert lines == [
        "2017 99 2 4 0.5 2 12",
        "2018 4 2 8 0.25 1 11",
        "2018 10 1 10 0.1 1 9",
    ]


@pytest.mark.usefixtures("shared_stages")
def test_excluded_suspects_are_attributed_to_first_matching_rule(spark, shop_dir):
    single_member_outcomes = (
        "marked",
        "no_phone",
        "exempted_member_id",
        "exempted_recept_address_detail",
    )
    expected = [
        *((outcome, 1, 1) for outcome in single_member_outcomes),
        ("whitelisted", 2, 2),
        ("listed", 27, 27),
    ]
    assert_rows_equal(monitoring.block_list_attrition(spark, shop_dir), expected)
    top_level_df = investigation_queries.top_level_suspects(spark, shop_dir).select(
        "member_id", "device_id", "suspicion"
    )
    assert rows_of(top_level_df) == [
        (shop.TOP_LEVEL, "farm", lists.SERIOUSLY_SUSPECTED)
    ]


def test_dropped_member_features_returns_active_members_found_only_in_old_rings(table):
    old_rings_df, new_rings_df = (
        table("ring_id bigint, member_id bigint", ring_id=1, member_id=ids)
        for ids in ([1, 2, 3], [2, 4])
    )
    active_features_df = table(
        tables.MEMBER_FEATURES.columns,
        member_id=[1, 2, 4, 5],
        n_device=[10, 20, 40, 50],
    )
    dropped_df = investigation.dropped_member_features(
        old_rings_df, new_rings_df, active_features_df
    )
    assert rows_of(dropped_df, "old_ring_id", "member_id", "n_device") == [(1, 1, 10)]


def test_index_segments_concatenate_to_full_member_list(table):
    identities_df = table(
        IDENTITY_SCHEMA,
        member_id=[70_000, -3, 9, 9, 10, 200_000, 5],
        device_id=[*"dddddde"],
    )
    segments = sorted(
        rows_of(
            identities.shared_key_segments(identities_df, ["device"]),
            "first_member_id",
            "member_list",
        )
    )
    assert segments == [(-3, "-3"), (9, "9,10"), (70_000, "70000"), (200_000, "200000")]
    assert_rows_equal(
        identities.shared_key_index(identities_df, "device"),
        [("d", 5, ",".join(ids for _, ids in segments))],
    )


def test_ring_lineage_tracks_growth_splits_merges_and_removal(spark):
    runs = {
        "a": {1: [1, 2, 3], 10: [10, 11], 20: [20]},
        "b": {0: [0, 1, 2, 3], 10: [10, 12]},
        "c": {0: [0, 1], 2: [2, 3], 12: [12]},
        "e": {1: [1, 3], 12: [12, 12]},
    }
    rows = [
        (day, ring, member)
        for day, rings in runs.items()
        for ring, members in rings.items()
        for member in members
    ]
    changes_df = lineage.ring_changes(
        literal_table(spark, rows, "run_day string, ring_id bigint, member_id bigint")
    )
    columns = (
        "run_day",
        "ring_id",
        "change",
        "previous_ring_id",
        "shared_members",
        "origin_ring_id",
    )
    assert_rows_equal(
        changes_df.where("origin_day = 'a'").select(*columns),
        [
            *(("a", ring, "new", None, 0, ring) for ring in (1, 10, 20)),
            ("b", 0, "grown", 1, 3, 1),
            ("b", 10, "changed", 10, 1, 10),
            ("b", None, "gone", 20, 0, 20),
            ("c", 0, "split", 0, 2, 1),
            ("c", 2, "split", 0, 2, 1),
            ("c", 12, "shrunk", 10, 1, 10),
            ("e", 1, "merged", 0, 1, 1),
            ("e", 12, "same", 12, 1, 10),
        ],
    )


def test_intercepted_order_uses_latest_action_and_breaks_ties_alphabetically(table):
    abnormal_orders_df = table(
        "order_no bigint, abn_code string, create_time timestamp, follow_up_action string",
        order_no=[1, 1, 1, 1, 1, 2, 3],
        abn_code=["123"] * 5 + ["7", "123"],
        create_time=[None, at(0), at(5), at(5), at(5), at(9), None],
        follow_up_action=["a", "b", None, "z", "y", "x", None],
    )
    buyers = [7, 7, 7, None, 8]
    orders_df = table(
        ORDER_SCHEMA,
        order_no=[1, 1, 2, 3, 4],
        member_id=buyers,
        is_online=True,
        discount_money_sum=-0.125,
    )
    rings_df = table(RING_ORDER_SCHEMA, ring_id=7, member_id=[7])
    expected = [
        (7, True, "y", 1, 1, -13, 0),
        (7, False, None, 1, 1, -13, 0),
        (None, True, None, 1, 0, -13, 0),
    ]
    assert_rows_equal(
        investigation.interception_outcomes(rings_df, orders_df, abnormal_orders_df),
        expected,
    )
