"""Test the model on synthetic shop data with known rings, families and edge-case rows."""

from dataclasses import replace
from datetime import datetime, timedelta

import pytest

from ringlink.plans.snapshot import Snapshot
from ringlink.queries import (
    features,
    investigation,
    linkage,
    publishing,
    rings,
    scoring,
)
from ringlink.queries.catalogue import NAMED_QUERIES
from ringlink.queries.defaults import RUN_DAY
from ringlink.rules import DEFAULT_RULES
from ringlink.sources.tables import PERSONAL_RECEIVER_NAMES
from ringlink.sources.warehouse import Warehouse
from tests.shop import (
    DEVICE_RING,
    MARKED,
    EDGE_CASE_MEMBER,
    PHONE_RING,
    SECOND_DEVICE_RING,
    TRUSTED,
    ShopBuilder,
)
from tests.support import (
    assert_matches_reference_sql,
    assert_rows_equal,
    rows_of,
    collect_distinct_values,
)

pytestmark = pytest.mark.usefixtures("shared_stages")


def test_detects_rings_and_excludes_families_gateways_and_inactive_rings(
    spark, shop_dir
):
    seeded_rings = (DEVICE_RING, SECOND_DEVICE_RING, PHONE_RING)
    expected = [
        (ring[0], len(ring), member) for ring in seeded_rings for member in ring
    ]
    assert_rows_equal(rings.ring_members(spark, shop_dir), expected)


def test_synchronised_ring_scores_highest_and_ring_without_devices_has_null_score(
    spark, shop_dir
):
    result_df = Snapshot.open(spark, shop_dir).model(RUN_DAY).result
    scores = dict(rows_of(result_df, "ring_id", "score"))
    assert scores == {
        SECOND_DEVICE_RING[0]: 1.0,
        DEVICE_RING[0]: 0.0,
        PHONE_RING[0]: None,
    }


def test_zero_deviation_is_replaced_only_in_score(spark, shop_dir):
    synchronised_df = scoring.ring_register_sync(spark, shop_dir).where(
        f"ring_id = {SECOND_DEVICE_RING[0]}"
    )
    assert rows_of(synchronised_df, "mean_deviation", "raw_register") == [(0.0, 1000.0)]


def test_tied_order_devices_fall_back_to_all_tied_tracked_ips(spark, shop_dir):
    devices_df = (
        features.member_devices(spark, shop_dir)
        .where(f"member_id = {EDGE_CASE_MEMBER}")
        .drop("member_id")
    )
    assert_rows_equal(devices_df, [("a", "x"), ("a", "y"), (None, "x"), (None, "y")])


def test_whitelist_lines_are_split_but_never_trimmed_or_unquoted(spark, shop_dir):
    phones = collect_distinct_values(
        publishing.load_phone_whitelist(spark, shop_dir), "phone"
    )
    assert phones == {f"m{TRUSTED}", "a", "b", "c", '"quoted', "#hash", "x\ty"}
    assert phones == collect_distinct_values(
        Snapshot.open(spark, shop_dir).trusted_phones, "phone"
    )


def test_only_flagged_members_have_a_dominant_name_and_honorifics_are_not_stored(
    spark, shop_dir, tmp_path
):
    assert_rows_equal(
        investigation.dominant_receiver_names(spark, shop_dir, str(tmp_path)),
        [(MARKED, "乙先生", 1, True)],
    )
    assert Warehouse(spark, str(tmp_path)).read(PERSONAL_RECEIVER_NAMES).isEmpty()


def test_strong_link_thresholds_are_exclusive(spark, tmp_path):
    builder = ShopBuilder()
    start = datetime(2018, 4, 1)
    # First member ID -> (seconds between registrations, seconds between sales, shared attributes).
    cases = {
        10: (299, 299, {"device": "a"}),
        20: (300, 299, {"device": "b"}),
        30: (300, 300, {"device": "c", "ip": "c", "phone": "c"}),
        40: (299, 300, {"device": "d", "ip": "d", "phone": "d"}),
    }
    for first_id, (register_gap, sale_gap, shared_attrs) in cases.items():
        base_time = start + timedelta(hours=first_id)
        builder.buyer(first_id, base_time, base_time, 100.0 * first_id, **shared_attrs)
        offset_times = [
            base_time + timedelta(seconds=seconds)
            for seconds in (register_gap, sale_gap)
        ]
        builder.buyer(
            first_id + 1, *offset_times, 100.0 * first_id + 10, **shared_attrs
        )
        builder.buyer(
            first_id + 2, base_time, datetime(2018, 1, 1), 1.0, **shared_attrs
        )
    for order in builder.tables["order_snap"]:
        order["recept_address_detail"] = str(order["member_id"])
    source_dir = builder.write(tmp_path)
    assert_rows_equal(
        linkage.strong_edges(spark, source_dir),
        [(10, 11, 40, 43, 83), (40, 41, 125, 23, 148)],
    )

    model = Snapshot.open(spark, source_dir).model(RUN_DAY)
    boundary_model = type(model)(
        model.features,
        model.orders,
        replace(DEFAULT_RULES, total_above=83, bonus_above=23),
    )
    assert boundary_model.strong_links().isEmpty()


@pytest.mark.parametrize(
    "name",
    [
        "clean_orders",
        "clean_members",
        "source_quality_report",
        "sentinel_identity_export",
        "build_member_features",
        "payment_ratios",
        "member_whitelist",
        "edge_scores",
        "ring_purchase_sync",
        "complaint_lookup",
        "order_key_member_counts",
        "legacy_member_receivers",
        "spend_profiles",
        "similar_pairs",
        "legacy_ring_scoring",
    ],
)
def test_edge_case_rows_match_reference_sql(spark, shop_dir, name):
    assert_matches_reference_sql(NAMED_QUERIES[name](spark, shop_dir), shop_dir, name)


def test_both_models_match_reference_sql_when_most_keys_are_hubs(spark, data_dir):
    snapshot = Snapshot(spark, data_dir, replace(DEFAULT_RULES, tile_side=8))
    assert_matches_reference_sql(
        snapshot.model(RUN_DAY).strong_links(), data_dir, "strong_edges"
    )
    assert_matches_reference_sql(
        snapshot.model(RUN_DAY).rings, data_dir, "ring_members"
    )
    assert_matches_reference_sql(
        snapshot.similarity_rings, data_dir, "similarity_rings"
    )


def test_degrees_and_link_counts_match_reference_sql_when_rings_are_bundled(
    spark, data_dir
):
    model = Snapshot(spark, data_dir, replace(DEFAULT_RULES, tile_side=12)).model(
        RUN_DAY
    )
    assert_matches_reference_sql(model.components(), data_dir, "member_components")
    assert_matches_reference_sql(
        model.link_histogram(), data_dir, "pair_score_histogram"
    )
    assert model._strong_graph.bundles.pairs.count() > 0
