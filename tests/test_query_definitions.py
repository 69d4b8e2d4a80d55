"""Compare each named query with its reference SQL on the provided dataset."""

import pytest

from ringlink.queries.catalogue import NAMED_QUERIES
from tests.support import assert_matches_reference_sql

# Sketches, the random split and fitted models have no exact expected result; other tests bound their error.
QUERIES_WITHOUT_REFERENCE_SQL = {
    "approx_attribute_cardinality",
    "approx_key_size_quantiles",
    "approx_members_per_key",
    "count_principal_components",
    "holdout_split",
    "ring_forest_model",
    "ring_logistic_model",
    "train_ring_classifiers",
}
# After processing all input, a streaming query must match the batch result over the whole table.
STREAM_REFERENCE_SQL_NAMES = {
    "stream_latest_devices": "latest_tracked_devices",
    "stream_live_interception": "orders_blocked_by_live_list",
    "stream_order_devices": "order_devices",
    "stream_order_interception": "blocked_orders",
    "stream_purchase_bursts": "purchase_bursts",
    "stream_ring_refresh": "ring_members",
    "stream_shared_device_alerts": "shared_device_alerts",
}
REFERENCE_SQL_NAMES = {
    name: STREAM_REFERENCE_SQL_NAMES.get(name, name)
    for name in NAMED_QUERIES
    if name not in QUERIES_WITHOUT_REFERENCE_SQL
}


@pytest.mark.usefixtures("shared_stages")
@pytest.mark.parametrize("name", REFERENCE_SQL_NAMES)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_reference_sql(
        NAMED_QUERIES[name](spark, data_dir), data_dir, REFERENCE_SQL_NAMES[name]
    )


def test_every_query_has_a_docstring():
    assert all(query.__doc__ for query in NAMED_QUERIES.values())
