"""Compare sketch-based estimates with exact counts."""

from bisect import bisect_left, bisect_right

from ringlink.plans import monitoring
from ringlink.queries.definitions import definition_sql
from ringlink.queries.monitoring import (
    approx_attribute_cardinality,
    approx_key_size_quantiles,
    approx_members_per_key,
)
from tests.support import assert_rows_equal, run_sql


def test_members_per_key_are_exact_for_small_edge_case_dataset(spark, shop_dir):
    exact_sql = f"""
        SELECT dimension, key_value, count(*), count(DISTINCT member_id)
        FROM ({definition_sql("typed_events")}) UNPIVOT (key_value FOR dimension IN (ip, device_id AS 'device'))
        WHERE member_id IS NOT NULL GROUP BY ALL"""
    assert_rows_equal(
        approx_members_per_key(spark, shop_dir), run_sql(shop_dir, exact_sql).fetchall()
    )


def test_members_per_key_are_within_five_percent_for_hubs(spark):
    events_df = spark.range(1, 2**17).selectExpr(
        "id AS member_id", "string(length(bin(id))) AS ip", "'hub' AS device_id"
    )
    for row in monitoring.approx_members_per_key(events_df.union(events_df)).collect():
        assert (
            abs(row.approx_members - row.event_count / 2) <= 0.05 * row.event_count / 2
        )


def test_attribute_cardinality_counts_a_value_once_across_months(spark, data_dir):
    exact_sql = f"""
        SELECT coalesce(sale_month, 'all'), attribute, count(text), count(DISTINCT text)
        FROM (
            SELECT strftime(sale_time, '%Y-%m') AS sale_month, member_id::VARCHAR AS member, recept_phone AS phone,
                   recept_name AS name, street
            FROM ({definition_sql("clean_orders")}) WHERE is_valid AND sale_time IS NOT NULL
        ) UNPIVOT INCLUDE NULLS (text FOR attribute IN (member, phone, name, street))
        GROUP BY attribute, ROLLUP (sale_month)"""
    expected = sorted(run_sql(data_dir, exact_sql).fetchall())
    estimated = sorted(approx_attribute_cardinality(spark, data_dir).collect())
    assert [row[:3] for row in estimated] == [row[:3] for row in expected]
    assert all(
        abs(estimate[3] - exact[3]) <= max(3, 0.05 * exact[3])
        for estimate, exact in zip(estimated, expected)
    )


def test_all_null_attribute_has_zero_cardinality(spark):
    order_df = spark.sql(
        """SELECT 1L AS order_no, true AS is_valid, timestamp'2018-01-05' AS sale_time, bigint(NULL) AS member_id,
           'p' AS recept_phone, string(NULL) AS recept_name, string(NULL) AS street"""
    )
    counts = {"member": 0, "phone": 1, "name": 0, "street": 0}
    expected = [
        (month, name, count, count)
        for month in ("2018-01", "all")
        for name, count in counts.items()
    ]
    assert_rows_equal(monitoring.approx_attribute_cardinality(order_df), expected)


def test_key_size_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    exact_sql = f"SELECT dimension, list_sort(list(member_count)) FROM ({definition_sql('key_member_counts')}) GROUP BY 1"
    key_sizes = dict(run_sql(data_dir, exact_sql).fetchall())
    quantiles = approx_key_size_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 4 * len(key_sizes)
    for dimension, permille, key_count, size in quantiles:
        min_rank = bisect_left(key_sizes[dimension], size) + 1
        max_rank = bisect_right(key_sizes[dimension], size)
        tolerance = 1 + 0.0005 * key_count
        assert key_count == len(key_sizes[dimension])
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= key_count * permille / 1000
            <= max_rank + tolerance
        )
