"""Member traits need only one shuffle to be deduplicated and joined on member_id."""

from ringlink.plans.linkage import member_traits
from ringlink.rules import DEFAULT_RULES
from tests.support import assert_rows_equal, count_shuffled_rows


def test_deduplicates_per_member_and_keeps_distinct_rows(spark):
    columns = [test.column for test in DEFAULT_RULES.scoring.tests]
    value_exprs = (f"if(id = 1, 99, id div 2) AS {column}" for column in columns)
    traits_df = member_traits(
        spark.range(0, 20, 1, 2).selectExpr("id div 2 AS member_id", *value_exprs),
        DEFAULT_RULES,
    )
    assert_rows_equal(
        traits_df,
        [(0, *[99] * len(columns)), *((n, *[n] * len(columns)) for n in range(10))],
    )
    assert (
        count_shuffled_rows(spark, traits_df.groupBy("member_id").count().collect) == 10
    )
