"""Output table definitions and schemas."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Table:
    """An output table definition. ``columns`` and ``partitions`` are DDL column lists."""

    name: str
    columns: str
    partitions: str = ""

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    @cached_property
    def full_schema(self) -> StructType:
        """The data columns, followed by the partition columns."""
        return (
            StructType.fromDDL(f"{self.columns}, {self.partitions}")
            if self.partitions
            else self.schema
        )

    @property
    def partition_names(self) -> list[str]:
        return self.full_schema.names[len(self.schema) :]


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to match ``schema``."""
    expected_dtypes = [(field.name, field.dataType.simpleString()) for field in schema]
    if rows.dtypes == expected_dtypes:
        return rows
    return rows.selectExpr(
        *(f"cast(`{name}` AS {dtype}) AS `{name}`" for name, dtype in expected_dtypes)
    )


_RECEIVER_COLUMNS = (
    "recept_name string, recept_phone string, recept_address_detail string"
)
_IDENTITY_COLUMNS = (
    f"member_id bigint, ip string, device_id string, {_RECEIVER_COLUMNS}, street string"
)
_RUN_PARTITION_COLUMNS = "year int, month int, day int, category string"
_BLOCK_LIST_COLUMNS = f"""member_id bigint, {_RECEIVER_COLUMNS}, ip string, device_id string, register_time timestamp,
    ring_id bigint, ring_size bigint, suspicion string"""
_SCORE_COLUMNS = """score double, register_score double, device_score double, sale_time_score double, paid_score double,
    discount_score double"""
_KEY_INDEX_COLUMNS = "key_value string, member_count bigint, member_list string"

MEMBER_IDENTITIES = Table(
    "member_identities",
    f"""{_IDENTITY_COLUMNS}, ip_name string, ip_phone string, ip_street string, ip_device string, device_name string,
    device_phone string, device_street string, phone_street string, phone_name string, name_street string""",
)
MEMBER_FEATURES = Table(
    "member_features",
    f"""{MEMBER_IDENTITIES.columns}, register_time timestamp, ecp_ind int,
    online_first_sale_time timestamp, online_last_sale_time timestamp,
    online_first_sale_amt double, online_first_discount_amt double, online_first_need_amt double,
    online_last_sale_amt double, online_last_discount_amt double, online_last_need_amt double,
    online_total_sale_amt double, online_total_discount_amt double, online_total_need_amt double,
    coupon_count bigint, last_coupon_time timestamp, last_coupon_type double,
    n_ip_phone bigint, n_ip_name bigint, n_ip_street bigint,
    n_device_name bigint, n_device_phone bigint, n_device_street bigint,
    n_device bigint, n_phone bigint, n_street bigint, n_ip bigint, n_name bigint""",
)
MODELLED_ORDERS = Table(
    "modelled_orders",
    f"""order_no bigint, member_id bigint, {_RECEIVER_COLUMNS}, sale_time timestamp, is_settled boolean,
    need_money double, ticket_money double, discount_money_sum double, sale_money_sum double""",
)
MEMBERS_PER_PERIOD = Table(
    "members_per_period", "period_year int, period_month int, member_count bigint"
)
TRUSTED_PHONES = Table("trusted_phones", "phone string")
MEMBER_WHITELIST = Table("member_whitelist", "phone string, member_id bigint")
RING_RESULTS = Table(
    "ring_results",
    """ring_id bigint, ring_size bigint, score double, member_id bigint, register_time timestamp, device_id string,
    ip string, recept_name string, order_count bigint, register_score double, device_score double,
    sale_time_score double, paid_score double, discount_score double""",
    _RUN_PARTITION_COLUMNS,
)
BLOCK_LIST_ARCHIVE = Table(
    "block_list_archive", _BLOCK_LIST_COLUMNS, "day string, special string"
)
CURRENT_BLOCK_LIST = Table(
    "block_list",
    f"""member_id bigint, {_RECEIVER_COLUMNS}, ip string, device_id string, register_time timestamp,
    ring_id string, ring_size string, suspicion string""",
)
SCORED_SUSPECTS = Table(
    "scored_suspects", f"{_BLOCK_LIST_COLUMNS}, run_day date, {_SCORE_COLUMNS}"
)
CUMULATIVE_BLOCK_LIST = Table(
    "standing_block_list",
    f"{_BLOCK_LIST_COLUMNS}, first_run_day date, last_run_day date, {_SCORE_COLUMNS}",
)
EXEMPTION_REASONS = Table(
    "sparing_reasons",
    "member_id bigint, cause string, matched_column string, matched_value string, entry_day string",
    "day string",
)
RING_CHANGES = Table(
    "ring_changes",
    """run_day string, ring_id bigint, ring_size bigint, change string, previous_ring_id bigint,
    previous_ring_size bigint, shared_members bigint, origin_day string, origin_ring_id bigint""",
)
DAILY_ORDER_DETAILS = Table(
    "daily_order_details",
    f"""order_no bigint, order_detail_no bigint, member_id bigint, {_RECEIVER_COLUMNS}, goods_code string, goods_name string,
    item_amount double, line_discount double, sale_sum double, sale_money_sum double, discount_money_sum double,
    need_money double, sale_time timestamp, order_source string, order_type string""",
)
RUN_LOG = Table(
    "run_log",
    "stage string, succeeded boolean, attempts int, message string",
    "day string",
)
LEGACY_RING_SCORES = Table(
    "legacy_ring_scores",
    "ring_id bigint, ring_size bigint, score double, register_score double, money_score double, coupon_score double",
)
LEGACY_RING_RESULTS = Table(
    "legacy_ring_results",
    f"""ring_id bigint, ring_size bigint, score double, {_IDENTITY_COLUMNS}, register_time timestamp, mobile string,
    register_score double, money_score double, coupon_score double""",
    _RUN_PARTITION_COLUMNS,
)
IP_INDEX = Table("ip_index", _KEY_INDEX_COLUMNS)
DEVICE_INDEX = Table("device_index", _KEY_INDEX_COLUMNS)
KEY_SEGMENTS = Table(
    "key_segments",
    "dimension string, key_value string, first_member_id bigint, member_count bigint, member_list string",
)
SENTINEL_IDENTITIES = Table(
    "sentinel_identities",
    f"""{_IDENTITY_COLUMNS}, register_time string, online_first_sale_time string, online_last_sale_time string, ecp_ind int,
    online_total_sale_amt double, online_total_discount_amt double, online_total_need_amt double""",
)
PERSONAL_RECEIVER_NAMES = Table("personal_receiver_names", "recept_name string")
REGRESSION_FEATURES = Table(
    "regression_features",
    """member_id bigint, member_level_id bigint, ecp_ind bigint, register_time timestamp,
    first_sale_epoch bigint, last_sale_epoch bigint, online_first_sale_amt double, online_first_discount_amt double,
    online_last_sale_amt double, online_last_discount_amt double,
    online_total_sale_amt double, online_total_discount_amt double, mean_claim_seconds double, coupon_codes bigint""",
)

# Partition values that downstream consumers depend on: each model's category, and the archive's two
# record types (the daily published list and manual exemptions).
MODEL_CATEGORY = "20180322nonRealTime"
LEGACY_CATEGORY = "all"
PUBLISHED = "normal"
EXEMPTED = "black"


def result_partition(
    run_day: date, category: str = MODEL_CATEGORY
) -> dict[str, object]:
    """Return the partition spec for a run day's model results."""
    return {
        "year": run_day.year,
        "month": run_day.month,
        "day": run_day.day,
        "category": category,
    }


def published_partition(run_day: date) -> dict[str, object]:
    """Return the archive partition spec for a run day's published block list."""
    return {"day": run_day.isoformat(), "special": PUBLISHED}
