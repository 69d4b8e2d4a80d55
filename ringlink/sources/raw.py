"""The retailer's source tables and their expected schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ringlink.sources.catalog import Database
from ringlink.sources.tables import conform_to_schema

SOURCE_SCHEMAS = {
    "tracking_events": "member_id bigint, ip string, device_id string, event_time string, event_id string",
    "order_snap": """
        order_no bigint, member_id bigint, parent_order_no bigint, sale_time string,
        online_order_ind string, order_va_ind string, order_valid_ind string,
        recept_name string, recept_phone string, recept_address_detail string,
        need_money double, ticket_money double, discount_money_sum double, sale_money_sum double,
        order_source string, order_type string""",
    "order_details": """
        order_detail_no bigint, order_no bigint, device_no string, goods_code string, goods_name string,
        item_amount double, sale_price double, sale_sum double""",
    "parent_orders": "order_parent_no bigint, user_ip string",
    "sub_orders": "order_no bigint, recept_phone string",
    "member_snap": """
        member_id bigint, register_time string, ecp_ind string, mobile string, member_level_id string,
        online_first_sale_time string,
        online_first_sale_amt double, online_first_discount_amt double, online_first_need_amt double,
        online_last_sale_time string,
        online_last_sale_amt double, online_last_discount_amt double, online_last_need_amt double,
        online_total_sale_amt double, online_total_discount_amt double, online_total_need_amt double""",
    "member_coupons": """
        coupon_code string, member_id bigint, coupon_type double, create_time string, acquire_time string""",
    "abnormal_orders": """
        order_no bigint, abn_code string, create_time string, abn_log_record string, follow_up_action string""",
    "phone_whitelist": "raw_line string",
    "exemptions": """
        entry_day string, member_id bigint, recept_phone string, recept_name string, recept_address_detail string,
        ip string, device_id string""",
    "ring_history": "member_id bigint, ring_id bigint, run_day string",
    "phone_whitelist_history": "saved_day string, raw_line string",
}


class SourceSchemaError(ValueError):
    """Raised when a source table is missing a required column."""


def read_source(spark: SparkSession, location: str, table_name: str) -> DataFrame:
    """Read ``location/table_name.parquet``, or a table in ``catalog:NAME``, and conform it to its expected schema.

    The source schema is validated first. Just passing a schema to the reader would fill missing columns with nulls,
    and the run would silently find no rings.
    """
    database = Database.at(spark, location)
    source_df = (
        database.read(table_name)
        if database
        else spark.read.parquet(f"{location}/{table_name}.parquet")
    )
    expected_schema = StructType.fromDDL(SOURCE_SCHEMAS[table_name])
    source_columns = {column.lower() for column in source_df.columns}
    missing_columns = [
        column for column in expected_schema.names if column not in source_columns
    ]
    if missing_columns:
        raise SourceSchemaError(
            f"{table_name} lacks the columns {', '.join(missing_columns)}"
        )
    return conform_to_schema(source_df, expected_schema)
