"""A small shop dataset seeded with rings and edge cases. All names, phones, addresses and ids are synthetic."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ringlink.plans.cleaning import MEMBER_AMOUNT_COLUMNS
from ringlink.sources.raw import SOURCE_SCHEMAS

DEVICE_RING = range(100, 112)
SECOND_DEVICE_RING = range(150, 160)
PHONE_RING = range(200, 210)
FAMILY = range(300, 305)
UNRELATED_MEMBERS = range(400, 430)
INACTIVE_RING = range(500, 510)
EDGE_CASE_MEMBER = 600

TOP_LEVEL, TRUSTED, MARKED, EXEMPTED_EARLY, EXEMPTED_LATE = DEVICE_RING[:5]
SPECIAL_CHARS_NAME = ' "Ms"\tX|\\\r\n😀 '

_ARROW_TYPES = {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string()}


def write_table(name: str, rows: list[dict], path: Path) -> None:
    columns = (column.split() for column in SOURCE_SCHEMAS[name].split(","))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows, pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in columns)
        ),
        path,
    )


class ShopBuilder:
    """Builder for the source tables. Columns omitted from a row default to null."""

    def __init__(self):
        self.tables = {name: [] for name in SOURCE_SCHEMAS}

    def add(self, table: str, **values) -> dict:
        self.tables[table].append(values)
        return values

    def order(
        self,
        member,
        sold_at,
        name,
        phone,
        address,
        paid=50.0,
        device=None,
        ip=None,
        **overrides,
    ) -> dict:
        order_no = 9000 + len(self.tables["order_snap"])
        self.add("parent_orders", order_parent_no=order_no, user_ip=ip)
        self.add("sub_orders", order_no=order_no, recept_phone=phone)
        line_item = {
            "goods_code": "G1",
            "goods_name": "tea",
            "item_amount": paid,
            "sale_price": 30.0,
            "sale_sum": 2.0,
        }
        self.add(
            "order_details",
            order_detail_no=order_no,
            order_no=order_no,
            device_no=device,
            **line_item,
        )
        values = {
            "order_no": order_no,
            "member_id": member,
            "parent_order_no": order_no,
            "sale_time": str(sold_at),
            **dict.fromkeys(
                ("online_order_ind", "order_va_ind", "order_valid_ind"), "1"
            ),
            "recept_name": name,
            "recept_phone": phone,
            "recept_address_detail": address,
            "need_money": paid,
            "ticket_money": 5.0,
            "discount_money_sum": 10.0,
        }
        return self.add("order_snap", **(values | overrides))

    def buyer(
        self,
        member,
        registered_at,
        sold_at,
        spent,
        device=None,
        ip=None,
        phone=None,
        name=None,
        **overrides,
    ) -> None:
        """Add a member with one order and one coupon, plus a login event if a device is given."""
        account = {
            "register_time": str(registered_at),
            "ecp_ind": "0",
            "mobile": f"m{member}",
            "member_level_id": "10",
            "online_first_sale_time": str(sold_at),
            "online_last_sale_time": str(sold_at),
            **dict.fromkeys(MEMBER_AMOUNT_COLUMNS, spent),
        }
        self.add("member_snap", member_id=member, **(account | overrides))
        self.order(
            member,
            sold_at,
            name or f"n{member}",
            phone or f"p{member}",
            f"甲路{member}号",
            spent,
            device,
            ip,
        )
        claim_times = {
            "create_time": str(registered_at),
            "acquire_time": str(registered_at + timedelta(seconds=5)),
        }
        self.add(
            "member_coupons",
            coupon_code=f"c{member}",
            member_id=member,
            coupon_type=10.0,
            **claim_times,
        )
        if device:
            self.add(
                "tracking_events",
                member_id=member,
                ip=ip,
                device_id=device,
                event_time=str(sold_at),
                event_id="76",
            )

    def write(self, output_dir: Path) -> str:
        for name, rows in self.tables.items():
            write_table(name, rows, output_dir / f"{name}.parquet")
        return str(output_dir)


def build_seeded_shop() -> ShopBuilder:
    shop = ShopBuilder()
    _seed_groups(shop)
    _seed_lists(shop)
    _seed_edge_case_rows(shop)
    return shop


def _seed_groups(shop: ShopBuilder) -> None:
    member_overrides = {
        TOP_LEVEL: {"member_level_id": "040"},
        MARKED: {"ecp_ind": "1", "name": "乙先生"},
        DEVICE_RING[-1]: {"name": SPECIAL_CHARS_NAME},
    }
    groups = [
        (
            DEVICE_RING,
            datetime(2018, 3, 5, 2),
            datetime(2018, 4, 17, 10),
            10,
            {"device": "farm", "ip": "ip1"},
        ),
        (
            SECOND_DEVICE_RING,
            datetime(2018, 1, 7, 3),
            datetime(2018, 4, 2, 9),
            0,
            {"device": "shed"},
        ),
        (
            PHONE_RING,
            datetime(2017, 6, 1, 4),
            datetime(2018, 3, 18),
            20,
            {"phone": "one phone"},
        ),
        (
            FAMILY,
            datetime(2016, 2, 2, 20),
            datetime(2018, 4, 3, 19),
            5,
            {"device": "tablet", "phone": "home"},
        ),
        (
            INACTIVE_RING,
            datetime(2018, 2, 1, 5),
            datetime(2018, 3, 17, 23, 58),
            10,
            {"device": "old farm"},
        ),
    ]
    for members, registered_at, sold_at, interval_seconds, shared_keys in groups:
        for i, member in enumerate(members):
            offset = timedelta(seconds=interval_seconds * i)
            spent = members[0] + interval_seconds * i / 16
            shop.buyer(
                member,
                registered_at + offset,
                sold_at + offset,
                spent,
                **shared_keys,
                **member_overrides.get(member, {}),
            )
    for i, member in enumerate(UNRELATED_MEMBERS):
        offset = timedelta(hours=7 * i)
        registered_at = datetime(2015, 5, 1) + offset
        sold_at = datetime(2018, 4, 5) + offset
        shop.buyer(
            member,
            registered_at,
            sold_at,
            1000.0 + 50 * i,
            device=f"d{member}",
            ip="gateway",
        )


def _seed_lists(shop: ShopBuilder) -> None:
    for line in (
        f"m{TRUSTED} checked",
        " indented",
        None,
        "",
        "999999",
        "a\rb\r\nc d\n",
        '"quoted',
        "#hash",
        "x\ty",
    ):
        shop.add("phone_whitelist", raw_line=line)
    shop.add(
        "exemptions",
        entry_day="2018-04-01",
        member_id=EXEMPTED_EARLY,
        recept_phone="",
        device_id=" ",
    )
    shop.add(
        "exemptions",
        entry_day="2018-04-18",
        recept_address_detail=f"甲路{EXEMPTED_LATE}号",
    )
    shop.add(
        "exemptions",
        entry_day="2018-04-02",
        recept_name=f"n{PHONE_RING[0]}",
        ip="ip1",
        device_id="999999",
    )
    for order_no in (9000 + len(DEVICE_RING) - 1, 1):
        interception_fields = {
            "abn_code": "123",
            "create_time": "2018-04-17 23:59:59.9",
            "follow_up_action": " ",
        }
        shop.add(
            "abnormal_orders",
            order_no=order_no,
            abn_log_record='rule "7"\n\tmatched',
            **interception_fields,
        )


def _seed_edge_case_rows(shop: ShopBuilder) -> None:
    shop.add(
        "member_snap",
        member_id=EDGE_CASE_MEMBER,
        register_time="2018-02-30 10:00:00",
        ecp_ind="yes",
        mobile="999999",
    )
    shop.add("member_snap", member_id=-1, member_level_id="40")
    shop.order(
        EDGE_CASE_MEMBER,
        "2018-04-10 10:00:00.5",
        "a|b",
        "p",
        "12 no street",
        device="x",
        ip="",
    )
    shop.order(EDGE_CASE_MEMBER, "n/a", "a|b", "p", "12 no street", paid=-5.0)
    shop.order(
        EDGE_CASE_MEMBER,
        "2018-04-10 10:00:00",
        "  ",
        "999999",
        None,
        paid=None,
        device="y",
    )
    shop.order(
        None, "2018-04-11 10:00:00", "guest", "p", "丙街1号", device="only guests"
    )
    shop.order(777, "2018-04-11 25:00:00", "unknown member", "p", "丙街1号")
    shop.order(
        PHONE_RING[1],
        "2017-08-01 12:00:00",
        None,
        None,
        None,
        online_order_ind="0",
        parent_order_no=None,
    )
    shop.order(
        PHONE_RING[2],
        "2018-03-18 00:30:00",
        "n202",
        "one phone",
        "甲路202号",
        paid=None,
        order_valid_ind="x",
    )
    events = [
        ("a", "10:00:00", "76"),
        (" ", "10:00:00.9", "76"),
        ("b", "11:00:00", "12"),
        ("c", "x", "76"),
    ]
    for ip, time, event_id in events:
        event_time = f"2018-04-01 {time}"
        shop.add(
            "tracking_events",
            member_id=EDGE_CASE_MEMBER,
            ip=ip,
            device_id="z",
            event_time=event_time,
            event_id=event_id,
        )
    shop.add("tracking_events")
    for code, coupon_type, member in [
        ("k1", None, MARKED),
        ("k2", 20.0, MARKED),
        ("k3", 5.0, MARKED),
        ("k4", 5.0, None),
    ]:
        coupon_fields = {
            "coupon_code": code,
            "coupon_type": coupon_type,
            "acquire_time": "2018-03-05 08:00:00",
        }
        shop.add("member_coupons", member_id=member, **coupon_fields)
    for name, rows in shop.tables.items():
        if name != "member_snap":
            rows.extend(rows[::3])
