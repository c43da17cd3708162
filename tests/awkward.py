"""Generate small random tables covering the edge cases allowed in the source data.

Keys and timestamps are drawn from small pools, so ties, duplicates and unmatched keys are common.
Any optional value, list or list element may be null, and versions of a record may differ in every
field but the ID. All values, including the malformed JSON, are synthetic.
"""

import json
import random
from datetime import datetime, timedelta

from martwright.states import OrderState, ShipmentState
from tests.builders import order, transition

MALFORMED_JSON = ('{"cut', "", "[]", "null", "{},0] {}")

# Year ends, local midnights, cutoff dates, and times in a DST gap of the test session's time zone.
BOUNDARY_TIMES = """
    2018-12-30T18:30 2019-01-02T10:00 2019-01-31T18:30 2019-04-30T18:30 2019-12-30T05:00
    2020-03-07T21:00 2020-03-08T02:30 2020-07-31T18:30 2020-08-04T18:30 2020-10-01T00:00
    2020-12-19T00:00 2021-01-02T00:00 2021-01-30T00:00
""".split()
TIME_OFFSETS = [
    timedelta(0),
    timedelta(microseconds=-1),
    timedelta(milliseconds=700),
    timedelta(minutes=30),
    timedelta(minutes=60),
    timedelta(hours=24),
    timedelta(hours=48),
    timedelta(days=8),
    timedelta(days=30),
]


def _ids(prefix: str, count: int) -> list[str]:
    return [f"{prefix}{number}" for number in range(count)]


def _states(state_cls: type) -> list[str]:
    return [
        value
        for name, value in vars(state_cls).items()
        if name.isupper() and name != "PREFIX"
    ]


ORDERS = _ids("o", 120)
LINES = _ids("l", 400)
SHIPMENTS = _ids("s", 40)
INVOICES = _ids("i", 50)
LISTINGS = _ids("p", 12)
UNITS = _ids("u", 12)
ORGS = [*_ids("a", 22), "", "é", "Z", "😀"]
CATEGORIES = ["ab", "a", "Toys", "toys", "", "Fullfilment Material"]
PLACES = ["c", "bc", "North", ""]
TEXTS = [
    "",
    " padded ",
    "two\r\nlines\t",
    'a,"b"',
    "ÉCLAIR",
    "éclair",
    "\\N",
    "null",
    "😀",
]


class _RowFactory:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def one(self, *choices):
        return self.random.choice(choices)

    def maybe(self, *choices):
        return None if self.random.random() < 0.12 else self.one(*choices)

    def ref(self, ids: list[str]):
        return self.maybe(*ids, "unknown")

    def some(self, make_item, max_size: int = 3):
        return self.maybe(
            [self.maybe(make_item()) for _ in range(self.random.randint(0, max_size))]
        )

    def time(self) -> datetime:
        return datetime.fromisoformat(self.one(*BOUNDARY_TIMES)) + self.one(
            *TIME_OFFSETS
        )

    def millis(self) -> int:
        return (self.time() - datetime(1970, 1, 1)) // timedelta(milliseconds=1)

    def paise(self):
        return self.maybe(0, -250, 1, 1999, 1999, 10_000_000, 20_000_000, 60_000_001)

    def active(self):
        return self.maybe(1, 1, 1, 0, 2)

    def document(self, **fields):
        sampled_fields = {
            name: value for name, value in fields.items() if self.random.random() < 0.93
        }
        valid_json = json.dumps(
            sampled_fields, separators=(",", ":"), ensure_ascii=False
        )
        corrupted_variants = valid_json.replace('"', "'"), valid_json + "}x"
        return self.maybe(*[valid_json] * 27, *corrupted_variants, *MALFORMED_JSON)

    def versions(self, key: str, ids: list[str], make_row) -> list[dict]:
        rows = []
        for id_ in ids:
            for updated_at in sorted({self.time() for _ in range(self.one(1, 2, 5))}):
                version_fields = {
                    key: id_,
                    "updated_at": updated_at,
                    "created_at": self.time(),
                }
                row = (
                    make_row()
                    | version_fields
                    | {"current_active": self.one(1, 1, 1, 0, 2)}
                )
                rows += [row] * self.one(1, 1, 1, 2)
        self.random.shuffle(rows)
        return rows

    def order(self) -> dict:
        return {
            "order_status": self.maybe(
                *_states(OrderState), *[OrderState.DELIVERED] * 8
            ),
            "order_type": self.maybe(*["FORWARD"] * 15, "EXCHANGE"),
            "buyer_id": self.one(*ORGS, *ORGS[:2] * 6, "unknown"),
            "seller_id": self.one(*ORGS, *ORGS[1:3] * 6),
            "extra_data": self.document(
                selected_payment_method=self.maybe("COD", "cod", 7),
                cancel_reason=self.maybe(*TEXTS),
                buyer_remarks=self.maybe(*TEXTS),
            ),
            "total_order_sp_paise": self.paise(),
            "token_expectations": self.some(self.paise, 1),
        }

    def line(self) -> dict:
        ad_group = self.maybe(
            7, "7", "7.5", "0.5", -1, "x1", "", "NaN", "7d", True, [1]
        )
        return {
            "seller_order_id": self.one(*ORDERS, *ORDERS[:3] * 8, "unknown"),
            "order_line_status": self.maybe(
                "SELLER_ORDER_LINE_DRAFT", "SELLER_ORDER_LINE_SHIPPED"
            ),
            "listing_id": self.ref(LISTINGS),
            "sales_unit_id": self.maybe("", "x", "y" * 28),
            "units": self.maybe(1, 1, 0, -2, 2**40),
            "per_unit_sp_paise": self.paise(),
            "order_line_sp_paise": self.paise(),
            "properties": self.document(
                promotion_info=self.maybe({"ad_group_id": ad_group})
            ),
            "tax_lines": self.some(
                lambda: {
                    "tax_amount_paise": self.paise(),
                    "current_active": self.active(),
                }
            ),
        }

    def transition(self) -> dict:
        ids, state_cls = self.one((ORDERS, OrderState), (SHIPMENTS, ShipmentState))
        state = self.maybe(
            *_states(state_cls), OrderState.READY, ShipmentState.IN_TRANSIT, "SHIPMENTS"
        )
        event_time = self.time()
        return {
            "entity_id": self.one(*ids),
            "new_state": state,
            "created_at": event_time,
            "loaded_at": event_time + self.one(*TIME_OFFSETS),
        }

    def plan(self) -> dict:
        return {
            "seller_order_id": self.one(*ORDERS),
            "fulfillment_center": self.maybe(*TEXTS),
            "shipfrom_address_id": self.ref(UNITS),
            "shipto_address_id": self.ref(UNITS),
            "line_items": self.some(self.plan_item, 8),
        }

    def plan_item(self) -> dict:
        return {
            "fulfillment_line_items_id": self.maybe("f9", "f10"),
            "order_line_id": self.ref(LINES),
            "shipment_group_id": self.ref(SHIPMENTS),
            "current_active": self.active(),
        }

    def shipment(self) -> dict:
        return {
            "shipment_status": self.maybe(*_states(ShipmentState)),
            "awb_number": self.maybe(*TEXTS),
            "shipment_type": self.maybe("SURFACE", "EXPRESS"),
            "invoice_links": self.some(
                lambda: {
                    "invoice_id": self.ref(INVOICES),
                    "current_active": self.active(),
                },
                10,
            ),
        }

    def invoice(self) -> dict:
        return {
            "invoice_ref_id": self.maybe(*TEXTS),
            "invoice_type": self.maybe(
                *["GOODS", "LOGISTIC_SERVICE"] * 3, "CREDIT_NOTE"
            ),
            "amount_in_paisa": self.paise(),
            "num_of_items": self.maybe(0, 3, 10),
            "buyer_org_id": self.ref(ORGS[:4]),
            "seller_org_id": self.ref(ORGS[:4]),
            "invoice_lines": self.some(self.invoice_line, 12),
        }

    def invoice_line(self) -> dict:
        metadata = {"orderLineId": self.ref(LINES)}
        return {
            "order_id": self.ref(ORDERS),
            "total_line_price_in_paise": self.paise(),
            "metadata": self.document(
                metadata=self.one(metadata, self.document(**metadata))
            ),
            "qty_details": self.document(
                qty=self.maybe(2, "3", 0.5, "-1.5", "two", "6 pcs", "")
            ),
            "type": self.maybe(*["TAX_INVOICE", "BILL_OF_SUPPLY"] * 3, "DELIVERY_NOTE"),
            "state": self.maybe(*["ACTIVE"] * 5, "CANCELLED"),
            "current_active": self.active(),
        }

    def commission(self, commission_id: str) -> dict:
        string_fields = (
            """goods_invoice_id goods_invoice_ref_id seller_charges_invoice_id
            seller_charges_invoice_ref_id receivable_id status""".split()
        )
        timestamp_fields = (
            "goods_invoice_created_at",
            "updated_at",
            "delivery_timestamp",
        )
        return {
            "commission_id": commission_id,
            "created_at": self.millis(),
            "seller_org_id": self.ref(ORGS[:4]),
            "order_id": self.ref(ORDERS[:40]),
            "invoice_amount_paise": self.paise(),
            "order_commission_lines": self.some(self.commission_line, 6),
            "flags": self.some(lambda: self.one(*TEXTS)),
            **{name: self.one(None, self.one(*TEXTS)) for name in string_fields},
            **{
                name: self.maybe(self.millis(), -19_800_001)
                for name in timestamp_fields
            },
        }

    def commission_line(self) -> dict:
        return {
            "commission_paise": self.paise(),
            "total_commission_paise": self.paise(),
            "entity": self.maybe({"type": self.maybe("ORDER", "CATEGORY")}),
            "order_line_id": self.ref(LINES[:150]),
            "rate": self.maybe(0.0, 2.5),
        }

    def listing(self, listing_id: str) -> dict:
        return {
            "listing_id": listing_id,
            "org_id": self.ref(ORGS[:5]),
            "title": self.maybe(*TEXTS),
            "category": self.maybe(*CATEGORIES, None),
            "sub_category": self.maybe("x", "y"),
            "business_unit": self.maybe("Food", "General"),
            "created_at": self.millis(),
            "unit_price": self.maybe(0.0, -1.0, 19.99),
            "status": self.maybe("ACTIVE", "ACTIVE", "active"),
            "catalogue_items": self.some(self.weighing, 6),
        }

    def weighing(self) -> dict:
        return {
            "item_id": self.maybe("short", "é" * 32 + "x", "y" * 70),
            "unit_weight_in_gm": self.maybe(1.0, 2.5),
            "updated_at": self.maybe(datetime(2020, 1, 1), datetime(2020, 1, 2)),
        }

    def org(self, org_id: str) -> dict:
        identity = {
            "type": self.one("GSTIN", "GSTIN", "PAN"),
            "value": self.maybe("", *"12345678"),
        }
        return {
            "org_id": org_id,
            "display_name": self.maybe(
                *TEXTS * 3, "House\nbrand", "Test-Org", "HOUSE PARENT"
            ),
            "full_name": self.maybe(*TEXTS),
            "mobile_primary": self.maybe("", "-", "1-2", "12", *"123456789abcdefgh"),
            "head_office_org_unit_ref": self.ref(UNITS),
            "created_at": self.millis(),
            "data": self.document(
                pref_category=self.some(lambda: self.one("Fmcg", "é", "null")),
                identity=self.one([], [None], *[[identity]] * 4),
            ),
        }

    def unit(self, unit_id: str) -> dict:
        address_fields = (
            "address_line1",
            "address_line2",
            "address_line3",
            "city",
            "state",
            "pincode",
        )
        return {
            "org_unit_id": unit_id,
            "org_id": self.ref(ORGS),
            "unit_name": self.maybe(*TEXTS),
            "legal_name": self.maybe(*TEXTS),
            "unit_address": self.document(
                **{name: self.one(*PLACES) for name in address_fields}
            ),
        }

    def setting(self) -> dict:
        selling_json = self.document(
            isSellingEnabled=self.maybe(True, False),
            sellingCategories=self.some(
                lambda: self.one("fmcg", "mobiles", "Footwear", "fashion")
            ),
        )
        categories = self.some(lambda: {"categoryName": self.maybe(*CATEGORIES)})
        return {
            "org_id": self.one(*ORGS, "unknown"),
            "section": self.maybe("insights", "insights", "selling"),
            "sub_section": self.maybe("categories"),
            "status": self.maybe("ENABLED", "ENABLED", "enabled"),
            "data": self.one(
                selling_json,
                self.document(categories=categories),
                '{"isSellingEnabled":',
            ),
            "created_at": self.maybe(
                datetime(2020, 1, 1, 18, 30), datetime(2020, 1, 2)
            ),
        }

    def sheet_rows(self) -> list[dict]:
        sheet_specs = {
            **dict.fromkeys(["order_tag", "dts", "exempt_order"], (ORDERS, 25)),
            **dict.fromkeys(
                ["buyer_tag", "cohort", "seller_tag", "seller_gstin"], (ORGS, 25)
            ),
            **dict.fromkeys(
                ["keep_seller", "drop_seller", "drop_buyer"], (ORGS[3:], 2)
            ),
            **dict.fromkeys(["top60", "district"], (PLACES, 15)),
            "seller_category": (ORGS, 25),
            "first_party": (ORGS[3:], 3),
            "drop_order": (ORDERS, 5),
            "billing_party": (ORGS[2:5], 4),
            "zone": (CATEGORIES, 25),
        }
        entries = [
            {
                "sheet": sheet,
                "key1": self.ref(keys),
                "key2": self.maybe(*PLACES),
                "value1": self.maybe(*TEXTS, "Dummy", "a cohort"),
                "value2": self.maybe(*TEXTS, *["Distribution"] * 3),
            }
            for sheet, (keys, count) in sheet_specs.items()
            for _ in range(count)
        ]
        self.random.shuffle(entries)
        return [entry | {"row_id": row_id} for row_id, entry in enumerate(entries)]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    factory = _RowFactory(seed)
    log = [factory.transition() for _ in range(900)]
    log += [
        transition("unplanned", ShipmentState.IN_TRANSIT, datetime(2020, 8, 1)),
        transition(
            "unplanned", ShipmentState.DELIVERED, datetime(2020, 8, 1, microsecond=1)
        ),
    ]
    duplicates = [
        row | {"loaded_at": row["loaded_at"] + factory.one(*TIME_OFFSETS)}
        for row in log[:150]
    ]
    large_order = order(
        ORDERS[5], "BUYER_CANCEL", total_order_sp_paise=60_000_001, current_active=0
    )
    return {
        "seller_orders": factory.versions("order_id", ORDERS, factory.order)
        + [large_order, large_order],
        "order_lines": factory.versions("order_line_id", LINES, factory.line),
        "state_transitions": log + duplicates,
        "fulfillments": factory.versions(
            "fulfillment_id", _ids("f", 130), factory.plan
        ),
        "shipment_groups": factory.versions(
            "shipment_group_id", SHIPMENTS, factory.shipment
        ),
        "invoices": factory.versions("invoice_id", INVOICES, factory.invoice),
        "order_commissions": [factory.commission(id_) for id_ in _ids("c", 70)],
        "listings": [factory.listing(id_) for id_ in LISTINGS],
        "orgs": [factory.org(id_) for id_ in ORGS],
        "org_units": [factory.unit(id_) for id_ in UNITS],
        "org_prefs": [factory.setting() for _ in range(160)],
        "mapping_sheets": factory.sheet_rows(),
    }
