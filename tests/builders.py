"""Source row builders for tests. All names, phone numbers and tax IDs in tests are fictitious."""

import json
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from martwright.sources.schemas import SOURCE_SCHEMAS, source_schema

at = datetime.fromisoformat
DEFAULT_TIME = at("2020-06-10 08:00")


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    """Write `rows` with the schema of the source table `name`; missing fields are null."""
    schema = to_arrow_schema(source_schema(name))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_extract(extract_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name in SOURCE_SCHEMAS:
        write_table(extract_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(extract_dir)


def _version_fields(created_at: datetime) -> dict:
    return {"created_at": created_at, "updated_at": created_at, "current_active": 1}


def order(
    order_id,
    status="DELIVERED",
    time=DEFAULT_TIME,
    buyer="buyer",
    seller="seller",
    **fields,
):
    return {
        "order_id": order_id,
        "order_status": status and f"SELLER_ORDER_{status}",
        "order_type": "FORWARD",
        "buyer_id": buyer,
        "seller_id": seller,
        "total_order_sp_paise": 1000,
        **_version_fields(time),
        **fields,
    }


def line(line_id, order_id, paise=1000, taxes=(), **fields):
    return {
        "order_line_id": line_id,
        "seller_order_id": order_id,
        "order_line_status": "SELLER_ORDER_LINE_CONFIRMED",
        "listing_id": "rice",
        "units": 1,
        "per_unit_sp_paise": paise,
        "order_line_sp_paise": paise,
        "tax_lines": [{"tax_amount_paise": tax, "current_active": 1} for tax in taxes],
        **_version_fields(DEFAULT_TIME),
        **fields,
    }


def transition(entity_id, state, time=DEFAULT_TIME, **fields):
    event = {"entity_id": entity_id, "new_state": state, "created_at": time}
    return event | {"loaded_at": time} | fields


def plan(order_id, shipment_by_line: dict[str, str | None], **fields):
    """Build a fulfilment plan row from a mapping of order line IDs to shipment IDs."""
    items = [
        {
            "order_line_id": line_id,
            "shipment_group_id": shipment_id,
            "current_active": 1,
        }
        for line_id, shipment_id in shipment_by_line.items()
    ]
    ids = {"fulfillment_id": f"plan {order_id}", "seller_order_id": order_id}
    return ids | {"line_items": items} | _version_fields(DEFAULT_TIME) | fields


def shipment(shipment_id, *invoice_ids, **fields):
    links = [
        {"invoice_id": invoice_id, "current_active": 1} for invoice_id in invoice_ids
    ]
    return (
        {"shipment_group_id": shipment_id, "invoice_links": links}
        | _version_fields(DEFAULT_TIME)
        | fields
    )


def invoice(invoice_id, kind, paise, **fields):
    header = {"invoice_id": invoice_id, "invoice_type": kind, "amount_in_paisa": paise}
    return header | _version_fields(DEFAULT_TIME) | fields


def invoice_line(order_id, line_id, paise, qty):
    return {
        "order_id": order_id,
        "total_line_price_in_paise": paise,
        "metadata": json.dumps({"metadata": json.dumps({"orderLineId": line_id})}),
        "qty_details": json.dumps({"qty": qty}),
        "type": "TAX_INVOICE",
        "state": "ACTIVE",
        "current_active": 1,
    }


def listing(listing_id, category=None, business_unit=None, **fields):
    hierarchy = {"category": category, "business_unit": business_unit}
    return {"listing_id": listing_id, "created_at": 0} | hierarchy | fields


def org(org_id, name=None, **fields):
    return {"org_id": org_id, "display_name": name, "created_at": 0} | fields


def unit(unit_id, org_id=None, **address):
    return {
        "org_unit_id": unit_id,
        "org_id": org_id,
        "unit_address": json.dumps(address),
    }


def sheets(*entries: tuple) -> list[dict]:
    """Build mapping sheet rows, in order, from (sheet, key, *values); a key may be a pair."""
    rows = []
    for row_id, (sheet, key, *values) in enumerate(entries):
        keys = dict(zip(("key1", "key2"), key if isinstance(key, tuple) else (key,)))
        cells = keys | dict(zip(("value1", "value2"), values))
        rows.append({"row_id": row_id, "sheet": sheet} | cells)
    return rows


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each unique `key` to a tuple of `columns`, or to a scalar for a single column."""
    rows = df.select(key, *columns).collect()
    result = {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
    assert len(result) == len(rows), f"{key} is not unique"
    return result


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect all rows as a sorted list of tuples, nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(x is not None, x) for x in row]
    )
