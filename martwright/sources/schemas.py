"""Declared schemas of the twelve raw tables.

`timestamp_ntz` columns are in UTC; bigint time columns such as `created_at` are epoch
milliseconds. Monetary amounts are in paise.
"""

from pyspark.sql.types import StructType

SOURCE_SCHEMAS = {
    "seller_orders": """
        order_id string, order_status string, order_type string, buyer_id string,
        seller_id string, created_at timestamp_ntz, extra_data string,
        total_order_sp_paise bigint, token_expectations array<bigint>,
        updated_at timestamp_ntz, current_active int""",
    "order_lines": """
        order_line_id string, seller_order_id string, created_at timestamp_ntz,
        order_line_status string, listing_id string, sales_unit_id string, units bigint,
        per_unit_sp_paise bigint, order_line_sp_paise bigint, properties string,
        tax_lines array<struct<tax_line_id string, tax_amount_paise bigint, current_active int>>,
        updated_at timestamp_ntz, current_active int""",
    "state_transitions": """
        entity_id string, new_state string, created_at timestamp_ntz, loaded_at timestamp_ntz""",
    "fulfillments": """
        fulfillment_id string, seller_order_id string, fulfillment_center string,
        shipfrom_address_id string, shipto_address_id string,
        line_items array<struct<
            fulfillment_line_items_id string, order_line_id string, shipment_group_id string,
            status string, created_at timestamp_ntz, current_active int>>,
        updated_at timestamp_ntz, current_active int""",
    "shipment_groups": """
        shipment_group_id string, shipment_status string, awb_number string,
        shipment_type string, created_at timestamp_ntz,
        invoice_links array<struct<invoice_id string, current_active int>>,
        updated_at timestamp_ntz, current_active int""",
    "invoices": """
        invoice_id string, invoice_ref_id string, invoice_type string, amount_in_paisa bigint,
        num_of_items bigint, buyer_org_id string, seller_org_id string, created_at timestamp_ntz,
        invoice_lines array<struct<
            invoice_line_id string, order_id string, total_line_price_in_paise bigint,
            metadata string, qty_details string, type string, state string, current_active int>>,
        updated_at timestamp_ntz, current_active int""",
    "order_commissions": """
        commission_id string, goods_invoice_id string, goods_invoice_ref_id string,
        goods_invoice_created_at bigint, seller_charges_invoice_id string,
        seller_charges_invoice_ref_id string, created_at bigint, updated_at bigint,
        seller_gstn string, seller_org_id string, buyer_org_id string, platform_gstn string,
        platform_org_id string, order_id string, shipment_group_id string, status string,
        delivery_timestamp bigint, invoice_amount_paise bigint, default_commission boolean,
        order_commission_lines array<struct<
            commission_line_id string, commission_paise bigint, commission_tax_paise bigint,
            total_commission_paise bigint, entity struct<type string>,
            invoice_line_description string, invoice_line_id string,
            invoiced_amount_in_paise bigint, listing_id string, order_line_id string,
            rate double>>,
        receivable_id string, flags array<string>""",
    "listings": """
        listing_id string, org_id string, title string, tax_details string, vertical string,
        sub_category string, category string, business_unit string, brand string,
        model_name string, vertical_spec string, ideal_for string, created_at bigint,
        unit_price double, unit_price_wth_tax double, business_group string,
        business_type string, status string,
        catalogue_items array<struct<
            item_id string, unit_weight_in_gm double, updated_at timestamp_ntz>>""",
    "orgs": """
        org_id string, display_name string, user_id_owner string, full_name string,
        mobile_primary string, status string, head_office_org_unit_ref string,
        created_at bigint, data string""",
    "org_units": """
        org_unit_id string, org_id string, unit_name string, unit_address string,
        legal_name string, trade_name string, gstin string, state_name string""",
    "org_prefs": """
        org_id string, section string, sub_section string, status string, data string,
        created_at timestamp_ntz""",
    "mapping_sheets": """
        row_id bigint, sheet string, key1 string, key2 string, value1 string, value2 string""",
}

# Business key of each table that stores every version of its rows.
VERSIONED_TABLE_KEYS = {
    "seller_orders": "order_id",
    "order_lines": "order_line_id",
    "fulfillments": "fulfillment_id",
    "shipment_groups": "shipment_group_id",
    "invoices": "invoice_id",
}


def source_schema(name: str) -> StructType:
    return StructType.fromDDL(SOURCE_SCHEMAS[name])


class SchemaError(ValueError):
    """Raised when data doesn't match the expected schema."""


def find_schema_mismatches(
    actual: StructType, expected: StructType, allow_extra: bool
) -> list[str]:
    """List the column name and type mismatches between two schemas, ignoring column order."""
    actual_types, expected_types = (
        {field.name: field.dataType.simpleString() for field in schema}
        for schema in (actual, expected)
    )
    mismatches = [
        (
            f"{name} is {actual_types[name]}, not {dtype}"
            if name in actual_types
            else f"{name} is missing"
        )
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    ]
    if not allow_extra:
        mismatches += [
            f"{name} is unexpected"
            for name in actual_types
            if name not in expected_types
        ]
    return mismatches


def validate_schema(
    actual: StructType, expected: StructType, label: str, allow_extra: bool = False
) -> None:
    """Raise `SchemaError` unless `actual` has the expected column names and types, in any order."""
    if mismatches := find_schema_mismatches(actual, expected, allow_extra):
        raise SchemaError(f"{label}: " + "; ".join(mismatches))
