"""Shipment-level attributes: lines, milestones, goods invoices and logistics charges."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, asc_nulls_last, col, desc, explode

from martwright.functions.dates import hours_between, local_text
from martwright.functions.money import paise_to_rupees
from martwright.operators.dedupe import filter_active, top_row
from martwright.operators.joins import lookup
from martwright.operators.nested import explode_fields
from martwright.operators.state_log import (
    first_transition_time,
    get_first_transition_times,
    last_transition_time,
    aggregate_state_times,
)
from martwright.plans.orders import get_latest_plans, with_lane
from martwright.settings import DEFAULT_SETTINGS, MartSettings
from martwright.sources.extract import Extract
from martwright.sources.tables import Table
from martwright.staging import Workspace, resolve_output_dir
from martwright.states import ShipmentState

GOODS_INVOICE = "GOODS"
LOGISTICS_INVOICE = "LOGISTIC_SERVICE"


def get_latest_fulfillment_items(extract: Extract) -> DataFrame:
    """Return the latest active fulfilment item per order line. Item IDs increase over time."""
    items = explode_fields(
        extract.table("fulfillments"),
        "line_items",
        [
            "order_line_id",
            "fulfillment_line_items_id",
            "shipment_group_id",
            "current_active",
        ],
        keep=["fulfillment_id"],
    )
    id_columns = ("fulfillment_line_items_id", "fulfillment_id", "shipment_group_id")
    active_items = filter_active(items).filter(col("order_line_id").isNotNull())
    return top_row(active_items, "order_line_id", *map(desc, id_columns)).select(
        "order_line_id", *id_columns
    )


def shipment_plans(extract: Extract) -> DataFrame:
    """Return the latest active fulfilment plan for each shipment referenced by a plan's items."""
    shipment_ids = array_distinct("line_items.shipment_group_id")
    plans = (
        extract.table("fulfillments")
        .withColumn("shipments", shipment_ids)
        .withColumn("shipment_group_id", explode("shipments"))
        .filter(col("shipment_group_id").isNotNull())
    )
    return get_latest_plans(plans, "shipment_group_id")


def shipment_milestones(extract: Extract) -> DataFrame:
    """Return one row per shipment in the state log, with its milestones as local time strings."""
    milestones = {
        "first_shipped": first_transition_time(ShipmentState.IN_TRANSIT),
        "last_shipped": last_transition_time(ShipmentState.IN_TRANSIT),
        "first_attempt_undelivered": first_transition_time(ShipmentState.ATTEMPTED),
        "last_attempt_undelivered": last_transition_time(ShipmentState.ATTEMPTED),
        "first_rto": first_transition_time(ShipmentState.RETURNING),
        "last_rto": last_transition_time(ShipmentState.RETURNING),
        "first_rto_delivered": first_transition_time(ShipmentState.RETURN_DELIVERED),
        "last_rto_delivered": last_transition_time(ShipmentState.RETURN_DELIVERED),
        "rto_absorbed": last_transition_time(ShipmentState.RETURN_ABSORBED),
        "rto_to_seller": last_transition_time(ShipmentState.RETURN_TO_SELLER),
        "delivered": last_transition_time(ShipmentState.DELIVERED),
    }
    transitions = extract.table("state_transitions").filter(
        col("new_state").startswith(ShipmentState.PREFIX)
    )
    formatted_times = {
        name: local_text(time, extract.settings.zone)
        for name, time in milestones.items()
    }
    return aggregate_state_times(transitions, "shipment_group_id", **formatted_times)


def shipment_journeys(extract: Extract) -> DataFrame:
    """Return each dispatched shipment with its lane and the first timestamp of each outcome."""
    shipments = get_first_transition_times(
        extract.table("state_transitions"),
        "shipment_group_id",
        started_at=ShipmentState.IN_TRANSIT,
        delivered_at=ShipmentState.DELIVERED,
        attempted_at=ShipmentState.ATTEMPTED,
        returned_at=ShipmentState.RETURNING,
    ).dropna(subset="started_at")
    shipments_with_plans = shipments.join(
        shipment_plans(extract), "shipment_group_id", "left"
    )
    return with_lane(shipments_with_plans, extract).withColumn(
        "transit_hours", hours_between("started_at", "delivered_at")
    )


def invoice_links(extract: Extract) -> DataFrame:
    """Return one row per invoice link of each current shipment, including inactive links."""
    return explode_fields(
        extract.current("shipment_groups"),
        "invoice_links",
        ["invoice_id", "current_active"],
        keep=["shipment_group_id", "shipment_status", "awb_number"],
    )


def goods_invoices(extract: Extract, links: DataFrame | None = None) -> DataFrame:
    """Return the largest actively linked goods invoice for each shipment that has one."""
    links = invoice_links(extract) if links is None else links
    invoices = extract.current("invoices").filter(col("invoice_type") == GOODS_INVOICE)
    linked_invoices = lookup(filter_active(links), invoices, "invoice_id", "inner")
    largest_invoices = top_row(
        linked_invoices,
        "shipment_group_id",
        desc("amount_in_paisa"),
        desc("invoice_id"),
    )
    return largest_invoices.select(
        "shipment_group_id",
        "shipment_status",
        "awb_number",
        "invoice_id",
        col("invoice_ref_id").alias("seller_invoice_id"),
        paise_to_rupees("amount_in_paisa").alias("sg_amount"),
        "num_of_items",
        local_text("created_at", extract.settings.zone).alias("invoice_date"),
    )


def _sum_logistics_charges(
    links: DataFrame, invoices: DataFrame, *party_columns: str
) -> DataFrame:
    """Sum logistics `invoices` by shipment and `party_columns`.

    An invoice is counted once per link, including inactive links.
    """
    logistics_invoices = invoices.filter(col("invoice_type") == LOGISTICS_INVOICE)
    return (
        lookup(links, logistics_invoices, "invoice_id", "inner")
        .groupBy("shipment_group_id", *party_columns)
        .agg(F.sum("amount_in_paisa").alias("logistics_paise"))
    )


def main_logistics_charges(
    extract: Extract, links: DataFrame | None = None
) -> DataFrame:
    """Return the largest logistics charge and its payer per shipment, for the line mart.

    The line mart has always counted every invoice version here, including superseded and deleted
    ones. Finance uses `logistics_charges`, which counts current invoices only.
    """
    links = invoice_links(extract) if links is None else links
    invoice_versions = (
        extract.table("invoices")
        .select(
            "invoice_id",
            "updated_at",
            "invoice_type",
            "buyer_org_id",
            "amount_in_paisa",
        )
        .distinct()
    )
    # Aggregate before the join to avoid a many-to-many fan-out of invoice versions and links.
    invoices = invoice_versions.groupBy(
        "invoice_id", "invoice_type", "buyer_org_id"
    ).agg(F.sum("amount_in_paisa").alias("amount_in_paisa"))
    largest_charges = top_row(
        _sum_logistics_charges(links, invoices, "buyer_org_id"),
        "shipment_group_id",
        desc("logistics_paise"),
        asc_nulls_last("buyer_org_id"),
    )
    return largest_charges.select(
        "shipment_group_id",
        col("buyer_org_id").alias("payer_org_id"),
        paise_to_rupees("logistics_paise").alias("logistics_amount"),
    )


def logistics_charges(extract: Extract) -> DataFrame:
    """Sum current logistics invoices by shipment, payer and issuer."""
    invoices = extract.current("invoices")
    charges = _sum_logistics_charges(
        invoice_links(extract), invoices, "buyer_org_id", "seller_org_id"
    )
    return charges.select(
        "shipment_group_id",
        paise_to_rupees("logistics_paise").alias("logistics_amount"),
        col("buyer_org_id").alias("log_billed_to"),
        col("seller_org_id").alias("log_billed_by"),
    )


def _merge_shipment_facts(*facts: DataFrame) -> DataFrame:
    return reduce(
        lambda left, right: left.join(right, "shipment_group_id", "full"), facts
    )


def shipment_facts(extract: Extract, workspace: Workspace) -> DataFrame:
    """Return all shipment-level columns used by the marts."""
    links = workspace.store(invoice_links(extract))
    invoice_facts = main_logistics_charges(extract, links), goods_invoices(
        extract, links
    )
    return _merge_shipment_facts(*invoice_facts, shipment_milestones(extract))


def with_fulfillment_item(lines: DataFrame, extract: Extract) -> DataFrame:
    return lines.join(get_latest_fulfillment_items(extract), "order_line_id", "left")


def join_shipment_facts(lines: DataFrame, facts: DataFrame) -> DataFrame:
    """Join `facts` (one row per shipment), avoiding null-key skew from the many unshipped lines."""
    return lookup(lines, facts, "shipment_group_id", spread_nulls_by="order_line_id")


def with_shipment(lines: DataFrame, extract: Extract, *facts: DataFrame) -> DataFrame:
    """Add each line's fulfilment item and join `facts` (one row per shipment).

    The facts are merged first, so the lines are shuffled by shipment only once.
    """
    return join_shipment_facts(
        with_fulfillment_item(lines, extract), _merge_shipment_facts(*facts)
    )


def logistics_charge_table(spark: SparkSession, output_dir: str) -> Table:
    return Table(spark, f"{output_dir}/logistics_charges")


def line_latest_fulfillment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the current fulfilment item and shipment for each order line."""
    return get_latest_fulfillment_items(Extract(spark, source_dir))


def shipment_state_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each shipment's dispatch, delivery attempt, return and delivery times."""
    return shipment_milestones(Extract(spark, source_dir))


def shipment_goods_invoice(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each shipment's status, waybill and largest goods invoice."""
    return goods_invoices(Extract(spark, source_dir))


def shipment_logistics_charge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each shipment's main logistics payer and the amount charged to that payer."""
    return main_logistics_charges(Extract(spark, source_dir))


def logistics_charge_dump(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: MartSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Overwrite finance's logistics charges table and return the stored data."""
    table = logistics_charge_table(spark, resolve_output_dir(spark, output_dir))
    return table.replace(logistics_charges(Extract(spark, source_dir, settings)))
