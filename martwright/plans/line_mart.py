"""The line mart: a denormalized, 106-column table of booked order lines.

Facts are first computed and staged at their own grain: order, shipment or line. Lines are partitioned
into slices while still narrow and joined to all facts within each slice, so no wide row is shuffled.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from martwright.functions.dates import local_seconds
from martwright.functions.rules import flag
from martwright.operators.joins import JoinFunction, lookup
from martwright.operators.slices import (
    MAX_BATCHES,
    SLICE_COLUMN,
    Slices,
    rebalance_by_month,
)
from martwright.plans.exclusions import (
    apply_line_exclusion_rules,
    apply_order_exclusion_rules,
)
from martwright.plans.lines import (
    current_lines,
    get_first_order_categories,
    get_latest_weights,
    join_lines_to_orders,
    true_category_buyer,
    with_amounts,
    with_category_fallback,
    with_line_calendar,
    with_order_calendar,
    with_promotion,
    with_seller_category,
    with_zone,
)
from martwright.plans.orders import (
    booked_orders,
    order_plans,
    with_addresses,
    with_mart_ids,
    with_notes,
    with_parties,
    with_tags,
)
from martwright.plans.shipments import (
    goods_invoices,
    main_logistics_charges,
    shipment_facts,
    shipment_milestones,
    with_fulfillment_item,
    with_shipment,
)
from martwright.settings import DEFAULT_AS_OF, DEFAULT_SETTINGS, MartSettings
from martwright.sources.extract import Extract
from martwright.sources.tables import Table
from martwright.staging import Workspace, resolve_output_dir
from martwright.states import OrderState

# Output columns of the line mart, in the order downstream consumers expect.
LINE_MART_COLUMNS = """
    order_id order_line_id order_status order_line_created_at order_line_created_date order_date
    order_wk order_month order_line_status order_type
    buyer_org_id buyer_org_name buyer_city buyer_state buyer_pincode buyer_phone
    seller_org_id seller_org_name seller_city seller_state seller_pincode seller_phone
    listing_id listing_title sku_id unit_qty per_unit_price tax order_line_amount tax_line_amount
    total_line_amount vertical sub_category category business_unit brand model_name vertical_spec
    ideal_for payment_mode order_date_time listing_created_at include new_total_line_amount
    prepayment_tag buyer_tag order_tag seller_tag distribution
    fulfillment_line_items_id fulfillment_id shipment_group_id shipment_status awb_number
    seller_invoice_id sg_amount num_of_items invoice_date
    rts first_shipped last_shipped first_attempt_undelivered last_attempt_undelivered first_rto
    last_rto first_rto_delivered last_rto_delivered rto_absorbed rto_to_seller delivered
    cancel_reason cancellation_time buyer_remarks logistics_amount cancelation_day zone
    listing_unit_price listing_unit_price_tax unit_weight_gms dts_tag
    buyer_org_unit_id shipto_address shipto_city shipto_state shipto_pincode shipto_org_unit_name
    shipto_district seller_org_unit_id shipfrom_address shipfrom_city shipfrom_state
    shipfrom_pincode shipfrom_org_unit_name business_group business_type true_category_buyer
    top60_mapped_city top60_tag order_hold_date order_expired_date token_taken fulfillment_center
    is_promoted ad_group_id free_shipping partition_date
""".split()

# Order foreign keys, staged with the lines to determine which lookup rows each slice needs.
ORDER_FOREIGN_KEYS = (
    "buyer_id",
    "seller_id",
    "shipfrom_address_id",
    "shipto_address_id",
)


def classify_lines(
    extract: Extract,
    orders: DataFrame | None = None,
    lines: DataFrame | None = None,
    as_of: date = DEFAULT_AS_OF,
    join: JoinFunction = lookup,
) -> DataFrame:
    """Return one row per booked line with the mart's party, calendar, product and `include` columns.

    Extra columns on `orders` (with exclusion rules applied) or current `lines` are passed through.
    """
    orders = apply_order_exclusion_rules(extract) if orders is None else orders
    lines = current_lines(extract) if lines is None else lines
    orders = with_order_calendar(orders, as_of, extract.settings.zone)
    orders = with_seller_category(orders, extract)
    return with_category_fallback(
        apply_line_exclusion_rules(with_mart_ids(orders), lines, extract, join)
    )


def build_mart_core(
    extract: Extract,
    orders: DataFrame | None = None,
    lines: DataFrame | None = None,
    join: JoinFunction = lookup,
) -> DataFrame:
    """Build the line mart rows without the expensive lookups, for jobs that need few columns."""
    return with_amounts(classify_lines(extract, orders, lines, join=join))


def free_shipping() -> Column:
    """Flag lines whose shipment has a known payer other than the buyer."""
    return flag(col("payer_org_id") != col("buyer_org_id"), "Yes", "No")


def confirmed_delivery_time() -> Column:
    """Return the shipment's delivery time, or null unless the whole order is marked delivered."""
    return when(col("order_status") == OrderState.DELIVERED, col("delivered"))


def _order_facts(extract: Extract) -> DataFrame:
    orders = apply_order_exclusion_rules(extract, milestones=True).drop(
        "buyer_org_name", "seller_org_name"
    )
    orders = with_notes(with_tags(orders, extract)).drop("extra_data")
    return orders.join(order_plans(extract), "order_id", "left")


def _lines_with_booking_time(extract: Extract, orders: DataFrame) -> DataFrame:
    """Return the lines of `orders` with fulfilment item, `ORDER_FOREIGN_KEYS` and local `booked_at`."""
    booked_at = local_seconds("ordered_at", extract.settings.zone).alias("booked_at")
    headers = orders.select("order_id", booked_at, *ORDER_FOREIGN_KEYS)
    lines = join_lines_to_orders(
        headers, with_fulfillment_item(current_lines(extract), extract)
    )
    # Sorting by order improves compression, both in staging and in the next shuffle.
    return lines.sortWithinPartitions("order_id", "order_line_id")


def build_line_mart_batches(
    extract: Extract,
    as_of: date,
    workspace: Workspace,
    load_first_categories: Callable[[], DataFrame] | None = None,
    at_most: int = MAX_BATCHES,
) -> list[DataFrame]:
    """Build month-partitioned line mart batches for all orders in `extract`, staging in `workspace`.

    If the extract lacks its buyers' full history, `load_first_categories` must return the
    `get_first_order_categories` result for those buyers.
    """
    time_zone = extract.settings.zone
    get_shipments = workspace.start(
        lambda: workspace.store(shipment_facts(extract, workspace))
    )
    order_facts = workspace.store(_order_facts(extract))
    lines = workspace.store(_lines_with_booking_time(extract, order_facts))
    if load_first_categories:
        first_order_categories = load_first_categories()
    else:
        first_order_categories = get_first_order_categories(order_facts, lines, extract)
    slices = Slices(lines, "booked_at")
    orders = slices.lookup(
        slices.fetch(order_facts, "order_id"), first_order_categories, "buyer_id"
    )
    orders = with_addresses(
        with_parties(orders, extract, slices.lookup), extract, slices.lookup
    )
    slices = slices.in_batches(workspace, at_most)
    # Each hash join pins memory that can't spill, so run the order joins in a separate stage.
    orders = slices.send(slices.shared(orders))
    lines = slices.arrange(lines.drop(*ORDER_FOREIGN_KEYS))
    lines = slices.lookup(lines, get_latest_weights(extract), "sku_id")
    lines = slices.lookup(lines, get_shipments(), "shipment_group_id")
    slices.release(order_facts, get_shipments())
    lines = with_amounts(with_promotion(with_line_calendar(lines, time_zone)))
    mart = classify_lines(extract, orders, lines, as_of, slices.lookup)
    derived_columns = {
        "true_category_buyer": true_category_buyer("listing_category"),
        "free_shipping": free_shipping(),
        "delivered": confirmed_delivery_time(),
    }
    mart = with_zone(mart, extract, "listing_category").withColumns(derived_columns)
    batches = slices.batches(mart.select(SLICE_COLUMN, *LINE_MART_COLUMNS))
    if extract.sheets.are_small:
        return batches
    # If the sheets are too large to broadcast, the zone lookup loses the slice partitioning.
    return [rebalance_by_month(batch, "order_date_time") for batch in batches]


def line_mart(
    extract: Extract,
    as_of: date,
    workspace: Workspace,
    load_first_categories: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """Return the output of `build_line_mart_batches` as a single DataFrame."""
    return build_line_mart_batches(
        extract, as_of, workspace, load_first_categories, at_most=1
    )[0]


def line_mart_table(spark: SparkSession, output_dir: str) -> Table:
    return Table(spark, f"{output_dir}/line_mart", month_of="order_date_time")


def line_shipping(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each booked line's shipment, ship and delivery times, and free shipping flag."""
    extract = Extract(spark, source_dir)
    orders = with_mart_ids(booked_orders(extract))
    facts = (
        main_logistics_charges(extract),
        goods_invoices(extract),
        shipment_milestones(extract),
    )
    return join_lines_to_orders(
        orders, with_shipment(current_lines(extract), extract, *facts)
    ).select(
        "order_line_id",
        "shipment_group_id",
        "shipment_status",
        "first_shipped",
        confirmed_delivery_time().alias("delivered"),
        "payer_org_id",
        free_shipping().alias("free_shipping"),
    )


def line_mart_rebuild(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    settings: MartSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Overwrite the line mart and return the written data."""
    table = line_mart_table(spark, resolve_output_dir(spark, output_dir))
    with Workspace(spark) as workspace:
        mart = line_mart(Extract(spark, source_dir, settings), as_of, workspace)
        return table.replace(mart, arranged=True)
