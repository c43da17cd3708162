"""Order-level attributes: parties, tags, notes, addresses and state transition times.

These are computed once per order, before the join to the much larger order lines table.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    desc,
    inline,
    lit,
    struct,
    when,
)

from martwright.functions.dates import local_date, local_text
from martwright.functions.documents import json_fields
from martwright.functions.rules import flag
from martwright.functions.text import one_line
from martwright.operators.dedupe import filter_active, top_row
from martwright.operators.joins import JoinFunction, prefix_columns, lookup
from martwright.operators.state_log import (
    first_transition_time,
    last_transition_time,
    aggregate_state_times,
)
from martwright.plans.accounts import get_accounts_with_location, get_unit_addresses
from martwright.sources.extract import Extract
from martwright.states import OrderState

ROLES = ("buyer", "seller")
PARTY_FIELDS = ("org_name", "city", "state", "pincode", "phone")
ADDRESS_FIELDS = ("address", "city", "state", "pincode", "org_unit_name")

# The seller tag sheet's `value2` for a seller that supplies other traders.
DISTRIBUTION = "Distribution"
PREPAYMENT = "PREPAYMENT"


def is_booked() -> Column:
    """Match orders past the draft and reserved states. A null status does not match."""
    return ~col("order_status").isin(OrderState.DRAFT, OrderState.RESERVED)


def current_orders(extract: Extract) -> DataFrame:
    return extract.current("seller_orders").withColumnRenamed(
        "created_at", "ordered_at"
    )


def booked_orders(extract: Extract) -> DataFrame:
    return current_orders(extract).filter(is_booked())


def with_mart_ids(orders: DataFrame) -> DataFrame:
    """Rename the party ID columns to the marts' `buyer_org_id` and `seller_org_id`."""
    return orders.withColumnsRenamed({f"{role}_id": f"{role}_org_id" for role in ROLES})


def explode_by_role(orders: DataFrame) -> DataFrame:
    """Explode each row into a buyer row and a seller row, identified by `role` and `org_id`."""
    parties = [
        struct(lit(role).alias("role"), col(f"{role}_org_id").alias("org_id"))
        for role in ROLES
    ]
    return orders.select("*", inline(array(*parties)))


def with_parties(
    orders: DataFrame, extract: Extract, join: JoinFunction = lookup
) -> DataFrame:
    """Add the name, phone and head office location of the buyer and the seller."""
    parties = (
        get_accounts_with_location(extract)
        .withColumnRenamed("owner_phone", "phone")
        .select("org_id", *PARTY_FIELDS)
    )
    for role in ROLES:
        orders = join(
            orders, prefix_columns(parties, role, org_id=f"{role}_id"), f"{role}_id"
        )
    return orders


def with_prepayment(orders: DataFrame, extract: Extract) -> DataFrame:
    """Add `prepayment_tag`, which is set if the order ever entered the `PAYMENT_OPEN` state."""
    prepaid_orders = (
        extract.table("state_transitions")
        .filter(col("new_state") == OrderState.PAYMENT_OPEN)
        .select(col("entity_id").alias("order_id"))
        .distinct()
        .withColumn("prepayment_tag", lit(PREPAYMENT))
    )
    return orders.join(prepaid_orders, "order_id", "left")


def with_tags(orders: DataFrame, extract: Extract) -> DataFrame:
    """Add tags from the manually maintained sheets and flag whether token money was requested."""
    orders = extract.sheets.attach(orders, "order_id", ["order_tag", "dts"])
    orders = extract.sheets.attach(orders, "buyer_id", ["buyer_tag", "cohort"])
    orders = extract.sheets.attach(orders, "seller_id", ["seller_tag"])
    cohort = col("cohort_entry.value1")
    channel = col("seller_tag_entry.value2")
    return orders.withColumns(
        {
            "buyer_tag": col("buyer_tag_entry.value1"),
            "seller_tag": col("seller_tag_entry.value1"),
            "dts_tag": col("dts_entry.value1"),
            "order_tag": flag(
                cohort.contains("cohort"), cohort, col("order_tag_entry.value1")
            ),
            "distribution": when(channel == DISTRIBUTION, channel),
            "token_taken": flag(array_size("token_expectations") > 0, "YES", "NO"),
        }
    ).drop(
        "order_tag_entry",
        "dts_entry",
        "buyer_tag_entry",
        "cohort_entry",
        "seller_tag_entry",
    )


def with_notes(orders: DataFrame) -> DataFrame:
    """Add the payment method, plus the cancellation reason and remarks as single-line text."""
    fields = json_fields(
        "extra_data",
        payment_mode="selected_payment_method",
        cancel_reason="cancel_reason",
        buyer_remarks="buyer_remarks",
    )
    return orders.select("*", *fields).withColumns(
        {name: one_line(name) for name in ("cancel_reason", "buyer_remarks")}
    )


def order_milestones(extract: Extract) -> DataFrame:
    """Return milestones as local time strings and `prepayment_tag` per order in the state log."""
    transitions = extract.table("state_transitions").filter(
        col("new_state").startswith(OrderState.PREFIX)
    )
    cancelled_at = last_transition_time(
        OrderState.BUYER_CANCEL, OrderState.SELLER_CANCEL
    )
    zone = extract.settings.zone
    return aggregate_state_times(
        transitions,
        "order_id",
        rts=local_text(first_transition_time(OrderState.READY), zone),
        order_hold_date=local_text(last_transition_time(OrderState.HOLD), zone),
        order_expired_date=local_text(last_transition_time(OrderState.EXPIRED), zone),
        cancellation_time=local_text(cancelled_at, zone),
        cancelation_day=local_date(cancelled_at, zone).cast("string"),
        prepayment_tag=when(
            first_transition_time(OrderState.PAYMENT_OPEN).isNotNull(), PREPAYMENT
        ),
    )


def get_latest_plans(plans: DataFrame, key: str) -> DataFrame:
    """Return the latest active fulfilment plan per `key`.

    Replanning often leaves the old plan active too.
    """
    latest_plans = top_row(
        filter_active(plans), key, desc("updated_at"), desc("fulfillment_id")
    )
    return latest_plans.select(
        key, "fulfillment_center", "shipfrom_address_id", "shipto_address_id"
    )


def order_plans(extract: Extract) -> DataFrame:
    plans = extract.table("fulfillments").withColumnRenamed(
        "seller_order_id", "order_id"
    )
    return get_latest_plans(plans, "order_id")


def with_lane(plans: DataFrame, extract: Extract) -> DataFrame:
    """Add each plan's origin and destination city and state as `from_...` and `to_...`."""
    locations = get_unit_addresses(extract).select("org_unit_id", "city", "state")
    for direction in ("from", "to"):
        join_key = f"ship{direction}_address_id"
        plans = lookup(
            plans, prefix_columns(locations, direction, org_unit_id=join_key), join_key
        )
    return plans


def with_addresses(
    plans: DataFrame, extract: Extract, join: JoinFunction = lookup
) -> DataFrame:
    """Add each plan's origin and destination addresses, and the destination's district and tag."""
    addresses = (
        get_unit_addresses(extract)
        .withColumnRenamed("unit_name", "org_unit_name")
        .select(col("org_unit_id").alias("address_id"), "org_unit_id", *ADDRESS_FIELDS)
    )
    tagged_addresses = extract.sheets.attach(addresses, "pincode", ["district"])
    tagged_addresses = extract.sheets.attach(
        tagged_addresses, ["state", "city"], ["top60"]
    ).select(
        *addresses.columns,
        col("district_entry.value1").alias("district"),
        col("top60_entry.value1").alias("mapped"),
        col("top60_entry.value2").alias("tag"),
    )
    origins = prefix_columns(addresses, "shipfrom", org_unit_id="seller_org_unit_id")
    top60_aliases = {"mapped": "top60_mapped_city", "tag": "top60_tag"}
    destinations = prefix_columns(
        tagged_addresses, "shipto", org_unit_id="buyer_org_unit_id", **top60_aliases
    )
    return join(
        join(plans, origins, "shipfrom_address_id"), destinations, "shipto_address_id"
    )


def delivery_addresses(extract: Extract) -> DataFrame:
    """Return both addresses and the destination's district and tag, one row per planned order."""
    return with_addresses(order_plans(extract), extract).select(
        "order_id",
        "fulfillment_center",
        "buyer_org_unit_id",
        *(f"shipto_{field}" for field in ADDRESS_FIELDS),
        "shipto_district",
        "seller_org_unit_id",
        *(f"shipfrom_{field}" for field in ADDRESS_FIELDS),
        "top60_mapped_city",
        "top60_tag",
    )


def order_parties(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each booked order's buyer and seller with their head office locations."""
    extract = Extract(spark, source_dir)
    fields = (
        f"{role}_{field}" for role in ROLES for field in ("org_id", *PARTY_FIELDS)
    )
    return with_mart_ids(with_parties(booked_orders(extract), extract)).select(
        "order_id", *fields
    )


def order_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each booked order's sheet tags and its prepayment and token money flags."""
    extract = Extract(spark, source_dir)
    return with_tags(with_prepayment(booked_orders(extract), extract), extract).select(
        "order_id",
        "buyer_tag",
        "seller_tag",
        "dts_tag",
        "order_tag",
        "distribution",
        "prepayment_tag",
        "token_taken",
    )


def order_notes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each booked order's payment method, cancellation reason and buyer remarks."""
    orders = with_notes(booked_orders(Extract(spark, source_dir)))
    return orders.select("order_id", "payment_mode", "cancel_reason", "buyer_remarks")


def order_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each order's fulfilment centre and its origin and destination addresses."""
    return delivery_addresses(Extract(spark, source_dir))


def order_state_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each order's first ready time and its latest hold, expiry and cancellation times."""
    return order_milestones(Extract(spark, source_dir)).drop("prepayment_tag")
