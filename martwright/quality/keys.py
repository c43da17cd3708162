"""Primary key and referential integrity audits for the source tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    zeroifnull,
)

from martwright.functions.money import total
from martwright.sources.extract import Extract
from martwright.sources.schemas import VERSIONED_TABLE_KEYS

# The marts' main lookups, as (source table, foreign key column, referenced table).
# A dotted column name refers to a field in an array of structs.
FOREIGN_KEYS = {
    "line_order": ("order_lines", "seller_order_id", "seller_orders"),
    "line_listing": ("order_lines", "listing_id", "listings"),
    "order_buyer": ("seller_orders", "buyer_id", "orgs"),
    "order_seller": ("seller_orders", "seller_id", "orgs"),
    "head_office": ("orgs", "head_office_org_unit_ref", "org_units"),
    "ship_to": ("fulfillments", "shipto_address_id", "org_units"),
    "item_shipment": (
        "fulfillments",
        "line_items.shipment_group_id",
        "shipment_groups",
    ),
    "shipment_invoice": ("shipment_groups", "invoice_links.invoice_id", "invoices"),
}


def compute_version_metrics(df: DataFrame, key: str) -> DataFrame:
    """Return a single row of version metrics for a versioned table.

    The metrics count deviations from having one active, latest row per `key`.
    """
    is_active = col("active")
    active_versions = col("active_versions")
    return (
        df.groupBy(key, "updated_at")
        .agg(
            count("*").alias("rows"),
            bool_or(col("current_active") == 1).alias("active"),
        )
        .groupBy(key)
        .agg(
            F.sum("rows").alias("rows"),
            count("*").alias("versions"),
            count_if(is_active).alias("active_versions"),
            max_by(is_active, "updated_at").alias("latest_active"),
        )
        .agg(
            total("rows").alias("row_count"),
            total(col("rows") - col("versions")).alias("repeated_rows"),
            count("*").alias("id_count"),
            count_if(active_versions == 0).alias("deleted_ids"),
            count_if(active_versions > 1).alias("multi_active_ids"),
            count_if((active_versions > 0) & ~col("latest_active")).alias(
                "stale_active_ids"
            ),
            zeroifnull(F.max("versions")).alias("max_versions"),
        )
    )


def compute_orphan_metrics(
    foreign_keys: DataFrame, parent_keys: DataFrame
) -> DataFrame:
    """Return a single row counting `foreign_keys` that are null or missing from `parent_keys`.

    Both inputs must have exactly one column.
    """
    distinct_parent_keys = (
        parent_keys.toDF("key").distinct().withColumn("known", lit(True))
    )
    is_null_key = col("key").isNull()
    is_orphan = ~is_null_key & col("known").isNull()
    return (
        foreign_keys.toDF("key")
        .groupBy("key")
        .count()
        .join(distinct_parent_keys, "key", "left")
        .agg(
            total("count").alias("checked"),
            total("count", is_null_key).alias("null_keys"),
            total("count", is_orphan).alias("orphans"),
            count_if(is_orphan).alias("orphan_keys"),
        )
    )


def source_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count duplicate rows and deleted, multi-active and stale IDs per versioned source."""
    extract = Extract(spark, source_dir)
    audits = (
        compute_version_metrics(extract.table(name), key).select(
            lit(name).alias("table_name"), "*"
        )
        for name, key in VERSIONED_TABLE_KEYS.items()
    )
    return reduce(DataFrame.union, audits)


def lookup_orphan_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count null and orphaned values per foreign key, including inactive and duplicate rows."""
    extract = Extract(spark, source_dir)
    audits = []
    for relationship, (source, column, target) in FOREIGN_KEYS.items():
        foreign_keys = extract.table(source).select(
            explode(column) if "." in column else column
        )
        parent_table = extract.table(target)
        metrics = compute_orphan_metrics(
            foreign_keys, parent_table.select(parent_table.columns[0])
        )
        audits.append(metrics.select(lit(relationship).alias("link"), "*"))
    return reduce(DataFrame.union, audits)
