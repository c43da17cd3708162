"""Graph analysis of the seller-to-buyer trade network."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    col,
    concat,
    count,
    lit,
    struct,
)

from martwright.functions.money import total
from martwright.operators.graph import (
    find_directed_triangles,
    page_rank,
    propagate_min_label,
    strongly_connected_components,
    join_node_attributes,
)
from martwright.plans.orders import DISTRIBUTION, booked_orders
from martwright.sources.extract import Extract
from martwright.staging import Workspace, materialize
from martwright.states import OrderState


def build_trade_edges(orders: DataFrame) -> DataFrame:
    """Materialize one edge per seller-buyer pair, with its order count and total amount."""
    return materialize(
        orders.groupBy(
            col("seller_id").alias("source"), col("buyer_id").alias("target")
        ).agg(
            count("*").alias("orders"),
            total("total_order_sp_paise").alias("amount_paise"),
        )
    )


def _load_inter_account_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_trade_edges(
        booked_orders(Extract(spark, source_dir)).filter("buyer_id <> seller_id")
    )


def circular_trade_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find strongly connected groups of accounts and each account's sales within its group."""
    edges = _load_inter_account_edges(spark, source_dir)
    return (
        join_node_attributes(edges, strongly_connected_components(edges))
        .filter("source_component = target_component")
        .groupBy(
            col("source").alias("org_id"),
            col("source_component").alias("group_id"),
            col("source_size").alias("group_size"),
        )
        .agg(F.sum("amount_paise").alias("sold_inside_paise"))
    )


def circular_trade_triangles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find cycles where a sells to b, b to c and c to a, with each cycle's minimum edge amount."""
    sellers = col("legs.source")
    rotated_sellers = F.slice(
        concat(sellers, sellers),
        array_position(sellers, array_min(sellers)).cast("int"),
        3,
    )
    return find_directed_triangles(_load_inter_account_edges(spark, source_dir)).select(
        *(
            rotated_sellers[index].alias(f"org_{suffix}")
            for index, suffix in enumerate("abc")
        ),
        sum(col("legs")[index]["orders"] for index in range(3)).alias("order_count"),
        array_min("legs.amount_paise").alias("round_paise"),
    )


def trade_network_rank(
    spark: SparkSession, source_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each account's PageRank over buyer-to-seller edges weighted by order count."""
    weighted_edges = _load_inter_account_edges(spark, source_dir).selectExpr(
        "target AS source", "source AS target", "orders AS weight"
    )
    return page_rank(weighted_edges, iterations, damping).withColumnRenamed(
        "node", "org_id"
    )


def distribution_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each account's hop count from its nearest distributor over delivered orders."""
    extract = Extract(spark, source_dir)
    edges = build_trade_edges(
        booked_orders(extract).filter(col("order_status") == OrderState.DELIVERED)
    )
    sellers = edges.select(col("source").alias("node")).distinct()
    seed_label = struct(lit(0).alias("tier"), col("node").alias("distributor_id"))
    distributors = (
        extract.sheets.attach(sellers, "node", ["seller_tag"])
        .filter(col("seller_tag_entry.value2") == DISTRIBUTION)
        .select("node", seed_label.alias("label"))
    )

    def increment_tier(label: Column, hops: Column) -> Column:
        return label.withField("tier", label["tier"] + hops.cast("int"))

    with Workspace(spark) as workspace:
        tiers = workspace.keep(
            propagate_min_label(edges, distributors, workspace, increment_tier)
        )
    return tiers.select(col("node").alias("org_id"), "label.*")
