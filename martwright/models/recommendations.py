"""Recommend new sellers to each buyer based on its peers' orders.

A buyer's peers are the buyers with the same main seller. A seller's score is the fraction of those
peers it supplies, smoothed towards its share of all buyers when the peer group is small. The top-k
results are exact, without pairing buyers with each other or cross joining them to all sellers.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, least, lit, sequence, struct

from martwright.functions.dates import moment
from martwright.models.training import training_cutoff
from martwright.operators.dedupe import top_rows
from martwright.operators.joins import lookup
from martwright.operators.running import with_row_number
from martwright.plans.orders import booked_orders
from martwright.session import get_shuffle_partitions
from martwright.settings import DEFAULT_AS_OF
from martwright.sources.extract import Extract
from martwright.sources.tables import Table
from martwright.staging import materialize, materialize_with_metric, resolve_output_dir

# Weight of the market-wide prior, as an equivalent number of peers.
MARKET_WEIGHT = 50
RANK_BLOCK_SIZE = 1_000


def _generate_candidate_ranks(buyers: DataFrame, count: int) -> DataFrame:
    """Explode each buyer into every rank (`place`) that could hold one of its top `count` sellers.

    Only the buyer itself and its past sellers can be excluded, which bounds the ranks needed. Ranks
    are repartitioned in blocks to avoid skew from buyers that have used nearly every seller.
    """
    block_start = col("first")
    max_rank = col("tried") + 1 + count
    blocks = buyers.withColumn(
        "first", explode(sequence(lit(1), max_rank, lit(RANK_BLOCK_SIZE)))
    )
    ranks = sequence(block_start, least(block_start + RANK_BLOCK_SIZE - 1, max_rank))
    repartitioned = blocks.repartition(
        get_shuffle_partitions(buyers.sparkSession), "buyer_id", "first"
    )
    return repartitioned.withColumn("place", explode(ranks))


def _get_candidate_sellers(
    ranks: DataFrame, peer_ranking: DataFrame, market_ranking: DataFrame
) -> DataFrame:
    """Look up the sellers at `ranks` in both rankings. The market one covers sellers no peer uses."""
    columns = ("buyer_id", "seller_id", "peers", "support")
    peer_candidates = lookup(
        ranks, peer_ranking, ["main_seller", "place"], "inner"
    ).select(*columns)
    market_candidates = lookup(ranks, market_ranking, "place", "inner").select(*columns)
    return peer_candidates.union(market_candidates)


def recommend(orders: DataFrame, count: int) -> DataFrame:
    """Return each buyer's top `count` sellers in `orders`, excluding those it has ordered from."""
    interactions = materialize(
        orders.groupBy("buyer_id", "seller_id").agg(
            F.count("*").alias("orders"), F.max("ordered_at").alias("last_at")
        )
    )
    main_seller = F.max(struct("orders", "last_at", "seller_id"))["seller_id"].alias(
        "main_seller"
    )
    buyers, buyer_count = materialize_with_metric(
        interactions.groupBy("buyer_id").agg(main_seller, F.count("*").alias("tried")),
        F.count("*"),
    )
    rank_order = [desc("support"), "seller_id"]
    prior_support = F.count("*") * (MARKET_WEIGHT / max(buyer_count, 1))
    market_support = interactions.groupBy("seller_id").agg(
        prior_support.alias("support")
    )
    peer_counts = (
        lookup(interactions, buyers, "buyer_id")
        .groupBy("main_seller", "seller_id")
        .count()
    )
    peer_support = lookup(peer_counts, market_support, "seller_id").select(
        "main_seller", "seller_id", (col("count") + col("support")).alias("support")
    )
    peer_group_sizes = buyers.groupBy("main_seller").agg(F.count("*").alias("peers"))
    candidates = _get_candidate_sellers(
        _generate_candidate_ranks(
            lookup(buyers, peer_group_sizes, "main_seller"), count
        ),
        with_row_number(peer_support, "main_seller", rank_order),
        with_row_number(market_support, [], rank_order),
    )
    scores = (
        lookup(candidates, interactions, ["buyer_id", "seller_id"], "left_anti")
        .filter("buyer_id <> seller_id")
        .groupBy("buyer_id", "seller_id")
        .agg(F.max(col("support") / (col("peers") + MARKET_WEIGHT)).alias("score"))
    )
    top_sellers = top_rows(scores, "buyer_id", desc("score"), "seller_id", count=count)
    return top_sellers.select("buyer_id", "place", "seller_id", "score")


def seller_recommendations(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    count: int = 10,
) -> DataFrame:
    """Write and return each buyer's top `count` new sellers, from orders before the training cutoff."""
    cutoff = training_cutoff(as_of)
    orders = booked_orders(Extract(spark, source_dir)).filter(
        (col("buyer_id") != col("seller_id")) & (col("ordered_at") < moment(cutoff))
    )
    table = Table(
        spark, f"{resolve_output_dir(spark, output_dir)}/seller_recommendations"
    )
    return table.replace(recommend(orders, count))
