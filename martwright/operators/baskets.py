"""Exact co-occurrence counts for frequent item pairs.

Self-joining a very large basket is too expensive, and also unnecessary. A pair that occurs in k
baskets occurs in at least one that is not among the k - 1 largest of either item. Each item is
therefore excluded from pair generation in its k - 1 largest oversized baskets, and the candidate
pairs found elsewhere are then checked against those baskets. This is the prefix filter of
Chaudhuri, Ganti and Kaushik (ICDE 2006).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    flatten,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
)

from martwright.operators.dedupe import top_rows
from martwright.operators.joins import lookup
from martwright.session import get_shuffle_partitions
from martwright.staging import materialize, materialize_with_metric

# Larger baskets are oversized. After prefix filtering, they are joined in tiles of about this size.
TILE_ITEMS = 500


def _count_pairs(entries: DataFrame) -> DataFrame:
    """Count pairs by joining each entry (basket, code, tiles) to each tile of its basket."""
    left = entries.select(
        "basket",
        col("code").alias("a"),
        explode(sequence(lit(0), col("tiles") - 1)).alias("tile"),
    )
    right = entries.select(
        "basket",
        col("code").alias("b"),
        pmod(F.hash("code"), col("tiles")).alias("tile"),
    )
    # The join output is far larger than its input, so keep AQE from coalescing the partitions.
    repartitioned = left.repartition(
        get_shuffle_partitions(entries.sparkSession), "basket", "tile"
    )
    pairs = repartitioned.join(right, ["basket", "tile"]).filter(col("a") < col("b"))
    return pairs.groupBy("a", "b").agg(count("*").alias("together"))


def _find_oversized_baskets(entries: DataFrame, tile_size: int) -> DataFrame:
    sizes = entries.groupBy("basket").agg(count("*").alias("size"))
    return sizes.filter(col("size") > tile_size)


def _count_pairs_with_skew(
    entries: DataFrame, oversized: DataFrame, min_support: int, tile_size: int
) -> DataFrame:
    """Count all pairs that can reach `min_support`, prefix filtering the oversized baskets."""
    oversized_entries = lookup(entries, oversized, "basket", "inner")
    skipped_entries = materialize(
        top_rows(
            oversized_entries, "code", desc("size"), "basket", count=min_support - 1
        )
    )
    prefix_entries = lookup(entries, skipped_entries, ["basket", "code"], "left_anti")
    num_tiles = coalesce(ceil(col("size") / tile_size).cast("int"), lit(1))
    pairs = _count_pairs(
        lookup(
            prefix_entries, _find_oversized_baskets(prefix_entries, tile_size), "basket"
        ).withColumn("tiles", num_tiles)
    )

    skipped_baskets = skipped_entries.groupBy("code").agg(collect_list("basket"))
    for side in "ab":
        pairs = lookup(pairs, skipped_baskets.toDF(side, f"skipped_{side}"), side)
    unchecked_baskets = array_distinct(
        flatten(array_compact(array("skipped_a", "skipped_b")))
    )
    pairs = materialize(
        pairs.select("a", "b", "together", unchecked_baskets.alias("unseen")).filter(
            col("together") + size("unseen") >= min_support
        )
    )
    extra_matches = pairs.select("a", "b", explode("unseen").alias("basket"))
    for side in "ab":
        side_entries = oversized_entries.withColumnRenamed("code", side)
        extra_matches = lookup(
            extra_matches, side_entries, ["basket", side], "left_semi"
        )
    return (
        pairs.drop("unseen")
        .union(extra_matches.select("a", "b", lit(1)))
        .groupBy("a", "b")
        .agg(F.sum("together").alias("together"))
    )


def frequent_pairs(
    basket_items: DataFrame, min_support: int, tile_size: int = TILE_ITEMS
) -> DataFrame:
    """Return the item pairs that co-occur in at least `min_support` baskets of any size.

    `basket_items` must have distinct (basket, item) rows and is read twice. In the result,
    `item_a` sorts before `item_b`, `together` is their co-occurrence count, and `baskets_a` and
    `baskets_b` are the basket counts of the individual items.
    """
    # Infrequent items can't be in a frequent pair. Encode the rest as integers for the shuffles.
    frequent_items = materialize(
        basket_items.groupBy("item")
        .agg(count("*").alias("baskets"))
        .filter(col("baskets") >= min_support)
        .withColumn("code", monotonically_increasing_id())
    )
    entries = materialize(
        lookup(basket_items, frequent_items, "item", "inner").select("basket", "code")
    )
    oversized, num_oversized = materialize_with_metric(
        _find_oversized_baskets(entries, tile_size), count("*")
    )
    if num_oversized:
        pairs = _count_pairs_with_skew(entries, oversized, min_support, tile_size)
    else:
        pairs = _count_pairs(entries.withColumn("tiles", lit(1)))

    pairs = pairs.filter(col("together") >= min_support)
    item_details = frequent_items.select("code", struct("item", "baskets"))
    for side in "ab":
        pairs = lookup(pairs, item_details.toDF(side, f"about_{side}"), side)
    first = least("about_a", "about_b")
    second = greatest("about_a", "about_b")
    return pairs.select(
        first["item"].alias("item_a"),
        second["item"].alias("item_b"),
        "together",
        first["baskets"].alias("baskets_a"),
        second["baskets"].alias("baskets_b"),
    )
