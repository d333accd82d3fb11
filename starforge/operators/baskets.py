"""What is bought together: exact counts of pairs within baskets, and the best partners of each item."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Items of one basket that meet in one place; larger baskets are cut into blocks that meet pair by pair.
BLOCK = 64


def pair_counts(items: DataFrame, basket: str, item: str) -> DataFrame:
    """``low, high, shared``: the number of baskets that hold both of two different items, low being the smaller.

    An item counts once per basket. A basket of very many items is spread over tasks as pairs of blocks, and
    pairs are counted within each task before they are shuffled.
    """
    once = items.select(F.col(basket).alias("_basket"), F.col(item).alias("_item")).dropna().distinct()
    large = once.groupBy("_basket").agg(F.ceil(F.count("*") / F.lit(BLOCK)).cast("int").alias("_blocks")).where("_blocks > 1")
    placed = once.join(large, "_basket", "left").withColumn("_blocks", F.coalesce("_blocks", F.lit(1))).withColumn(
        "_block", F.pmod(F.xxhash64("_item"), F.col("_blocks")).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    low = placed.select("_basket", F.col("_item").alias("low"), F.col("_block").alias("_of_low"), others.alias("_of_high"))
    high = placed.select("_basket", F.col("_item").alias("high"), F.col("_block").alias("_of_high"), others.alias("_of_low"))
    return (low.join(high, ["_basket", "_of_low", "_of_high"]).where("low < high")
            .groupBy("low", "high").agg(F.count("*").alias("shared")))


def bought_together(items: DataFrame, basket: str, item: str, k: int = 5) -> DataFrame:
    """For each item the ``k`` others with which it shares most baskets: ``item, position, other, shared``.

    Ties go to the smaller item. Items that share no basket are absent.
    """
    pairs = pair_counts(items, basket, item)
    both = pairs.select(F.col("low").alias("item"), F.col("high").alias("other"), "shared").unionByName(
        pairs.select(F.col("high").alias("item"), F.col("low").alias("other"), "shared"))
    order = Window.partitionBy("item").orderBy(F.desc("shared"), "other")
    return both.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k).select("item", "position", "other", "shared")
