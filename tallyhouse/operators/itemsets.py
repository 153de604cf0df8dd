"""Exact frequent itemset mining on distributed bitmaps.

FP-growth sends every basket containing an item to the task that mines that item, so a popular item
loads a fixed fraction of all baskets into one task's memory. Here each block of 64 baskets is
packed into one word per item. Blocks count every candidate independently with a bitwise AND, and
only counts are shuffled. Itemsets grow by one item per pass until none is frequent.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    explode,
    expr,
    get,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tallyhouse.functions.times import integer_divide
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.numbering import number_rows
from tallyhouse.scratch import materialize

_HOLDERS_PER_GROUP = 2048


def frequent_sets(
    basket_items: DataFrame, num_baskets: int, min_support_count: int
) -> DataFrame:
    """Return every frequent itemset as ascending ``items`` with its support count, ``holders``.

    ``basket_items`` has one row per ``holder`` (the basket id) and ``item``, and is read twice.
    ``num_baskets`` is the number of distinct ``holder`` values in it.
    """
    item_counts = basket_items.groupBy("item").agg(count("*").alias("holders"))
    support = col("holders")
    frequent_items = item_counts.filter(support >= min_support_count).withColumn(
        "rarity", -support
    )
    items, num_items = number_rows(frequent_items, ["rarity", "item"], "rank")
    items = materialize(items.select("item", col("rank").cast("int"), "holders"))
    ranked = lookup_join(basket_items, items.select("item", "rank"), ["item"], "inner")
    blocks = materialize(_build_bitmap_blocks(ranked, num_baskets, num_items))

    levels = [items.select(array("rank").alias("ranks"), "holders")]
    while not levels[-1].isEmpty():
        candidates = _count_extended_itemsets(blocks, levels[-1], size=len(levels))
        levels.append(
            materialize(candidates.filter(col("holders") >= min_support_count))
        )

    exploded = reduce(DataFrame.unionByName, levels).withColumn(
        "rank", explode("ranks")
    )
    decoded = lookup_join(exploded, items.select("rank", "item"), ["rank"], "inner")
    itemsets = decoded.groupBy("ranks", "holders").agg(
        collect_list("item").alias("items")
    )
    return itemsets.select(sort_array("items").alias("items"), "holders")


def _build_bitmap_blocks(
    ranked: DataFrame, num_baskets: int, num_items: int
) -> DataFrame:
    """Build one row per 64 baskets, where ``words[rank]`` is a bitmap of those with that item."""
    num_groups = max(1, math.ceil(num_baskets / _HOLDERS_PER_GROUP))
    indexed = ranked.withColumn(
        "group", pmod(xxhash64("holder"), lit(num_groups))
    ).withColumn(
        "seat", dense_rank().over(Window.partitionBy("group").orderBy("holder")) - 1
    )
    bitmaps = indexed.groupBy(
        "group", integer_divide("seat", 64).alias("block"), "rank"
    ).agg(bit_or(expr("shiftleft(1L, seat % 64)")).alias("word"))
    blocks = bitmaps.groupBy("group", "block").agg(
        map_from_entries(collect_list(struct("rank", "word"))).alias("by_rank")
    )
    dense_bitmaps = transform(
        sequence(lit(0), lit(max(num_items - 1, 0))),
        lambda rank: coalesce(col("by_rank")[rank], lit(0)),
    )
    # Blocks are small but expensive to process, so repartition across all cores regardless of size.
    parallelism = ranked.sparkSession.sparkContext.defaultParallelism
    return blocks.repartition(parallelism, "group", "block").select(
        dense_bitmaps.alias("words")
    )


def _count_extended_itemsets(
    blocks: DataFrame, itemsets: DataFrame, size: int
) -> DataFrame:
    """Count support for each itemset extended by each item more frequent than all of its members.

    This generates each candidate exactly once, and few items qualify as extensions.
    """
    rank_cols = [f"rank_{i}" for i in range(size)]
    flattened = itemsets.select(
        [col("ranks")[i].alias(name) for i, name in enumerate(rank_cols)]
    )
    bitmaps = blocks.select("words", posexplode("words").alias(rank_cols[0], "word"))
    candidates = lookup_join(
        bitmaps.filter(col("word") != 0), flattened, rank_cols[:1], "inner"
    )
    intersection = reduce(
        lambda a, b: a.bitwiseAND(b), [get("words", name) for name in rank_cols]
    )
    extended = (
        candidates.select(*rank_cols, "words", intersection.alias("holding"))
        .filter(col("holding") != 0)
        .select(*rank_cols, "holding", posexplode("words").alias("added", "word"))
        .filter(col("added") < col(rank_cols[-1]))
    )
    support_counts = extended.groupBy(*rank_cols, "added").agg(
        F.sum(bit_count(col("holding").bitwiseAND(col("word")))).alias("holders")
    )
    return support_counts.select(array(*rank_cols, "added").alias("ranks"), "holders")
