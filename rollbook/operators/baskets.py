"""Market basket analysis: count co-occurring items, such as courses in schedules.

A basket is a sorted array of distinct ``items`` from a catalog, and its ``weight`` is the number
of owners with exactly that basket. Combinations are aggregated map-side, so only their counts
are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.joins import lookup_join
from rollbook.scratch import materialize


def build_weighted_baskets(
    df: DataFrame, owner_keys: Sequence[str], item_col: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Return one row per ``scope`` and distinct itemset, weighted by its number of owners."""
    return (
        df.groupBy(*scope, *owner_keys)
        .agg(F.sort_array(F.collect_set(item_col)).alias("items"))
        .groupBy(*scope, "items")
        .agg(F.count("*").alias("weight"))
    )


def explode_next_item(baskets: DataFrame, output_col: str) -> DataFrame:
    """Explode ``items`` into ``output_col``, leaving only the subsequent items in ``items``."""
    exploded = baskets.select("*", F.posexplode("items").alias("_position", output_col))
    remaining_items = F.slice("items", F.col("_position") + 2, F.size("items"))
    return exploded.withColumn("items", remaining_items).drop("_position")


def frequent_sets(baskets: DataFrame, min_weight: int, max_size: int) -> DataFrame:
    """Return itemsets of up to ``max_size`` items with total ``weight`` at least ``min_weight``.

    Only frequent itemsets are extended, one item at a time (Apriori; Agrawal and Srikant, 1994),
    so the cost of a very large basket scales with the output rather than its number of subsets.
    ``baskets`` is scanned once per itemset size.
    """
    item_cols: list[str] = []
    result = frequent = None
    prefixes = baskets
    for size in range(1, max_size + 1):
        item_cols.append(f"item_{size}")
        candidates = explode_next_item(prefixes, item_cols[-1])
        if frequent is not None:
            suffixes = frequent.drop("weight").toDF(*item_cols[1:])
            candidates = lookup_join(candidates, suffixes, item_cols[1:], "left_semi")
        support = candidates.groupBy(*item_cols).agg(F.sum("weight").alias("weight"))
        frequent = materialize(
            support.filter(F.col("weight") >= min_weight), "frequent-sets"
        )
        prefixes = lookup_join(
            candidates, frequent.drop("weight"), item_cols, "left_semi"
        )
        itemsets = frequent.select(F.array(*item_cols).alias("items"), "weight")
        result = itemsets if result is None else result.union(itemsets)
    return result
