"""Exact association rule mining for itemsets of size two and three, using the Apriori algorithm.

MLlib's FP-growth cannot limit itemset size, so ten copies of one large basket would make it enumerate every
subset of that basket. It also collects all frequent items to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.consolidate import deduplicate_by_key
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.operators.skew import (
    HotKeys,
    after_fan_out,
    repartition_for_fan_out,
    adaptive_skew_join,
)
from tallyhouse.storage.scratch import materialize, materialize_and_count

# Pairs are enumerated directly only for baskets with at most this many frequent items.
MAX_SMALL_BASKET_SIZE = 200


def association_rules(
    basket_items: DataFrame,
    min_baskets: int,
    max_small_basket_size: int = MAX_SMALL_BASKET_SIZE,
) -> DataFrame:
    """Generate association rules for all 2- and 3-itemsets that occur in at least ``min_baskets`` baskets.

    ``basket_items`` has non-null ``basket`` and ``item`` columns and may contain duplicates. Each itemset
    yields one rule per item: ``antecedent_1``, ``antecedent_2`` (null for a pair), ``consequent``,
    ``basket_count``, ``confidence`` and ``lift``.
    """
    # This deduplication leaves non-hot rows partitioned by basket, which makes per-basket counts cheap.
    basket_items = basket_items.select("basket", "item")
    basket_items = materialize(
        deduplicate_by_key(
            basket_items,
            basket_items.columns,
            ["item"],
            HotKeys.find("basket", basket_items),
        )
    )
    frequent_items = materialize(
        _count_frequent_itemsets(basket_items, ["item"], min_baskets)
    )
    # Members sort by ascending support, so each itemset is built from its rarest item, which has the fewest pairings.
    members = adaptive_skew_join(basket_items, frequent_items, ["item"]).selectExpr(
        "basket", "struct(baskets, item) AS member"
    )
    pair_occurrences = _find_pair_occurrences(
        members, min_baskets, max_small_basket_size
    )
    frequent_pairs = materialize(
        _count_frequent_itemsets(pair_occurrences, ["a", "b"], min_baskets)
    )
    pair_occurrences = materialize(
        adaptive_skew_join(
            pair_occurrences, frequent_pairs.drop("baskets"), ["a", "b"], "semi"
        )
    )
    frequent_triples = _count_frequent_itemsets(
        _find_triple_occurrences(pair_occurrences, frequent_pairs.drop("baskets")),
        ["a", "b", "c"],
        min_baskets,
    )

    single_itemsets = frequent_items.selectExpr("array(item) AS items", "baskets")
    pair_itemsets = frequent_pairs.selectExpr(
        "sort_array(array(a, b)) AS items", "baskets"
    )
    triple_itemsets = frequent_triples.selectExpr(
        "sort_array(array(a, b, c)) AS items", "baskets"
    )
    total_baskets = basket_items.select(F.count_distinct("basket")).scalar()
    rules = (
        pair_itemsets.union(triple_itemsets)
        .selectExpr("items", "baskets AS basket_count", "explode(items) AS consequent")
        .withColumn("items", F.expr("array_remove(items, consequent)"))
    )
    rules = adaptive_skew_join(rules, single_itemsets.union(pair_itemsets), ["items"])
    rules = adaptive_skew_join(
        rules, frequent_items.toDF("consequent", "consequent_baskets"), ["consequent"]
    )
    confidence = F.col("basket_count") / F.col("baskets")
    return rules.select(
        F.get("items", 0).alias("antecedent_1"),
        F.get("items", 1).alias("antecedent_2"),
        "consequent",
        "basket_count",
        confidence.alias("confidence"),
        (confidence * total_baskets / F.col("consequent_baskets")).alias("lift"),
    )


def _count_frequent_itemsets(
    occurrences: DataFrame, group_columns: list[str], min_count: int
) -> DataFrame:
    return (
        occurrences.groupBy(*group_columns)
        .agg(F.count("*").alias("baskets"))
        .filter(F.col("baskets") >= min_count)
    )


def _find_pair_occurrences(
    members: DataFrame, min_baskets: int, max_small_basket_size: int
) -> DataFrame:
    """Return a (``basket``, ``a``, ``b``) row for every occurrence of each potentially frequent pair.

    Large baskets are not expanded into all pairs. They are probed for pairs found in small baskets and for pairs
    that could be frequent in large baskets alone. Occurrences are not materialized until they have been counted.
    """
    large_baskets, large_basket_count = materialize_and_count(
        _count_frequent_itemsets(members, ["basket"], max_small_basket_size + 1).select(
            "basket"
        )
    )
    if not large_basket_count:
        return _generate_small_basket_pairs(members)
    small_basket_pairs = _generate_small_basket_pairs(
        adaptive_skew_join(members, large_baskets, ["basket"], "anti")
    )
    members = materialize(
        adaptive_skew_join(members, large_baskets, ["basket"], "semi")
    )
    candidates = (
        small_basket_pairs.select("a", "b")
        .union(_find_large_basket_candidates(members, min_baskets))
        .distinct()
    )
    items = members.select("basket", "member.item")
    partial_matches = adaptive_skew_join(
        after_fan_out(candidates), items.toDF("basket", "a"), ["a"]
    )
    return small_basket_pairs.unionByName(
        adaptive_skew_join(
            partial_matches, items.toDF("basket", "b"), ["basket", "b"], "semi"
        )
    )


def _find_large_basket_candidates(members: DataFrame, min_baskets: int) -> DataFrame:
    """Return a superset of the pairs (``a``, ``b``) that occur in at least ``min_baskets`` of these baskets.

    Uses prefix filtering on each item's baskets, sorted by ascending size. A frequent pair's first shared basket is
    followed by at least ``min_baskets - 1`` more in both lists, so the last ``min_baskets - 1`` can be pruned first.
    """
    sized_members = adaptive_skew_join(
        members, members.groupBy("basket").agg(F.count("*").alias("size")), ["basket"]
    )
    sized_members = sized_members.select(
        "member", "basket", F.struct("size", "basket").alias("order")
    )
    cutoffs = top_n_per_group(
        sized_members, ["member"], [F.desc("order")], min_baskets, "place"
    )
    cutoffs = cutoffs.filter(F.col("place") == min_baskets).selectExpr(
        "member", "order AS last"
    )
    prefixes = materialize(
        adaptive_skew_join(sized_members, cutoffs, ["member"])
        .filter("order <= last")
        .select("basket", "member")
    )
    candidates = adaptive_skew_join(
        prefixes, prefixes.withColumnRenamed("member", "partner"), ["basket"]
    )
    return candidates.filter("member < partner").selectExpr(
        "member.item AS a", "partner.item AS b"
    )


def _find_triple_occurrences(
    pair_occurrences: DataFrame, frequent_pairs: DataFrame
) -> DataFrame:
    """Return (``basket``, ``a``, ``b``, ``c``) rows for the triples whose three pairs are all frequent."""

    def extend_to_triples(pairs: DataFrame, *keys: str) -> DataFrame:
        return adaptive_skew_join(
            pairs, pairs.withColumnRenamed("b", "c"), [*keys, "a"]
        ).filter("b < c")

    canonical_pairs = frequent_pairs.selectExpr(
        "least(a, b) AS b", "greatest(a, b) AS c"
    )
    candidates = materialize(
        adaptive_skew_join(
            extend_to_triples(frequent_pairs), canonical_pairs, ["b", "c"], "semi"
        )
    )
    pruned_occurrences = adaptive_skew_join(
        pair_occurrences,
        candidates.selectExpr("a", "explode(array(b, c)) AS b").distinct(),
        ["a", "b"],
        "semi",
    )
    return adaptive_skew_join(
        extend_to_triples(pruned_occurrences, "basket"),
        candidates,
        ["a", "b", "c"],
        "semi",
    )


def _generate_small_basket_pairs(members: DataFrame) -> DataFrame:
    """Generate all item pairs in small baskets. Only the baskets are materialized, as the pairs are much larger."""
    grouped = repartition_for_fan_out(members, "basket").groupBy("basket")
    baskets = materialize(
        grouped.agg(F.expr("sort_array(collect_list(member)).item AS items"))
    )
    exploded_df = baskets.selectExpr(
        "basket", "items", "posexplode(items) AS (place, a)"
    )
    return exploded_df.selectExpr(
        "basket", "a", "explode(slice(items, place + 2, size(items))) AS b"
    )
