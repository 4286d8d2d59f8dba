"""Test the graph, similarity, itemset, ranking and history operators against brute-force implementations."""

import random
from collections import Counter
from decimal import Decimal
from functools import reduce
from itertools import accumulate, combinations, product
from operator import and_

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import itemsets
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.hierarchy import roll_up
from tallyhouse.operators.history import build_version_history
from tallyhouse.operators.itemsets import association_rules
from tallyhouse.operators.ranking import add_running_total_per_group, add_running_totals
from tallyhouse.operators.similarity import edit_distance_join, trigram_similarity_join
from tallyhouse.operators.skew import HotKeys
from tallyhouse.session import settings
from tallyhouse.storage.scratch import materialize_and_count
from tests.support import assert_same_rows, collect_sorted_rows


def edits(left: str, right: str) -> int:
    prev_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        curr_row = [i]
        for j, right_char in enumerate(right):
            curr_row.append(
                min(
                    prev_row[j + 1] + 1,
                    curr_row[-1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
        prev_row = curr_row
    return prev_row[-1]


def add_typos(rng: random.Random, text: str, alphabet: str, num_typos: int) -> str:
    for _ in range(num_typos):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos]
            + rng.choice(["", rng.choice(alphabet)])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


def test_running_totals_handle_partition_boundaries_and_ties(spark):
    rows = [(row_id, row_id % 3) for row_id in range(200)]
    ordered = sorted(rows, key=lambda row: (-row[1], row[0]))
    expected = [
        (*row, total, 199)
        for row, total in zip(ordered, accumulate(value for _, value in ordered))
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        df = spark.createDataFrame(rows, "id int, value int")
        assert_same_rows(
            add_running_totals(
                df, [F.desc("value"), "id"], {"sum": F.col("value")}
            ).collect(),
            expected,
        )


def test_running_totals_reset_per_group_across_partitions(spark):
    groups = [None] * 90 + ["a"] * 3 + ["b"] * 107
    df = spark.createDataFrame(list(enumerate(groups)), "id int, team string")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = collect_sorted_rows(
            add_running_total_per_group(df, "team", ["id"], "sum", F.lit(2))
        )
    assert actual == [
        (row_id, team, 2 * groups[: row_id + 1].count(team))
        for row_id, team in enumerate(groups)
    ]


def test_connected_components_handles_long_chains_and_dense_clusters(spark):
    rng = random.Random(5)
    chain = rng.sample(range(1000, 1200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((rng.randrange(120), rng.randrange(120)) for _ in range(90)),
        (500, 500),
    ]
    root = {node: node for edge in edges for node in edge}
    for _ in root:
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    components_df = connected_components(
        spark.createDataFrame(edges, "node int, neighbour int")
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, min_id) for node, min_id in root.items() if node != min_id
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_roll_up_handles_deep_chains_cycles_and_unknown_parents(spark, seed):
    rng = random.Random(seed)
    parents = {node: rng.choice([*range(60), None, 999]) for node in range(60)}
    parents |= {node: node + 1 for node in range(100, 140)}
    cycle = rng.sample(range(200, 213), 13)
    parents |= dict(zip(cycle, cycle[1:] + cycle[:1])) | {300: 300, 301: 302, 302: 301}
    parents |= {
        node: rng.choice([*cycle, 300, 301, *range(400, node)])
        for node in range(400, 440)
    }
    values = {
        node: Decimal(rng.randint(-(10**10), 10**10)).scaleb(-8) for node in parents
    }

    subtrees = {node: {} for node in parents}
    for descendant in parents:
        node, depth = descendant, 0
        while node in parents and descendant not in subtrees[node]:
            subtrees[node][descendant] = depth
            node, depth = parents[node], depth + 1
    expected = [
        (node, values[node], len(tree), sum(map(values.get, tree)), max(tree.values()))
        for node, tree in subtrees.items()
    ]
    rows = [(node, parent, values[node]) for node, parent in parents.items()]
    nodes_df = spark.createDataFrame(
        rows, "node bigint, parent bigint, value decimal(37,8)"
    )
    assert collect_sorted_rows(roll_up(nodes_df)) == sorted(expected)


def brute_force_rules(baskets: list[set], min_support: int) -> list[tuple]:
    bitmaps = Counter()
    for basket_id, basket in enumerate(baskets):
        bitmaps.update(dict.fromkeys(basket, 1 << basket_id))

    def count_support(*items: int) -> int:
        return reduce(and_, map(bitmaps.get, items)).bit_count()

    candidate_pairs = combinations(sorted(bitmaps), 2)
    pairs = [
        (a, b)
        for a, b in candidate_pairs
        if (bitmaps[a] & bitmaps[b]).bit_count() >= min_support
    ]
    triples = [
        (a, b, c)
        for a, b in pairs
        for c in bitmaps
        if c > b and count_support(a, b, c) >= min_support
    ]
    rules = []
    for items in pairs + triples:
        for consequent in items:
            antecedent = tuple(item for item in items if item != consequent)
            confidence = count_support(*items) / count_support(*antecedent)
            lift = confidence * len(baskets) / count_support(consequent)
            rules.append(
                (
                    *(*antecedent, None)[:2],
                    consequent,
                    count_support(*items),
                    confidence,
                    lift,
                )
            )
    return rules


def make_baskets_df(spark, baskets: list[set]):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return spark.createDataFrame(rows + rows[:20], "basket int, item int")


@pytest.mark.parametrize("small_basket", [200, 4, 0])
def test_association_rules_are_exact_for_small_and_large_baskets(spark, small_basket):
    rng = random.Random(7)
    baskets = [set(rng.sample(range(12), rng.randint(1, 6))) for _ in range(80)]
    # Items 50 to 54 occur only in large baskets, and one basket contains nearly every item.
    baskets += [set(range(50, 55))] * 3 + [set(range(53))]
    rules_df = association_rules(make_baskets_df(spark, baskets), 4, small_basket)
    assert_same_rows(rules_df.collect(), brute_force_rules(baskets, 4))


def test_large_basket_pairs_are_not_materialized(spark, monkeypatch):
    def materialize_spy(df):
        materialized_df, count = materialize_and_count(df)
        row_counts.append(count)
        return materialized_df

    rng, row_counts = random.Random(8), []
    baskets = [
        set(rng.sample(range(3_500), 350)) | ({-1, -2, -3} if i < 12 else set())
        for i in range(100)
    ]
    monkeypatch.setattr(itemsets, "materialize", materialize_spy)
    assert_same_rows(
        association_rules(make_baskets_df(spark, baskets), 10).collect(),
        brute_force_rules(baskets, 10),
    )
    assert max(row_counts) <= sum(map(len, baskets))


@pytest.mark.parametrize("crowded_bucket", [200, 2])
def test_edit_distance_join_finds_all_pairs(spark, crowded_bucket):
    rng, alphabet = random.Random(11), "abé𠀀"
    stems = [
        "".join(rng.choices(alphabet, k=length))
        for length in (1, 2, 3, 4, 5, 6, 7, 9, 12, 17, 31)
    ]
    left, right = (
        {
            (rng.randrange(2), add_typos(rng, stem, alphabet, rng.randint(0, 3)))
            for stem in stems
            for _ in range(14)
        }
        for _ in range(2)
    )
    expected = [
        (block, a, b, distance)
        for (block, a), (other_block, b) in product(left, right)
        if block == other_block and (distance := edits(a, b)) <= 2
    ]
    dfs = (
        spark.createDataFrame(sorted(side), "block int, text string")
        for side in (left, right)
    )
    assert collect_sorted_rows(edit_distance_join(*dfs, crowded_bucket)) == sorted(
        expected
    )


def test_trigram_join_has_no_false_positives_and_high_recall(spark):
    rng = random.Random(13)
    alphabet = "abcdefghijklmnopqrstuvwxyzé"
    left = {
        "".join(rng.choices(alphabet, k=rng.randint(1, 40))) for _ in range(400)
    } | {"abab"}
    right = {
        add_typos(rng, text, alphabet, rng.randint(0, 2)) + rng.choice(["", "s"])
        for text in sorted(left)
    }
    right.add("baba")
    trigrams = {
        text: {text[i : i + 3] for i in range(len(text) - 2)} for text in left | right
    }
    expected = {
        (a, b, similarity)
        for a, b in product(left, right)
        if trigrams[a]
        and (
            similarity := len(trigrams[a] & trigrams[b])
            / len(trigrams[a] | trigrams[b])
        )
        >= 0.7
    }
    dfs = (
        spark.createDataFrame([(text,) for text in [*side, None]], "text string")
        for side in (left, right)
    )
    actual = set(collect_sorted_rows(trigram_similarity_join(*dfs)))
    assert {pair for pair in expected if pair[2] == 1} <= actual <= expected
    borderline = {pair for pair in expected if pair[2] < 0.8}
    assert len(actual & borderline) >= 0.95 * len(borderline) > 50


@pytest.mark.parametrize("hot_values", [(), (1,), (1, 2)])
def test_history_creates_new_version_only_on_change(spark, hot_values):
    rows = [
        (1, 1, None),
        (1, 1, None),
        (1, 2, None),
        (1, 3, "b"),
        (1, 4, None),
        (1, 5, None),
    ]
    rows += [(2, 9, None), (3, 1, "z")]
    df = spark.createDataFrame(rows[::-1], "key int, time int, value string")
    assert collect_sorted_rows(
        build_version_history(df, HotKeys("key", hot_values), "time", ["value"])
    ) == [
        (1, 1, None, 1, 3, False),
        (1, 2, "b", 3, 4, False),
        (1, 3, None, 4, None, True),
        (2, 1, None, 9, None, True),
        (3, 1, "z", 1, None, True),
    ]
