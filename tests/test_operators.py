"""Tests comparing the distributed algorithms with naive reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations
from math import prod

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from restockery.operators import itemsets
from restockery.operators.components import connected_components
from restockery.operators.itemsets import find_frequent_itemsets
from restockery.operators.ranking import with_running_totals
from restockery.storage import materialize
from tests.support import to_multiset, collect_rows, settings


@pytest.mark.parametrize("group", [[], ["team"]])
def test_running_totals_accumulate_across_partitions(spark, group):
    df = spark.range(2000).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 5 WHEN id % 3 = 1 THEN id % 11 END AS team",
        "id % 7 - 2 AS units",
    )
    order_by = [F.desc("units"), F.asc("id")]
    with settings(spark, adaptive__coalescePartitions__enabled="false"):
        actual = collect_rows(
            with_running_totals(
                df, group, order_by, number=F.lit(1), so_far=F.col("units")
            )
        )
    window = Window.partitionBy(*group).orderBy(*order_by)
    assert actual == collect_rows(
        df.select("*", F.row_number().over(window), F.sum("units").over(window))
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    path_nodes = rng.sample(range(150), 150)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *[(node, node + 1) for node in range(200, 260)],
        *[(399, node) for node in range(300, 399)],
        *[(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(120)],
        (900, 900),
    ]
    labels = {node: node for edge in edges for node in edge}
    while unconverged_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for left, right in unconverged_edges:
            labels[left] = labels[right] = min(labels[left], labels[right])
    components_df = connected_components(
        spark.createDataFrame(edges, "one int, other int")
    )
    assert collect_rows(components_df) == to_multiset(
        *[
            (node, component_id)
            for node, component_id in labels.items()
            if node != component_id
        ]
    )


@pytest.mark.parametrize(
    ("min_baskets", "items_per_task"), [(1, 256), (3, 2), (8, 256)]
)
def test_frequent_itemsets_are_exact_regardless_of_partitioning(
    spark, monkeypatch, min_baskets, items_per_task
):
    monkeypatch.setattr(itemsets, "_ITEMS_PER_TASK", items_per_task)
    rng = random.Random(4)
    items = [f"I{index:02d}" for index in range(40)]
    weights = [1 / (rank + 1) for rank in rng.sample(range(40), 40)]
    sizes = [rng.choice([1, 2, 3, 4, 5, 6] * 5 + [15, 60]) for _ in range(250)]
    lines = [
        (basket, item)
        for basket, size in enumerate(sizes)
        for item in rng.choices(items, weights, k=size)
    ]

    baskets = defaultdict(set)
    for basket, item in lines:
        baskets[basket].add(item)
    support_counts = Counter(
        itemset
        for basket_items in baskets.values()
        for k in (1, 2, 3)
        for itemset in combinations(sorted(basket_items), k)
    )
    expected = {
        itemset: count
        for itemset, count in support_counts.items()
        if len(itemset) > 1 and count >= min_baskets
    }

    rows = find_frequent_itemsets(
        spark.createDataFrame(lines, "basket int, item string"), min_baskets
    ).collect()
    rows_by_itemset = {tuple(filter(None, row[:3])): row for row in rows}
    assert (
        len(rows) == len(rows_by_itemset)
        and {itemset: row.basket_count for itemset, row in rows_by_itemset.items()}
        == expected
    )
    for itemset, row in rows_by_itemset.items():
        item_supports = [support_counts[(item,)] / len(baskets) for item in itemset]
        assert row.lift == pytest.approx(
            row.basket_count / len(baskets) / prod(item_supports)
        )


def test_frequent_itemsets_avoid_basket_arrays_and_pair_explosion(spark, monkeypatch):
    materialize_calls = []
    monkeypatch.setattr(
        itemsets,
        "materialize",
        lambda df: materialize_calls.append((df, materialize(df)))
        or materialize_calls[-1][1],
    )
    two_item_basket_rows = [
        (basket, 2 * (basket // 3) + offset)
        for basket in range(3000)
        for offset in (0, 1)
    ]
    lines_df = spark.createDataFrame(
        two_item_basket_rows + [(-1, item) for item in range(2500)],
        "basket int, item int",
    )
    with settings(spark, autoBroadcastJoinThreshold="-1"):
        actual = collect_rows(
            find_frequent_itemsets(lines_df, 4), "a", "b", "c", "basket_count"
        )
    assert actual == to_multiset(
        *[(item, item + 1, None, 4) for item in range(0, 2000, 2)]
    )
    assert (
        max(materialized_df.count() for _, materialized_df in materialize_calls)
        <= lines_df.count()
    )
    assert not any(
        "collect_" in df._jdf.queryExecution().toString() for df, _ in materialize_calls
    )
