"""Exact level-wise mining of frequent pairs and triples on integer-encoded rows, without collecting baskets.

Itemsets from small baskets are enumerated and counted in a single pass and never materialized.

Enumerating pairs is quadratic in basket size, so each frequent item first defers the largest of its large
baskets, up to half the minimum support. All items order baskets the same way, so a pair's count drops by at most
that amount, and a frequent pair is still a candidate in the remaining rows. This is the prefix filter of Bayardo, Ma
and Srikant, "Scaling Up All Pairs Similarity Search", WWW 2007. A huge basket, such as one from a till that never
changes its order id, is deferred by all its items and only probed for candidate itemsets.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from restockery.operators.frames import skew_join, union_by_name
from restockery.operators.ranking import with_running_totals, top_n_per_group
from restockery.session import bounded_tasks, run_concurrently
from restockery.storage import materialize, estimate_source_bytes

# Itemset members, ordered from least to most frequent.
_PAIR_COLUMNS = ["first", "second"]
_TRIPLE_COLUMNS = [*_PAIR_COLUMNS, "third"]
_ITEMS_PER_TASK = 256
_SMALL_BASKET_THRESHOLD = 16


def _encode_baskets(
    lines: DataFrame, min_support: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return encoded rows (``basket`` id, ``size``, frequent item ``rank``), the frequent items and the basket count."""
    # The long basket keys are shuffled only once. Sorting them is much faster with a numeric hash as the leading key.
    deduplicated = lines.select("basket", "item").repartition("basket").distinct()
    basket_window = Window.partitionBy("hash", "basket")
    basket_items = materialize(
        deduplicated.withColumns(
            {"hash": F.hash("basket"), "row": F.monotonically_increasing_id()}
        )
        .withColumns(
            {
                "number": F.min("row").over(basket_window),
                "size": F.count("*").over(basket_window),
            }
        )
        .selectExpr("number AS basket", "size", "item", "row = number AS opens")
    )
    frequent_items = (
        basket_items.groupBy("item")
        .agg(F.count("*").alias("baskets"))
        .filter(F.col("baskets") >= min_support)
    )
    order_by = [F.asc("baskets"), F.asc("item")]
    basket_count, ranked_items = run_concurrently(
        lines.sparkSession,
        basket_items.filter("opens").count,
        lambda: materialize(
            with_running_totals(frequent_items, [], order_by, rank=F.lit(1))
        ),
    )
    encoded = basket_items.filter("size > 1").join(ranked_items, "item")
    return (
        materialize(encoded.select("basket", "size", "rank")),
        ranked_items,
        basket_count,
    )


def _small_basket_pairs(small_baskets: DataFrame) -> DataFrame:
    """Self-join (``basket``, ``rank``) rows to enumerate each basket's item pairs. Both sides reuse one shuffle."""
    return (
        small_baskets.toDF("basket", "first")
        .join(small_baskets.toDF("basket", "second"), "basket")
        .filter("first < second")
    )


def _basket_pairs(basket_items: DataFrame) -> DataFrame:
    """Enumerate the item pairs in each ``basket``, salting the join to spread large baskets across tasks."""
    num_salts = F.ceil(F.col("size") / _ITEMS_PER_TASK)
    salted = basket_items.select(
        "basket", F.col("rank").alias("first"), F.pmod("rank", num_salts).alias("salt")
    )
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    replicated = basket_items.select(
        "basket", F.col("rank").alias("second"), all_salts.alias("salt")
    )
    return (
        salted.join(replicated, ["basket", "salt"])
        .filter("first < second")
        .select("basket", *_PAIR_COLUMNS)
    )


def _filter_by_basket_member(
    itemsets: DataFrame, basket_items: DataFrame, member_column: str
) -> DataFrame:
    """Keep the rows of ``itemsets`` whose ``basket`` contains the item in ``member_column``."""
    return itemsets.join(
        basket_items.withColumnRenamed("rank", member_column),
        ["basket", member_column],
        "left_semi",
    )


def _frequent_pairs(
    small_baskets: DataFrame, large_baskets: DataFrame, min_support: int
) -> tuple[DataFrame, DataFrame]:
    """Return the frequent pairs with their support ``count``, and their occurrences in large baskets."""
    max_deferred = min_support // 2
    largest_baskets = top_n_per_group(
        large_baskets,
        ["rank"],
        [F.desc("size"), F.asc("basket")],
        max_deferred,
        "place",
    )
    deferred = materialize(largest_baskets.select("basket", "rank"))
    remaining = materialize(
        large_baskets.join(deferred, ["basket", "rank"], "left_anti")
    )
    partial_counts = (
        union_by_name([_small_basket_pairs(small_baskets), _basket_pairs(remaining)])
        .groupBy(*_PAIR_COLUMNS)
        .count()
    )
    candidate_counts = materialize(
        partial_counts.filter(F.col("count") >= min_support - max_deferred)
    )
    candidates = candidate_counts.select(*_PAIR_COLUMNS)
    deferred_by_first = _filter_by_basket_member(
        candidates.join(deferred.toDF("basket", "first"), "first"),
        large_baskets,
        "second",
    )
    deferred_by_second = _filter_by_basket_member(
        candidates.join(deferred.toDF("basket", "second"), "second"), remaining, "first"
    )
    deferred_pairs = materialize(union_by_name([deferred_by_first, deferred_by_second]))
    total_counts = (
        union_by_name(
            [candidate_counts, deferred_pairs.groupBy(*_PAIR_COLUMNS).count()]
        )
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("count").alias("count"))
    )
    pairs = materialize(total_counts.filter(F.col("count") >= min_support))
    return pairs, union_by_name([_basket_pairs(remaining), deferred_pairs]).join(
        pairs, _PAIR_COLUMNS, "left_semi"
    )


def _candidate_triples(pairs: DataFrame) -> DataFrame:
    """Return the triples whose three pairs are all frequent.

    Pairs are treated as edges directed from the less frequent item to the more frequent one. A best
    seller then only appears at the end of a path, so its many neighbours are never cross-joined.
    """
    edges = pairs.select(*_PAIR_COLUMNS)
    paths = edges.join(edges.toDF("second", "third"), "second")
    return paths.join(edges.toDF("first", "third"), ["first", "third"], "left_semi")


def _frequent_triples(
    pairs: DataFrame,
    large_basket_pairs: DataFrame,
    small_baskets: DataFrame,
    large_baskets: DataFrame,
    min_support: int,
) -> DataFrame:
    """Return the frequent triples with their support ``count``, searching only baskets that contain the two rarer items.

    Small baskets enumerate their remaining items as the third member; large baskets are only probed for candidates.
    """
    candidates = materialize(_candidate_triples(pairs))
    prefixes = materialize(candidates.select(*_PAIR_COLUMNS).distinct())
    candidate_items = materialize(
        candidates.select(F.explode(F.array(*_TRIPLE_COLUMNS)).alias("rank")).distinct()
    )
    basket_items = small_baskets.join(candidate_items, "rank", "left_semi").select(
        "basket", "rank"
    )
    prefix_matches = _small_basket_pairs(basket_items).join(
        prefixes, _PAIR_COLUMNS, "left_semi"
    )
    small_basket_triples = prefix_matches.join(
        basket_items.toDF("basket", "third"), "basket"
    ).filter("second < third")
    large_basket_triples = _filter_by_basket_member(
        skew_join(large_basket_pairs, candidates, _PAIR_COLUMNS), large_baskets, "third"
    )
    return materialize(
        union_by_name([small_basket_triples, large_basket_triples])
        .groupBy(*_TRIPLE_COLUMNS)
        .count()
        .filter(F.col("count") >= min_support)
    )


def find_frequent_itemsets(lines: DataFrame, min_support: int) -> DataFrame:
    """Find the itemsets of size two or three that occur in at least ``min_support`` baskets.

    ``lines`` has ``basket`` and ``item`` columns and may contain duplicates. The result has the items ``a``,
    ``b`` and ``c`` in ascending order (``c`` is null for pairs), plus ``basket_count`` and ``lift``.
    """
    with bounded_tasks(lines.sparkSession, estimate_source_bytes(lines)):
        basket_items, ranked_items, basket_count = _encode_baskets(lines, min_support)
        is_small = F.col("size") <= _SMALL_BASKET_THRESHOLD
        small_baskets = basket_items.filter(is_small).select("basket", "rank")
        large_baskets = materialize(basket_items.filter(~is_small))
        pairs, large_basket_pairs = _frequent_pairs(
            small_baskets, large_baskets, min_support
        )
        triples = _frequent_triples(
            pairs, large_basket_pairs, small_baskets, large_baskets, min_support
        )

    itemsets = union_by_name([pairs, triples]).withColumn(
        "rank", F.explode(F.array_compact(F.array(*_TRIPLE_COLUMNS)))
    )
    grouped_items = itemsets.join(ranked_items, "rank").groupBy(
        *_TRIPLE_COLUMNS, "count"
    )
    members = F.sort_array(F.collect_list("item"))
    expected_share = F.product(F.col("baskets") / basket_count)
    return grouped_items.agg(
        members.alias("members"), expected_share.alias("expected_share")
    ).select(
        *[F.get("members", index).alias(name) for index, name in enumerate("abc")],
        F.col("count").alias("basket_count"),
        (F.col("count") / basket_count / F.col("expected_share")).alias("lift"),
    )
