"""Build connected components of verified links from LSH buckets, without an all-pairs comparison per bucket.

The members of a bucket are first verified against one pivot, which resolves a cluster of near duplicates in linear
time. These scores also bound the pairwise similarity between members. Only cross-component pairs that the bounds
cannot prune are verified as well, so no link that would merge two components is missed.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restockery.llm.runtime import map_batches, stored
from restockery.llm.weighted_sampling import weighted_intersection
from restockery.operators.components import connected_components
from restockery.operators.frames import skew_join
from restockery.session import default_settings

# A text's total weight, the weight of its shingles that occur in other texts, and those shingles as a sparse vector.
VECTOR_SCHEMA = "doc_id long, weight double, shared double, buckets array<long>, shingles binary, weights binary"
ROUNDING_TOLERANCE = 1e-9

# Another pivot round is only worth the extra Spark jobs while there are more than this many unresolved pairs
# per unresolved member, and the previous round at least halved the number of pairs.
_PAIRS_PER_MEMBER = 32
_MEMBERS_PER_SALT = 256
_TEXTS_PER_TASK = 10_000
# Keep batches small: each pair carries two vectors, and an executor holds several off-heap copies of every batch.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
_PARITY_BITS = 1024
_LAYER_SCHEMA = "struct<low: double, high: double, parities: array<long>>"


def _parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """Return a bitmap with one bit per hash range, set if the range contains an odd number of shingles.

    The Hamming distance is a lower bound on differing shingles: the bitmap filter of Sandes, Teodoro and Melo, 2020.
    """
    bit_indices = (shingles // np.uint64(2**64 // _PARITY_BITS)).astype(np.int64)
    return np.packbits(np.bincount(bit_indices, minlength=_PARITY_BITS) & 1).view(
        np.int64
    )


def _build_weight_layers(shingles: np.ndarray, weights: np.ndarray) -> list[tuple]:
    """Return two intervals that contain no weights, each with the ``_parity_bitmap`` of the shingles above it.

    The first runs from zero to the minimum weight. The second is the gap that maximizes its width times the
    number of shingles above it, such as the gap between a text's original shingles and its edits.
    """
    sorted_weights = np.sort(np.append(weights, weights.max()))
    gap_index = np.argmax(np.diff(sorted_weights) * np.arange(len(weights))[::-1])
    gaps = (0, sorted_weights[0]), (
        sorted_weights[gap_index],
        sorted_weights[gap_index + 1],
    )
    return [
        (float(low), float(high), _parity_bitmap(shingles[weights > low]))
        for low, high in gaps
    ]


def _difference_lower_bound(left: Column, right: Column) -> Column:
    """Return a lower bound on the weighted difference of two texts, within the interval where their layers overlap."""
    word_indices = range(_PARITY_BITS // 64)
    hamming = sum(
        F.bit_count(F.get(left["parities"], i).bitwiseXOR(F.get(right["parities"], i)))
        for i in word_indices
    )
    return hamming * F.greatest(
        F.least(left["high"], right["high"]) - F.greatest(left["low"], right["low"]),
        F.lit(0),
    )


class SimilarityLinker:
    """Links ``VECTOR_SCHEMA`` rows that share a bucket and have a weighted Jaccard of at least ``threshold``."""

    def __init__(self, vectors: DataFrame, threshold: float):
        # Only a small part of the corpus is a candidate, so these steps need fewer tasks than a full-corpus shuffle.
        parallelism = vectors.sparkSession.sparkContext.defaultParallelism
        self.tasks = max(parallelism, vectors.count() // _TEXTS_PER_TASK)
        self.vectors, self.threshold = vectors, threshold
        # Minimum intersection required for a link, as a fraction of the pair's combined weight.
        self.least_common = threshold / (1 + threshold) - ROUNDING_TOLERANCE
        # A text's shared weight in excess of that minimum. Two texts can only be linked if their slack sums to >= 0.
        self.slack = F.col("shared") - F.col("weight") * 2 * self.least_common
        # By the triangle inequality on Jaccard distance, linked texts differ by at most this in similarity to a third.
        self.reach = 1 - threshold + ROUNDING_TOLERANCE

    def components(self, initial_components: DataFrame | None = None) -> DataFrame:
        """Map each linked ``node`` to the smallest id in its ``component``. That id has no row of its own.

        New links are merged into ``initial_components``, which has the same format.
        """
        members = self.vectors.withColumn("bucket", F.explode("buckets"))
        components = initial_components
        n_pairs = np.inf
        while True:
            pivot_scores = self._against_pivots(
                members.select("bucket", "doc_id", "weight", "shared")
            )
            components = self._merged(pivot_scores, components)
            members = self._unsettled(pivot_scores, components)
            prev_n_pairs = n_pairs
            n_members, n_pairs = members.agg(F.count("*"), F.sum("outsiders")).first()
            if not n_members:
                return components
            if not _PAIRS_PER_MEMBER * n_members < n_pairs <= prev_n_pairs / 2:
                return self._merged(
                    self._verified(self._open_pairs(members)), components
                )

    def _store(self, df: DataFrame) -> DataFrame:
        with default_settings(df.sparkSession, _SMALL_BATCH_CONF):
            return stored(df.coalesce(self.tasks))

    def _merged(
        self, scored_pairs: DataFrame, components: DataFrame | None
    ) -> DataFrame:
        edges = scored_pairs.filter(F.col("similarity") >= self.threshold).select(
            "doc_id", "other"
        )
        return connected_components(
            edges if components is None else edges.union(components), self._store
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Compute the ``common`` weight and exact ``similarity`` of each distinct (``doc_id``, ``other``) pair.

        ``lower`` and ``upper`` hold the output of ``_build_weight_layers`` for the shared shingles of ``doc_id``.
        """

        def score_pairs(batches):
            for batch in batches:
                overlap, layers = np.empty(len(batch)), []
                for i, payloads in enumerate(
                    zip(*batch.select(vector_columns).columns)
                ):
                    arrays = map(
                        np.frombuffer,
                        (blob.as_buffer() for blob in payloads),
                        [np.uint64, np.float32] * 2,
                    )
                    shingles, weights, *other_vector = arrays
                    overlap[i] = weighted_intersection(shingles, weights, *other_vector)
                    layers.append(_build_weight_layers(shingles, weights))
                total_weight = (
                    batch["weight"].to_numpy() + batch["other_weight"].to_numpy()
                )
                yield [
                    batch["doc_id"],
                    batch["other"],
                    overlap,
                    overlap / (total_weight - overlap),
                    *map(list, zip(*layers)),
                ]

        vector_columns = ["shingles", "weights", "other_shingles", "other_weights"]
        doc_vectors = self.vectors.select("doc_id", "weight", "shingles", "weights")
        other_vectors = doc_vectors.toDF(
            "other", "other_weight", "other_shingles", "other_weights"
        )
        joined = (
            pairs.select("doc_id", "other")
            .distinct()
            .join(other_vectors, "other")
            .join(doc_vectors, "doc_id")
        )
        schema = f"doc_id long, other long, common double, similarity double, lower {_LAYER_SCHEMA}, upper {_LAYER_SCHEMA}"
        return map_batches(joined.coalesce(self.tasks), score_pairs, schema)

    def _against_pivots(self, members: DataFrame) -> DataFrame:
        """Verify members against their bucket's pivot (``other``), the member with the highest shared weight ratio."""
        pivot_priority = F.struct(
            F.col("shared") / F.col("weight"), F.bitwise_not("doc_id")
        )
        pivots = members.groupBy("bucket").agg(
            F.max_by("doc_id", pivot_priority).alias("other"),
            F.max(self.slack).alias("most_slack"),
        )
        candidates = skew_join(members, pivots, "bucket").filter("doc_id <> other")
        candidates = self._store(
            candidates.filter(self.slack + F.col("most_slack") >= 0).drop("most_slack")
        )
        return self._store(
            candidates.join(self._verified(candidates), ["doc_id", "other"])
        )

    def _unsettled(self, pivot_scores: DataFrame, components: DataFrame) -> DataFrame:
        """Return the members that could still be linked to another component in their bucket.

        Each row includes its ``component`` and its bucket's ``size``, largest component (``main``) and number of
        members outside that component (``outsiders``).
        """
        labelled = pivot_scores.join(
            components, F.col("doc_id") == F.col("node"), "left"
        )
        labelled = labelled.withColumn("component", F.coalesce("component", "doc_id"))
        component_stats = labelled.groupBy("bucket", "component").agg(
            F.count("*").alias("size"),
            F.max(self.slack).alias("slack"),
            F.max(
                F.when(F.col("similarity") < self.threshold, F.col("similarity"))
            ).alias("nearest_miss"),
        )
        bucket_stats = component_stats.groupBy("bucket").agg(
            F.max_by("component", F.struct("size", "component")).alias("main"),
            F.sum("size").alias("size"),
            (F.sum("size") - F.max("size")).alias("outsiders"),
            F.max("slack").alias("most_slack"),
            F.max("nearest_miss").alias("nearest_miss"),
        )
        candidates = skew_join(labelled, bucket_stats.filter("outsiders > 0"), "bucket")
        within_triangle_bound = (
            F.col("similarity") - F.col("nearest_miss") <= self.reach
        )
        return self._store(
            candidates.filter(
                within_triangle_bound & (self.slack + F.col("most_slack") >= 0)
            )
        )

    def _open_pairs(self, members: DataFrame) -> DataFrame:
        """Return the cross-component pairs in each bucket that the bounds cannot prune. Large buckets are salted."""
        n_salts = F.ceil(F.col("size") / _MEMBERS_PER_SALT)
        outsiders = members.filter("component <> main").withColumn(
            "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        partners = members.withColumn("salt", F.pmod(F.xxhash64("doc_id"), n_salts))

        def get_column_pair(name: str) -> tuple[Column, Column]:
            return F.col(f"outsider.{name}"), F.col(f"partner.{name}")

        ids, components, pivot_similarity = map(
            get_column_pair, ["doc_id", "component", "similarity"]
        )
        weights, shared, pivot_overlap = map(
            get_column_pair, ["weight", "shared", "common"]
        )
        # Bound the intersection in two parts: the overlap with the pivot, and the shared weight outside the pivot.
        max_overlap = F.least(*pivot_overlap) + F.least(
            shared[0] - pivot_overlap[0], shared[1] - pivot_overlap[1]
        )
        min_diff = _difference_lower_bound(
            *get_column_pair("lower")
        ) + _difference_lower_bound(*get_column_pair("upper"))
        required_overlap = (weights[0] + weights[1]) * self.least_common
        is_candidate = (
            ((components[1] == F.col("partner.main")) | (components[0] < components[1]))
            & (F.abs(pivot_similarity[0] - pivot_similarity[1]) <= self.reach)
            & (max_overlap >= required_overlap)
            & (shared[0] + shared[1] - min_diff >= 2 * required_overlap)
        )
        pairs = (
            outsiders.alias("outsider")
            .join(partners.alias("partner"), ["bucket", "salt"])
            .filter(is_candidate)
        )
        return pairs.select(
            F.greatest(*ids).alias("doc_id"), F.least(*ids).alias("other")
        )
