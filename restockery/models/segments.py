"""Store segmentation by k-means clustering on category mix."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restockery.operators.frames import empty_dataframe, skew_join
from restockery.operators.ranking import with_running_totals
from restockery.schemas import DOUBLE, INT, LONG, TEXT, build_schema
from restockery.sources.tables import read_tables
from restockery.storage import materialize

_SEGMENT_SCHEMA = build_schema(store_id=TEXT, units=LONG, segment=INT, distance=DOUBLE)


def _sum_category_units(orders: DataFrame, products: DataFrame) -> DataFrame:
    return (
        orders.filter("store_id IS NOT NULL AND quantity > 0")
        .groupBy("sku_id", "store_id")
        .agg(F.sum("quantity").alias("units"))
        .join(products.filter("category IS NOT NULL"), "sku_id")
        .groupBy("store_id", "category")
        .agg(F.sum("units").alias("units"))
    )


def _build_store_profiles(category_units: DataFrame, num_categories: int) -> DataFrame:
    """Return each store's ``units`` and category shares, as an array (``mix``) and a sparse vector (``features``)."""
    category_index = with_running_totals(
        category_units.select("category").distinct(),
        [],
        [F.asc("category")],
        number=F.lit(1),
    )
    category_entries = F.sort_array(
        F.collect_list(F.struct((F.col("number") - 1).alias("dimension"), "units"))
    )
    stores = category_units.join(category_index, "category").groupBy("store_id")
    stores = stores.agg(F.sum("units").alias("units"), category_entries.alias("parts"))
    mix = F.expr(
        "transform(parts, part -> named_struct('dimension', part.dimension, 'share', part.units / units))"
    )
    # Spark has no SQL function to build a sparse vector, but from_json can parse its serialized form.
    vector_struct = f"named_struct('type', 0, 'size', {num_categories:d}, 'indices', mix.dimension, 'values', mix.share)"
    vector = F.from_json(
        F.expr(f"to_json(named_struct('vector', {vector_struct}))"),
        build_schema(vector=VectorUDT()),
    )
    return stores.select("store_id", "units", mix.alias("mix")).withColumn(
        "features", vector["vector"]
    )


def _with_centroid_distance(assignments: DataFrame) -> DataFrame:
    """Compute each store's Euclidean distance to its centroid, summing present and absent categories separately."""
    shares = assignments.select("store_id", "units", "segment", F.inline("mix"))
    share_sums = shares.groupBy("segment", "dimension").agg(F.sum("share").alias("sum"))
    centroids = share_sums.join(
        assignments.groupBy("segment").count(), "segment"
    ).withColumn("mean", F.expr("sum / count"))
    centroid_stats = F.struct(
        F.count("*").alias("categories"), F.expr("sum(mean * mean)").alias("squares")
    )
    stores = shares.join(centroids, ["segment", "dimension"]).groupBy(
        "store_id", "units", "segment"
    )
    stores = stores.agg(
        F.expr("sum((share - mean) * (share - mean))").alias("own"),
        centroid_stats.alias("held"),
    )
    absent_sum_squares = F.expr(
        "IF(held.categories = whole.categories, 0, greatest(whole.squares - held.squares, 0))"
    )
    return skew_join(
        stores,
        centroids.groupBy("segment").agg(centroid_stats.alias("whole")),
        "segment",
    ).select(
        "store_id",
        "units",
        "segment",
        F.sqrt(F.col("own") + absent_sum_squares).alias("distance"),
    )


def _fit_kmeans(
    profiles: DataFrame, num_segments: int, max_attempts: int
) -> KMeansModel:
    """Return the first fit that has no empty cluster and halves the total sum of squares, or else the best attempt."""
    stats = profiles.agg(
        Summarizer.metrics("variance", "count").summary(F.col("features"))
    ).first()[0]
    total_sum_squares = stats.variance.toArray().sum() * (stats["count"] - 1)
    # The block solver fails when there are fewer distinct profiles than segments.
    kmeans = KMeans(
        k=num_segments, initSteps=num_segments, maxIter=100, tol=1e-9, solver="row"
    )
    candidates = []
    for seed in range(max_attempts):
        model = kmeans.setSeed(seed).fit(profiles)
        non_empty_clusters = sum(size > 0 for size in model.summary.clusterSizes)
        cost = model.summary.trainingCost
        if cost < 1e-20 or (
            non_empty_clusters == num_segments and cost <= total_sum_squares / 2
        ):
            return model
        candidates.append((-non_empty_clusters, cost, seed, model))
    return min(candidates)[-1]


def segment_stores(
    orders: DataFrame, products: DataFrame, num_segments: int = 4, max_attempts: int = 5
) -> DataFrame:
    """Return each store's ``segment`` and the ``distance`` from its category shares to the segment centroid.

    Fewer segments are returned only if there are too few distinct profiles. Stores are weighted equally.
    """
    category_units = materialize(_sum_category_units(orders, products))
    num_categories = category_units.select("category").distinct().count()
    if not num_categories:
        return empty_dataframe(orders.sparkSession, _SEGMENT_SCHEMA)
    profiles = materialize(_build_store_profiles(category_units, num_categories))
    assignments = (
        _fit_kmeans(profiles, num_segments, max_attempts)
        .transform(profiles)
        .withColumnRenamed("prediction", "segment")
    )
    return _with_centroid_distance(materialize(assignments.drop("features")))


def store_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stores into four segments by category mix, for assortment and stock planning."""
    return segment_stores(*read_tables(spark, data_dir, "orders_raw", "products"))
