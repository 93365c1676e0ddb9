"""Cluster products by their weekday sales distribution using k-means."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import is_sale
from tillbook.scratch import checkpoint

_WEEKDAYS = range(7)

# K-means initialization depends on partitioning and row order, so both are fixed for reproducibility.
_PARTITIONS = 32
_SEEDS = range(20)


def build_weekday_profiles(transactions: DataFrame, min_sales: int = 20) -> DataFrame:
    """Compute the share of sales per weekday (Monday first) for products with at least `min_sales`."""
    weekday = F.weekday("transaction_date")
    sales_count = F.count("*")
    profile = F.array(*(F.count_if(weekday == day) / sales_count for day in _WEEKDAYS))
    return (
        transactions.filter(is_sale())
        .dropna(subset=["name", "transaction_date"])
        .groupBy("name")
        .agg(sales_count.alias("sell_rows"), profile.alias("profile"))
        .filter(F.col("sell_rows") >= min_sales)
    )


def segment_products(
    transactions: DataFrame, num_segments: int = 4, min_sales: int = 20
) -> DataFrame:
    """Assign each product a `segment` and compute its `distance` from the segment centroid."""
    products = checkpoint(build_weekday_profiles(transactions, min_sales))
    model = _fit(products, num_segments)
    if model:
        assignments = model.transform(
            products.withColumn("features", array_to_vector("profile"))
        )
    else:
        assignments = products.withColumn("segment", F.lit(0))

    profile = F.col("profile")
    centroid = F.array(*(F.avg(profile[day]) for day in _WEEKDAYS))
    # Small enough to broadcast: one row per segment.
    centroids = F.broadcast(assignments.groupBy("segment").agg(centroid.alias("mean")))
    distance = F.sqrt(
        sum((profile[day] - F.col("mean")[day]) ** 2 for day in _WEEKDAYS)
    )
    return assignments.join(centroids, "segment").select(
        "name", "sell_rows", "segment", distance.alias("distance")
    )


def _fit(products: DataFrame, num_segments: int) -> KMeansModel | None:
    """Fit k-means with k capped at the number of distinct profiles. Return None if k is below 2."""
    num_segments = products.select("profile").distinct().limit(num_segments).count()
    if num_segments < 2:
        return None
    training_df = checkpoint(
        products.groupBy("profile")
        .agg(F.count("*").alias("products"))
        .repartition(_PARTITIONS, "profile")
        .sortWithinPartitions("profile")
        .select(array_to_vector("profile").alias("features"), "products")
    )
    kmeans = KMeans(
        k=num_segments, weightCol="products", predictionCol="segment", maxIter=100
    )
    for seed in _SEEDS:
        model = kmeans.setSeed(seed).fit(training_df)
        if sum(map(bool, model.summary.clusterSizes)) == num_segments:
            return model
    raise RuntimeError(
        f"k-means left a segment empty from each of {len(_SEEDS)} starts"
    )
