"""Approximate aggregations using fixed-size sketches, built per task and merged by Spark."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import month_start
from tillbook.functions.money import from_cents, is_trade, to_cents

# 2**14 registers give a standard error of 0.8%.
HLL_LOG_REGISTERS = 14

# Rank error is below 0.15% of the group size, with 99% confidence.
KLL_SIZE = 2048

# Width of the count-min sketch. Also bounds the number of rows in the unpartitioned window sum.
COUNT_MIN_WIDTH = 8192

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_distinct_counts(transactions: DataFrame) -> DataFrame:
    """Count rows and estimate distinct ids and products, per `month` and in `total`.

    The total merges the monthly HyperLogLog sketches to avoid a second scan.
    """

    def build_sketch(column: str):
        # Hash the values first, because the sketch ignores empty strings.
        hashed = F.when(F.isnotnull(column), F.xxhash64(column))
        return F.hll_sketch_agg(hashed, HLL_LOG_REGISTERS)

    monthly = transactions.groupBy(month_start()).agg(
        F.lit("month").alias("grouping_level"),
        F.count("*").alias("row_count"),
        build_sketch("id").alias("ids"),
        build_sketch("name").alias("products"),
    )
    overall = monthly.agg(
        F.lit("total").alias("grouping_level"),
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        F.hll_union_agg("ids").alias("ids"),
        F.hll_union_agg("products").alias("products"),
    )
    return monthly.unionByName(overall, allowMissingColumns=True).select(
        "grouping_level",
        "month_start",
        "row_count",
        F.hll_sketch_estimate("ids").alias("approx_ids"),
        F.hll_sketch_estimate("products").alias("approx_products"),
    )


def estimate_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 amounts per product, separately for sales and purchases.

    Uses a KLL sketch over integer cents, so every estimate is an amount present in the data.
    """
    cents = to_cents(F.col("amount_inc_tax"))
    sketches = (
        transactions.filter(is_trade())
        .dropna(subset=["name", "amount_inc_tax"])
        .groupBy("name", "category")
        .agg(
            F.count("*").alias("row_count"),
            F.kll_sketch_agg_bigint(cents, KLL_SIZE).alias("sketch"),
        )
    )
    estimates = {
        name: from_cents(F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank)))
        for name, rank in QUANTILES.items()
    }
    return sketches.withColumns(estimates).drop("sketch")


def find_frequent_products(transactions: DataFrame, k: int = 200) -> DataFrame:
    """Find heavy hitters: products with at least 1/`k` of the transactions with a non-null name.

    The first pass builds a count-min sketch of depth one. A frequent name must hash to a bucket
    that also meets the threshold, and at most `k` buckets can. A second pass counts only the names
    in those buckets, which gives exact counts and shuffles little of the long tail.
    """
    bucket = F.pmod(F.xxhash64("name"), COUNT_MIN_WIDTH).alias("counter")
    names = transactions.filter(F.isnotnull("name")).select("name", bucket)
    is_frequent = F.col("count") * k >= F.col("named_rows")
    frequent_buckets = (
        names.groupBy("counter")
        .count()
        .withColumn("named_rows", F.sum("count").over(Window.partitionBy()))
        .filter(is_frequent)
        .drop("count")
    )
    return (
        names.join(F.broadcast(frequent_buckets), "counter")
        .groupBy("name", "named_rows")
        .count()
        .filter(is_frequent)
        .select("name", F.col("count").alias("approx_rows"), "named_rows")
    )
