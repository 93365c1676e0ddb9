"""Rank uploads for review by how far they deviate from their sender's baseline.

Each upload is summarized by a few signals. A sender's profile is the median and spread of each
signal, which are robust to outliers. Senders with few uploads are shrunk toward the global profile.
Uploads are split into folds, and each is scored against profiles fitted on the other folds only.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import is_sale
from tillbook.functions.names import sender
from tillbook.operators.joins import lookup_join
from tillbook.operators.ranks import with_position
from tillbook.operators.validation import validate
from tillbook.scratch import checkpoint

# Minimum spread per signal, so that a very consistent sender isn't flagged for minor deviations.
MIN_SPREAD = {
    "size": 0.25,
    "rejected_share": 0.05,
    "sell_share": 0.05,
    "product_mix": 0.2,
    "amount_level": 0.1,
    "price_deviation": 0.1,
}

# Weight of the global profile as a prior for each sender's profile, in uploads.
PRIOR_UPLOADS = 2

# Weight of the historical product mix as a prior for each sender's mix, in rows.
PRIOR_ROWS = 500

FOLDS = 5

# The interdecile range of a normal distribution, in standard deviations.
_INTERDECILE_Z_RANGE = 2.563


def _product_key(name_column: str) -> Column:
    """Hash name and category into a compact key that separates a product's sales and purchases."""
    return F.xxhash64(name_column, "category").alias("product")


def _fold() -> Column:
    return F.pmod(F.hash("upload_id"), FOLDS)


def _log_price() -> Column:
    return F.log(F.try_divide(F.col("amount_inc_tax").cast("double"), "quantity"))


def compute_upload_signals(
    upload_rows: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return one row per upload and `signal`, with its `value`.

    `size` is the log row count and `amount_level` is the mean log amount. `price_deviation` is the
    mean absolute difference from historical log unit prices. `product_mix` is the mean surprisal
    of the upload's products, given the sender's other uploads and the transaction history.
    """
    is_valid = F.isnull("reason")
    log_amount = F.log(F.abs("amount_inc_tax"))
    upload_products = checkpoint(
        validate(upload_rows)
        .groupBy("upload_id", sender(), _product_key("description"))
        .agg(
            F.count("*").alias("rows"),
            F.count("reason").alias("rejected"),
            F.count_if(is_sale()).alias("sales"),
            F.avg(F.when(is_valid, log_amount)).alias("log_amount"),
            F.avg(F.when(is_valid, _log_price())).alias("log_price"),
        )
    )
    history = transactions.groupBy(_product_key("name")).agg(
        F.count("*").alias("stored_rows"), F.avg(_log_price()).alias("usual_log_price")
    )
    sender_products = upload_products.groupBy("sender", "product").agg(
        F.sum("rows").alias("sent_rows")
    )
    historical_share = (F.coalesce("stored_rows", F.lit(0)) + 1) / (
        transactions.count() + 1
    )
    smoothed_count = F.col("sent_rows") - F.col("rows") + PRIOR_ROWS * historical_share

    def weighted_mean(value: Column) -> Column:
        weight = F.when(value.isNotNull(), F.col("rows"))
        return F.sum(value * weight) / F.sum(weight)

    upload_stats = (
        lookup_join(
            lookup_join(upload_products, history, ["product"], "left"),
            sender_products,
            ["sender", "product"],
        )
        .groupBy("upload_id", "sender")
        .agg(
            F.sum("rows").alias("row_count"),
            F.log(F.sum("rows")).alias("size"),
            (F.sum("rejected") / F.sum("rows")).alias("rejected_share"),
            (F.sum("sales") / F.sum("rows")).alias("sell_share"),
            weighted_mean(F.log(smoothed_count)).alias("log_familiarity"),
            weighted_mean(F.col("log_amount")).alias("amount_level"),
            weighted_mean(F.abs(F.col("log_price") - F.col("usual_log_price"))).alias(
                "price_deviation"
            ),
        )
    )
    sender_totals = upload_products.groupBy("sender").agg(
        F.sum("rows").alias("sender_rows")
    )
    smoothed_total = F.col("sender_rows") - F.col("row_count") + PRIOR_ROWS
    return checkpoint(
        lookup_join(upload_stats, sender_totals, ["sender"])
        .withColumn("product_mix", F.log(smoothed_total) - F.col("log_familiarity"))
        .unpivot(
            ["upload_id", "sender", "row_count"], list(MIN_SPREAD), "signal", "value"
        )
        .filter(F.isnotnull("value"))
    )


def build_sender_profiles(signals: DataFrame) -> DataFrame:
    """Compute the baseline (`usual`) and `spread` of each signal per sender and `fold`.

    Each fold's profile excludes that fold's uploads. A null sender marks the global profile.
    """
    other_folds = F.array_remove(F.lit(list(range(FOLDS))), _fold())
    signals = signals.withColumn("fold", F.explode(other_folds))
    p10, median, p90 = (
        F.percentile_approx("value", [0.1, 0.5, 0.9])[index] for index in range(3)
    )
    spread = (p90 - p10) / _INTERDECILE_Z_RANGE
    global_aggs = [median.alias("all_usual"), spread.alias("all_spread")]
    # Small enough to broadcast: one row per signal and fold.
    global_profiles = F.broadcast(signals.groupBy("signal", "fold").agg(*global_aggs))
    sender_profiles = signals.groupBy("sender", "signal", "fold").agg(
        median.alias("usual"),
        spread.alias("spread"),
        (F.count("*") - 1).alias("evidence"),
    )

    def shrink_to_global(column: str) -> Column:
        sender_weight = F.col("evidence") / (F.col("evidence") + PRIOR_UPLOADS)
        global_value = F.col(f"all_{column}")
        return F.coalesce(
            global_value + sender_weight * (F.col(column) - global_value), global_value
        )

    min_spreads = F.create_map(
        *(F.lit(item) for pair in MIN_SPREAD.items() for item in pair)
    )
    return checkpoint(
        sender_profiles.join(global_profiles, ["signal", "fold"])
        .unionByName(global_profiles, allowMissingColumns=True)
        .select(
            "sender",
            "signal",
            "fold",
            shrink_to_global("usual").alias("usual"),
            F.greatest(shrink_to_global("spread"), min_spreads[F.col("signal")]).alias(
                "spread"
            ),
        )
    )


def rank_uploads(signals: DataFrame, profiles: DataFrame) -> DataFrame:
    """Assign each upload an anomaly `score` and a `review_rank`, where 1 is the most anomalous.

    The score is the L2 norm of the deviations, each scaled by its spread. `main_signal` is the
    signal that deviates most, with its `observed` and `usual` values. Unknown senders fall back to
    the global profile, and uploads with no baseline score 0. Equal scores share a rank.
    """
    global_profiles = profiles.filter(F.isnull("sender")).select(
        "signal",
        "fold",
        F.col("usual").alias("all_usual"),
        F.col("spread").alias("all_spread"),
    )
    baseline = F.coalesce("usual", "all_usual")
    spread = F.coalesce("spread", "all_spread")
    # Averages over few rows are noisy, so down-weight them.
    row_count = F.col("row_count")
    confidence = F.when(F.col("signal") == "size", 1).otherwise(
        F.sqrt(row_count / (row_count + 10))
    )
    deviation = F.abs(F.col("value") - baseline) / spread * confidence
    signal_details = F.struct(
        deviation.alias("deviation"),
        F.col("signal").alias("main_signal"),
        F.col("value").alias("observed"),
        baseline.alias("usual"),
    )
    score = F.coalesce(F.sqrt(F.sum(deviation**2)), F.lit(0.0))
    scored_df = (
        lookup_join(
            signals.withColumn("fold", _fold()),
            profiles,
            ["sender", "signal", "fold"],
            "left",
        )
        .join(F.broadcast(global_profiles), ["signal", "fold"], "left")
        .groupBy("upload_id", "sender", "row_count")
        .agg(score.alias("score"), F.max(signal_details).alias("main"))
    )
    ordered_df = with_position(scored_df, [F.desc("score"), "upload_id"])
    ranks = ordered_df.groupBy("score").agg(
        (F.min("position") + 1).alias("review_rank")
    )
    return lookup_join(ordered_df, ranks, ["score"]).select(
        "upload_id",
        "sender",
        "row_count",
        "score",
        "review_rank",
        "main.main_signal",
        "main.observed",
        "main.usual",
    )
