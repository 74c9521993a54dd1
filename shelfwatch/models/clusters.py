"""K-means clustering of sellers by upload behaviour."""

from math import ceil

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions import moments
from shelfwatch.functions.market import API_ORIGIN
from shelfwatch.runtime import checkpoint

_FEATURE_EXPRS = ("ln(tries)", "created_share", "api_share", "media_share")
_SELLERS_PER_PARTITION = 250_000
_SEEDS = range(17, 21)


def build_seller_profiles(events: DataFrame) -> DataFrame:
    """Compute each seller's try count and the shares of tries that were created, sent by API or had media."""
    return events.groupBy("company_id").agg(
        F.expr("count(*) AS tries"),
        F.expr("count_if(is_created) / count(*) AS created_share"),
        F.expr(f"count_if(origin = '{API_ORIGIN}') / count(*) AS api_share"),
        F.expr("count_if(size(url_by_media) > 0) / count(*) AS media_share"),
    )


def with_clusters(profiles: DataFrame, k: int = 4) -> DataFrame:
    """Add ``cluster_no`` to the output of ``build_seller_profiles`` using k-means on standardised features.

    Identical profiles are merged into one weighted point. Points are partitioned and sorted
    by value, so the seeded fit doesn't depend on the input's partitioning or order.
    """
    profiles = checkpoint(profiles)
    num_sellers, point = _standardise_features(profiles)
    if point is None:
        return profiles.withColumn("cluster_no", F.lit(0))
    points = checkpoint(
        profiles.groupBy(point.alias("point"))
        .count()
        .repartition(ceil(num_sellers / _SELLERS_PER_PARTITION), "point")
        .sortWithinPartitions("point")
        .withColumn("features", array_to_vector("point"))
    )
    # Retry on empty clusters, which come from poor initialisation or from fewer than k distinct points.
    for seed in _SEEDS:
        model = KMeans(
            k=k, seed=seed, weightCol="count", predictionCol="cluster_no", tol=0.01
        ).fit(points)
        if all(model.summary.clusterSizes):
            break
    return model.transform(
        profiles.withColumn("features", array_to_vector(point))
    ).drop("features")


def _standardise_features(profiles: DataFrame) -> tuple[int, Column | None]:
    """Return the seller count and an array column of features scaled to zero mean and unit variance.

    The column is None if no feature varies. Features are converted to fixed-point integers
    (scaled by 1e9), so that their sums are exact in any order.
    """
    fixed_point_exprs = [f"bigint({feature} * 1e9)" for feature in _FEATURE_EXPRS]
    num_sellers, *stats = profiles.selectExpr(
        "count(*)", *map(_mean_and_stddev, fixed_point_exprs)
    ).first()
    if not any(stddev for _, stddev in stats):
        return num_sellers, None
    scaled = (
        (F.expr(expr) - mean) / stddev if stddev else F.lit(0.0)
        for expr, (mean, stddev) in zip(fixed_point_exprs, stats, strict=True)
    )
    return num_sellers, F.array(*scaled)


def _mean_and_stddev(value: str) -> str:
    total = f"sum({moments.to_decimal(value)})"
    sum_squares = f"sum({moments.exact_square(value)})"
    return f"array({moments.mean('count(*)', total)}, {moments.stddev('count(*)', total, sum_squares)})"
