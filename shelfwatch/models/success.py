"""Classifier for the probability that a try is published, using only features known at upload time."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.urls import extract_host, url_of
from shelfwatch.models.cells import (
    normalised_origin,
    build_training_set,
    url_count_bucket,
    with_features,
)
from shelfwatch.operators.keyed import union_by_name
from shelfwatch.operators.retries import with_item_history
from shelfwatch.operators.running import running_streak

FEATURE_COLUMNS = ("failures", "origin", "urls", "host")

# Longer failure streaks share one category. With 4 origins and 8 URL buckets there are at most 26,624 cells.
_MAX_FAILURE_STREAK = 12
_HOST_BUCKETS = 64


def with_traits(events: DataFrame) -> DataFrame:
    """Return the feature columns for each current event. History features use only the item's earlier tries."""
    hosts = F.transform(
        F.map_keys("url_by_media"), lambda key: extract_host(url_of(key))
    )
    features = events.select(
        "item_id",
        "ts_ns",
        "is_created",
        normalised_origin().alias("origin"),
        url_count_bucket().alias("urls"),
        F.pmod(F.xxhash64(F.array_min(hosts)), F.lit(_HOST_BUCKETS)).alias("host"),
    )
    history = with_item_history(
        features, "ts_ns", failures=running_streak(~F.col("is_created"))
    )
    return history.withColumn(
        "failures", F.least("failures", F.lit(_MAX_FAILURE_STREAK))
    )


def train(tries: DataFrame, path: str) -> None:
    """Fit a logistic regression on the output of ``with_traits`` and save it to the new directory ``path``."""
    cells = tries.groupBy(*FEATURE_COLUMNS, F.expr("double(is_created) AS label")).agg(
        F.expr("double(count(*)) AS weight")
    )
    # A pseudo-count of 0.5 per class keeps the odds finite when history is empty or has only one class.
    prior = tries.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS label", "0.5D AS weight"
    )
    estimator = LogisticRegression(weightCol="weight", regParam=0.01, tol=1e-4)
    estimator.fit(
        build_training_set(union_by_name(cells, prior), FEATURE_COLUMNS)
    ).save(path)


def score(tries: DataFrame, path: str) -> DataFrame:
    """Score the output of ``with_traits`` with the saved model, producing the ``probability`` of publication."""
    scored = LogisticRegressionModel.load(path).transform(
        with_features(tries, FEATURE_COLUMNS)
    )
    return scored.select(
        "item_id",
        "ts_ns",
        "is_created",
        vector_to_array("probability")[1].alias("probability"),
    )
