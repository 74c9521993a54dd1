"""Regression model for the delay between a successful try and publication.

The model is linear in the log of the delay. It therefore predicts a typical delay that is robust
to the few outliers caused by outages and is never negative.
"""

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.clock import SECOND
from shelfwatch.models.cells import (
    normalised_origin,
    build_training_set,
    url_count_bucket,
    with_features,
)
from shelfwatch.operators.keyed import union_by_name

FEATURE_COLUMNS = ("origin", "urls")
USUAL_WAIT_SECONDS = 15


def extract_features(events: DataFrame) -> DataFrame:
    """Return the delay and feature columns for current events that were published after their try."""
    return events.where("is_created AND up_ts > ts_ns").select(
        "item_id",
        "ts_ns",
        F.expr(f"(up_ts - ts_ns) / {SECOND} AS actual_seconds"),
        normalised_origin().alias("origin"),
        url_count_bucket().alias("urls"),
    )


def train(delays: DataFrame, path: str) -> None:
    """Fit a ridge regression on the output of ``extract_features`` and save it to the new directory ``path``."""
    # Aggregate as decimals because, unlike doubles, their sum doesn't depend on row order.
    cells = delays.groupBy(*FEATURE_COLUMNS).agg(
        F.expr("double(avg(CAST(ln(actual_seconds) AS decimal(8, 5)))) AS label"),
        F.expr("double(count(*)) AS weight"),
    )
    # One pseudo-observation at the usual delay provides a fallback when there is no history.
    prior = delays.sparkSession.range(1, numPartitions=1).selectExpr(
        f"ln({USUAL_WAIT_SECONDS}) AS label", "1D AS weight"
    )
    estimator = LinearRegression(weightCol="weight", regParam=0.001, solver="l-bfgs")
    estimator.fit(
        build_training_set(union_by_name(cells, prior), FEATURE_COLUMNS)
    ).save(path)


def score(delays: DataFrame, path: str) -> DataFrame:
    """Score the output of ``extract_features`` with the saved model, producing ``predicted_seconds``."""
    scored = LinearRegressionModel.load(path).transform(
        with_features(delays, FEATURE_COLUMNS)
    )
    return scored.selectExpr(
        "item_id", "ts_ns", "actual_seconds", "exp(prediction) AS predicted_seconds"
    )
