"""Helpers for fitting linear models on pre-aggregated categorical features.

A *cell* is one combination of feature values. For these models, replacing a cell's events with
their count and mean does not change the fit. Every feature has a low, fixed cardinality, so one
distributed aggregation reduces any number of events to a small table, and the optimiser's
iterations never rescan the events.
"""

from collections.abc import Sequence

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.market import ORIGINS
from shelfwatch.runtime import checkpoint

_NUM_FEATURES = 1024


def normalised_origin() -> Column:
    """Return the event's origin, mapping unknown values to ``other``."""
    return F.when(F.col("origin").isin(*ORIGINS), F.col("origin")).otherwise("other")


def url_count_bucket() -> Column:
    """Bucket the event's media URL count: exact up to 5, then one bucket for 6 to 20 and one above 20."""
    return F.expr("least(size(url_by_media), 6) + int(size(url_by_media) > 20)")


def with_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Add the hashed one-hot vector ``features``. Values unseen in training have no weight."""
    hasher = FeatureHasher(
        numFeatures=_NUM_FEATURES,
        inputCols=list(feature_cols),
        categoricalCols=list(feature_cols),
        outputCol="features",
    )
    return hasher.transform(df)


def build_training_set(cells: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Add features to the cells, sorted in one partition so that floating-point sums are reproducible."""
    return checkpoint(
        with_features(
            cells.repartition(1).sortWithinPartitions(*cells.columns), feature_cols
        )
    )
