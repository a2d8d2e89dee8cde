"""Predict which raw readings technicians will reject, so they can prioritize those for review."""

from datetime import datetime

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from stillwell.analytics.reviews import TIME_KEY, SENSOR_KEY
from stillwell.functions.numbers import NO_DATA, is_finite, median_of
from stillwell.functions.times import wall_clock
from stillwell.operators.joins import join_lookup
from stillwell.operators.slices import with_neighbors
from stillwell.storage.scratch import materialize

_NEIGHBOR_ROWS = 3


def predict_rejection_scores(
    pairs: DataFrame, learn_before: datetime, seed: int = 7
) -> DataFrame:
    """Train on reviewed readings before ``learn_before`` and score all later raw readings from 0 to 1.

    ``label`` is 1 for a rejected reading, 0 for any other reviewed one and null for an unreviewed one. Later labels
    are returned for evaluation but never used in training.

    Args:
        pairs: Raw and reviewed values, as returned by :func:`stillwell.analytics.reviews.paired_readings`.
    """
    label = (col("reviewed") == NO_DATA).cast("int").alias("label")
    raw = pairs.filter(col("raw") != NO_DATA).select(
        *SENSOR_KEY, *TIME_KEY, col("raw").alias("data_value"), label
    )
    features_df = _with_features(materialize(raw))
    is_past = col("local_date_time") < wall_clock(learn_before)
    train_df = features_df.filter(is_past & col("label").isNotNull())
    scoring_df = features_df.filter(~is_past)

    if train_df.select("label").distinct().count() < 2:
        return scoring_df.select(*raw.columns, lit(0.0).alias("score"))
    # Rejections are rare, so the bins must be fine enough to split off the most extreme 1% of a feature.
    forest = RandomForestClassifier(
        numTrees=12,
        maxDepth=6,
        maxBins=256,
        minInstancesPerNode=5,
        featureSubsetStrategy="0.6",
        seed=seed,
    )
    scored = forest.fit(train_df.select("label", "features")).transform(scoring_df)
    return scored.select(
        *raw.columns, vector_to_array(col("probability"))[1].alias("score")
    )


def _with_features(readings: DataFrame) -> DataFrame:
    """Add features for how much a reading deviates from or repeats its neighbors, relative to its sensor's averages.

    All features are dimensionless, so one model works for every variable.
    """
    df, window = with_neighbors(
        readings, SENSOR_KEY, TIME_KEY, "data_value", _NEIGHBOR_ROWS
    )
    value = col("data_value")
    # At the ends of a series, fill missing neighbors by mirroring those on the other side.
    padded = [
        coalesce(neighbor, mirror, value)
        for neighbor, mirror in zip(window, reversed(window), strict=True)
    ]
    neighbors = padded[:_NEIGHBOR_ROWS] + padded[_NEIGHBOR_ROWS + 1 :]
    stats = materialize(
        df.select(
            *readings.columns,
            F.abs(value - median_of(padded)).alias("jump"),
            F.abs(value - padded[_NEIGHBOR_ROWS - 1]).alias("step"),
            (greatest(*neighbors) - least(*neighbors)).alias("spread"),
            sum((neighbor == value).cast("double") for neighbor in neighbors).alias(
                "repeats"
            ),
        )
    )
    baselines = stats.groupBy(SENSOR_KEY).agg(
        avg("step").alias("usual_step"), avg("repeats").alias("usual_repeats")
    )
    features = array(
        _relative_magnitude("jump", "usual_step"),
        _relative_magnitude("jump", "spread"),
        col("repeats"),
        col("repeats") - col("usual_repeats"),
        col("usual_repeats"),
        (value == 0).cast("double"),
    )
    return join_lookup(stats, baselines, SENSOR_KEY).withColumn(
        "features", array_to_vector(features)
    )


def _relative_magnitude(value_col: str, reference_col: str) -> Column:
    """Return value / (value + reference), from 0 to 1, or 0 if the ratio is undefined."""
    ratio = try_divide(col(value_col), col(value_col) + col(reference_col))
    return when(is_finite(ratio), ratio).otherwise(0.0)
