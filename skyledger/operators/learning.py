"""Models trained on the forecast history. Training is distributed, and every model has a small, fixed size."""

import math

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    cos,
    count,
    count_if,
    expr,
    lit,
    pmod,
    sin,
    stddev_pop,
)

from skyledger.functions.clock import DAY, epoch_seconds, seconds_between
from skyledger.functions.measures import clamp, exact_mean, is_in_valid_range, is_wet
from skyledger.operators.revisions import current_forecasts
from skyledger.operators.verification import HORIZON_DAYS, pop_bin
from skyledger.runtime import checkpoint

SEED = 7
CLIMATE_FEATURES = ("mean_temperature", "mean_humidity", "mean_wind_speed", "wet_share")
# Below this standard deviation a feature differs between locations by rounding error only.
MIN_STDDEV = 1e-9
# L2 penalties for the bias and each slope: the weight of the zero-correction prior, in examples.
BIAS_PENALTY, SLOPE_PENALTY = 0.1, 10.0
# Number of examples at which a segment's own rain frequency has the same weight as its bin's prior.
PRIOR_EXAMPLES = 50


def compute_climate_features(history: DataFrame) -> DataFrame:
    """Average each location's current forecasts, using only rows where all four measures are valid."""
    measures = ("temperature", "humidity", "wind_speed")
    valid_forecasts = current_forecasts(history, (*measures, "rain_3h")).filter(
        is_wet().isNotNull()
    )
    for name in measures:
        valid_forecasts = valid_forecasts.filter(is_in_valid_range(name))
    return valid_forecasts.groupBy("location_id").agg(
        *(exact_mean(col(name)).alias(f"mean_{name}") for name in measures),
        avg(is_wet().cast("int")).alias("wet_share"),
    )


def cluster_locations(features: DataFrame, num_clusters: int) -> DataFrame:
    """Add a `cluster` from k-means over the climate features, each scaled by its standard deviation."""
    features = checkpoint(features)
    stddevs = features.select([stddev_pop(name) for name in CLIMATE_FEATURES]).first()
    scaled = [
        col(name) / stddev
        for name, stddev in zip(CLIMATE_FEATURES, stddevs)
        if stddev is not None and stddev > MIN_STDDEV
    ]
    if not scaled:
        return features.withColumn("cluster", lit(0))
    vectors = features.withColumn("features", array_to_vector(array(scaled)))
    model = KMeans(
        k=num_clusters, seed=SEED, maxIter=100, tol=0.01, predictionCol="cluster"
    ).fit(vectors)
    return model.transform(vectors).drop("features")


def correct_temperatures(training: DataFrame, examples: DataFrame) -> DataFrame:
    """Add `predicted` to `examples`: the forecast temperature plus a ridge regression correction.

    The normal equations are aggregated in Spark. Regularization keeps them solvable for any
    training set size, and an empty training set gives a zero correction.
    """
    features = [lit(1.0), *_correction_features()]
    columns = [*features, col("final_temperature") - col("temperature")]
    upper_indices = np.triu_indices(len(columns))
    product_sums = (f"coalesce(sum(x{i} * x{j}), 0)" for i, j in zip(*upper_indices))
    training_matrix = training.select(
        [column.alias(f"x{index}") for index, column in enumerate(columns)]
    )
    gram_matrix = np.zeros((len(columns), len(columns)))
    gram_matrix[upper_indices] = gram_matrix.T[upper_indices] = (
        training_matrix.selectExpr(*product_sums).first()
    )
    penalties = np.diag([BIAS_PENALTY] + [SLOPE_PENALTY] * (len(features) - 1))
    weights = np.linalg.solve(
        gram_matrix[:-1, :-1] + penalties, gram_matrix[:-1, -1]
    ).tolist()
    correction = sum(weight * feature for weight, feature in zip(weights, features))
    return examples.withColumn("predicted", col("temperature") + correction)


def _correction_features() -> list[Column]:
    """Build features: a step per lead day, linear lead time, and a diurnal cycle with lead interactions."""
    lead = clamp(seconds_between("retrieval_time", "dates") / DAY, 0, HORIZON_DAYS + 1)
    angle = pmod(epoch_seconds("dates"), DAY) * (math.tau / DAY)
    steps = [(lead >= day).cast("double") for day in range(1, HORIZON_DAYS + 1)]
    return [*steps, lead, sin(angle), cos(angle), lead * sin(angle), lead * cos(angle)]


def calibrate_rain(training: DataFrame, examples: DataFrame) -> DataFrame:
    """Add a calibrated `probability` to `examples`: their segment's smoothed rain frequency in `training`.

    A segment is defined by the `pop` bin (one of ten), the lead day and whether the revision itself
    forecasts rain. Sparse segments shrink towards their bin's frequency, and sparse bins towards the
    raw `pop`. There are at most 100 segments, which bounds the size of both broadcasts.
    """
    segment_columns = {
        "pop_bin": pop_bin(),
        "lead": clamp(col("lead_day"), 0, HORIZON_DAYS),
        "says_rain": coalesce(is_wet(), lit(False)),
    }
    segment_counts = (
        training.withColumns(segment_columns)
        .groupBy(*segment_columns)
        .agg(count_if("wet").alias("wet_count"), count("*").alias("count"))
    )
    bin_counts = segment_counts.groupBy("pop_bin").agg(
        F.sum("wet_count").alias("tenth_wet_count"), F.sum("count").alias("tenth_count")
    )
    prior = expr("coalesce((tenth_wet_count + pop) / (tenth_count + 1), pop)")
    smoothed = (col("wet_count") + prior * PRIOR_EXAMPLES) / (
        col("count") + PRIOR_EXAMPLES
    )
    return (
        examples.withColumns(segment_columns)
        .join(broadcast(bin_counts), "pop_bin", "left")
        .join(broadcast(segment_counts), list(segment_columns), "left")
        .select(*examples.columns, coalesce(smoothed, prior).alias("probability"))
    )
