"""Machine learning jobs based on the forecast history.

The two predictive models train on older slots and are applied to the `test_days` days before `day`.
Those slots are final, so each prediction is returned with its label.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from skyledger import defaults
from skyledger.operators import anomalies, learning, verification
from skyledger.operators.slot_times import filter_before_day, filter_from_day
from skyledger.runtime import checkpoint
from skyledger.schemas import REVISION_KEY
from skyledger.sources.tables import InputTables


def location_weather_clusters(
    spark: SparkSession, data_dir: str, *, clusters: int = 8
) -> DataFrame:
    """Cluster locations by mean temperature, humidity, wind speed and fraction of slots with rain."""
    return learning.cluster_locations(
        learning.compute_climate_features(InputTables(spark, data_dir).history_by_slot),
        clusters,
    )


def temperature_correction_model(
    spark: SparkSession, data_dir: str, *, day: date | None = None, test_days: int = 2
) -> DataFrame:
    """Train and apply a model that corrects early temperature forecasts toward the slot's final revision."""
    day = day or defaults.get_run_date()
    examples = verification.build_temperature_examples(
        filter_before_day(InputTables(spark, data_dir).history_by_slot, day)
    )
    predictions = learning.correct_temperatures(
        *_split_train_test(examples, day - timedelta(test_days))
    )
    return predictions.select(
        *REVISION_KEY, "temperature", "final_temperature", "predicted"
    )


def rain_probability_model(
    spark: SparkSession, data_dir: str, *, day: date | None = None, test_days: int = 2
) -> DataFrame:
    """Train and apply a model that predicts a calibrated probability of rain in a slot's final revision."""
    day = day or defaults.get_run_date()
    examples = verification.build_rain_examples(
        filter_before_day(InputTables(spark, data_dir).history_by_slot, day)
    )
    predictions = learning.calibrate_rain(
        *_split_train_test(examples, day - timedelta(test_days))
    )
    return predictions.select(*REVISION_KEY, "pop", "wet", "probability")


def suspect_fetch_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = 3.0
) -> DataFrame:
    """Compute each fetch's anomaly score from its deviation from earlier fetches or nearby locations.

    A typical fetch scores about 1, and one with no comparison data has no score. Scores at or above
    `threshold` are flagged as `suspect`; temperatures sent in the wrong unit score far above it.
    """
    tables = InputTables(spark, data_dir)
    return anomalies.score_fetches(tables.history_by_slot, tables.locations, threshold)


def _split_train_test(
    examples: DataFrame, first_test_day: date
) -> tuple[DataFrame, DataFrame]:
    examples = checkpoint(examples)
    return filter_before_day(examples, first_test_day), filter_from_day(
        examples, first_test_day
    )
