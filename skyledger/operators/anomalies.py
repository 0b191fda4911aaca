"""Anomaly detection for fetches whose temperatures deviate from earlier fetches or nearby locations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lag,
    lit,
    percentile_approx,
    sqrt,
    when,
)

from skyledger.functions.clock import lead_day
from skyledger.functions.measures import (
    VALID_RANGES,
    clamp,
    is_in_valid_range,
    null_if_out_of_range,
)
from skyledger.operators.revisions import deduplicate_revisions
from skyledger.operators.summaries import add_coordinates_and_utc_time
from skyledger.operators.verification import HORIZON_DAYS, revision_order_window
from skyledger.runtime import checkpoint
from skyledger.schemas import FETCH_KEY, SLOT_KEY

SIGNALS = ("revision", "neighbour", "last")
# Interquartile range (IQR) of a normal distribution, in standard deviations.
STANDARD_NORMAL_IQR = 1.349
# Lower bound on the spread, so small changes in a rarely revised feed do not get inflated scores.
MIN_SPREAD_KELVIN = 0.1


def score_fetches(
    history: DataFrame, locations: DataFrame, threshold: float
) -> DataFrame:
    """Compute an anomaly score for each fetch; a typical fetch scores about 1.

    Deviations are converted to robust z-scores using the median and IQR for each lead day, which
    are insensitive to outliers. Each `*_surprise` column is the root mean square of a fetch's
    z-scores for that signal, or null if there is no baseline. When neither two earlier revisions
    nor neighbours are available, the score falls back to the previous revision.
    """
    deviations = checkpoint(_compute_deviations(history, locations))
    quartiles = deviations.groupBy("lead").agg(
        *(
            percentile_approx(signal, [0.25, 0.5, 0.75], 1000).alias(f"{signal}_norm")
            for signal in SIGNALS
        )
    )

    def rms_z_score(signal: str) -> Column:
        q1, median, q3 = (col(f"{signal}_norm")[index] for index in range(3))
        spread = greatest((q3 - q1) / STANDARD_NORMAL_IQR, lit(MIN_SPREAD_KELVIN))
        return sqrt(avg(((col(signal) - median) / spread) ** 2)).alias(
            f"{signal}_surprise"
        )

    fallback_score = when(col("neighbour_surprise").isNull(), col("last_surprise"))
    # Lead is clamped to five values, which bounds the broadcast size.
    return (
        deviations.join(broadcast(quartiles), "lead")
        .groupBy(*FETCH_KEY)
        .agg(count("*").alias("slots"), *map(rms_z_score, SIGNALS))
        .withColumn("revision_surprise", coalesce("revision_surprise", fallback_score))
        .drop("last_surprise")
        .withColumn("score", greatest("revision_surprise", "neighbour_surprise"))
        .withColumn("suspect", coalesce(col("score") >= threshold, lit(False)))
    )


def _compute_deviations(history: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute each revision's `revision`, `last` and `neighbour` temperature deviations, in kelvin.

    `last` compares with the previous revision and `neighbour` with nearby locations. A single earlier
    revision cannot show which value is wrong, so `revision` compares an in-range temperature with the
    closer of the previous two. This avoids flagging a valid fetch that follows a faulty one. An
    out-of-range temperature needs no confirmation and falls back to its distance from the valid range.
    """
    revisions = deduplicate_revisions(history, ["temperature"])
    temperature = col("temperature")
    lag1_diff, lag2_diff = (
        temperature
        - lag(null_if_out_of_range("temperature"), n).over(revision_order_window())
        for n in (1, 2)
    )
    range_excess = temperature - clamp(temperature, *VALID_RANGES["temperature"])
    revision_deviation = (
        when(
            ~is_in_valid_range("temperature"),
            coalesce(lag1_diff, lag2_diff, range_excess),
        )
        .when(F.abs(lag1_diff) <= F.abs(lag2_diff), lag1_diff)
        .when(F.abs(lag1_diff) > F.abs(lag2_diff), lag2_diff)
    )
    return (
        revisions.withColumns(
            {"revision": revision_deviation, "last": coalesce(lag1_diff, lag2_diff)}
        )
        .join(_expected_from_neighbours(revisions, locations), list(SLOT_KEY), "left")
        .select(
            *FETCH_KEY,
            clamp(lead_day(), 0, HORIZON_DAYS).alias("lead"),
            "revision",
            "last",
            (temperature - col("expected")).alias("neighbour"),
        )
    )


def _expected_from_neighbours(revisions: DataFrame, locations: DataFrame) -> DataFrame:
    """Estimate each slot's temperature from the other locations in its one-degree grid cell.

    The leave-one-out mean is derived from the cell total, which avoids a pairwise self-join. Each
    location's median offset is added back, so a consistently cold mountain location is not flagged.
    """
    cell_key = ["cell_lat", "cell_lon", "utc_second"]
    slot_means = revisions.groupBy(*SLOT_KEY).agg(
        avg(null_if_out_of_range("temperature")).alias("level")
    )
    gridded = checkpoint(
        add_coordinates_and_utc_time(slot_means, locations).selectExpr(
            *SLOT_KEY,
            "level",
            "utc_second",
            "floor(lat) AS cell_lat",
            "floor(lon) AS cell_lon",
        )
    )
    # Checkpointing separates the aggregation from the join, so AQE can split a skewed cell.
    cell_totals = checkpoint(
        gridded.groupBy(cell_key).agg(
            F.sum("level").alias("total"), count("level").alias("places")
        )
    )
    neighbour_mean_sql = "try_divide(total - coalesce(level, 0), places - int(level IS NOT NULL)) AS others"
    neighbour_means = gridded.join(cell_totals, cell_key).selectExpr(
        *SLOT_KEY, "level", neighbour_mean_sql
    )
    offsets = neighbour_means.groupBy("location_id").agg(
        expr("percentile_approx(level - others, 0.5) AS usual")
    )
    return neighbour_means.join(offsets, "location_id").selectExpr(
        *SLOT_KEY, "others + usual AS expected"
    )
