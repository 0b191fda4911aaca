"""Forecast verification: changes between revisions, and accuracy of early revisions against the latest."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    expr,
    first,
    floor,
    lag,
    lead,
    least,
    lit,
    row_number,
    struct,
)

from skyledger.functions.clock import (
    DAY,
    date_of,
    epoch_seconds,
    lead_day,
    seconds_between,
)
from skyledger.functions.measures import (
    exact_difference,
    to_hundredths,
    is_in_valid_range,
    is_wet,
    null_if_out_of_range,
)
from skyledger.functions.text import normalise_condition_group
from skyledger.operators import revisions
from skyledger.operators.revisions import current_forecasts, deduplicate_revisions
from skyledger.schemas import DAY_KEY, SLOT_KEY

HORIZON_DAYS = 4
BLEND_HALF_LIFE_SECONDS = DAY


def revision_order_window() -> WindowSpec:
    """Return a window that orders each slot's deduplicated revisions by retrieval time."""
    return Window.partitionBy(*SLOT_KEY).orderBy("retrieval_time")


def get_early_revisions(
    history: DataFrame, measures: Sequence[str], **outcomes: Column
) -> DataFrame:
    """Return all but the latest revision of each slot, with `outcomes` evaluated on the latest revision."""
    latest_first = Window.partitionBy(*SLOT_KEY).orderBy(desc("retrieval_time"))
    cumulative_window = latest_first.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    outcome_columns = [
        first(outcome).over(cumulative_window).alias(name)
        for name, outcome in outcomes.items()
    ]
    return (
        deduplicate_revisions(history, measures)
        .select("*", *outcome_columns, row_number().over(latest_first).alias("age"))
        .filter("age > 1")
        .drop("age")
        .withColumn("lead_day", lead_day())
    )


def build_temperature_examples(
    history: DataFrame, measures: Sequence[str] = ("temperature",)
) -> DataFrame:
    """Label early revisions with their slot's `final_temperature`, keeping rows where both temperatures are valid."""
    early_revisions = get_early_revisions(
        history, measures, final_temperature=null_if_out_of_range("temperature")
    )
    return early_revisions.filter(
        is_in_valid_range("temperature") & col("final_temperature").isNotNull()
    )


def build_rain_examples(
    history: DataFrame, measures: Sequence[str] = ("pop", "rain_3h")
) -> DataFrame:
    """Return early revisions with a valid rain probability, labelled with their slot's final `wet` outcome."""
    early_revisions = get_early_revisions(history, measures, wet=is_wet())
    return early_revisions.filter(is_in_valid_range("pop") & col("wet").isNotNull())


def pop_bin() -> Column:
    """Bucket the rain probability into ten equal-width bins, 0 to 9. A probability of 1 falls in bin 9."""
    return least(floor(to_hundredths(col("pop")) / 10), lit(9)).cast("int")


def get_forecasts_at_horizons(history: DataFrame) -> DataFrame:
    """Return each slot's forecast as of one to four days before the slot.

    Only the latest row per lead day is needed. It covers its own horizon and any shorter horizons
    that have no newer row.
    """
    measures = ("temperature", "pop", "rain_3h", "weather_description")
    with_lead = history.withColumn("lead", least(lead_day(), lit(HORIZON_DAYS))).filter(
        "lead >= 1"
    )
    nearer_lead = lag("lead", default=0).over(
        Window.partitionBy(*SLOT_KEY).orderBy("lead")
    )
    return (
        current_forecasts(with_lead, measures, keys=(*SLOT_KEY, "lead"))
        .withColumn("nearer_lead", nearer_lead)
        .selectExpr(
            *SLOT_KEY,
            "explode(sequence(24 * (nearer_lead + 1), 24 * lead, 24)) AS horizon_hours",
            "retrieval_time",
            *measures,
        )
    )


def build_validity_intervals(history: DataFrame) -> DataFrame:
    """Return each revision with its validity interval (SCD Type 2) and temperature change from the previous one."""
    measures = ("temperature", "pop", "weather_description")
    revision_window = revision_order_window()
    temperature_change = exact_difference(
        col("temperature"), lag("temperature").over(revision_window)
    )
    return deduplicate_revisions(history, measures).select(
        *SLOT_KEY,
        row_number().over(revision_window).alias("revision_no"),
        col("retrieval_time").alias("valid_from"),
        lead("retrieval_time").over(revision_window).alias("valid_to"),
        *measures,
        temperature_change.alias("temperature_change"),
    )


def compute_temperature_drift(history: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute the bias, MAE and RMSE of early temperature forecasts by country and lead day."""
    error = to_hundredths(col("temperature")) - to_hundredths(col("final_temperature"))
    return (
        build_temperature_examples(history)
        .groupBy("location_id", "lead_day")
        .agg(
            count("*").alias("pairs"),
            F.sum(error).alias("signed"),
            F.sum(F.abs(error)).alias("absolute"),
            F.sum(error * error).alias("squared"),
        )
        .join(locations, "location_id", "left")
        .groupBy("country", "lead_day")
        .agg(
            expr("sum(pairs) AS pairs"),
            expr("sum(signed) / sum(pairs) / 100 AS bias"),
            expr("sum(absolute) / sum(pairs) / 100 AS mae"),
            expr("sqrt(sum(squared) / sum(pairs)) / 100 AS rmse"),
        )
    )


def compute_rain_reliability(history: DataFrame) -> DataFrame:
    """Compute mean rain probability, share of wet outcomes and Brier score by lead day and probability bin."""
    pop_percent = to_hundredths(col("pop"))
    outcome = col("wet").cast("int")
    return (
        build_rain_examples(history)
        .groupBy("lead_day", pop_bin().alias("pop_bin"))
        .agg(
            count("*").alias("forecasts"),
            (avg(pop_percent) / 100).alias("mean_pop"),
            avg(outcome).alias("wet_share"),
            (avg((pop_percent - outcome * 100) ** 2) / 100**2).alias("brier"),
        )
    )


def build_condition_confusion_matrix(history: DataFrame) -> DataFrame:
    """Build a confusion matrix of first versus final weather condition for revised slots."""

    def get_condition(revision: str) -> Column:
        group = normalise_condition_group(col(f"{revision}.weather_main"))
        return coalesce(group, lit("unknown")).alias(f"{revision}_condition")

    tiebreakers = revisions.get_tiebreak_measures(["weather_main"])
    retrieval_epoch = epoch_seconds("retrieval_time")
    return (
        history.groupBy(*SLOT_KEY)
        .agg(
            F.max(struct((-retrieval_epoch).alias("earliness"), *tiebreakers)).alias(
                "first"
            ),
            F.max(struct(retrieval_epoch.alias("lateness"), *tiebreakers)).alias(
                "final"
            ),
        )
        .filter("-first.earliness < final.lateness")
        .groupBy(get_condition("first"), get_condition("final"))
        .agg(count("*").alias("slots"))
        .withColumn(
            "share",
            col("slots") / F.sum("slots").over(Window.partitionBy("first_condition")),
        )
    )


def get_most_revised_slots(
    history: DataFrame, locations: DataFrame, top_n: int
) -> DataFrame:
    """Return the `top_n` slots per country, ranked by total absolute temperature change across revisions."""
    temperature = to_hundredths(col("temperature"))
    rank_window = Window.partitionBy("country").orderBy(
        desc("total_movement"), *SLOT_KEY
    )
    return (
        deduplicate_revisions(history, ["temperature"])
        .filter(is_in_valid_range("temperature"))
        .withColumn(
            "step", F.abs(temperature - lag(temperature).over(revision_order_window()))
        )
        .groupBy(*SLOT_KEY)
        .agg(
            count("*").alias("revisions"),
            (F.sum("step") / 100).alias("total_movement"),
            exact_difference(F.max("temperature"), F.min("temperature")).alias(
                "spread"
            ),
        )
        .filter("revisions >= 2")
        .join(locations, "location_id")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("country", "place", *SLOT_KEY, "revisions", "total_movement", "spread")
    )


def blend_revisions(history: DataFrame) -> DataFrame:
    """Compute an exponentially weighted average of each slot's revisions, with a one-day half-life."""
    age_seconds = seconds_between(
        "retrieval_time", F.max("retrieval_time").over(Window.partitionBy(*SLOT_KEY))
    )
    return (
        deduplicate_revisions(history, ("temperature", "rain_3h"))
        .filter(is_in_valid_range("temperature"))
        .withColumn("weight", F.pow(0.5, age_seconds / BLEND_HALF_LIFE_SECONDS))
        .groupBy(*SLOT_KEY)
        .agg(
            expr("count(*) AS revisions"),
            expr("sum(weight * temperature) / sum(weight) AS blended_temperature"),
            expr("min(temperature) AS lowest"),
            expr("max(temperature) AS highest"),
            expr("sum(IF(rain_3h > 0, weight, 0)) / sum(weight) AS wet_weight"),
        )
    )


def compare_feeds(history: DataFrame, daily_history: DataFrame) -> DataFrame:
    """Compare temperature and rain probability between the daily and three-hour feeds, by location and day."""
    slot_feed_stats = (
        current_forecasts(history, ("temperature", "pop"))
        .groupBy("location_id", date_of("dates").alias("forecast_date"))
        .agg(
            F.min(null_if_out_of_range("temperature")).alias("slot_low"),
            F.max(null_if_out_of_range("temperature")).alias("slot_high"),
            F.max(null_if_out_of_range("pop")).alias("slot_pop"),
        )
    )
    return (
        revisions.current_daily_forecasts(daily_history)
        .join(slot_feed_stats, list(DAY_KEY))
        .selectExpr(
            *DAY_KEY,
            "temperature_day AS daily_temperature",
            "slot_low",
            "slot_high",
            "temperature_day BETWEEN slot_low AND slot_high AS within_range",
            "pop AS daily_pop",
            "slot_pop",
        )
    )
