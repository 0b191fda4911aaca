"""Streaming sinks for responses and forecast history rows.

Each table either keeps the highest-ranked row per key or skips existing keys, so writes are
idempotent and independent of batch order.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from skyledger import intake
from skyledger.functions.measures import exact_sum, measured_rain
from skyledger.operators import payloads, summaries
from skyledger.operators.revisions import (
    current_daily_forecasts,
    current_forecasts,
    descending_order,
    first_per_group,
    with_forecast_date,
)
from skyledger.operators.subscriptions import Audience
from skyledger.runtime import broadcast_if_small, checkpoint, spread
from skyledger.schemas import (
    DAILY_FORECASTS_SCHEMA,
    DATE,
    DAY_KEY,
    DOUBLE,
    HISTORY_SCHEMA,
    INT,
    LONG,
    SLOT_KEY,
    STRING,
    build_struct,
)
from skyledger.sources.stores import collect_distinct_dates, build_range_filter
from skyledger.sources.warehouse import Warehouse


class HistorySink:
    """Appends the slots of each valid three-hour response to the history exactly once."""

    name = "ingested_history"
    _ORIGIN = build_struct(response_id=LONG, slot_no=INT)

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._history = warehouse.history(origin=self._ORIGIN)

    def apply(self, batch_df: DataFrame) -> None:
        """Validate the responses and append the slots that have not been ingested yet."""
        with intake.screened(spread(batch_df), "slot", self._warehouse) as validated_df:
            self._history.append_new(
                with_forecast_date(payloads.flatten_slots(validated_df))
            )

    def read(self) -> DataFrame:
        """Return the rows ingested from responses, with `response_id` and `slot_no` as the first columns."""
        ingested_df = self._history.read().filter("response_id IS NOT NULL")
        return ingested_df.select(*self._ORIGIN.names, *HISTORY_SCHEMA.names)


class CurrentSlotsSink:
    """Maintains the current forecast for each slot."""

    def __init__(self, warehouse: Warehouse, name: str = "current_slots"):
        self.name = name
        keep_current = partial(current_forecasts, keys=(*SLOT_KEY, "forecast_date"))
        self.table = warehouse.delta_table(
            name, build_struct(HISTORY_SCHEMA, forecast_date=DATE), keep_current
        )

    def apply(self, batch_df: DataFrame) -> None:
        """Deduplicate the batch by slot and upsert it, keeping the latest revision."""
        self.table.add(self.table.resolve(with_forecast_date(batch_df)))

    def read(self) -> DataFrame:
        """Return one history row per slot."""
        return self.table.read().select(HISTORY_SCHEMA.names)


class CurrentDailyForecastsSink:
    """Maintains the latest daily forecast for each location and date."""

    name = "current_days"
    _SCHEMA = build_struct(
        DAILY_FORECASTS_SCHEMA, response_id=LONG, day_no=INT, forecast_date=DATE
    )

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._table = warehouse.delta_table(
            self.name, self._SCHEMA, current_daily_forecasts, rebalance=False
        )

    def apply(self, batch_df: DataFrame) -> None:
        """Upsert the daily forecasts from valid responses, replacing older revisions."""
        with intake.screened(
            spread(batch_df), "daily", self._warehouse
        ) as validated_df:
            self._table.add(
                current_daily_forecasts(payloads.flatten_daily(validated_df))
            )

    def read(self) -> DataFrame:
        """Return one daily forecast per location and `forecast_date`."""
        return self._table.read().select(*DAY_KEY, *DAILY_FORECASTS_SCHEMA.names[1:])


class DailyExtremesSink:
    """Maintains the low and high temperatures and total rainfall for each location and date.

    A revision can raise a low or reduce a total, which a running aggregate cannot handle. The sink
    therefore also stores the current slots and uses them to recompute each affected location and date.
    """

    name = "day_extremes"
    _SCHEMA = build_struct(
        location_id=LONG,
        slots=INT,
        low_k=DOUBLE,
        high_k=DOUBLE,
        rain_mm=DOUBLE,
        turn=LONG,
        forecast_date=DATE,
    )

    def __init__(self, warehouse: Warehouse):
        self._slots = CurrentSlotsSink(warehouse, f"state/{self.name}")
        keep_latest = partial(
            first_per_group, keys=DAY_KEY, order=descending_order("turn")
        )
        self._table = warehouse.delta_table(
            self.name, self._SCHEMA, keep_latest, rebalance=False
        )

    def apply(self, batch_df: DataFrame) -> None:
        """Upsert the slots, then recompute the affected daily aggregates."""
        self._slots.apply(batch_df)
        slot_table = self._slots.table
        keys_df = checkpoint(with_forecast_date(batch_df).select(*DAY_KEY).distinct())
        layers_df = slot_table.layers.read(
            collect_distinct_dates(keys_df, "forecast_date")
        )
        current_df = slot_table.resolve(
            layers_df.join(broadcast_if_small(keys_df), list(DAY_KEY), "left_semi")
        )
        extremes_df = summaries.aggregate_daily_extremes(
            current_df, exact_sum(measured_rain()).alias("rain_mm")
        )
        self._table.add(
            extremes_df.withColumn(
                "turn", lit(self._table.layers.updates()).cast("bigint")
            )
        )

    def read(self) -> DataFrame:
        """Return one row per location and `forecast_date`."""
        return self._table.read().select(
            *DAY_KEY, "slots", "low_k", "high_k", "rain_mm"
        )


class AlertsSink:
    """Consumes detected hazards and writes one alert per subscriber, location, date and hazard."""

    name = "alerts"
    _KEY = ("user_id", "location_id", "forecast_date", "hazard")
    _HAZARD = build_struct(location_id=LONG, hazard=STRING, forecast_date=DATE)

    def __init__(self, warehouse: Warehouse, audience: Audience):
        self._audience = audience
        self._table = warehouse.append_table(
            self.name, build_struct(build_struct(user_id=LONG), self._HAZARD), self._KEY
        )
        self._announced = warehouse.append_table(
            f"state/{self.name}", self._HAZARD, self._KEY[1:], rebalance=False
        )

    def apply(self, batch_df: DataFrame) -> None:
        """Write subscriber alerts for new hazards, and only then mark those hazards as announced."""
        hazards_df = checkpoint(batch_df.distinct())
        date_filter = build_range_filter(hazards_df, ["forecast_date"])
        new_df = checkpoint(self._announced.unseen(hazards_df, date_filter))
        if new_df.isEmpty():
            return
        # An interrupted run may have already written some of these alerts.
        stored_df = (
            self._table.read()
            .filter(date_filter)
            .join(broadcast_if_small(new_df), new_df.columns, "left_semi")
        )
        self._table.append(
            self._audience.fan_out(new_df).join(stored_df, list(self._KEY), "left_anti")
        )
        self._announced.append(new_df)

    def read(self) -> DataFrame:
        """Return all alerts written so far."""
        return self._table.read().select(*self._KEY)
