"""Forecast service clients that call the live HTTP API or replay recorded responses."""

import http.client
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import date
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    expr,
    first,
    format_string,
    lit,
    row_number,
    xxhash64,
)

from skyledger.functions.clock import date_of, epoch_to_local_time
from skyledger.runtime import broadcast_if_small, checkpoint
from skyledger.schemas import INT, LONG, RESPONSES_SCHEMA, STRING, build_struct

# Endpoint path of each feed, relative to the service's base URL.
FEED_PATHS = {"slot": "forecast", "daily": "forecast/daily"}

# Takes a URL and a timeout in seconds, and returns the status and body. May raise `OSError`.
Transport = Callable[[str, float], tuple[int, str]]


@dataclass(frozen=True)
class ForecastRequest:
    """Request parameters for each location: the feed, an optional day count and the attempt number."""

    feed: str
    days: int | None = None
    attempt: int = 1


class Service(Protocol):
    """Interface for fetching forecasts for a DataFrame of locations."""

    def answer(self, locations_df: DataFrame, request: ForecastRequest) -> DataFrame:
        """Return one response for each row of `location_id`, `lat`, `lon` and `utc_offset`.

        Failed requests also produce a row. The status is null if no response was received.
        """


@dataclass(frozen=True)
class HttpService:
    """Client that calls the live API from the executors, with at most `connections` concurrent connections.

    The API key is added to each URL inside the task, so it never appears in a column, plan or file.
    Every evaluation of the result repeats the requests, so write it before using it.
    """

    base_url: str
    api_key: str = field(repr=False)
    connections: int = 16
    timeout_seconds: float = 30
    retry_pause_seconds: float = 60
    transport: Transport | None = None

    def answer(self, locations_df: DataFrame, request: ForecastRequest) -> DataFrame:
        """Fetch one response per location, timestamped in that location's local time."""
        if request.attempt > 1:
            time.sleep(self.retry_pause_seconds)
        days_param = "" if request.days is None else f"&cnt={request.days}"
        endpoint = f"{self.base_url.rstrip('/')}/{FEED_PATHS[request.feed]}"
        url = format_string(
            "%s?lat=%.6f&lon=%.6f%s", lit(endpoint), "lat", "lon", lit(days_param)
        )
        requests_df = locations_df.select("location_id", "utc_offset", url.alias("url"))
        responses_df = requests_df.repartition(
            self.connections, "location_id"
        ).mapInPandas(
            self._caller(),
            build_struct(requests_df.schema, status=INT, body=STRING, nanoseconds=LONG),
        )
        retrieval_time = epoch_to_local_time(
            expr("nanoseconds div 1000000000"), expr("coalesce(utc_offset, 0)")
        )
        return responses_df.select(
            xxhash64("location_id", "url", "nanoseconds").alias("response_id"),
            "location_id",
            "status",
            "body",
            retrieval_time.alias("retrieval_time"),
            retrieval_time.alias("landed_at"),
        )

    def _caller(self) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
        """Build the `mapInPandas` function. It is nested so executors can run it without this package."""

        def http_get(url: str, timeout_seconds: float) -> tuple[int, str]:
            try:
                response = urllib.request.urlopen(url, timeout=timeout_seconds)
            except urllib.error.HTTPError as http_error:
                response = http_error
            with response:
                return response.status, response.read().decode(errors="replace")

        transport = self.transport or http_get
        timeout = self.timeout_seconds
        credentials = urllib.parse.urlencode({"appid": self.api_key})

        def fetch_url(url: str) -> tuple[int | None, str | None, int]:
            try:
                return *transport(f"{url}&{credentials}", timeout), time.time_ns()
            except (OSError, http.client.HTTPException):
                return None, None, time.time_ns()

        def fetch_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                status, body, nanoseconds = zip(*map(fetch_url, batch["url"]))
                yield batch.assign(
                    status=pd.array(status, "Int32"), body=body, nanoseconds=nanoseconds
                )

        return fetch_batches


class ReplayService:
    """Replays a day's recorded responses: a location's nth attempt returns its nth response.

    Attempts with no recorded response time out. This reruns a day's fetch without using API quota.
    Attempts are numbered using only IDs and timestamps, so a body is shuffled only if its response
    or location is duplicated.
    """

    def __init__(self, recorded_df: DataFrame, day: date, max_attempts: int):
        attempt_window = Window.partitionBy("location_id").orderBy(
            "retrieval_time", "response_id"
        )
        self._recorded = recorded_df.where(date_of("retrieval_time") == day)
        self._attempts = checkpoint(
            self._recorded.groupBy("response_id")
            .agg(
                first("location_id").alias("location_id"),
                first("retrieval_time").alias("retrieval_time"),
                count("*").alias("copies"),
            )
            .withColumn("attempt", row_number().over(attempt_window))
            .where(col("attempt") <= max_attempts)
        )

    def answer(self, locations_df: DataFrame, request: ForecastRequest) -> DataFrame:
        """Return each location's recorded response for the requested attempt."""
        attempts_df = self._attempts.where(col("attempt") == request.attempt)
        requested_df = checkpoint(
            attempts_df.join(locations_df.groupBy("location_id").count(), "location_id")
        )
        is_duplicate = expr("copies > 1 OR count > 1")
        unique_df = requested_df.where(~is_duplicate)
        # Bodies are many times larger in memory than on disk, so they must not be broadcast.
        deduplicated_df = (
            self._responses(requested_df.where(is_duplicate))
            .dropDuplicates(["location_id"])
            .hint("merge")
        )
        remaining_df = locations_df.join(unique_df, "location_id", "left_anti").join(
            deduplicated_df, "location_id", "left"
        )
        return self._responses(unique_df).unionByName(
            remaining_df.select(RESPONSES_SCHEMA.names)
        )

    def _responses(self, attempts_df: DataFrame) -> DataFrame:
        join_keys = ["response_id", "location_id"]
        return self._recorded.join(
            broadcast_if_small(attempts_df.select(join_keys)), join_keys, "left_semi"
        ).select(RESPONSES_SCHEMA.names)
