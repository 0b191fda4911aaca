"""Test that estimates stay within their error bounds and models beat simple baselines on held-out days."""

from bisect import bisect_left, bisect_right
from datetime import timedelta
from random import Random

import numpy as np
import pytest

from skyledger.operators import sketches
from skyledger.operators.learning import CLIMATE_FEATURES
from skyledger.plans import learning, learning_sql, weather, weather_sql
from tests.builders import (
    make_timestamp,
    make_forecast,
    make_df,
    make_location,
    write_tables,
)
from tests.comparing import collect_sorted_rows, run_sql


def make_revised_history(seed: int = 1) -> list[dict]:
    """Generate daily forecast revisions for 12 locations.

    Temperatures have a warm bias that grows with lead time, and rain occurs at half the forecast probability.
    """
    rng = Random(seed)
    history = []
    for location_id in range(12):
        for slot in range(96):
            forecast_time = make_timestamp("01:00", 8) + timedelta(hours=3 * slot)
            rain_probability = rng.randrange(101) / 100
            for lead_days in range(4):
                history.append(
                    make_forecast(
                        location_id=location_id,
                        dates=forecast_time,
                        retrieval_time=make_timestamp(
                            "00:30", forecast_time.day - lead_days
                        ),
                        temperature=round(
                            280
                            + location_id
                            + slot % 8
                            + 0.5 * lead_days
                            + rng.gauss(0, 0.3),
                            2,
                        ),
                        pop=rain_probability,
                        rain_3h=float(rng.random() < rain_probability / 2),
                    )
                )
    return history


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_approx_quantiles_are_within_rank_error_bound(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    exact_rows = run_sql(weather_sql.SORTED_COUNTRY_VALUES, data_dir).to_pylist()
    values_by_group = {
        (row["country"], row["measure"]): row["sorted_values"] for row in exact_rows
    }

    for row in weather.approx_measure_quantiles(spark, data_dir).collect():
        values = values_by_group.pop((row.country, row.measure))
        assert row.value_count == len(values)
        assert row.p05 <= row.p50 <= row.p95 <= row.p99
        for name, quantile in sketches.QUANTILES.items():
            ranks = range(
                bisect_left(values, row[name]) + 1, bisect_right(values, row[name]) + 1
            )
            rank_error = min(abs(rank - quantile * len(values)) for rank in ranks)
            assert rank_error <= 0.002 * len(values) + 1
    assert not values_by_group


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_approx_reach_is_within_tolerance_of_exact_count(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    exact_rows = sorted(
        tuple(row.values())
        for row in run_sql(weather_sql.EXACT_CONDITION_REACH, data_dir).to_pylist()
    )

    estimated_rows = collect_sorted_rows(
        weather.approx_condition_reach(spark, data_dir)
    )

    assert estimated_rows == [
        (group, period, pytest.approx(user_count, rel=0.05, abs=2))
        for group, period, user_count in exact_rows
    ]


def test_approx_reach_deduplicates_users_across_locations_at_high_cardinality(spark):
    history_df = make_df(
        spark,
        "forecast_history",
        [make_forecast(location_id=location_id) for location_id in range(3)],
    )
    subscriptions_df = spark.range(600_000).selectExpr(
        "id div 2 AS user_id", "id % 3 AS location_id"
    )

    reach = collect_sorted_rows(
        sketches.estimate_subscribers_by_condition(
            history_df, subscriptions_df, make_timestamp().date()
        ),
        "users",
    )

    assert reach == [(pytest.approx(300_000, rel=0.03),)] * 2


def test_clusters_converge_with_lower_inertia_than_temperature_bins(spark, sample):
    locations = learning.location_weather_clusters(spark, sample).toArrow().to_pandas()
    locations = locations.sort_values(
        ["mean_temperature", "location_id"], ignore_index=True
    )
    scaled = locations[list(CLIMATE_FEATURES)] / locations[list(CLIMATE_FEATURES)].std()

    def compute_inertia(labels) -> float:
        return (
            ((scaled - scaled.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = scaled.groupby(locations.cluster).mean()
    nearest_cluster = centroids.index[
        ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    ]
    assert set(locations.cluster) == set(range(8))
    assert np.mean(nearest_cluster == locations.cluster) >= 0.95
    assert compute_inertia(locations.cluster) <= 0.7 * compute_inertia(
        locations.index * 8 // len(locations)
    )


def test_assigns_distinct_clusters_when_fewer_locations_than_clusters(spark, tmp_path):
    history = [
        make_forecast(location_id=location_id, humidity=10 * location_id)
        for location_id in range(3)
    ]

    clusters_df = learning.location_weather_clusters(
        spark, write_tables(tmp_path, forecast_history=history)
    )

    assert len(set(collect_sorted_rows(clusters_df, "cluster"))) == 3


parametrize_models = pytest.mark.parametrize(
    ("job", "baseline", "prediction", "outcome"),
    [
        (
            learning.temperature_correction_model,
            learning_sql.TEMPERATURE_BASELINE,
            "predicted",
            "final_temperature",
        ),
        (
            learning.rain_probability_model,
            learning_sql.RAIN_BASELINE,
            "probability",
            "wet",
        ),
    ],
    ids=["temperature", "rain"],
)


@parametrize_models
def test_model_beats_baseline_on_held_out_days(
    spark, sample, job, baseline, prediction, outcome
):
    def mean_squared_error(table) -> float:
        return np.mean((table[prediction].to_numpy() - table[outcome].to_numpy()) ** 2)

    assert mean_squared_error(job(spark, sample).toArrow()) < mean_squared_error(
        run_sql(baseline, sample)
    )


@parametrize_models
def test_predictions_have_no_target_leakage(
    spark, tmp_path, job, baseline, prediction, outcome
):
    def run_model(run_name: str, **label_overrides: float):
        history = [
            (
                row | label_overrides
                if row["retrieval_time"].day == row["dates"].day >= 18
                else row
            )
            for row in make_revised_history()
        ]
        data_dir = write_tables(tmp_path / run_name, forecast_history=history)
        return (
            job(spark, data_dir)
            .orderBy("location_id", "dates", "retrieval_time")
            .toArrow()
        )

    original = run_model("first")
    perturbed = run_model("second", temperature=200.0, rain_3h=9.0)

    assert original[outcome] != perturbed[outcome]
    assert original[prediction].to_pylist() == pytest.approx(
        perturbed[prediction].to_pylist()
    )


def test_flags_exactly_the_injected_anomalies(spark, tmp_path):
    # Inject anomalies: a fetch in Celsius, a fetch offset by 5 K, and a location's first fetch with the
    # same offset, which can only be detected by comparing it with neighbouring locations.
    offsets = {
        (2, make_timestamp("00:30", 12)): -273.15,
        (5, make_timestamp("00:30", 14)): 5,
        (8, make_timestamp("00:30", 5)): 5,
    }
    history = [
        row
        | {
            "temperature": row["temperature"]
            + offsets.get((row["location_id"], row["retrieval_time"]), 0)
        }
        for row in make_revised_history()
    ]
    history += [
        make_forecast(location_id=404, temperature=None),
        make_forecast(location_id=405, temperature=17.0),
    ]
    locations = [
        make_location(location_id, 10 + location_id / 100) for location_id in range(12)
    ]

    scores_df = learning.suspect_fetch_scores(
        spark, write_tables(tmp_path, forecast_history=history, locations=locations)
    )

    rows = scores_df.collect()
    flagged_fetches = {
        (row.location_id, row.retrieval_time) for row in rows if row.suspect
    }
    assert flagged_fetches == {*offsets, (405, make_timestamp("00:30"))}
    assert len(rows) == len(
        {(row["location_id"], row["retrieval_time"]) for row in history}
    )
    assert 0.7 < np.median([row.score for row in rows if row.location_id != 404]) < 1.4


def test_second_fetch_is_scored_against_first_for_location_without_neighbours(
    spark, tmp_path
):
    # Inject an anomaly: the second fetch is offset by 40 K in every slot.
    isolated_history = [
        make_forecast(
            location_id=404,
            dates=make_timestamp("07:00", day),
            temperature=kelvin,
            retrieval_time=make_timestamp(day=retrieval_day),
        )
        for retrieval_day, kelvin in ((18, 290.0), (19, 330.0))
        for day in (20, 21, 22)
    ]
    data_dir = write_tables(
        tmp_path, forecast_history=[*make_revised_history(), *isolated_history]
    )

    scores_df = learning.suspect_fetch_scores(spark, data_dir).where(
        "location_id = 404"
    )

    first, second = scores_df.orderBy("retrieval_time").collect()
    assert (first.score, first.suspect, second.suspect) == (None, False, True)


@pytest.mark.parametrize(
    ("examples", "expected"), [(0, 290), (10, 285), (99, 285), (100, 285)]
)
def test_learns_constant_bias_across_training_set_sizes(
    spark, tmp_path, examples, expected
):
    history = [
        make_forecast(
            location_id=location_id,
            dates=make_timestamp("07:00", day),
            temperature=kelvin,
            retrieval_time=make_timestamp(day=day - lead_days),
        )
        for location_id, day in [
            (-1, 19),
            *((location_id, 10) for location_id in range(examples)),
        ]
        for lead_days, kelvin in ((1, 290.0), (0, 285.0))
    ]

    corrected_df = learning.temperature_correction_model(
        spark, write_tables(tmp_path, forecast_history=history)
    )

    assert collect_sorted_rows(corrected_df, "predicted") == [
        (pytest.approx(expected, abs=0.1),)
    ]
