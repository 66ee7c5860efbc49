"""Test model accuracy on held-out days of the sample data and behaviour on edge cases."""

import math
import random
from datetime import UTC, date

import pandas as pd
import pytest
from pyspark.sql import functions as F

from curbwatch.models import training
from curbwatch.models.cancellation import predict_cancellations, trip_cancellation_model
from curbwatch.models.demand import city_demand_forecast, forecast_demand
from curbwatch.models.duration import trip_duration_model
from curbwatch.models.fare import (
    fare_estimate_model,
    build_fare_examples,
    predict_fares,
    train_fare_model,
)
from curbwatch.models.training import score
from curbwatch.schemas import Feed
from curbwatch.sql import prepend_shared_ctes
from curbwatch.streaming.odd_quotes import fare_outlier_stream
from tests.builders import DAY, HOUR, at, lifecycle_table, step
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql

TOMORROW = at(DAY).replace(tzinfo=UTC)


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    labels = labels.astype(bool)
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def check_and_collect_predictions(
    predictions_df, expected_sql: str, data_dir: str
) -> pd.DataFrame:
    """Check all columns except the last (the prediction) against the SQL result and return the rows as pandas."""
    predictions = predictions_df.toArrow()
    assert_same_rows(
        predictions.drop_columns(predictions.column_names[-1]),
        run_sql(prepend_shared_ctes(expected_sql), data_dir),
    )
    return predictions.to_pandas()


def test_median_fare_error_is_below_ten_percent(spark, large_data):
    expected_sql = """-- uses: trip_events
        SELECT DISTINCT trip_id, event_time AS requested_at, currency, estimated_price FROM trip_events
        WHERE status = 'REQUESTED' AND origin_located AND destination_located AND currency IS NOT NULL
            AND isfinite(estimated_price) AND estimated_price > 0 AND event_time >= '2025-03-01'
    """
    quotes = check_and_collect_predictions(
        fare_estimate_model(spark, large_data), expected_sql, large_data
    )
    assert (quotes.predicted_price / quotes.estimated_price - 1).abs().median() < 0.10
    assert quotes.predicted_price.between(0, math.inf, inclusive="neither").all()


def test_duration_model_halves_mae_of_median_baseline(spark, large_data):
    expected_sql = """-- uses: trip_events
        SELECT trip_id, min(event_time) FILTER (status = 'REQUESTED') AS requested_at,
            (min(epoch_us(event_time)) FILTER (status = 'COMPLETED')
                - min(epoch_us(event_time)) FILTER (status = 'STARTED')) / 1e6 AS ride_s
        FROM trip_events GROUP BY trip_id HAVING requested_at >= '2025-03-01' AND ride_s > 0 AND ride_s <= 10800
    """
    rides = check_and_collect_predictions(
        trip_duration_model(spark, large_data), expected_sql, large_data
    )
    assert (rides.predicted_s - rides.ride_s).abs().mean() < 0.5 * (
        rides.ride_s.median() - rides.ride_s
    ).abs().mean()
    assert rides.predicted_s.between(0, math.inf, inclusive="neither").all()


def test_cancellation_model_meets_auc_and_calibration_targets(spark, large_data):
    expected_sql = """-- uses: trip_events
        SELECT trip_id, min(event_time) FILTER (status = 'REQUESTED') AS requested_at,
            NOT bool_or(status = 'COMPLETED') AS cancelled
        FROM trip_events GROUP BY trip_id
        HAVING requested_at >= '2025-03-01' AND bool_or(status IN ('COMPLETED', 'CANCELLED'))
    """
    trips = check_and_collect_predictions(
        trip_cancellation_model(spark, large_data), expected_sql, large_data
    )
    assert area_under_roc(trips.cancelled, trips.cancel_probability) > 0.68
    assert trips.cancel_probability.mean() == pytest.approx(
        trips.cancelled.mean(), abs=0.03
    )


def priced_request(time, km, price, **fields):
    route = {
        "origin_lat": 1.0,
        "origin_lon": 1.0,
        "destination_lat": 1 + km / 111.2,
        "destination_lon": 1.0,
    }
    return step(
        time,
        "REQUESTED",
        f"trip-{time}",
        estimated_price=price,
        **{"currency": "AAA", **route, **fields},
    )


def test_fare_model_handles_many_cities_rare_currencies_and_long_rides(spark):
    train_events = [
        priced_request(
            n / 2, km := 1 + n % 23, 2.0 * (3 + km), origin_city=f"city-{n % 1100}"
        )
        for n in range(5500)
    ]
    train_events += [
        priced_request(0.1 + km, km, 2000.0 * (3 + km), currency="BBB")
        for km in (1, 20)
    ]
    train_events += [
        priced_request(0.2, 12, 15.0, currency="CCC"),
        priced_request(0.3, 9000, 12.0),
    ]
    test_events = [
        priced_request(DAY + n, 5, 1.0, currency=currency)
        for n, currency in enumerate(["AAA", "BBB", "CCC"])
    ]
    test_events += [priced_request(DAY + km, km, 1.0) for km in (199, 201)]
    predictions_df = predict_fares(
        lifecycle_table(spark, train_events + test_events), TOMORROW
    ).select("trip_id", "predicted_price")
    assert [price for _, price in collect_sorted_rows(predictions_df)] == pytest.approx(
        [16, 16_000, 8, 404, 408], rel=0.15
    )


def test_logs_warning_when_training_does_not_converge(spark, monkeypatch, caplog):
    monkeypatch.setattr(training, "_MAX_PASSES", 1)
    final_statuses = ["COMPLETED", "CANCELLED", "COMPLETED"]
    events = [
        step(n, status, f"trip-{n}")
        for n, final_status in enumerate(final_statuses)
        for status in ("REQUESTED", final_status)
    ]
    predict_cancellations(lifecycle_table(spark, events), TOMORROW)
    assert "not converged" in caplog.text


def test_saved_fare_model_ignores_outliers_and_held_out_prices(spark, tmp_path):
    train_events = [
        priced_request(n, 1 + n % 9, 10.0 * (4 + n % 9) * (100 if n < 3 else 1))
        for n in range(90)
    ]
    test_events = [
        priced_request(DAY, 5, 9999.0),
        priced_request(DAY + 1, 5, 0.01, currency="NEW", origin_city="Unseen"),
    ]
    lifecycle_df = lifecycle_table(spark, train_events + test_events)
    model_path = str(tmp_path / "model")
    predictions_df = predict_fares(lifecycle_df, TOMORROW, model_path).select(
        "trip_id", "predicted_price"
    )
    assert [price for _, price in collect_sorted_rows(predictions_df)] == [
        pytest.approx(80, rel=0.03)
    ] * 2

    rescored_df = score(
        build_fare_examples(lifecycle_df, TOMORROW).where("NOT is_training"), model_path
    )
    assert_same_rows(
        rescored_df.select("trip_id", F.exp("prediction").alias("predicted_price")),
        predictions_df,
    )


def test_stream_detects_fare_outliers_with_saved_model(spark, topics):
    route = {
        "origin_lat": 1.0,
        "origin_lon": 1.0,
        "destination_lon": 1.0,
        "currency": "AAA",
    }
    train_events = [
        step(
            n,
            "REQUESTED",
            destination_lat=1 + n / 100,
            estimated_price=10.0 * n,
            **route,
        )
        for n in range(1, 20)
    ]
    model_path = train_fare_model(lifecycle_table(spark, train_events), TOMORROW)

    def build_quote_message(trip_id, distance, price):
        locations = {
            "origin": {"lat": 1, "lon": 1},
            "destination": {"lat": 1 + distance / 100, "lon": 1},
        }
        return DAY, step(
            DAY,
            "REQUESTED",
            trip_id,
            estimated_price=price,
            currency="AAA",
            **locations,
        )

    quotes = [
        build_quote_message("long", 18, 180),
        build_quote_message("dear", 2, 180),
        build_quote_message("cheap", 18, 20),
        build_quote_message("unpriced", 2, "NaN"),
    ]
    topics.send(Feed.LIFECYCLE, *quotes, (DAY, None))
    outliers_df = fare_outlier_stream(spark, topics.data_dir, model_path)
    assert collect_sorted_rows(outliers_df.select("trip_id")) == [("cheap",), ("dear",)]


def test_fare_outlier_rate_is_low_on_sample_data(spark, medium_data):
    count_sql = "-- uses: decoded_messages\nSELECT count(*) FROM decoded_messages WHERE status = 'REQUESTED'"
    [(request_count,)] = collect_sorted_rows(
        run_sql(prepend_shared_ctes(count_sql), medium_data)
    )
    assert 0 < fare_outlier_stream(spark, medium_data).count() < 0.05 * request_count


@pytest.mark.parametrize("past_trips", [0, 1, 5])
def test_predicts_cancellation_probability_with_insufficient_history(spark, past_trips):
    times = [*range(past_trips), DAY]
    events = [
        step(time, status, f"trip-{time}")
        for time in times
        for status in ("REQUESTED", "COMPLETED")
    ]
    [(*_, probability)] = collect_sorted_rows(
        predict_cancellations(lifecycle_table(spark, events), TOMORROW)
    )
    assert 0 <= probability <= 0.5


def test_forecast_captures_weekend_seasonality_and_ignores_spikes(spark):
    def get_baseline_demand(size, day, hour):
        is_peak = hour >= 18 if day >= 5 else 7 <= hour < 13
        return size * (3 if is_peak else 1)

    def build_requests(city, size, day, hour):
        is_spike = (city, day, hour) in (("Large", 5, 15), ("Small", 6, 3))
        origin = {
            "origin_country": "Land",
            "origin_city": city,
            "origin_lat": 5.0,
            "origin_lon": 1.0,
        }
        trip_indices = range(get_baseline_demand(size, day, hour) + 200 * is_spike)
        return [
            step(day * DAY + hour * HOUR, "REQUESTED", f"trip-{n}", **origin)
            for n in trip_indices
        ]

    city_sizes = {"Large": 4, "Small": 1}
    time_slots = [(day, hour) for day in range(7) for hour in range(24)]
    events = [
        row
        for city in city_sizes.items()
        for slot in time_slots
        for row in build_requests(*city, *slot)
    ]
    forecast_df = forecast_demand(
        lifecycle_table(spark, events + build_requests("New", 1, 6, 0)),
        date(2025, 3, 9),
    )
    assert collect_sorted_rows(
        forecast_df.select("origin_city", "hour_start", "forecast")
    ) == [
        (
            city,
            at(6 * DAY + hour * HOUR),
            pytest.approx(get_baseline_demand(size, 6, hour), rel=0.02),
        )
        for city, size in city_sizes.items()
        for hour in range(24)
    ]


def test_forecast_covers_every_hour_of_every_known_city(spark, large_data):
    expected_sql = """-- uses: trip_events
        SELECT origin_country, origin_city, hour_start,
            count(DISTINCT trip_id) FILTER (date_trunc('hour', event_time) = hour_start) AS actual
        FROM trip_events, range(TIMESTAMP '2025-03-02', TIMESTAMP '2025-03-03', INTERVAL 1 HOUR) AS hours(hour_start)
        WHERE status = 'REQUESTED' AND origin_country IS NOT NULL AND origin_city IS NOT NULL
        GROUP BY ALL HAVING bool_or(event_time >= '2025-02-24' AND event_time < '2025-03-02')
    """
    hourly_demand = check_and_collect_predictions(
        city_demand_forecast(spark, large_data), expected_sql, large_data
    )
    assert hourly_demand.forecast.between(0, math.inf, inclusive="left").all()
    assert hourly_demand.forecast.sum() == pytest.approx(
        hourly_demand.actual.sum(), rel=0.15
    )


def test_forecast_beats_city_mean_baseline_at_high_volume(spark):
    rng, events = random.Random(0), []
    for day, city in ((day, city) for day in range(7) for city in range(8)):
        peak_hours = (13, 21) if day >= 5 else (8, 18)
        lon = 15.0 * city + 1
        origin = {
            "origin_country": "Land",
            "origin_city": f"city-{city}",
            "origin_lat": 5.0,
            "origin_lon": lon,
        }
        for n in range(60 * (1 + city)):
            local_hour = (
                rng.gauss(rng.choice(peak_hours), 2)
                if rng.random() < 0.75
                else rng.uniform(0, 24)
            )
            events.append(
                step(
                    day * DAY + int((local_hour - city) % 24 * HOUR),
                    "REQUESTED",
                    f"trip-{n}",
                    **origin,
                )
            )
    hourly_demand = (
        forecast_demand(lifecycle_table(spark, events), date(2025, 3, 9))
        .toArrow()
        .to_pandas()
    )
    city_mean = hourly_demand.groupby("origin_city").actual.transform("mean")
    assert hourly_demand.actual.sum() >= 2000
    assert (hourly_demand.forecast - hourly_demand.actual).abs().mean() <= 0.8 * (
        city_mean - hourly_demand.actual
    ).abs().mean()
