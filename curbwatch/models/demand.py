"""Forecast one day of ride requests per city and hour."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbwatch.functions.geo import valid_position
from curbwatch.functions.times import is_weekend, solar_hour_number, utc_hour
from curbwatch.operators.trips import filter_trip_events
from curbwatch.sources.tables import read_table
from curbwatch.storage import materialize

_CITY = ["origin_country", "origin_city"]
_TIME_OF_WEEK = ["weekend", "hour"]
# Shrinkage prior: a city's deviation from the shared seasonality gets 50% weight at this many requests.
_PRIOR_REQUESTS = 50


def forecast_demand(
    lifecycle: DataFrame, day: date, history_days: int = 6
) -> DataFrame:
    """Return `actual` requests and a `forecast` based only on prior days, for each city and hour of a UTC day.

    The forecast is the city's baseline level times an hourly seasonal factor. Factors are pooled across cities in local
    time, separately for weekdays and weekends, so small cities benefit from large ones. One-off spikes are excluded.
    """
    hourly_demand = materialize(
        _aggregate_hourly_demand(lifecycle, day, history_days), "hourly-demand"
    )
    # An initial fit over all days sets the outlier threshold. Low-demand hours get the tolerance of an average hour,
    # since night-time demand differs widely between weekdays and weekends.
    baseline = _with_expected_demand(hourly_demand, ["hour"]).withColumn(
        "usual", F.greatest("expected", "level")
    )
    cleaned = baseline.withColumn(
        "known", F.expr("if(known <= 2 * usual + 3 * sqrt(usual) + 3, known, NULL)")
    )
    fitted = _with_expected_demand(
        cleaned.select(*hourly_demand.columns), _TIME_OF_WEEK
    )

    city_slot_window = Window.partitionBy(*_CITY, *_TIME_OF_WEEK)
    observed_total, expected_total = (
        F.sum(F.when(F.isnotnull("known"), F.col(name)).otherwise(0)).over(
            city_slot_window
        )
        + _PRIOR_REQUESTS
        for name in ("known", "expected")
    )
    forecasts = fitted.withColumn(
        "forecast", F.col("expected") * observed_total / expected_total
    ).filter("is_ahead")
    return forecasts.select(*_CITY, "hour_start", "actual", "forecast")


def _aggregate_hourly_demand(
    lifecycle: DataFrame, day: date, history_days: int
) -> DataFrame:
    """Count requests for every hour of the history and of `day`, per city with history. `known` is null on `day`."""
    midnight = f"timestamp'{day.isoformat()} 00:00:00Z'"
    first_hour = f"{midnight} - INTERVAL {24 * history_days} HOURS"
    last_hour = f"{midnight} + INTERVAL 23 HOURS"
    counts = (
        filter_trip_events(
            lifecycle.filter("status = 'REQUESTED'").dropna(subset=_CITY)
        )
        .withColumn("hour_start", utc_hour("event_time"))
        .filter(f"hour_start BETWEEN {first_hour} AND {last_hour}")
        .groupBy(*_CITY, "hour_start", "trip_id")
        .agg(F.min(F.when(valid_position("origin_"), F.col("origin_lon"))).alias("lon"))
        .groupBy(*_CITY, "hour_start")
        .agg(
            F.count("*").alias("trips"),
            F.percentile_approx("lon", 0.5, 100).alias("lon"),
        )
    )
    cities = counts.groupBy(*_CITY).agg(
        F.expr("map_from_entries(collect_list(struct(hour_start, trips))) AS demand"),
        F.expr(f"median(lon) FILTER (WHERE hour_start < {midnight}) AS lon"),
        F.expr(f"bool_or(hour_start < {midnight}) AS has_history"),
    )
    local_hour = solar_hour_number("hour_start", F.zeroifnull("lon"))
    return (
        cities.filter("has_history")
        .withColumn(
            "hour_start",
            F.expr(f"explode(sequence({first_hour}, {last_hour}, INTERVAL 1 HOUR))"),
        )
        .select(
            *_CITY,
            "hour_start",
            F.expr(f"hour_start >= {midnight} AS is_ahead"),
            F.expr("coalesce(try_element_at(demand, hour_start), 0) AS actual"),
            F.pmod(local_hour, F.lit(24)).alias("hour"),
            is_weekend(local_hour).alias("weekend"),
        )
        .withColumn("known", F.expr("if(is_ahead, NULL, actual)"))
    )


def _with_expected_demand(hourly_demand: DataFrame, time_cols: list[str]) -> DataFrame:
    """Add each city's baseline `level` and `expected` demand: level times a seasonal factor (at most 48 time slots)."""
    with_level = hourly_demand.withColumn(
        "level", F.zeroifnull(F.avg("known").over(Window.partitionBy(*_CITY)))
    )
    factor = F.expr(
        "try_divide(sum(known), sum(level) FILTER (WHERE known IS NOT NULL))"
    )
    # If the history has no weekends or no weekdays, fall back to the other day type.
    fallback_factor = F.avg("factor").over(Window.partitionBy("hour"))
    seasonal_factors = with_level.groupBy(*time_cols).agg(factor.alias("factor"))
    filled_factors = seasonal_factors.withColumn(
        "factor", F.coalesce("factor", fallback_factor, F.lit(1.0))
    )
    return with_level.join(F.broadcast(filled_factors), time_cols).withColumn(
        "expected", F.expr("level * factor")
    )


def city_demand_forecast(
    spark: SparkSession, data_dir: str, day: date = date(2025, 3, 2)
) -> DataFrame:
    """Return actual and forecast ride requests per city and hour for `day`, using the previous six days as history."""
    return forecast_demand(read_table(spark, data_dir, "lifecycle_history"), day)
