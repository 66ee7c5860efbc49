"""Recommend driver waiting spots by clustering the pickup locations in each city."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.functions.geo import cartesian_m, valid_position
from curbwatch.operators.skew import join_group_stats, with_group_totals
from curbwatch.sources.tables import read_table
from curbwatch.storage import materialize, write_table

_CITY = ["origin_country", "origin_city"]
_PICKUP_COLUMNS = [*_CITY, "trip_id", "origin_lat", "origin_lon"]
_CENTRE_SCHEMA = "origin_country string, origin_city string, cluster_no int, centre_lat double, centre_lon double, pickups long"
_AXES = ["x", "y", "z"]
_CELLS_PER_DEVIATION = 16
_RESTARTS = 4


def cluster_pickups(
    lifecycle: DataFrame, max_clusters: int = 8, centres_path: str | None = None
) -> DataFrame:
    """Assign each distinct pickup to the nearest of up to `max_clusters` centres in its city, and save the centres.

    All cities are clustered in parallel. Spark pre-aggregates each city's pickups into grid cells, and k-means then
    runs on the weighted cells, whose count grows very slowly with the number of pickups.
    """
    requests = lifecycle.where(
        F.expr("status = 'REQUESTED'") & valid_position("origin_")
    )
    pickups = materialize(
        requests.select(*_PICKUP_COLUMNS).dropna().distinct(), "pickups"
    ).withColumns(cartesian_m("origin_"))
    cells_by_city = _aggregate_pickups_by_cell(pickups).groupBy(*_CITY)
    centres = write_table(
        cells_by_city.applyInPandas(
            lambda cells: _fit_centres(cells, max_clusters), _CENTRE_SCHEMA
        ),
        centres_path,
    )
    centres_by_city = (
        centres.withColumns(cartesian_m("centre_"))
        .groupBy(*_CITY)
        .agg(
            F.collect_list(
                F.struct("cluster_no", "centre_lat", "centre_lon", *_AXES)
            ).alias("centres"),
            F.sum("pickups").alias("pickups"),
        )
    )
    squared_distance = " + ".join(f"pow(centre.{axis} - {axis}, 2)" for axis in _AXES)
    nearest = F.expr(
        f"array_min(transform(centres, centre -> struct({squared_distance} AS gap, centre AS centre))).centre"
    )
    assigned = join_group_stats(pickups, centres_by_city, _CITY, "pickups").withColumn(
        "nearest", nearest
    )
    return assigned.select(
        *_PICKUP_COLUMNS,
        "nearest.cluster_no",
        "nearest.centre_lat",
        "nearest.centre_lon",
    )


def _aggregate_pickups_by_cell(pickups: DataFrame) -> DataFrame:
    """Compute the mean position and pickup count per cell, on a grid that coarsens away from each city's centroid.

    No pickup is more than sqrt(n) standard deviations from the mean, so each axis has O(log n) cells.
    """
    stddev = F.sqrt(F.var_pop("x") + F.var_pop("y") + F.var_pop("z"))
    with_stats = with_group_totals(
        pickups, _CITY, spread=stddev, **{f"mean_{axis}": F.avg(axis) for axis in _AXES}
    )
    cell_cols = [
        F.expr(
            f"floor({_CELLS_PER_DEVIATION} * asinh(try_divide({axis} - mean_{axis}, spread))) AS cell_{axis}"
        )
        for axis in _AXES
    ]
    return with_stats.groupBy(*_CITY, *cell_cols).agg(
        F.count("*").alias("weight"), *(F.avg(a).alias(a) for a in _AXES)
    )


def _fit_centres(cells: pd.DataFrame, max_clusters: int) -> pd.DataFrame:
    cells = cells.sort_values([f"cell_{axis}" for axis in _AXES])
    centres, pickup_counts = weighted_kmeans(
        cells[_AXES].to_numpy(), cells["weight"].to_numpy(), max_clusters
    )
    x, y, z = centres.T
    return pd.DataFrame(
        {
            **cells.iloc[0][_CITY],
            "cluster_no": np.arange(len(centres), dtype="int32"),
            "centre_lat": np.degrees(np.arctan2(z, np.hypot(x, y))),
            "centre_lon": np.degrees(np.arctan2(y, x)),
            "pickups": pickup_counts,
        }
    )


def weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, max_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `max_clusters` centres and their total weights, from the best of several seeded k-means++ runs."""
    rng = np.random.default_rng(0)

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centres) ** 2).sum(axis=2)

    def fit_once() -> tuple[np.ndarray, np.ndarray]:
        centres, sampling_weights = points[:0], weights
        while len(centres) < max_clusters and sampling_weights.any():
            centres = np.vstack(
                [
                    centres,
                    rng.choice(points, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centres).min(axis=1)
        # The loop terminates because each iteration lowers the cost and there are finitely many cluster assignments.
        cost = np.inf
        while (new_cost := weights @ squared_distances(centres).min(axis=1)) < cost:
            labels = squared_distances(centres).argmin(axis=1)
            member_weights = (labels == np.unique(labels)[:, None]) * weights
            cost = new_cost
            centres = (
                member_weights @ points / member_weights.sum(axis=1, keepdims=True)
            )
        return centres, member_weights.sum(axis=1)

    return min(
        (fit_once() for _ in range(_RESTARTS)),
        key=lambda run: weights @ squared_distances(run[0]).min(axis=1),
    )


def pickup_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign each pickup to the nearest of up to eight waiting spots in its city. The spots are written to `output`."""
    return cluster_pickups(
        read_table(spark, data_dir, "lifecycle_history"), centres_path=output
    )
