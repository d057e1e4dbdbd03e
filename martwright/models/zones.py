"""K-means clustering of coordinates into geographic zones, with distances measured in degrees."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.runtime import cached

Point = tuple[float, float]

_COORDINATE_COLS = ("geolatitud", "geolongitud")
# The grid cell size is the points' RMS distance from their centroid divided by this value.
_CELLS_PER_SPREAD = 100


def find_zone_centres(
    points: DataFrame, n_zones: int, tolerance: float = 0.05, seed: int = 7
) -> list[Point]:
    """Return up to ``n_zones`` cluster centres, each within ``tolerance`` of the centroid of its assigned points.

    K-means iterates over a weighted grid, whose size barely grows with the number of points. The centres are
    then refined on the full dataset until they converge, which rarely takes a second pass.
    """
    mean_expr = F.array(*[F.avg(name) for name in _COORDINATE_COLS]).alias("mean")
    global_centroid, variance = points.agg(
        mean_expr, sum(F.var_pop(name) for name in _COORDINATE_COLS)
    ).first()
    if not variance:
        return [] if variance is None else [tuple(global_centroid)]
    cell_size = math.sqrt(variance) / _CELLS_PER_SPREAD
    grid = points.groupBy(
        *[F.floor(F.col(name) / cell_size) for name in _COORDINATE_COLS]
    ).agg(mean_expr, F.count("*").alias("n"))
    with cached(grid.select(array_to_vector("mean").alias("features"), "n")) as cells:
        model = KMeans(
            k=n_zones, weightCol="n", tol=cell_size / 10, maxIter=30, seed=seed
        ).fit(cells)

    centres = [tuple(map(float, centre)) for centre in model.clusterCenters()]
    while True:
        centroids = dict(
            assign_zones(points, centres).groupBy("zone").agg(mean_expr).collect()
        )
        if all(
            math.dist(centres[zone], centroid) <= tolerance
            for zone, centroid in centroids.items()
        ):
            return [centres[zone] for zone in sorted(centroids)]
        centres = [tuple(centroids[zone]) for zone in sorted(centroids)]


def assign_zones(points: DataFrame, centres: list[Point]) -> DataFrame:
    """Add the index of the nearest centre as ``zone``, and its coordinates as ``zone_lat`` and ``zone_lng``."""
    lat_col, lng_col = _COORDINATE_COLS
    distances_sql = ", ".join(
        f"pow({lat_col} - {lat!r}D, 2) + pow({lng_col} - {lng!r}D, 2)"
        for lat, lng in centres
    )
    distances_df = points.withColumn(
        "_distances", F.expr(f"CAST(array({distances_sql}) AS array<double>)")
    )
    zone = (F.array_position("_distances", F.array_min("_distances")) - 1).cast("int")
    centre = F.lit([list(point) for point in centres]).cast("array<array<double>>")[
        F.col("zone")
    ]
    assigned_df = distances_df.select(*points.columns, zone.alias("zone"))
    return assigned_df.withColumns({"zone_lat": centre[0], "zone_lng": centre[1]})
