"""Behavioural segmentation of devices, such as bouncers, browsers and buyers."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, count_if, expr, log1p

from shoptrail.functions.events import is_event_type
from shoptrail.functions.text import is_non_empty
from shoptrail.schemas import EventType
from shoptrail.sources.datasets import read_events
from shoptrail.workspace import materialize, write_intermediate

COUNTED_EVENTS = {
    "product_views": EventType.PRODUCT_VIEW,
    "listing_views": EventType.LISTING_VIEW,
    "searches": EventType.SEARCH,
    "cart_adds": EventType.CART_ADDITION,
    "order_count": EventType.ORDER,
}

_MAX_ATTEMPTS = 20


def segment_devices(
    events: DataFrame, num_segments: int = 5, min_runs: int = 2
) -> DataFrame:
    """Return each device's event counts and k-means ``segment``, numbered from least to most active.

    Counts are transformed to ln(1 + count). Devices with identical counts form one weighted point, so
    k-means iterates over the distinct points, which stay few regardless of the number of devices.
    """
    counts = [
        count_if(is_event_type(event_type)).alias(name)
        for name, event_type in COUNTED_EVENTS.items()
    ]
    devices = materialize(
        events.where(is_non_empty("device_id")).groupBy("device_id").agg(*counts),
        "device-counts",
    )
    centroids = sorted(
        _fit_centroids(devices, num_segments, min_runs),
        key=lambda centroid: (sum(centroid), centroid),
    )
    return devices.withColumn("segment", _nearest_centroid(centroids))


def _fit_centroids(
    devices: DataFrame, num_segments: int, min_runs: int
) -> list[list[float]]:
    features = array_to_vector(array(*[log1p(name) for name in COUNTED_EVENTS]))
    points = write_intermediate(
        devices.groupBy(*COUNTED_EVENTS)
        .count()
        .select(features.alias("features"), "count"),
        "points",
    )
    if points.size <= num_segments:
        return [point.features.tolist() for point in points.rows.collect()]
    runs = []
    for seed in range(_MAX_ATTEMPTS):
        model = KMeans(
            k=num_segments, weightCol="count", maxIter=100, tol=1e-3, seed=seed
        ).fit(points.rows)
        num_non_empty = sum(size > 0 for size in model.summary.clusterSizes)
        runs.append(
            (
                num_non_empty,
                -model.summary.trainingCost,
                [centroid.tolist() for centroid in model.clusterCenters()],
            )
        )
        if len(runs) >= min_runs and max(runs)[0] == num_segments:
            break
    return max(runs)[2]


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    def build_squared_distance_sql(centroid: list[float]) -> str:
        return " + ".join(
            f"pow(log1p({name}) - {value!r}D, 2)"
            for name, value in zip(COUNTED_EVENTS, centroid)
        )

    distances = f"CAST(array({', '.join(map(build_squared_distance_sql, centroids))}) AS array<double>)"
    return expr(f"int(array_position({distances}, array_min({distances})) - 1)")


def device_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster devices into five segments by activity type and volume."""
    return segment_devices(read_events(spark, data_dir))
