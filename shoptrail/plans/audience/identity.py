"""Cross-device identity resolution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, collect_list, count, posexplode, size

from shoptrail.functions.text import is_non_empty, normalize_email, empty_to_null
from shoptrail.operators.connectivity import connected_components
from shoptrail.operators.ordering import top_n_per_group
from shoptrail.operators.skew import skew_join
from shoptrail.sources.datasets import read_events
from shoptrail.workspace import materialize


def build_device_links(events: DataFrame, max_devices: int = 20) -> DataFrame:
    """Build edges between devices sharing an account or email, as a star around the minimum id instead of all pairs.

    An identifier on more than ``max_devices`` devices is treated as a placeholder and produces no edges.
    Keeping ``max_devices + 1`` devices is enough to detect this, so the rest are never shuffled.
    """
    identifiers = array(empty_to_null("user_id_db"), normalize_email("email_address"))
    device_identifiers = (
        events.where(is_non_empty("device_id"))
        .select("device_id", posexplode(identifiers).alias("kind", "identifier"))
        .where("identifier IS NOT NULL")
        .distinct()
    )
    device_groups = (
        top_n_per_group(
            device_identifiers, ["kind", "identifier"], ["device_id"], max_devices + 1
        )
        .groupBy("kind", "identifier")
        .agg(collect_list("device_id").alias("devices"))
        .where(size("devices").between(2, max_devices))
    )
    return device_groups.selectExpr(
        "array_min(devices) AS source", "explode(devices) AS target"
    )


def resolve_identities(events: DataFrame, max_devices: int = 20) -> DataFrame:
    """Return each device with its cluster id (the minimum device id in the cluster) and cluster size."""
    components = connected_components(build_device_links(events, max_devices))
    clusters = components.groupBy("component").agg(
        F.min("node").alias("cluster_id"), count("*").alias("cluster_size")
    )
    members = skew_join(
        components, materialize(clusters, "clusters"), ["component"], "cluster_size"
    )
    devices = events.where(is_non_empty("device_id")).select("device_id").distinct()
    return devices.join(
        members.withColumnRenamed("node", "device_id"), "device_id", "left"
    ).selectExpr(
        "device_id",
        "coalesce(cluster_id, device_id) AS cluster_id",
        "coalesce(cluster_size, 1) AS cluster_size",
    )


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster devices that are transitively linked by shared accounts or email addresses."""
    return resolve_identities(read_events(spark, data_dir))
