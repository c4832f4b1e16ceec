"""Connected components and shortest paths over edge lists with ``source`` and ``target`` columns.

Each iteration is checkpointed to shared storage, which truncates the query plan and lets a job
recover from executor loss. The previous iteration's checkpoint is then discarded.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from shoptrail.operators.skew import skew_join
from shoptrail.workspace import materialize, write_intermediate


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by an arbitrary member.

    Edges are treated as undirected. Each iteration contracts every node into its minimum neighbour
    under a new random ordering. This shrinks the graph by a constant factor, so even a path graph
    needs only O(log n) iterations
    (Bögeholz et al., "In-database connected component analysis", 2020).
    """
    checkpoint = write_intermediate(
        edges.where("source != target").select("source", "target"), "links"
    )
    mappings = []
    while True:
        mapping = materialize(
            _find_min_neighbours(checkpoint.rows, seed=len(mappings)), "merges"
        )
        mappings.append(mapping)
        contracted = _relabel_nodes(
            _relabel_nodes(checkpoint.rows, "source", mapping), "target", mapping
        ).where("source != target")
        canonical_edges = contracted.selectExpr(
            "least(source, target) AS source", "greatest(source, target) AS target"
        )
        checkpoint = write_intermediate(
            canonical_edges.distinct(), "links", replaces=checkpoint
        )
        if not checkpoint.size:
            break
    components = mappings.pop()
    for mapping in reversed(mappings):
        component_sizes = mapping.groupBy(col("component").alias("node")).agg(
            F.count("*").alias("degree")
        )
        final_labels = materialize(
            component_sizes.join(components.drop("degree"), "node"), "merges"
        )
        components = _relabel_nodes(mapping, "component", final_labels)
    return components.select("node", "component")


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its minimum neighbour under a seeded random ordering.

    Components are first resolved within each batch, which saves iterations without extra shuffling.
    """

    # Nested functions are pickled by value, so they are shipped to executors with their tasks.
    def find_component_roots(endpoints: np.ndarray, num_nodes: int) -> np.ndarray:
        parents = np.arange(num_nodes)
        while (parents[endpoints[0]] != parents[endpoints[1]]).any():
            np.minimum.at(
                parents, parents[endpoints].max(axis=0), parents[endpoints].min(axis=0)
            )
            while (parents != parents[parents]).any():
                parents = parents[parents]
        return parents

    def label_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            node_ids = np.concatenate([batch["source"], batch["target"]])
            nodes = (
                pd.Series(node_ids)
                .value_counts()
                .rename_axis("node")
                .reset_index(name="degree")
            )
            hashes = pd.util.hash_array(nodes["node"].to_numpy())
            nodes["priority"] = pd.util.hash_array(hashes + np.uint64(seed)).astype(
                "int64"
            )
            nodes = nodes.sort_values("priority", ignore_index=True)
            endpoints = pd.Index(nodes["node"]).get_indexer(node_ids).reshape(2, -1)
            roots = nodes.take(find_component_roots(endpoints, len(nodes))).reset_index(
                drop=True
            )
            yield nodes.assign(priority=roots["priority"], component=roots["node"])

    node_type = edges.schema["source"].dataType.simpleString()
    schema = f"node {node_type}, priority bigint, component {node_type}, degree bigint"
    labelled = edges.mapInPandas(label_batches, schema)
    return labelled.groupBy("node").agg(
        F.min(struct("priority", "component"))["component"].alias("component"),
        F.sum("degree").alias("degree"),
    )


def _relabel_nodes(df: DataFrame, node_col: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its component label, leaving unmapped nodes unchanged."""
    lookup = mapping.selectExpr(
        f"node AS {node_col}", "component AS _merged_into", "degree AS _degree"
    )
    joined = skew_join(df, lookup, [node_col], "_degree", "left")
    return joined.withColumn(node_col, coalesce("_merged_into", node_col)).select(
        *df.columns
    )


def shortest_paths_to(destinations: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` that can reach one of ``destinations``, with its ``distance`` and ``next_node``.

    ``next_node`` is the next hop on a shortest path, with ties going to the smallest node.

    Runs a reverse breadth-first search from the destinations, following only edges into the current frontier.
    Outgoing edges of visited nodes are pruned, so each level scans fewer edges. ``edges`` is read twice
    at the start, so materialize it first.
    """
    edges = edges.where("source != target").select("source", "target")
    endpoints = edges.selectExpr("explode(array(source, target)) AS node")
    degrees = materialize(
        endpoints.groupBy("node").agg(F.count("*").alias("degree")), "degrees"
    )
    null_node = lit(None).cast(edges.schema["source"].dataType)
    roots = (
        destinations.distinct()
        .join(degrees, "node", "left")
        .withColumns({"distance": lit(0), "next_node": null_node})
    )
    edges = skew_join(
        edges, degrees.withColumnRenamed("node", "source"), ["source"], "degree"
    )
    frontier = write_intermediate(roots, "level")
    checkpoint = None
    level_dirs = []
    for distance in count(1):
        level_dirs.append(frontier.folder)
        if not frontier.size:
            return (
                edges.sparkSession.read.schema(frontier.rows.schema)
                .parquet(*level_dirs)
                .drop("degree")
            )
        frontier_nodes = frontier.rows.select("node", "degree")
        flagged = skew_join(
            edges,
            frontier_nodes.toDF("source", "reached"),
            ["source"],
            "reached",
            "left",
        )
        checkpoint = write_intermediate(
            flagged.where("reached IS NULL").drop("reached"),
            "links",
            replaces=checkpoint,
        )
        edges = checkpoint.rows
        incoming_edges = skew_join(
            edges, frontier_nodes.toDF("target", "reached"), ["target"], "reached"
        )
        by_source = incoming_edges.groupBy(col("source").alias("node"), "degree")
        frontier = write_intermediate(
            by_source.agg(
                lit(distance).alias("distance"), F.min("target").alias("next_node")
            ),
            "level",
        )
