"""Message-passing algorithms on weighted graphs: PageRank, community detection and node embeddings.

Results are checkpointed to shared storage between iterations, which truncates query plans and lets
a job recover from executor loss.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, xxhash64

from shoptrail.errors import NotConvergedError
from shoptrail.functions import evaluate_once
from shoptrail.operators.skew import explode_shard_salts, skew_join, shard_salt
from shoptrail.workspace import materialize, write_intermediate

EDGES_PER_SHARD = 100_000

_CHECKPOINT_INTERVAL = 8
_EDGES_PER_TASK = 1_000_000

# Simultaneous moves can cancel out, so one sweep without improvement does not imply convergence.
_MAX_SWEEPS_WITHOUT_IMPROVEMENT = 3


class Graph:
    """A directed graph built from ``source``, ``target``, ``weight`` rows with no duplicate edges or self-loops.

    Node names are hashed to numeric IDs so that iterations shuffle eight bytes instead of a name.
    ``nodes`` holds each node's ``name``, ``out_weight``, ``in_weight`` and ``fan`` (out-degree).
    ``links`` holds the edges plus a zero-weight self-loop per node, so a node receives its own state
    in the same shuffle as its neighbours' messages. The outgoing edges of hub nodes are sharded.
    """

    def __init__(self, edges: DataFrame, links_per_shard: int = EDGES_PER_SHARD):
        edges = materialize(edges, "links")
        sum_cols = ("out_weight", "fan", "in_weight")
        endpoints = edges.selectExpr(
            "stack(2, source, weight, 1, 0 * weight, target, 0 * weight, 0, weight)"
        )
        totals = (
            endpoints.toDF("name", *sum_cols)
            .groupBy("name")
            .agg(*[F.sum(name).alias(name) for name in sum_cols])
        )
        nodes = write_intermediate(
            totals, "nodes", weight=F.sum("in_weight"), fan=F.max("fan")
        )
        self.size = nodes.size
        self.weight = nodes.measures["weight"] or 1
        self.has_hubs = (nodes.measures["fan"] or 0) >= links_per_shard
        self._links_per_shard = links_per_shard

        hash_funcs = (partial(xxhash64, lit(seed)) for seed in count())
        to_node_id = next(
            hash_func
            for hash_func in hash_funcs
            if nodes.rows.select(hash_func("name")).distinct().count() == self.size
        )
        self.nodes = nodes.rows.withColumn("node", to_node_id("name"))
        self_loops = nodes.rows.selectExpr(
            "name AS source", "name AS target", "0 AS weight"
        )
        sources = nodes.rows.withColumnRenamed("name", "source")
        self.links = skew_join(
            edges.unionByName(self_loops), sources, ["source"], "fan"
        ).select(
            to_node_id("source").alias("source"),
            to_node_id("target").alias("target"),
            shard_salt("fan", links_per_shard, "target").alias("shard"),
            "weight",
            "out_weight",
        )

    def with_target_weights(self) -> DataFrame:
        """Return the edges with the ``in_weight`` of their target node."""
        return skew_join(
            self.links,
            self.nodes.selectExpr("node AS target", "in_weight"),
            ["target"],
            "in_weight",
        )

    def send(self, node_values: DataFrame, edges: DataFrame) -> DataFrame:
        """Join each node's values, which must include ``fan``, to its outgoing ``edges``."""
        node_values = node_values.withColumnRenamed("node", "source")
        if not self.has_hubs:
            return edges.join(node_values.hint("shuffle_hash"), "source")
        replicated = node_values.withColumn(
            "shard", explode_shard_salts("fan", self._links_per_shard)
        )
        return edges.join(replicated.hint("shuffle_hash"), ["source", "shard"])

    @contextmanager
    def resident_links(self) -> Iterator[DataFrame]:
        """Cache a symmetric graph's edges, partitioned by join key so that :meth:`send` only shuffles node values.

        Edges whose target is a hub carry its ``in_weight`` as ``hub_weight``.
        """
        spark = self.links.sparkSession
        hubs = self.nodes.where(col("fan") >= self._links_per_shard)
        hubs = materialize(
            hubs.selectExpr("node AS target", "fan", "in_weight AS hub_weight"), "hubs"
        )
        checkpoint = write_intermediate(
            skew_join(self.links, hubs, ["target"], "fan", "left").drop(
                "fan", "out_weight"
            ),
            "links",
        )
        num_partitions = max(
            spark.sparkContext.defaultParallelism, checkpoint.size // _EDGES_PER_TASK
        )
        edges = checkpoint.rows.repartition(
            num_partitions, *(["source", "shard"] if self.has_hubs else ["source"])
        ).persist()
        try:
            # The planner only uses a cached DataFrame's partitioning once the cache is materialized.
            edges.count()
            yield edges
        finally:
            edges.unpersist()

    def named(self, node_values: DataFrame) -> DataFrame:
        """Replace node IDs with node names and append each node's ``in_weight``."""
        joined = self.nodes.select("node", "name", "in_weight").join(
            node_values, "node"
        )
        return joined.withColumn("node", col("name")).select(
            *node_values.columns, "in_weight"
        )


def _self_message(col_name: str) -> Column:
    """Return an aggregate expression that selects the value sent over a node's self-loop."""
    return expr(f"max(if(source = target, {col_name}, NULL))")


def page_rank(
    graph: Graph, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return each ``node`` with its PageRank ``score``, within relative error ``tolerance``, and its ``in_weight``.

    Redistributing the rank of dangling nodes only scales the solution of x = 1 + damping * inflow(x),
    so this solves that equation and normalizes by the sum at the end. Iterations between two
    checkpoints reuse one shuffle of the edges, so each iteration only shuffles scores.
    """
    if not graph.size:
        return graph.named(graph.nodes.selectExpr("node", "0D AS score"))
    transition_weight = expr(
        f"if(weight > 0, {damping}D * weight / out_weight, 0) AS share"
    )
    transitions = materialize(
        graph.links.select("source", "target", "shard", transition_weight), "routes"
    )
    agg_exprs = [
        expr("1 + sum(share * score) AS score"),
        _self_message("score").alias("previous"),
        _self_message("fan").alias("fan"),
    ]
    metrics = {
        "change": expr("max(abs(previous / score - 1))"),
        "total": F.sum("score"),
        "not_passed_on": expr(f"sum(score * if(fan > 0, 1 - {damping}D, 1))"),
    }

    # A node's error is at most the last relative change times the mean length of the walks that
    # contribute to its score. Walks of length k contribute at most N * damping^k, which bounds
    # that mean. Normalization can double the error.
    max_mean_walk_length = math.log(graph.size) / -math.log(damping) + 2 / (1 - damping)
    convergence_threshold = tolerance / (2 * max_mean_walk_length)
    initial_score = 1 + col("in_weight") * (
        damping / (1 - damping) * graph.size / graph.weight
    )
    scores = graph.nodes.select("node", initial_score.alias("score"), "fan")
    checkpoint = None
    while not checkpoint or checkpoint.measures["change"] > convergence_threshold:
        for _ in range(_CHECKPOINT_INTERVAL):
            scores = (
                graph.send(scores, transitions)
                .groupBy(col("target").alias("node"))
                .agg(*agg_exprs)
            )
        checkpoint = write_intermediate(
            scores, "scores", replaces=checkpoint, **metrics
        )
        # At convergence, rank lost equals rank added. Rescaling to match removes the slowest-decaying error early.
        scores = checkpoint.rows.withColumn(
            "score", col("score") * (graph.size / checkpoint.measures["not_passed_on"])
        )
    return graph.named(
        checkpoint.rows.select(
            "node", (col("score") / checkpoint.measures["total"]).alias("score")
        )
    )


def communities(
    graph: Graph, resolution: float = 1.0, max_sweeps: int = 200
) -> DataFrame:
    """Detect communities in a symmetric graph and return each ``node`` with its ``community`` and ``in_weight``.

    Each sweep moves a node to the neighbouring community with the highest modularity gain: the edge
    weight in excess of that expected for the community's size. This keeps hubs from absorbing the
    whole graph. Neighbours that move simultaneously could oscillate forever, so each sweep skips a
    different quarter of the nodes. Iteration stops when no node has a better community or modularity
    stops improving, and the best assignment is returned.

    Raises ``NotConvergedError`` if modularity is still improving after ``max_sweeps``.
    """
    with graph.resident_links() as edges:
        return graph.named(_optimize_modularity(graph, edges, resolution, max_sweeps))


def _optimize_modularity(
    graph: Graph, edges: DataFrame, resolution: float, max_sweeps: int
) -> DataFrame:
    assignments = graph.nodes.selectExpr(
        "node", "node AS community", "in_weight AS volume", "fan", "in_weight"
    )
    best_checkpoint = None
    best_modularity = -math.inf
    stalled_sweeps = 0
    for sweep in range(max_sweeps):
        next_community = expr(
            f"if(pmod(xxhash64({sweep}, node), 4) = 0, current, best)"
        )
        updated = _find_best_communities(
            graph, edges, assignments, resolution
        ).withColumn("community", next_community)
        checkpoint = write_intermediate(
            updated,
            "communities",
            modularity=F.sum("modularity"),
            settled=expr("every(best = current)"),
        )
        modularity = round(checkpoint.measures["modularity"] or 0, 6)
        if modularity > best_modularity:
            previous_best = best_checkpoint
            best_checkpoint = checkpoint
            best_modularity = modularity
            stalled_sweeps = 0
            if previous_best:
                previous_best.discard()
        else:
            stalled_sweeps += 1
        if (
            not checkpoint.size
            or checkpoint.measures["settled"]
            or stalled_sweeps == _MAX_SWEEPS_WITHOUT_IMPROVEMENT
        ):
            return best_checkpoint.rows.selectExpr("node", "current AS community")
        volumes = checkpoint.rows.groupBy("community").agg(
            F.sum("in_weight").alias("volume"), F.count("*").alias("size")
        )
        assignments = skew_join(
            checkpoint.rows, materialize(volumes, "volumes"), ["community"], "size"
        )
        assignments = assignments.select(
            "node", "community", "volume", "fan", "in_weight"
        )
    raise NotConvergedError(f"Modularity was still rising after {max_sweeps} sweeps")


def _find_best_communities(
    graph: Graph, edges: DataFrame, assignments: DataFrame, resolution: float
) -> DataFrame:
    """Return each node's ``current`` and ``best`` community and its contribution to the current ``modularity``."""
    # Only the candidate row for a node's current community includes its self-loop, so only it has a non-null `fan`.
    expected_weight = f"{resolution / graph.weight!r}D * in_weight * (volume - if(fan IS NULL, 0, in_weight))"
    # Compare gains at a fixed precision so that floating-point summation order cannot break a tie.
    sort_key = f"(rint(1e8 * (weight - {expected_weight})), fan IS NOT NULL, community)"
    node_modularity = f"(weight - {resolution / graph.weight!r}D * in_weight * volume) / {graph.weight!r}D"

    def send_messages(edge_subset: DataFrame) -> DataFrame:
        target_exprs = [
            "if(source = target, fan, NULL) AS fan",
            "if(source = target, in_weight, hub_weight) AS in_weight",
        ]
        return graph.send(assignments, edge_subset).selectExpr(
            "target", "community", "volume", "weight", *target_exprs
        )

    def aggregate_candidates(messages: DataFrame) -> DataFrame:
        agg_exprs = [F.max(name).alias(name) for name in ("volume", "fan", "in_weight")]
        return messages.groupBy("target", "community").agg(
            F.sum("weight").alias("weight"), *agg_exprs
        )

    def select_best(candidates: DataFrame) -> DataFrame:
        return candidates.groupBy(col("target").alias("node")).agg(
            F.max("in_weight").alias("in_weight"),
            expr(f"max_by(community, {sort_key}) AS best"),
            expr("max_by(community, fan) AS current"),
            expr(f"max_by({node_modularity}, fan) AS modularity"),
            F.max("fan").alias("fan"),
        )

    # Messages to non-hub nodes need a single shuffle. Messages to hubs are aggregated in stages to avoid skew.
    non_hub_candidates = aggregate_candidates(
        send_messages(edges.where("hub_weight IS NULL")).repartition("target")
    )
    non_hub_best = select_best(
        non_hub_candidates.withColumn(
            "in_weight", F.max("in_weight").over(Window.partitionBy("target"))
        )
    )
    return (
        non_hub_best.union(
            select_best(
                aggregate_candidates(
                    send_messages(edges.where("hub_weight IS NOT NULL"))
                )
            )
        )
        if graph.has_hubs
        else non_hub_best
    )


def random_vector(node_col: str, dimensions: int, seed: int = 1) -> Column:
    """Derive a deterministic unit vector from ``node_col``. Vectors of different nodes are nearly orthogonal."""
    sign_expr = f"sign(xxhash64({seed}, axis, {node_col}))"
    return expr(
        f"transform(sequence(1, {dimensions}), axis -> {sign_expr} / sqrt({dimensions}))"
    )


def compute_node_embeddings(
    graph: Graph, dimensions: int = 32, iterations: int = 4, seed: int = 1
) -> DataFrame:
    """Embed each ``node`` of a symmetric graph as a unit ``vector`` close to those of related nodes.

    Vectors are initialized randomly, then repeatedly replaced by the normalized sum of their
    neighbours' vectors (Chen et al., "Fast and Accurate Network Embeddings", 2019). Edges are weighted
    by pointwise mutual information (PMI), so a hub connected to every node does not collapse the
    embeddings. The vectors stay distributed as DataFrame rows; there is no centralized model.
    """
    pmi = f"ln(weight * {graph.weight!r}D / (out_weight * in_weight))"
    # The self-loop retains part of a node's own vector, which stops pairs of nodes from swapping vectors.
    propagation_weight = expr(
        f"if(source = target, out_weight / 4, weight * {pmi}) AS pull"
    )
    positive_edges = (
        graph.with_target_weights()
        .select("source", "target", "shard", propagation_weight)
        .where("pull > 0")
    )
    edges = materialize(positive_edges, "links")
    weighted_sums = ", ".join(
        f"sum(pull * vector[{axis}])" for axis in range(dimensions)
    )
    vectors = graph.nodes.select(
        "node", "fan", random_vector("node", dimensions, seed).alias("vector")
    )
    checkpoint = None
    for _ in range(iterations):
        normalized = (
            graph.send(vectors, edges)
            .groupBy(col("target").alias("node"))
            .agg(
                _self_message("fan").alias("fan"),
                expr(f"array({weighted_sums}) AS sums"),
            )
            .withColumn(
                "length",
                evaluate_once(
                    expr("sqrt(aggregate(sums, 0D, (total, x) -> total + x * x))")
                ),
            )
            .selectExpr("node", "fan", "transform(sums, x -> x / length) AS vector")
        )
        checkpoint = write_intermediate(normalized, "vectors", replaces=checkpoint)
        vectors = checkpoint.rows
    return graph.named(vectors.drop("fan")).drop("in_weight")
