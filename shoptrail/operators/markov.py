"""Removal effects: how each state of an absorbing Markov chain contributes to reaching the goal state."""

import sys
from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, sequence

from shoptrail.workspace import write_intermediate

# Pickle this module by value so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EDGES_PER_TASK = 256
_TOLERANCE = 1e-14
_DIRECTIONS_PER_RESTART = 40
_MAX_RESTARTS = 1000


def compute_removal_probabilities(
    transitions: DataFrame, start: str, goal: str
) -> DataFrame:
    """Compute the probability of reaching ``goal`` from ``start``, at baseline and with each ``state`` removed.

    Entering a removed state counts as failure. ``transitions`` holds transition counts (``source``, ``target``,
    ``steps``) from paths that all terminate; states with no outgoing transitions are absorbing. Given the expected
    visit counts V and each state's probability g of reaching the goal, the probability of succeeding via s is
    g(s) × V(start, s) / V(s, s).

    This requires one sparse linear solve per state. States are sharded across the cluster's cores, and each task
    solves its shard sequentially. A task holds only the distinct edges and a few vectors in memory, never a dense
    states × states matrix.
    """
    edges = write_intermediate(transitions.where("source != target"), "chain-links")
    num_tasks = max(
        1,
        min(
            ceil(edges.size / _EDGES_PER_TASK),
            transitions.sparkSession.sparkContext.defaultParallelism,
        ),
    )

    def solve_shard(shard_key: tuple[pa.Scalar, ...], edge_table: pa.Table) -> pa.Table:
        return _compute_probabilities(
            edge_table, start, goal, slice(shard_key[0].as_py(), None, num_tasks)
        )

    replicated = edges.rows.withColumn(
        "share", explode(sequence(lit(0), lit(num_tasks - 1)))
    )
    output_schema = "state string, base_probability double, probability_without double"
    return (
        replicated.repartitionById(num_tasks, "share")
        .groupBy("share")
        .applyInArrow(solve_shard, output_schema)
    )


def _compute_probabilities(
    edges: pa.Table, start: str, goal: str, shard: slice
) -> pa.Table:
    states = pc.unique(edges["source"]).sort()
    num_states = len(states)
    start_idx = states.index(start).as_py()
    sources, targets = (
        pc.index_in(edges[name], states).fill_null(-1).to_numpy()
        for name in ("source", "target")
    )
    counts = edges["steps"].to_numpy().astype(float)
    # No transient state's inflow exceeds its outflow, so the scaled system is positive definite.
    scale = np.bincount(sources, counts, num_states) ** -0.5
    goal_counts = np.bincount(
        sources, counts * pc.equal(edges["target"], goal).to_numpy(), num_states
    )
    sources, targets, counts = (
        values[targets >= 0] for values in (sources, targets, counts)
    )
    weights = scale[sources] * counts * scale[targets]

    def solve(rhs: np.ndarray) -> np.ndarray:
        return scale * _solve_gcr(
            lambda x: x - np.bincount(sources, weights * x[targets], num_states),
            scale * rhs,
        )

    goal_probs = solve(goal_counts)
    shard_states = np.setdiff1d(np.arange(num_states)[shard], start_idx)
    visits = (
        solve(np.arange(num_states) == state)[[start_idx, state]]
        for state in shard_states
    )
    hitting_probs = np.array(
        [from_start / from_state for from_start, from_state in visits]
    )
    base_probs = np.full(len(shard_states), goal_probs[start_idx])
    removal_probs = np.maximum(
        base_probs - goal_probs[shard_states] * hitting_probs, 0.0
    )
    return pa.table(
        {
            "state": states.take(shard_states),
            "base_probability": base_probs,
            "probability_without": removal_probs,
        }
    )


def _solve_gcr(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve a linear system with the restarted generalised conjugate residual (GCR) method.

    Unlike iterating the chain step by step, this is not slowed by long cycles.
    """
    solution = np.zeros(len(rhs))
    residual = rhs.copy()
    directions, basis = np.empty((2, _DIRECTIONS_PER_RESTART, len(rhs)))
    abs_tolerance = _TOLERANCE * np.linalg.norm(rhs)
    for _ in range(_MAX_RESTARTS):
        for step in range(_DIRECTIONS_PER_RESTART):
            if np.linalg.norm(residual) <= abs_tolerance:
                return solution
            basis_vector = matvec(residual)
            coeffs = basis[:step] @ basis_vector
            direction = residual - coeffs @ directions[:step]
            basis_vector = basis_vector - coeffs @ basis[:step]
            norm = np.linalg.norm(basis_vector)
            directions[step], basis[step] = direction / norm, basis_vector / norm
            step_size = basis[step] @ residual
            solution += step_size * directions[step]
            residual -= step_size * basis[step]
    raise ArithmeticError(
        "The chain's equations did not converge; do all its walks end?"
    )
