"""Tests for the graph algorithms and Markov chain solver against reference solutions."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby, pairwise

import numpy as np
import pytest

from shoptrail.definitions import get_sql_definition
from shoptrail.errors import NotConvergedError
from shoptrail.operators.connectivity import connected_components, shortest_paths_to
from shoptrail.operators.markov import compute_removal_probabilities
from shoptrail.operators.propagation import Graph, communities, page_rank
from shoptrail.plans.audience.identity import resolve_identities
from shoptrail.plans.marketing.campaigns import (
    campaign_removal_effects,
    compute_removal_effects,
)
from shoptrail.plans.site.pages import page_importance
from tests.support.results import assert_same_rows, rows, sql_rows
from tests.support.shop import make_event, create_dataset_df, create_df_from_tuples
from tests.support.shuffles import measure_shuffle_rows


def exact_page_rank(weights):
    """Compute PageRank as the stationary distribution of the full transition matrix."""
    node_index = {
        node: i for i, node in enumerate({node for edge in weights for node in edge})
    }
    adjacency = np.zeros((len(node_index), len(node_index)))
    for (source, target), weight in weights.items():
        adjacency[node_index[target], node_index[source]] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    damped_transitions = 0.85 * adjacency / adjacency.sum(axis=0)
    scores = np.linalg.solve(
        np.eye(len(node_index)) - damped_transitions,
        np.full(len(node_index), 0.15 / len(node_index)),
    )
    return dict(zip(node_index, scores))


def exact_conversion_probability(transition_counts, removed_state=None):
    """Solve the Markov chain for the conversion probability, treating ``removed_state`` as a non-converting sink."""
    states = sorted({source for source, _ in transition_counts} - {removed_state})
    outgoing_counts = {
        state: sum(
            count for (source, _), count in transition_counts.items() if source == state
        )
        for state in states
    }
    transition_matrix = np.array(
        [[transition_counts[a, b] / outgoing_counts[a] for b in states] for a in states]
    )
    order_probabilities = [
        transition_counts[state, "ORDERED"] / outgoing_counts[state] for state in states
    ]
    return np.linalg.solve(
        np.eye(len(states)) - transition_matrix, order_probabilities
    )[states.index("START")]


def group_by_label(labels_df):
    groups = defaultdict(set)
    for node, label, *_ in rows(labels_df):
        groups[label].add(node)
    return sorted(map(sorted, groups.values()))


@pytest.mark.usefixtures("many_tasks")
def test_long_chains_and_stars_are_single_components(spark):
    chain = random.Random(1).sample(range(120), 120)
    edges = [
        *pairwise(chain),
        *[(200, leaf) for leaf in range(201, 300)],
        (400, 401),
        (401, 400),
        (500, 500),
    ]
    components_df = connected_components(
        create_df_from_tuples(spark, "source target", edges).repartition(8, "target")
    )
    assert group_by_label(components_df) == [
        list(range(120)),
        list(range(200, 300)),
        [400, 401],
    ]


def test_shared_identifier_links_at_most_twenty_devices(spark):
    events = [make_event(device_id=f"a{i:02}", user_id_db="family") for i in range(20)]
    events += [
        make_event(device_id=f"b{i:02}", email_address="family") for i in range(21)
    ]
    clusters = Counter(
        row[1:]
        for row in rows(
            resolve_identities(create_dataset_df(spark, "shop_events", events * 2))
        )
    )
    assert clusters == {("a00", 20): 20} | {(f"b{i:02}", 1): 1 for i in range(21)}


def test_page_rank_matches_exact_solution_within_tolerance(spark, small_shop):
    urls = sql_rows(small_shop, "SELECT referrer_url, current_url FROM shop_events")
    edges = [
        tuple(re.split("[?#]", url or "")[0].lower() for url in pair) for pair in urls
    ]
    weights = Counter(edge for edge in edges if all(edge) and edge[0] != edge[1])
    ranks = rows(page_importance(spark, small_shop))
    assert {page: score for page, score, _ in ranks} == pytest.approx(
        exact_page_rank(weights), rel=1e-3
    )
    assert Counter({page: weight for page, _, weight in ranks}) == Counter(
        target for _, target in weights.elements()
    )


def test_page_rank_with_sharded_hub_chain_and_rank_sink(spark):
    weights = {(0, leaf): leaf for leaf in range(1, 30)} | {
        (leaf, 0): 1 for leaf in range(1, 20)
    }
    weights |= dict.fromkeys(pairwise(range(29, 60)), 1) | {(59, 58): 1}
    edges_df = create_df_from_tuples(
        spark,
        "source target weight",
        [(*edge, weight) for edge, weight in weights.items()],
    )
    ranks = rows(page_rank(Graph(edges_df, links_per_shard=4)))
    assert {node: score for node, score, _ in ranks} == pytest.approx(
        exact_page_rank(weights), rel=1e-3
    )


@pytest.mark.usefixtures("many_tasks")
def test_cliques_sharing_a_hub_form_separate_communities(spark):
    cliques = [list(range(start, start + 6)) for start in (10, 20, 30, 40)]
    pairs = [pair for clique in cliques for pair in combinations([0, *clique], 2)]
    edges_df = create_df_from_tuples(
        spark,
        "source target weight",
        [(*edge, 1.0) for a, b in pairs for edge in ((a, b), (b, a))],
    )
    assert (
        group_by_label(
            communities(Graph(edges_df, links_per_shard=10)).where("node > 0")
        )
        == cliques
    )
    with pytest.raises(NotConvergedError):
        communities(Graph(edges_df), max_sweeps=1)


@pytest.mark.usefixtures("many_tasks")
def test_label_propagation_sweep_shuffles_one_row_per_edge(spark):
    pairs = random.Random(3).sample(list(combinations(range(200), 2)), 4000)
    edges = [(*edge, 1.0) for a, b in pairs for edge in ((a, b), (b, a))]
    graph = Graph(create_df_from_tuples(spark, "source target weight", edges))

    def count_shuffled_rows(num_sweeps):
        return measure_shuffle_rows(
            spark,
            lambda: pytest.raises(
                NotConvergedError, communities, graph, max_sweeps=num_sweeps
            ),
        )

    assert count_shuffled_rows(2) - count_shuffled_rows(1) < 1.25 * len(edges)


@pytest.mark.usefixtures("many_tasks")
def test_shortest_paths_through_hub_without_broadcast_joins(spark):
    edges_df = create_df_from_tuples(
        spark,
        "source target",
        [(1, 0), (0, 1), (0, 99), *[(leaf, 1) for leaf in range(2, 50)]],
    )
    paths_df = shortest_paths_to(create_df_from_tuples(spark, "node", [(0,)]), edges_df)
    assert rows(paths_df) == [
        (0, 0, None),
        (1, 1, 0),
        *[(leaf, 2, 1) for leaf in range(2, 50)],
    ]


def build_device_journeys(shop):
    """Yield each device's state sequence from START to ORDERED or LOST."""
    tracked_events_sql = get_sql_definition("tracked_events")
    events = sql_rows(
        shop,
        f"SELECT device_id, time_stamp, _id, lower(utm_source), collection FROM ({tracked_events_sql})",
    )
    for _, device_events in groupby(events, key=lambda row: row[0]):
        journey, outcome = ["START"], "LOST"
        for *_, source, event_type in device_events:
            if source not in (None, "", "false"):
                journey.append(source)
            if event_type == "checkout_success":
                outcome = "ORDERED"
                break
        yield [*journey, outcome]


def test_removal_effects_match_exact_solution_for_each_source(spark, shop):
    journeys = list(build_device_journeys(shop))
    transition_counts = Counter(
        transition for journey in journeys for transition in pairwise(journey)
    )
    base_probability = exact_conversion_probability(transition_counts)
    expected = []
    for source in sorted({source for source, _ in transition_counts} - {"START"}):
        removal_probability = exact_conversion_probability(transition_counts, source)
        expected.append(
            (
                source,
                sum(source in journey for journey in journeys),
                base_probability,
                removal_probability,
                1 - removal_probability / base_probability,
            )
        )
    assert_same_rows(rows(campaign_removal_effects(spark, shop)), expected)


def test_removal_effect_is_null_without_orders(spark):
    events_df = create_dataset_df(
        spark,
        "shop_events",
        [make_event(utm_source="Ads"), make_event(utm_source="ads")],
    )
    assert rows(compute_removal_effects(events_df)) == [("ads", 1, 0.0, 0.0, None)]


def test_removal_probabilities_with_self_loops_and_dead_ends(spark):
    transition_counts = Counter(
        {
            ("START", "a"): 5,
            ("START", "b"): 2,
            ("START", "ORDERED"): 1,
            ("a", "a"): 900,
            ("a", "b"): 1,
        }
    )
    transition_counts += {
        ("a", "LOST"): 30,
        ("a", "ORDERED"): 9,
        ("b", "a"): 1,
        ("b", "ORDERED"): 30,
    }
    transition_counts += {("b", "c"): 9, ("c", "LOST"): 1}
    transitions_df = create_df_from_tuples(
        spark,
        "source target steps",
        [(*transition, count) for transition, count in transition_counts.items()],
    )
    expected = [
        (
            state,
            exact_conversion_probability(transition_counts),
            exact_conversion_probability(transition_counts, state),
        )
        for state in "abc"
    ]
    assert_same_rows(
        rows(compute_removal_probabilities(transitions_df, "START", "ORDERED")),
        expected,
    )


@pytest.mark.parametrize("sources", [10, 2000])
def test_removal_probabilities_match_iterative_solution_for_any_chain_size(
    spark, sources
):
    rng = random.Random(sources)
    source_names = [f"s{i}" for i in range(sources)]
    journeys = [
        [name, *rng.choices(source_names[: rng.choice([5, sources])], k=2)]
        for name in source_names * 2
    ]
    transition_counts = Counter(
        transition
        for journey in journeys
        for transition in pairwise(["START", *journey, rng.choice(["ORDERED", "LOST"])])
    )
    transitions_df = create_df_from_tuples(
        spark,
        "source target steps",
        [(*transition, count) for transition, count in transition_counts.items()],
    )
    actual = {
        state: probabilities
        for state, *probabilities in rows(
            compute_removal_probabilities(transitions_df, "START", "ORDERED")
        )
    }

    state_index = {
        state: i for i, state in enumerate(["START", "ORDERED", "LOST", *source_names])
    }
    source, target, count = np.array(
        [(state_index[a], state_index[b], n) for (a, b), n in transition_counts.items()]
    ).T

    def solve_iteratively(removed_state):
        conversion_probabilities = np.zeros(len(state_index))
        for _ in range(200):
            conversion_probabilities[
                [state_index["ORDERED"], state_index[removed_state]]
            ] = (1, 0)
            conversion_probabilities = np.bincount(
                source,
                conversion_probabilities[target]
                * count
                / np.bincount(source, count)[source],
                len(state_index),
            )
        return conversion_probabilities[0]

    assert actual.keys() == set(source_names)
    for name in source_names[:10] + source_names[10::50]:
        assert actual[name] == pytest.approx(
            [solve_iteratively("LOST"), solve_iteratively(name)], rel=1e-9
        )


def test_crawler_loop_between_two_sources_does_not_stall_solver(spark):
    transition_counts = Counter(
        {("START", "a"): 1, ("START", "b"): 1, ("a", "b"): 10**6, ("b", "a"): 10**6}
    )
    transition_counts += {
        ("a", "ORDERED"): 1,
        ("b", "LOST"): 1,
        ("START", "ORDERED"): 2,
    }
    transitions_df = create_df_from_tuples(
        spark,
        "source target steps",
        [(*transition, count) for transition, count in transition_counts.items()],
    )
    expected = [
        (
            state,
            exact_conversion_probability(transition_counts),
            exact_conversion_probability(transition_counts, state),
        )
        for state in "ab"
    ]
    assert_same_rows(
        rows(compute_removal_probabilities(transitions_df, "START", "ORDERED")),
        expected,
    )
