"""Test graph algorithms against brute-force results on chains, hubs, cycles and random graphs."""

import math
from random import Random
from unittest.mock import patch

import numpy as np
import pytest

from jobmart.operators import graphs
from jobmart.queries.graphs import step_flow_success_odds
from tests.builders import make_df, make_log_row, with_ids, write_extracts
from tests.comparing import rows_of

NUM_NODES = 130


def mixed_topology_edges():
    """Return weighted edges: a cycle, two linked cycles, a two-way hub, self-loops, random edges."""
    rng = Random(3)
    node_ids = rng.sample(range(NUM_NODES), NUM_NODES)
    pairs = [(n, (n + 1) % 20) for n in range(20)]
    pairs += [
        (20, 21),
        (21, 20),
        (21, 22),
        (22, 23),
        (23, 24),
        (24, 23),
        (25, 25),
        (0, 0),
    ]
    pairs += [pair for spoke in range(31, 40) for pair in ((30, spoke), (spoke, 30))]
    pairs += [
        (rng.randrange(40, NUM_NODES), rng.randrange(40, NUM_NODES)) for _ in range(80)
    ]
    return [
        (node_ids[src], node_ids[dst], rng.choice([0, 1, 1, 5, 40]))
        for src, dst in pairs
    ]


def all_pairs_shortest_paths(edges, excluded_node=None):
    """Return the minimum cost between all node pairs over one or more edges (Floyd-Warshall)."""
    cost = np.full((NUM_NODES, NUM_NODES), math.inf)
    for src, dst, weight in edges:
        if dst != excluded_node:
            cost[src, dst] = min(cost[src, dst], weight)
    for via in range(NUM_NODES):
        cost = np.minimum(cost, cost[:, [via]] + cost[[via], :])
    return cost


def make_edges_df(spark, edges):
    return make_df(spark, edges, "src int, dst int, weight int")


@pytest.mark.parametrize("avoid_origin", [False, True])
def test_shortest_paths(spark, avoid_origin):
    edges = make_edges_df(spark, mixed_topology_edges())
    paths_df = graphs.shortest_paths(
        edges.toDF("origin", "node", "cost"), edges, avoid_origin
    )
    assert rows_of(paths_df) == [
        (origin, node, cost)
        for origin in range(NUM_NODES)
        for node, cost in enumerate(
            all_pairs_shortest_paths(
                mixed_topology_edges(), origin if avoid_origin else None
            )[origin]
        )
        if cost < math.inf
    ]


def test_long_chain_converges_in_few_iterations(spark):
    chain = make_edges_df(spark, [(n, n + 1, 1) for n in range(500)])
    with patch.object(graphs, "_keep_least", wraps=graphs._keep_least) as iteration_spy:
        hops_df = graphs.compute_min_hops(
            make_df(spark, [(0, 0)], "origin int, node int"), chain
        )
    assert rows_of(hops_df, "node", "hops") == [(n, n) for n in range(501)]
    assert iteration_spy.call_count <= 10


def test_long_chain_with_hub_converges_in_few_iterations(spark):
    edges = [(n, n + 1, 1) for n in range(500)]
    edges += [
        edge for n in range(50) for edge in ((1000 + n, 100, 1), (100, 2000 + n, 1))
    ]
    seed_df = make_df(spark, [(0, 0)], "origin int, node int")
    with patch.object(graphs, "_keep_least", wraps=graphs._keep_least) as iteration_spy:
        hops_df = graphs.compute_min_hops(seed_df, make_edges_df(spark, edges))
    spokes = [(2000 + n, 101) for n in range(50)]
    assert rows_of(hops_df, "node", "hops") == [(n, n) for n in range(501)] + spokes
    assert iteration_spy.call_count <= 16


def test_connected_components(spark):
    edges = mixed_topology_edges()
    connected = (
        all_pairs_shortest_paths(
            edges + [(dst, src, weight) for src, dst, weight in edges]
        )
        < math.inf
    )
    components = {
        node: int(np.argmax(connected[node]))
        for node in range(NUM_NODES)
        if connected[node].any()
    }
    expected = [
        (node, component) for node, component in components.items() if node != component
    ]
    assert rows_of(graphs.connected_components(make_edges_df(spark, edges))) == expected


def test_loops_returns_cyclic_strongly_connected_components(spark):
    reachable = all_pairs_shortest_paths(mixed_topology_edges()) < math.inf
    same_component = reachable & reachable.T
    expected = [
        (node, int(np.argmax(same_component[node])))
        for node in range(NUM_NODES)
        if same_component[node, node]
    ]
    assert (
        rows_of(graphs.loops(make_edges_df(spark, mixed_topology_edges()))) == expected
    )


def test_success_probabilities_match_transition_matrix_limit(spark, tmp_path):
    rng, steps_per_job = Random(5), 5
    steps = [
        dict(
            job_id=f"J{job}",
            step_id=step,
            on_success_action=rng.choice([1, 2, 3, 3, 3, 4, 4]),
            on_fail_action=rng.choice([1, 2, 3, 4, 4, 4, 9]),
            on_success_step_id=rng.randint(1, steps_per_job + 1),
            on_fail_step_id=rng.randint(1, steps_per_job + 1),
        )
        for job in range(40)
        for step in range(1, steps_per_job + 1)
    ]
    statuses_by_step = {
        (s["job_id"], s["step_id"]): rng.choices([0, 1, 1, 2], k=6) for s in steps
    }
    log = with_ids(
        [
            make_log_row(*step, "2024-01-01", 1, s)
            for step, statuses in statuses_by_step.items()
            for s in statuses
        ]
    )
    source = write_extracts(tmp_path, job_steps=steps, job_history=log + log[:50])

    # State 0 is the absorbing success state; the last state represents all failure outcomes.
    transitions = {
        f"J{job}": np.diag([1.0] + [0.0] * (steps_per_job + 1)) for job in range(40)
    }
    for step in steps:
        step_id, statuses = (
            step["step_id"],
            statuses_by_step[step["job_id"], step["step_id"]],
        )
        success_prob = (statuses.count(1) + 1) / (
            statuses.count(1) + statuses.count(0) + 2
        )
        for branch, branch_prob in (
            ("on_success", success_prob),
            ("on_fail", 1 - success_prob),
        ):
            targets = {1: 0, 3: step_id + 1, 4: step[f"{branch}_step_id"]}
            transitions[step["job_id"]][
                step_id, targets.get(step[f"{branch}_action"], -1)
            ] += branch_prob
    limits = {
        job: np.linalg.matrix_power(matrix, 2**30)
        for job, matrix in transitions.items()
    }

    actual = rows_of(
        step_flow_success_odds(spark, source), "job_id", "step_id", "run_chance"
    )
    assert len(actual) == len(steps)
    assert [success_prob for _, _, success_prob in actual] == pytest.approx(
        [limits[job][step, 0] for job, step, _ in actual], rel=1e-9, abs=0
    )
