"""Tests that compare graph algorithms with brute-force reference implementations."""

import random

import numpy as np
import pytest

from casewatch.operators import graphs
from casewatch.operators.graphs import connected_components, page_rank
from casewatch.queries import indicators
from tests.comparing import assert_same_rows, connect, sorted_rows


def reference_connected_components(edges: list[tuple]) -> dict:
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }


def reference_page_rank(
    nodes: list, edges: list[tuple], damping: float = 0.85
) -> list[float]:
    node_index = {node: index for index, node in enumerate(nodes)}
    adjacency = np.zeros((len(nodes), len(nodes)))
    for origin, destination, weight in edges:
        adjacency[node_index[origin], node_index[destination]] += weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition_matrix = (adjacency / adjacency.sum(axis=1, keepdims=True)).T
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return np.linalg.solve(
        np.eye(len(nodes)) - damping * transition_matrix, teleport
    ).tolist()


def test_connected_components_of_chains_cycles_hubs_and_random_graphs(spark):
    rng = random.Random(5)
    shuffled = rng.sample(range(300), 300)
    graphs = {
        "ascending chain": [(node, node + 1) for node in range(300)],
        "shuffled cycle": list(zip(shuffled, shuffled[1:] + shuffled[:1])),
        "hub": [(999, node) for node in range(200)] * 2,
        "random": [(rng.randrange(400), rng.randrange(400)) for _ in range(250)],
        "loop": [(1, 1)],
    }
    edges = spark.createDataFrame(
        [(name, *edge) for name in graphs for edge in graphs[name]], ["graph", "a", "b"]
    )
    expected = [
        (name, *node_label)
        for name in graphs
        for node_label in reference_connected_components(graphs[name]).items()
    ]
    assert sorted_rows(connected_components(edges, ["graph"])) == sorted(expected)


@pytest.mark.parametrize("links_per_task", [2, 1_000_000])
def test_page_rank_converges_to_fixed_point(spark, monkeypatch, links_per_task):
    monkeypatch.setattr(graphs, "LINKS_PER_TASK", links_per_task)
    nodes = list("abcde")
    edges = [("a", "b", 3), ("a", "c", 1), ("b", "a", 2), ("c", "d", 5)]
    scores = page_rank(
        spark.createDataFrame(zip(nodes), ["node"]),
        spark.createDataFrame(edges, ["origin", "destination", "weight"]),
        damping=0.2,
        tolerance=1e-10,
    )
    assert_same_rows(
        sorted_rows(scores), zip(nodes, reference_page_rank(nodes, edges, damping=0.2))
    )


@pytest.mark.parametrize(
    "pairs",
    [
        pytest.param([], id="no edges"),
        pytest.param([(node, node + 1) for node in range(11)], id="chain"),
        pytest.param([(node, (node + 1) % 11) for node in range(12)], id="long cycle"),
        pytest.param([(node, 0) for node in range(12)], id="hub with a loop"),
    ],
)
def test_page_rank_handles_dangling_nodes_and_cycles(spark, pairs):
    nodes = list(range(12))
    edges = [(*pair, 1) for pair in pairs]
    scores = page_rank(
        spark.createDataFrame(zip(nodes + nodes[:3]), ["node"]),
        spark.createDataFrame(edges, "origin long, destination long, weight long"),
        damping=0.4,
    )
    assert_same_rows(
        sorted_rows(scores), zip(nodes, reference_page_rank(nodes, edges, damping=0.4))
    )


def test_page_rank_handles_empty_graph(spark):
    edges = spark.createDataFrame([], "origin long, destination long, weight long")
    assert page_rank(spark.createDataFrame([], "node long"), edges).collect() == []


def test_referral_hub_rank_matches_reference_page_rank(spark, data_dir):
    connection = connect(data_dir)
    nodes = [
        code
        for (code,) in connection.sql(
            "SELECT cod6 FROM municipal_population"
        ).fetchall()
    ]
    edges = connection.sql("""SELECT id_mn_resi, id_municip, count(*) FROM notifications
           SEMI JOIN municipal_population home ON home.cod6 = id_mn_resi
           SEMI JOIN municipal_population visited ON visited.cod6 = id_municip
           WHERE id_mn_resi <> id_municip GROUP BY ALL""").fetchall()
    n_in = dict.fromkeys(nodes, 0)
    n_out = dict.fromkeys(nodes, 0)
    for origin, destination, n_cases in edges:
        n_in[destination] += n_cases
        n_out[origin] += n_cases
    expected = zip(
        nodes, n_in.values(), n_out.values(), reference_page_rank(nodes, edges)
    )
    assert_same_rows(
        sorted_rows(indicators.referral_hub_rank(spark, data_dir)), expected
    )
