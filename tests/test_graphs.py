"""Tests for connected components, PageRank and communities against reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from tagtally.graph.communities import detect_communities
from tagtally.graph.components import connected_components
from tagtally.graph.pagerank import pagerank
from tagtally.graph.weighted import WeightedGraph
from tagtally.plans import networks
from tagtally.session import SHUFFLE_PARTITIONS, temporary_settings
from tests.support import (
    assert_rows,
    get_final_plan,
    read_games_as_sets,
    count_tag_cooccurrences,
)

STAR = {("hub", f"leaf {i}"): i for i in range(1, 30)}
RING = {(f"ring {i}", f"ring {(i + 1) % 6}"): 1 for i in range(6)}
PAIR = {("left", "right"): 7}


def build_graph(spark, edges: dict, **options) -> WeightedGraph:
    rows = [(*edge, weight) for edge, weight in edges.items()]
    return WeightedGraph(
        spark.createDataFrame(rows, "a string, b string, n bigint"), **options
    )


def expected_connected_components(edges) -> dict[str, str]:
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    roots = {}
    for start in sorted(neighbours):
        frontier = [start]
        while frontier:
            if (node := frontier.pop()) not in roots:
                roots[node] = start
                frontier += neighbours[node]
    return roots


def solve_pagerank(edges: dict) -> dict[str, float]:
    index = {
        node: i for i, node in enumerate({node for edge in edges for node in edge})
    }
    weights = np.zeros((len(index), len(index)))
    for (src, dst), weight in edges.items():
        weights[index[src], index[dst]] = weights[index[dst], index[src]] = weight
    system = np.eye(len(index)) - 0.85 * weights / weights.sum(axis=0)
    return dict(
        zip(index, np.linalg.solve(system, np.full(len(index), 0.15 / len(index))))
    )


def modularity(edges: dict, community: dict[str, str]) -> float:
    total = sum(edges.values())
    internal_weight = sum(
        weight for (a, b), weight in edges.items() if community[a] == community[b]
    )
    volumes = Counter()
    for edge, weight in edges.items():
        for node in edge:
            volumes[community[node]] += weight
    return internal_weight / total - sum(
        (volume / (2 * total)) ** 2 for volume in volumes.values()
    )


def assert_valid_communities(edges: dict, rows) -> dict[str, str]:
    community = dict(rows)
    component = expected_connected_components(edges)
    assert len(rows) == len(community) and community.keys() == component.keys()
    for node, label in community.items():
        assert (
            label <= node
            and community[label] == label
            and component[label] == component[node]
        )
    return community


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])
def test_studio_networks(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    studios = [
        game["developer"] | game["publisher"] for game in read_games_as_sets(data_dir)
    ]
    roots = expected_connected_components(
        (a, b) for names in studios for a in names for b in names
    )
    sizes = Counter(roots.values())

    expected = [(studio, root, sizes[root]) for studio, root in roots.items()]
    assert_rows(networks.studio_networks(spark, data_dir), expected)


def test_connected_components_of_long_chain_and_hub_across_blocks(spark):
    chain = [f"link {i}" for i in range(3000)]
    random.Random(1).shuffle(chain)
    spokes = [("zz hub", f"spoke {i}") for i in range(500)]
    edges = [*pairwise(chain), *spokes, ("x", "x")]

    actual = connected_components(
        spark.createDataFrame(edges, "a string, b string"), block_edges=50
    )
    assert_rows(actual, expected_connected_components(edges).items())


def test_tag_centrality_matches_exact_pagerank(spark, small_dir):
    expected = solve_pagerank(count_tag_cooccurrences(read_games_as_sets(small_dir)))
    scores = dict(networks.tag_centrality(spark, small_dir).collect())
    assert scores == pytest.approx(expected, rel=1e-8)


def test_pagerank_on_disconnected_bipartite_graph_with_sharded_hub(spark):
    edges = STAR | RING | PAIR
    with build_graph(spark, edges, shard_links=4) as graph:
        assert dict(pagerank(graph).collect()) == pytest.approx(
            solve_pagerank(edges), rel=1e-8
        )


@pytest.mark.parametrize("partitions", ["2", "200"])
def test_send_shuffles_node_values_but_not_edges(spark, partitions):
    settings = {SHUFFLE_PARTITIONS: partitions}
    with temporary_settings(spark, settings), build_graph(spark, STAR) as graph:
        plan = get_final_plan(graph.send(graph.nodes, "strength"))
    assert plan.count("ENSURE_REQUIREMENTS") == 1


def test_tag_communities_have_high_modularity(spark, medium_dir):
    edges = count_tag_cooccurrences(read_games_as_sets(medium_dir))
    labels = assert_valid_communities(
        edges, networks.tag_communities(spark, medium_dir).collect()
    )
    assert modularity(edges, labels) >= 0.3


def test_planted_communities_are_recovered(spark):
    groups = [[f"{letter}{i}" for i in range(6)] for letter in "abcd"]
    edges = {pair: 5 for group in groups for pair in combinations(group, 2)}
    edges |= {(left[0], right[1]): 1 for left, right in pairwise(groups)}
    with build_graph(spark, edges, shard_links=4) as graph:
        assert_rows(
            detect_communities(graph),
            [(node, group[0]) for group in groups for node in group],
        )


@pytest.mark.parametrize("links", [STAR, RING, PAIR], ids=["star", "ring", "pair"])
def test_modularity_is_non_negative(spark, links):
    with build_graph(spark, links) as graph:
        labels = assert_valid_communities(links, detect_communities(graph).collect())
    assert modularity(links, labels) >= 0
