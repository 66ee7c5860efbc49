import random
from collections import defaultdict
from itertools import pairwise

import pytest

from curbwatch.operators.graphs import connected_components, personalized_pagerank
from curbwatch.operators.regions import label_regions
from curbwatch.session import session_options
from tests.builders import table
from tests.comparison import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("small_groups_are_hot")


def test_connected_components_of_chain_star_and_cycle_across_partitions(spark):
    nodes = random.Random(5).sample(range(1000), 260)
    chain = nodes[:150]
    star = nodes[150:250]
    cycle = nodes[250:]
    edges = [
        *pairwise(chain),
        *((max(star), node) for node in star),
        *pairwise([*cycle, cycle[0]]),
    ]
    ignored_edges = [edges[0], edges[1][::-1], (5000, 5000), (None, chain[0])]
    with session_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = collect_sorted_rows(
            connected_components(table(spark, "a long, b long", edges + ignored_edges))
        )
    assert actual == sorted(
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
    )


def test_string_nodes_are_ordered_by_code_point(spark):
    edges_df = table(
        spark, "a string, b string", [("\U0001f695", "～"), ("a", "B"), ("B", "")]
    )
    expected = {"\U0001f695": "～", "～": "～", "a": "", "B": "", "": ""}
    assert dict(collect_sorted_rows(connected_components(edges_df))) == expected
    assert connected_components(edges_df.limit(0)).isEmpty()


def test_regions_connect_diagonally_and_across_zero(spark):
    cells_df = table(
        spark, "cell_y long, cell_x long", [(-1, 1), (0, 0), (1, -1), (1, 1), (3, -1)]
    )
    connected_cells = [(y, x, -1, 1) for y, x in [(-1, 1), (0, 0), (1, -1), (1, 1)]]
    assert collect_sorted_rows(label_regions(cells_df)) == [
        *connected_cells,
        (3, -1, 3, -1),
    ]


def test_pagerank_with_hub_node_matches_power_iteration(spark):
    edges = [(0, spoke) for spoke in range(1, 120)] + [(1, 2), (2, 200), (300, 301)]
    adjacency = defaultdict(list)
    for a, b in edges:
        adjacency[a].append(b)
        adjacency[b].append(a)
    personalization = scores = {
        node: 0.5 if node in (5, 200) else 0.0 for node in adjacency
    }
    for _ in range(7):
        scores = {
            node: 0.15 * personalization[node]
            + 0.85
            * sum(
                scores[neighbour] / len(adjacency[neighbour])
                for neighbour in neighbours
            )
            for node, neighbours in adjacency.items()
        }

    seeds_df = table(spark, "node long", [(5,), (5,), (200,), (999,)])
    actual_df = personalized_pagerank(
        table(spark, "a long, b long", edges), seeds_df, steps=7
    )
    assert collect_sorted_rows(actual_df) == [
        (node, personalization[node] > 0, pytest.approx(scores[node]))
        for node in sorted(scores)
    ]
