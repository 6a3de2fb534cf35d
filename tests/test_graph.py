"""Tests comparing the graph algorithms with naive traversals, on chains far longer than their iteration count."""

import random

import pytest
from pyspark.sql import functions as F

from portal_lake.operators.graph import connected_components, traverse_ancestors
from tests.helpers import make_df, collect_sorted_rows


def test_ancestor_traversal_reaches_root_or_detects_cycle(spark):
    chain = {node: node - 1 if node else None for node in range(700)}
    cycle = {1_000 + i: 1_000 + (i + 1) % 37 for i in range(37)}
    chain_into_cycle = {2_000 + i: 1_999 + i if i else 1_005 for i in range(90)}
    parents = chain | cycle | chain_into_cycle | {3_000: 3_000, 4_000: -1}
    nodes_df = make_df(spark, "node bigint, parent bigint", list(parents.items()))
    paths_df = traverse_ancestors(
        nodes_df.withColumn("span", F.lit(1).cast("bigint")),
        lambda span, next_span: span + next_span,
    )

    expected_spans = {node: node + 1 for node in chain} | {4_000: 1}
    assert (
        dict(collect_sorted_rows(paths_df.where("next IS NULL"), "node", "span"))
        == expected_spans
    )
    assert {node for [node] in collect_sorted_rows(paths_df, "next")} == {
        None,
        3_000,
        *cycle,
    }
    assert {
        min_node
        for node, min_node in collect_sorted_rows(paths_df, "node", "lowest")
        if node in cycle
    } == {1_000}


@pytest.mark.parametrize("shape", ["chain", "sparse", "hub"])
def test_connected_components_match_naive_label_propagation(spark, as_if_large, shape):
    rng = random.Random(1)
    nodes = rng.sample(range(-(2**40), 2**40), 400)
    edges = {
        "chain": list(zip(nodes, nodes[1:], strict=False)),
        "sparse": [(rng.choice(nodes), rng.choice(nodes)) for _ in range(220)] * 2,
        "hub": [(node, max(nodes)) for node in nodes],
    }[shape]

    labels = {node: node for node in nodes}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])

    components_df = connected_components(make_df(spark, "a bigint, b bigint", edges))
    assert collect_sorted_rows(components_df) == sorted(
        (node, component) for node, component in labels.items() if node != component
    )
