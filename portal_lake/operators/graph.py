"""Graph algorithms that converge in a logarithmic number of iterations, materializing each one."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portal_lake.operators.joins import Lookup
from portal_lake.workspace import materialize

# Factor by which path length grows per iteration when the paths can be broadcast; otherwise it doubles.
_GROWTH_PER_PASS = 4
# Number of edges a task buffers in memory before contracting them.
_EDGES_IN_MEMORY = 2_000_000

Combine = Callable[[Column, Column], Column]


def traverse_ancestors(nodes: DataFrame, combine: Combine) -> DataFrame:
    """Follow ``parent`` links from every ``node`` by pointer jumping, aggregating ``span`` along the path.

    ``span`` holds the value for a single node, and ``combine(first, rest)`` merges the values of two
    consecutive path segments. A path ends at a node whose parent is null or unknown, leaving ``next`` null.

    A path that enters a cycle is followed until it has visited every reachable node, some of them more
    than once. The values of ``next`` are then exactly the nodes on cycles, and for those nodes
    ``lowest`` identifies the cycle.
    """
    paths = nodes.select(
        "node", F.col("parent").alias("next"), F.col("node").alias("lowest"), "span"
    )
    path_lookup = Lookup.of(paths, ["node"])
    previous_counts = None
    while True:
        path_lookup = Lookup.of(_extend_paths(path_lookup, combine), ["node"])
        [(active_count, frontier_size, lowered_count)] = (
            path_lookup.rows.where(F.col("next").isNotNull())
            .agg(F.count("*"), F.count_distinct("next"), F.count_if("is_lowered"))
            .collect()
        )
        if active_count == 0 or (
            previous_counts == (active_count, frontier_size) and lowered_count == 0
        ):
            return path_lookup.rows.drop("is_lowered")
        previous_counts = (active_count, frontier_size)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for an edge list of two bigint columns, omitting each component's minimum node.

    Alternates large-star and small-star steps (Kiveris et al., 2014), contracting each partition's
    edges locally between steps.
    """
    stars = _contract_edges(edges.toDF("node", "component"))
    while not _has_converged(stars):
        stars = _contract_edges(_small_star(_contract_edges(_large_star(stars))))
    return stars


def _extend_paths(lookup: Lookup, combine: Combine) -> DataFrame:
    suffix_lookup = lookup.select(F.struct("next", "lowest", "span").alias("rest"))
    paths = lookup.rows.select(
        F.col("node").alias("start"),
        "next",
        "lowest",
        "span",
        F.col("lowest").alias("before"),
    )
    for _ in range(_GROWTH_PER_PASS - 1 if lookup.is_small else 1):
        span = F.when(F.col("rest").isNull(), F.col("span")).otherwise(
            combine(F.col("span"), F.col("rest.span"))
        )
        paths = suffix_lookup.attach(
            paths.withColumnRenamed("next", "node"), "left"
        ).select(
            "start",
            "rest.next",
            F.least("lowest", "rest.lowest").alias("lowest"),
            span.alias("span"),
            "before",
        )
    is_lowered = (F.col("lowest") != F.col("before")).alias("is_lowered")
    return paths.select(
        F.col("start").alias("node"), "next", "lowest", "span", is_lowered
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to its minimum neighbour."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("component").alias("least"))
        .withColumnRenamed("node", "component")
    )
    joined = Lookup.of(min_neighbours, ["component"]).attach(edges, "left")
    return joined.select("node", F.coalesce("least", "component").alias("component"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the minimum among them."""
    min_lookup = Lookup.of(
        edges.groupBy("node").agg(F.min("component").alias("least")), ["node"]
    )
    return min_lookup.rows.union(
        min_lookup.attach(edges).select("component", "least")
    ).toDF("node", "component")


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract each partition's edges into stars rooted at their minimum node, preserving connectivity."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= _EDGES_IN_MEMORY:
                yield to_star_edges(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield to_star_edges(pa.Table.from_batches(buffer))

    return materialize(
        edges.hint("rebalance", "node").mapInArrow(
            contract_partition, "node bigint, component bigint"
        )
    )


def to_star_edges(edges: pa.Table) -> pa.RecordBatch:
    """Return ``node, component`` edges with the same connectivity as ``edges``, at most one per node."""
    nodes, endpoints = np.unique(
        [column.to_numpy() for column in edges.columns], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    is_leaf = nodes != nodes[root]
    return pa.record_batch({"node": nodes[is_leaf], "component": nodes[root[is_leaf]]})


def _has_converged(edges: DataFrame) -> bool:
    """Check whether the edges form disjoint stars: a node with an outgoing edge appears in no other edge."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "component")).alias("end", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.count("*").alias("edges"), F.bool_or(F.col("end") == 0).alias("points")
    )
    return degrees.where(F.col("points") & (F.col("edges") > 1)).isEmpty()
