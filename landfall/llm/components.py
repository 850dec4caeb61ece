"""Compute the connected components of a large document graph."""

from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.arrays import Batches, splitmix64
from landfall.llm.scratch import Store
from landfall.operators.lookup import Lookup

_LINKS_PER_TASK = 250_000
_BATCHES_PER_SUBGRAPH = 200


def connected_components(edges_df: DataFrame, store: Store) -> Lookup:
    """Return the ``component`` of every ``node`` in an edge list (a, b) of 64-bit node ids.

    A component is labeled with one of its node ids. Each task finds the components of bounded
    subgraphs, and a node shared by several subgraphs connects their components. Those connections
    form a much smaller graph, which is processed the same way until no edges remain. Edges with
    the same ``a`` go to the same subgraph unless there are too many, so star graphs centered on
    ``a`` take one or two iterations. Labels are chosen with a new seed in every iteration, so a
    chain of n edges takes about log n iterations.
    """
    levels: list[Lookup] = []
    edge_count = edges_df.count()
    while edge_count or not levels:
        partitioned_df = edges_df.hint("rebalance", "a").coalesce(
            edge_count // _LINKS_PER_TASK + 1
        )
        find_components = partial(_find_local_components, seed=len(levels))
        local_labels_df = store(
            partitioned_df.mapInArrow(find_components, "node long, part long")
        )
        merged_df = local_labels_df.groupBy("node").agg(
            F.min("part").alias("component")
        )
        levels.append(Lookup.of(merged_df, store))
        edge_count = local_labels_df.count() - levels[-1].row_count
        cross_edges_df = (
            levels[-1].attach_to(local_labels_df, ["node"]).where("component != part")
        )
        edges_df = cross_edges_df.selectExpr("component AS a", "part AS b")

    components = levels.pop()
    while levels:
        label_lookup = components.select("node AS component", "component AS final")
        nodes_df = label_lookup.attach_to(levels.pop().table, ["component"])
        relabeled_df = nodes_df.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
        components = Lookup.of(relabeled_df, store)
    return components


def _find_local_components(batches: Batches, seed: int) -> Iterator[pa.RecordBatch]:
    for subgraph in batched(batches, _BATCHES_PER_SUBGRAPH):
        endpoints = np.concatenate(
            [batch[name].to_numpy() for name in "ab" for batch in subgraph]
        )
        hashes = splitmix64(splitmix64(endpoints.view(np.uint64)) + seed)
        _, first_indices, node_indices = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes, (a, b) = endpoints[first_indices], node_indices.reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        yield pa.record_batch({"node": nodes, "part": nodes[root]})
