"""Connected components of a graph given as an edge list."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.exchange import as_records, buffer_records
from shelfrank.operators.joins import salted_join
from shelfrank.session import checkpoint

LINKS_PER_TASK = 1_000_000


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its component, given bigint edges (`a`, `b`).

    Roots have no output row of their own. Each iteration contracts every partition's edges to stars,
    hooks together stars that share a node, and halves the remaining paths by pointer jumping. Adjacency
    lists are never collected, so a single component can safely span most of the graph.
    """
    edges = checkpoint(
        input_edges.filter("a <> b").selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS root"
        )
    )
    while True:
        coalesced_edges = edges.coalesce(1 + edges.count() // LINKS_PER_TASK)
        stars = checkpoint(
            coalesced_edges.mapInArrow(_contract_to_stars, "node long, root long")
        )
        if _are_stars_disjoint(stars):
            return stars
        edges = checkpoint(_hook_and_jump(stars))


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in buffer_records(
        as_records(batch["node"].to_numpy(), batch["root"].to_numpy())
        for batch in batches
    ):
        nodes, endpoints = np.unique(edges, return_inverse=True)
        endpoints = endpoints.reshape(2, -1)
        roots = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
            endpoints = roots[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        is_leaf = nodes != nodes[roots]
        yield pa.record_batch([nodes[is_leaf], nodes[roots[is_leaf]]], ["node", "root"])


def _are_stars_disjoint(stars: DataFrame) -> bool:
    """Return True if no leaf appears a second time, either as a leaf or as a root."""
    endpoints = stars.selectExpr("stack(2, node, true, root, false) AS (id, is_leaf)")
    node_flags = endpoints.groupBy("id").agg(
        F.expr("bool_or(is_leaf) AND count(*) > 1 AS is_shared")
    )
    return node_flags.filter("is_shared").count() == 0


def _hook_and_jump(stars: DataFrame) -> DataFrame:
    min_roots = stars.groupBy("node").agg(F.min("root").alias("lowest"))
    hooked_roots = (
        stars.join(min_roots, "node")
        .filter("root <> lowest")
        .selectExpr("root AS node", "lowest")
    )
    parent_lookup = min_roots.selectExpr("node AS lowest", "lowest AS onward")
    with_grandparents = salted_join(
        min_roots.unionByName(hooked_roots), parent_lookup, "lowest", "left"
    )
    return with_grandparents.selectExpr(
        "node", "coalesce(onward, lowest) AS root"
    ).distinct()
