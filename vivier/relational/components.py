"""Connected components, for grouping records that are transitively linked."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vivier.relational.lookups import look_up
from vivier.scratch import stage, staged
from vivier.session import add_package_to_worker_path

# One task processes this many edges in well under a second, which is cheaper than another iteration.
EDGES_PER_TASK = 250_000


def group_nodes_by_link(
    memberships_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Group nodes that share a link, given (node, link) rows.

    A link with n nodes becomes n - 1 edges to a hub node, avoiding all-pairs expansion. Returns the
    result of :func:`connected_components`.
    """
    with staged(memberships_df, "links") as links_df, staged(
        _select_link_hubs(links_df), "hubs"
    ) as hubs_df:
        edges_df = look_up(
            links_df, hubs_df, ["link"], spread_by="node", census="nb_nodes"
        )
        return connected_components(edges_df.select("node", "hub"), edges_per_task)


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Compute the connected components of a two-column edge list.

    Returns a materialized (node, component) table for every node that is linked to another; the
    component ID is one of the component's nodes.

    Uses graph contraction: each node merges into its minimum neighbour, and self-loops are dropped.
    Nodes are ordered by hash, so a long chain shrinks by a constant factor per iteration regardless
    of its node IDs, and finished components drop out of later iterations. See
    Bögeholz, Brand and Todor, "In-database connected component analysis" (2020). Once at most
    ``edges_per_task`` edges remain, they are processed in a single task.
    """
    with ExitStack() as stack:

        def materialize(df: DataFrame) -> DataFrame:
            return stack.enter_context(staged(df, "components"))

        edges_df = materialize(_build_distinct_edges(edges_df, *edges_df.columns))
        mappings = []
        while edges_df.count() > edges_per_task:
            mapping_df = materialize(_build_merge_mapping(edges_df))
            # One step of pointer jumping nearly halves the iterations on a long chain.
            mappings.append(
                materialize(_compose_merge_mappings(mapping_df, mapping_df))
            )
            edges_df = materialize(_contract_edges(edges_df, mappings[-1]))

        add_package_to_worker_path(edges_df.sparkSession)
        components_df = edges_df.coalesce(1).mapInArrow(
            _compute_local_components, edges_df.toDF("node", "component").schema
        )
        while mappings:
            components_df = _compose_merge_mappings(
                mappings.pop(), materialize(components_df)
            )
        return stage(components_df, "groups")


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Add edges to a union-find forest where ``roots[i]`` is the smallest node connected to node i."""
    roots = roots.copy()
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
    return roots


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    endpoints = pa.concat_arrays(pa.concat_batches(batches).columns).dictionary_encode()
    nodes = endpoints.dictionary
    roots = union_components(
        np.arange(len(nodes)), *np.split(endpoints.indices.to_numpy(), 2)
    )
    yield pa.record_batch({"node": nodes, "component": nodes.take(roots)})


def _node_priority(node_col: str) -> Column:
    return F.struct(F.xxhash64(node_col).alias("hash"), F.col(node_col).alias("node"))


def _build_distinct_edges(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    non_loop_df = df.filter(F.col(src_col) != F.col(dst_col))
    endpoints = F.least(src_col, dst_col).alias("a"), F.greatest(
        src_col, dst_col
    ).alias("b")
    return non_loop_df.select(*endpoints).distinct()


def _select_link_hubs(memberships_df: DataFrame) -> DataFrame:
    """Select the minimum node in hash order as the hub of each link with multiple nodes."""
    link_stats_df = memberships_df.groupBy("link").agg(
        F.min(_node_priority("node"))["node"].alias("hub"),
        F.max(_node_priority("node"))["node"].alias("last"),
        F.count("*").alias("nb_nodes"),
    )
    return link_stats_df.filter(F.col("hub") != F.col("last")).drop("last")


def _build_merge_mapping(edges_df: DataFrame) -> DataFrame:
    """Map each node to the minimum, in hash order, of itself and its neighbours."""
    min_endpoint = F.least(_node_priority("a"), _node_priority("b")).alias("foremost")
    endpoints_df = edges_df.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint
    )
    return endpoints_df.groupBy("node").agg(
        F.min("foremost")["node"].alias("component")
    )


def _contract_edges(edges_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Relabel edge endpoints with their merged nodes, dropping self-loops and duplicates."""
    remapped_df = look_up(edges_df, mapping_df.toDF("a", "new_a"), ["a"], spread_by="b")
    remapped_df = look_up(
        remapped_df,
        mapping_df.toDF("b", "new_b"),
        ["b"],
        spread_by="a",
        census=edges_df,
    )
    return _build_distinct_edges(remapped_df, "new_a", "new_b")


def _compose_merge_mappings(
    mapping_df: DataFrame, next_mapping_df: DataFrame
) -> DataFrame:
    """Return each node's component after applying ``mapping_df`` and then ``next_mapping_df``."""
    joined_df = look_up(
        mapping_df,
        next_mapping_df.toDF("component", "final"),
        ["component"],
        "node",
        "left",
    )
    return joined_df.select("node", F.coalesce("final", "component").alias("component"))
