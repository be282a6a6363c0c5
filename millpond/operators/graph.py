"""Iterative graph algorithms for paths of any length, with an iteration count logarithmic in that length.

Each iteration is materialized to shared storage to truncate lineage and tolerate executor loss. Intermediate results
are deleted as soon as no later iteration needs them.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millpond.session import register_pickle_by_value
from millpond.storage.scratch import Materializer, materialize, relay, workspace

_BATCHES_PER_CONTRACTION = 100


def find_roots(nodes_df: DataFrame) -> DataFrame:
    """Find the root of each unique ``node`` by following ``parent`` to a node with no parent in the input.

    Returns ``node``, its root as ``top``, the root's parent as ``top_parent`` (null or a dangling reference) and the
    ``depth`` below the root. The last three are null for nodes that are on a cycle or lead into one.

    Uses pointer jumping: ``ahead`` points to an ancestor, and each iteration doubles the distance. Depths are
    contiguous, so if an iteration resolves no new nodes, the remaining nodes can never reach a root.
    """
    with relay() as checkpoint:
        pointers_df, unresolved_count = _init_pointers(checkpoint(nodes_df)), None
        while True:
            pointers_df = checkpoint(pointers_df)
            previous_count, unresolved_count = (
                unresolved_count,
                pointers_df.filter(~F.col("arrived")).count(),
            )
            if unresolved_count in (0, previous_count):
                break
            pointers_df = pointers_df.filter("arrived").unionByName(
                _jump_pointers(pointers_df)
            )

        result_exprs = {
            "top": F.col("ahead"),
            "top_parent": F.col("top_parent"),
            "depth": F.col("depth"),
        }
        output_cols = [
            F.when(F.col("arrived"), value).alias(name)
            for name, value in result_exprs.items()
        ]
        return materialize(pointers_df.select("node", *output_cols))


def _init_pointers(nodes_df: DataFrame) -> DataFrame:
    parents_df = nodes_df.select(
        F.col("node").alias("parent"), F.lit(False).alias("arrived")
    )
    is_root = F.isnull("arrived")
    return nodes_df.join(parents_df, "parent", "left").select(
        "node",
        F.when(is_root, F.col("node")).otherwise(F.col("parent")).alias("ahead"),
        F.when(is_root, F.col("parent")).alias("top_parent"),
        F.when(is_root, 0).otherwise(1).cast("bigint").alias("depth"),
        is_root.alias("arrived"),
    )


def _jump_pointers(pointers_df: DataFrame) -> DataFrame:
    unresolved_df = pointers_df.filter(~F.col("arrived")).selectExpr(
        "node AS start", "ahead AS node", "depth AS walked"
    )
    return unresolved_df.join(pointers_df, "node").selectExpr(
        "start AS node", "ahead", "top_parent", "walked + depth AS depth", "arrived"
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges_df`` must have two columns of the same type. Edges are first contracted within each partition. Components
    that span partitions are then merged by alternating the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond", which never increase the edge count. Leaf nodes are pruned to
    shrink each iteration, and their roots are resolved afterwards in reverse order.
    """
    with workspace() as materialize_temp, relay() as checkpoint:
        edges_df, pruned_dfs = checkpoint(_contract_partitions(edges_df)), []
        while (
            leaves_df := materialize_temp(_find_leaf_edges(edges_df))
        ).count() != edges_df.count():
            pruned_dfs.append(leaves_df)
            with workspace() as materialize_step:
                core_df = materialize_step(edges_df.join(leaves_df, "node", "anti"))
                stars_df = _small_star(
                    materialize_step(_large_star(core_df, materialize_step)),
                    materialize_step,
                )
                edges_df = checkpoint(_contract_partitions(stars_df))

        roots_df = leaves_df
        for leaves_df in reversed(pruned_dfs):
            resolved_df = leaves_df.join(roots_df.toDF("root", "least"), "root", "left")
            roots_df = roots_df.union(
                resolved_df.select("node", F.coalesce("least", "root"))
            )
            if leaves_df is not pruned_dfs[0]:
                roots_df = checkpoint(roots_df)
        return materialize(roots_df)


def contract(left: pa.Array, right: pa.Array) -> pa.RecordBatch:
    """Compute the components of an in-memory edge list, in the same output format as ``connected_components``."""
    endpoints = pa.concat_arrays([left, right]).dictionary_encode()
    sort_order = pc.sort_indices(endpoints.dictionary).to_numpy()
    nodes = endpoints.dictionary.take(sort_order)
    edges = np.argsort(sort_order)[endpoints.indices.to_numpy()].reshape(2, -1)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, np.maximum(*edges), np.minimum(*edges))
        while (roots != (next_roots := roots[roots])).any():
            roots = next_roots
        edges = roots[edges]
    non_root_indices = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch(
        {
            "node": nodes.take(non_root_indices),
            "root": nodes.take(roots[non_root_indices]),
        }
    )


register_pickle_by_value(contract)


def _contract_partitions(edges_df: DataFrame) -> DataFrame:
    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_CONTRACTION)):
            yield contract(
                *(
                    endpoints.combine_chunks()
                    for endpoints in pa.Table.from_batches(chunk).columns
                )
            )

    _, node_type = edges_df.dtypes[0]
    return edges_df.mapInArrow(contract_batches, f"node {node_type}, root {node_type}")


def _find_leaf_edges(edges_df: DataFrame) -> DataFrame:
    """Return the edges whose larger endpoint has degree 1."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, root, root, NULL) AS (node, root)"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("root").alias("root"), F.count("*").alias("links")
    )
    return degrees_df.filter("links = 1 AND root IS NOT NULL").drop("links")


def _min_root_per_node(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges_df: DataFrame, materializer: Materializer) -> DataFrame:
    """Redirect each edge from its smaller endpoint to the minimum of that endpoint and its neighbours."""
    joined_df = edges_df.join(
        materializer(_min_root_per_node(edges_df)).withColumnRenamed("node", "root"),
        "root",
        "left",
    )
    return joined_df.select(
        "node", F.coalesce("least", "root").alias("root")
    ).distinct()


def _small_star(edges_df: DataFrame, materializer: Materializer) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = edges_df.join(materializer(_min_root_per_node(edges_df)), "node")
    return joined_df.select(
        source_node.alias("node"), F.col("least").alias("root")
    ).distinct()
