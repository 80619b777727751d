"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the longest path length. The algorithm never increases the edge count
and never collects a component or a node's neighbours in one task. As a preprocessing step, each batch
of sorted edges is contracted locally, which leaves only short paths and saves most iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from hearthlake.operators.joins import hot_keys, skew_join
from hearthlake.storage.scratch import materialize


def with_component(
    nodes: DataFrame, node_col: str, input_edges: DataFrame, component_col: str
) -> DataFrame:
    """Add each node's component ID: the smallest reachable node, which may be the node itself.

    `nodes` must have one row per node. `input_edges` has two node ID columns; direction and duplicates are ignored.
    """
    src_col, dst_col = input_edges.columns
    directed_edges = input_edges.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    # Materialize first because range partitioning scans its input twice.
    sorted_edges = (
        materialize(directed_edges)
        .repartitionByRange("low", "high")
        .sortWithinPartitions("low", "high")
    )
    edges = materialize(_merge_within_batches(sorted_edges))
    while not _is_star_forest(edges):
        edges = materialize(_contract_edges(edges))
    labelled_nodes = nodes.join(edges.toDF(node_col, component_col), node_col, "left")
    return labelled_nodes.withColumn(component_col, coalesce(component_col, node_col))


def _merge_within_batches(edges: DataFrame) -> DataFrame:
    """Use union-find to replace each Arrow batch of edges with a star forest of the same connectivity."""

    # Nested so that it is pickled by value and executors don't need this package installed.
    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints = pa.concat_arrays(batch.columns)
            nodes = endpoints.unique().sort()
            high, low = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
            root = np.arange(len(nodes))
            while (root[high] != root[low]).any():
                np.minimum.at(
                    root,
                    np.maximum(root[high], root[low]),
                    np.minimum(root[high], root[low]),
                )
                while (root != root[root]).any():
                    root = root[root]
            leaves = np.flatnonzero(root != np.arange(len(nodes)))
            yield pa.record_batch(
                [nodes.take(leaves), nodes.take(root[leaves])], schema=batch.schema
            )

    return edges.mapInArrow(contract_batches, edges.schema)


def _min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return (
        edges.groupBy("high")
        .agg(F.min("low").alias("lowest"))
        .toDF(node_alias, "lowest")
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    # Large-star: reconnect each node's larger neighbours to its minimum neighbour.
    large_star = skew_join(edges, _min_neighbours(edges, "low"), ["low"])
    large_star = large_star.select("high", coalesce("lowest", "low").alias("low"))
    # Small-star: connect each node and its other smaller neighbours to its minimum neighbour.
    small_star = skew_join(
        large_star,
        _min_neighbours(large_star, "high"),
        ["high"],
        "inner",
        hot_keys(edges, ["high"]),
    )
    high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return small_star.select(high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("edges"), bool_or(col("end") == "high").alias("leaf")
    )
    return degrees.where(col("leaf") & (col("edges") > 1)).isEmpty()
