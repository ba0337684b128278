"""Connected components of an edge list, without collecting any component into a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.arrays import rebatch_by_key
from tickframe.sources.tables import materialize

CHUNK_BYTES = 16 * 2**20

_BYTES_PER_EDGE = 16


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return, for each node, the smallest node index in its connected component."""
    roots = np.arange(num_nodes)
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _to_star_edges(links: pa.Table) -> pa.RecordBatch:
    """Link each non-root node to the smallest node of its component within this chunk of edges."""
    nodes, endpoints = np.unique([links["node"], links["parent"]], return_inverse=True)
    left, right = endpoints.reshape(2, -1)
    roots = find_component_roots(len(nodes), left, right)
    has_outgoing_edge = np.bincount(left, minlength=len(nodes)) > 0
    star_edges = pa.record_batch(
        {"node": nodes, "parent": nodes[roots], "at_home": has_outgoing_edge}
    )
    return star_edges.filter(nodes != nodes[roots])


def _contract_edges(links: DataFrame, portion_bytes: int) -> DataFrame:
    """Apply ``_to_star_edges`` to each bounded chunk of edges. The edge count never grows."""

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_to_star_edges, rebatch_by_key(batches, "node", portion_bytes))

    sorted_edges = links.select("node", "parent").sortWithinPartitions("node")
    return sorted_edges.mapInArrow(contract, "node long, parent long, at_home boolean")


def _has_converged(forest: DataFrame) -> bool:
    """Return whether every child node has exactly one parent and every parent is a root."""
    endpoints = forest.selectExpr(
        "stack(2, node, true, parent, false) AS (id, is_child)"
    )
    degrees = endpoints.groupBy("id").agg(
        F.count("*").alias("uses"), F.max("is_child").alias("is_child")
    )
    return degrees.filter("is_child AND uses > 1").count() == 0


def connected_components(
    links: DataFrame, portion_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Map each ``node`` of a materialized edge list to ``root``, the smallest id in its component.

    Roots have no row of their own. Each iteration co-locates a node's outgoing edges, contracts
    them in memory, and applies one step of pointer jumping. Edges are partitioned by their larger
    endpoint, so the root of a huge component is a hot key only in the pointer-jumping join, where
    Spark splits skewed partitions. Every iteration is materialized in the shared directory.
    """
    id_cols = links.columns
    num_partitions = links.count() * _BYTES_PER_EDGE // portion_bytes + 1
    links = links.select(
        F.greatest(*id_cols).alias("node"), F.least(*id_cols).alias("parent")
    )
    # Contract before the shuffle so that a high-degree node keeps only one edge per chunk. The
    # fuller the chunks are, the fewer iterations remain.
    forest = links = materialize(
        _contract_edges(links.coalesce(num_partitions), portion_bytes), "links"
    )
    while not _has_converged(forest):
        forest = materialize(
            _contract_edges(links.repartition("node"), portion_bytes), "links"
        )
        grandparents = forest.filter("at_home").selectExpr(
            "node AS parent", "parent AS grandparent"
        )
        links = forest.join(grandparents, "parent", "left")
        links = links.select(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        )
    return forest.select("node", F.col("parent").alias("root"))
