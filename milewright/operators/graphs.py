"""Graph algorithms over an edge table with the columns ``src`` and ``dst``.

Each iteration is materialized in the shared scratch folder. This truncates the lineage, so query plans stay short and
losing an executor requires recomputing only part of one iteration.
"""

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import DoubleType, IntegerType, StructType

from milewright.operators.joins import lookup_join, pair_join
from milewright.schema import struct_of
from milewright.session import get_shuffle_partitions, get_task_rows
from milewright.sources.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected graph with its component's smallest node (``component``) and ``size``.

    In each iteration, tasks run union-find on their local edges to build trees. Trees that share a node are linked by
    an edge in the next, contracted graph. Roots are chosen by random rank, so even a long chain shrinks by a constant
    fraction per iteration, and a high-degree node is reduced to one row per task before the shuffle by node. Each
    iteration coalesces to only as many partitions as its edges need, because thinly spread edges rarely merge.
    """
    parent_dfs = []
    while True:
        edges_df = materialize(edges_df.select("src", "dst"))
        edges_df = edges_df.coalesce(
            max(1, math.ceil(edges_df.count() / get_task_rows(edges_df.sparkSession)))
        )
        seed = lit(len(parent_dfs))
        min_rank_root = min_by("root", struct(xxhash64("root", seed), "root")).over(
            Window.partitionBy("node")
        )
        ranked_df = edges_df.select(
            "src", "dst", xxhash64("src", seed), xxhash64("dst", seed)
        )
        trees_df = materialize(
            _build_local_trees(ranked_df).withColumn("parent", min_rank_root)
        )
        parent_dfs.append(trees_df.select("node", "parent").distinct())
        overlaps_df = trees_df.where(col("root") != col("parent"))
        if overlaps_df.isEmpty():
            break
        edges_df = overlaps_df.select(
            col("root").alias("src"), col("parent").alias("dst")
        ).distinct()

    labels_df = parent_dfs.pop()
    for parent_df in reversed(parent_dfs):
        ancestors_df = lookup_join(
            parent_df, labels_df.toDF("parent", "ancestor"), ["parent"]
        )
        labels_df = ancestors_df.select(
            "node", coalesce("ancestor", "parent").alias("parent")
        )
    components_df = labels_df.groupBy("parent").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return lookup_join(labels_df, components_df, ["parent"]).drop("parent")


def page_rank(
    edges_df: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the PageRank of each ``node`` from materialized edges with a positive ``weight``. The ranks sum to 1.

    Dangling nodes distribute their rank evenly across all nodes. The ranks are then proportional to the solution of
    ``score = 1 + damped inflow`` (Del Corso, Gulli and Romani, 2005), which is found by block Jacobi iteration: each
    task solves one block of nodes exactly, using the inflow from other blocks in the previous iteration. Iteration
    stops once the total (L1) error of the ranks is below ``tolerance``, so a single block needs only one iteration.
    """
    block_count = max(
        1, math.ceil(edges_df.count() / get_task_rows(edges_df.sparkSession))
    )

    def get_block_id(node_col: str) -> Column:
        return pmod(xxhash64(node_col), lit(block_count))

    outflows_df = edges_df.groupBy("src").agg(F.sum("weight").alias("outflow"))
    damped_weight = damping * col("weight") / col("outflow")
    links_df = materialize(
        lookup_join(edges_df, outflows_df, ["src"]).select(
            "src", "dst", damped_weight.alias("share")
        )
    )
    is_intra_block = get_block_id("src") == get_block_id("dst")
    block_links_df = links_df.where(is_intra_block).withColumn(
        "block", get_block_id("dst")
    )
    nodes_df = (
        edges_df.select(explode(array("src", "dst")).alias("node"))
        .distinct()
        .withColumn("supply", lit(1.0))
    )
    error = math.inf
    while error >= tolerance * (1 - damping):
        scores_df = materialize(
            _solve_blocks(
                nodes_df.withColumn("block", get_block_id("node")), block_links_df
            )
        )
        nodes_df, error = (
            _propagate_between_blocks(scores_df, links_df.where(~is_intra_block))
            if block_count > 1
            else (nodes_df, 0.0)
        )
    return scores_df.select(
        "node", (col("score") / scores_df.agg(F.sum("score")).scalar()).alias("rank")
    )


def compute_hop_counts(edges_df: DataFrame) -> DataFrame:
    """Compute the shortest path length, as ``hops``, from each ``src`` to every other reachable ``dst``.

    If the deduplicated edge table is small, it is broadcast and each task runs a breadth-first search from its subset
    of the sources. Otherwise, all searches advance together through iterative joins.
    """
    edges_df = materialize(
        edges_df.where(col("src") != col("dst")).select("src", "dst").distinct()
    )
    return (
        _compute_hops_by_broadcast(edges_df)
        if edges_df.count() <= get_task_rows(edges_df.sparkSession)
        else _compute_hops_by_join(edges_df)
    )


def _compute_hops_by_broadcast(edges_df: DataFrame) -> DataFrame:
    spark = edges_df.sparkSession
    broadcast_edges = spark.sparkContext.broadcast(edges_df.toArrow())

    def run_bfs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = broadcast_edges.value
        nodes = pc.unique(
            pa.concat_arrays(
                [edges[endpoint].combine_chunks() for endpoint in ("src", "dst")]
            )
        )
        sources, targets = (
            pc.index_in(edges[endpoint], nodes).to_numpy()
            for endpoint in ("src", "dst")
        )
        for batch in batches:
            for origin in pc.index_in(batch["src"], nodes).to_pylist():
                hops = np.full(len(nodes), -1, np.int32)
                frontier, depth = [origin], 0
                while len(frontier):
                    hops[frontier] = depth
                    successors = targets[hops[sources] == depth]
                    frontier = successors[hops[successors] < 0]
                    depth = depth + 1
                reachable = np.flatnonzero(hops > 0)
                origins = pa.repeat(nodes[origin], len(reachable))
                yield pa.record_batch(
                    {
                        "src": origins,
                        "dst": nodes.take(reachable),
                        "hops": hops[reachable],
                    }
                )

    origins_df = (
        edges_df.repartition(get_shuffle_partitions(spark), "src")
        .select("src")
        .distinct()
    )
    return origins_df.mapInArrow(
        run_bfs, StructType([*edges_df.schema, *struct_of(hops=IntegerType())])
    )


def _compute_hops_by_join(edges_df: DataFrame) -> DataFrame:
    """Compute hop counts with iterative joins. A small frontier is joined to all known paths, doubling the depth."""
    spark = edges_df.sparkSession
    edges_df = edges_df.withColumn("hops", lit(1))
    target_count = edges_df.select("dst").distinct().count()
    paths_df, depth = edges_df, 1
    while frontier_size := (
        frontier_df := paths_df.where(col("hops") == depth)
    ).count():
        use_doubling = frontier_size * target_count <= get_task_rows(
            spark
        ) * get_shuffle_partitions(spark)
        suffixes_df = (paths_df if use_doubling else edges_df).toDF(
            "via", "dst", "further"
        )
        extended_df = pair_join(
            frontier_df.toDF("src", "via", "hops"), suffixes_df, ["via"]
        ).where(col("src") != col("dst"))
        extended_df = extended_df.select(
            "src", "dst", (col("hops") + col("further")).alias("hops")
        )
        paths_df = materialize(
            paths_df.unionByName(extended_df)
            .groupBy("src", "dst")
            .agg(F.min("hops").alias("hops"))
        )
        depth += depth if use_doubling else 1
    return paths_df


def _solve_blocks(nodes_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Solve for each node's ``score``: its ``supply`` plus the inflow from links within its ``block``."""

    def solve_block(nodes: pa.Table, links: pa.Table) -> pa.Table:
        sources, targets = (
            pc.index_in(links[endpoint], nodes["node"]).to_numpy()
            for endpoint in ("src", "dst")
        )
        weights = links["share"].to_numpy()
        score = delta = nodes["supply"].to_numpy()
        while delta.sum() > np.finfo(float).eps * score.sum():
            delta = np.bincount(targets, delta[sources] * weights, len(nodes))
            score = score + delta
        return nodes.select(["node", "supply"]).append_column("score", pa.array(score))

    schema = struct_of(
        node=nodes_df.schema["node"].dataType, supply=DoubleType(), score=DoubleType()
    )
    return (
        nodes_df.groupBy("block")
        .cogroup(links_df.groupBy("block"))
        .applyInArrow(solve_block, schema)
    )


def _propagate_between_blocks(
    scores_df: DataFrame, links_df: DataFrame
) -> tuple[DataFrame, float]:
    """Return each node's next ``supply`` from the cross-block links, and the L1 change relative to the total score."""
    inflows_df = (
        links_df.join(scores_df, col("src") == col("node"))
        .groupBy(col("dst").alias("node"))
        .agg(F.sum(col("score") * col("share")).alias("inflow"))
    )
    state_df = materialize(
        scores_df.join(inflows_df, "node", "left").fillna({"inflow": 0.0})
    )
    # At convergence, supply exceeds inflow by 1 per node. Rescaling to match this saves most of the iterations.
    scale = state_df.agg(count("*") / (F.sum("supply") - F.sum("inflow"))).first()[0]
    next_supply = 1 + scale * col("inflow")
    relative_change = state_df.agg(
        F.sum(F.abs(next_supply / scale - col("supply"))) / F.sum("score")
    ).first()[0]
    return state_df.select("node", next_supply.alias("supply")), relative_change


def _build_local_trees(ranked_edges_df: DataFrame) -> DataFrame:
    """Run union-find on bounded chunks of (src, dst, src rank, dst rank) and return each ``node`` with its ``root``."""
    spark = ranked_edges_df.sparkSession
    batch_rows = int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"))
    batches_per_chunk = max(1, get_task_rows(spark) // max(1, batch_rows))

    def run_union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, batches_per_chunk)):
            endpoints = pa.concat_arrays(
                [batch.column(col_idx) for col_idx in (0, 1) for batch in chunk]
            )
            ranks = pa.concat_arrays(
                [batch.column(col_idx) for col_idx in (2, 3) for batch in chunk]
            )
            nodes = pc.unique(endpoints.take(pc.sort_indices(ranks)))
            sources, targets = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
            root = np.arange(len(nodes))
            while not np.array_equal(
                src_roots := root[sources], dst_roots := root[targets]
            ):
                np.minimum.at(
                    root,
                    np.maximum(src_roots, dst_roots),
                    np.minimum(src_roots, dst_roots),
                )
                while not np.array_equal(root, grandparent := root[root]):
                    root = grandparent
            yield pa.record_batch({"node": nodes, "root": nodes.take(root)})

    node_type = ranked_edges_df.schema["src"].dataType
    return ranked_edges_df.mapInArrow(
        run_union_find, struct_of(node=node_type, root=node_type)
    )
