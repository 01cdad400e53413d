"""Build a nearest-neighbour graph with NN-descent (Dong, Charikar and Li, 2011) as iterated joins.

A neighbour of a neighbour is likely to be a neighbour. Each iteration therefore joins every node's
neighbours with their vectors, compares them pairwise, and keeps each node's nearest. The initial
edges come from partitioning the nodes into cells with random hyperplanes.

Duplicate vectors map to a single node. Each node stores a ``code``: its normalized vector quantized
to 16-bit integers. The squared distance between two codes is exact, and increases as their cosine
similarity decreases. Neighbour lists are capped, reverse edges included, so hub nodes don't produce
skewed groups.
"""

import logging
import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.llm.frames import hash_bucket, checkpoint, salt_groups
from barloom.llm.vectors import as_matrix
from barloom.operators.skew import join_aggregate
from barloom.session import register_pickle_by_value
from barloom.storage import discard

log = logging.getLogger(__name__)
register_pickle_by_value(__name__)

_NUM_RANDOM_PARTITIONINGS = 6
_CANDIDATE_SETS_PER_GROUP = 256
# NN-descent has converged when an iteration replaces at most this fraction of the edges.
_CONVERGENCE_THRESHOLD = 0.05
_CANDIDATE_EDGE_SCHEMA = "node long, neighbour long, distance double"


def vector_node_id(vector: Column) -> Column:
    return F.xxhash64(vector)


def quantize_vector(vector: Column, dimensions: int) -> Column:
    """Normalize a non-zero vector and quantize it to packed 16-bit integers."""

    @F.arrow_udf("binary")
    def encode(vectors: pa.Array) -> pa.Array:
        matrix = as_matrix(vectors, dimensions)
        scaled = (
            matrix
            / np.linalg.norm(matrix, axis=1, keepdims=True)
            * np.iinfo(np.int16).max
        )
        return pa.array(
            [row.tobytes() for row in scaled.round().astype("<i2")], pa.binary()
        )

    return encode(vector)


def code_distance(left: Column, right: Column) -> Column:
    @F.arrow_udf("double")
    def squared_distances(left_codes: pa.Array, right_codes: pa.Array) -> pa.Array:
        diffs = np.subtract(_decode(left_codes), _decode(right_codes), dtype=float)
        return pa.array(np.einsum("ij,ij->i", diffs, diffs))

    return squared_distances(left, right)


def build_graph(
    vectors: DataFrame, dimensions: int, degree: int = 32, cell_size: int = 1024
) -> DataFrame:
    """Return ``node``, ``code`` and ``neighbours`` for each distinct ``embedding``.

    Embeddings must be non-zero. A node's neighbours are the ``degree`` nearest nodes found, plus up
    to ``degree`` reverse neighbours.
    """
    vector = F.col("embedding")
    nodes = (
        vectors.select(
            vector_node_id(vector).alias("node"),
            quantize_vector(vector, dimensions).alias("code"),
        )
        .groupBy("node")
        .agg(F.min("code").alias("code"))
    )
    nodes = checkpoint(nodes, "nodes")
    num_nodes = nodes.count()
    initial_edges = _local_join(
        _initial_candidate_sets(nodes, num_nodes, dimensions, cell_size),
        -(-degree // 2),
    )
    edges = checkpoint(_keep_nearest_edges(initial_edges, degree), "edges")

    while (new_fraction := _new_edge_fraction(edges)) > _CONVERGENCE_THRESHOLD:
        log.info("neighbour graph: %.1f%% of the edges are new", 100 * new_fraction)
        candidate_sets = _neighbour_candidate_sets(edges, nodes, degree)
        candidate_edges = _local_join(
            candidate_sets.withColumn(
                "group", hash_bucket("circle", num_nodes, _CANDIDATE_SETS_PER_GROUP)
            ),
            degree,
        )
        merged_edges = edges.withColumn("fresh", F.lit(False)).unionByName(
            candidate_edges
        )
        prev_edges = edges
        edges = checkpoint(_keep_nearest_edges(merged_edges, degree), "edges")
        discard(prev_edges)

    adjacency_lists = (
        _add_reverse_edges(edges, degree)
        .groupBy("node")
        .agg(F.collect_list("neighbour").alias("list"))
    )
    graph = nodes.join(adjacency_lists, "node", "left").select(
        "node", "code", F.coalesce("list", F.array()).alias("neighbours")
    )
    graph = checkpoint(graph, "graph")
    discard(nodes, edges)
    return graph


def _initial_candidate_sets(
    nodes: DataFrame, num_nodes: int, dimensions: int, cell_size: int
) -> DataFrame:
    """Build initial candidate sets of bounded size from several random hyperplane partitionings."""
    depth = math.ceil(math.log2(max(num_nodes / cell_size, 1)))
    hyperplanes = np.random.default_rng(0).normal(
        size=(dimensions, _NUM_RANDOM_PARTITIONINGS, depth)
    )

    @F.arrow_udf("array<long>")
    def assign_cells(codes: pa.Array) -> pa.Array:
        hash_bits = np.tensordot(_decode(codes), hyperplanes, axes=1) > 0
        return pa.array(
            list(
                hash_bits @ (1 << np.arange(depth)) * _NUM_RANDOM_PARTITIONINGS
                + np.arange(_NUM_RANDOM_PARTITIONINGS)
            )
        )

    assignments = nodes.withColumn("cell", F.explode(assign_cells("code")))
    assignments = assignments.withColumn("lot", F.xxhash64("cell", "node"))
    candidate_set_id = F.xxhash64("cell", "part")
    return salt_groups(assignments, ["cell"], "lot", cell_size).select(
        candidate_set_id.alias("group"),
        candidate_set_id.alias("circle"),
        "node",
        "code",
        F.lit(True).alias("fresh"),
        F.lit(math.inf).alias("reach"),
    )


def _neighbour_candidate_sets(
    edges: DataFrame, nodes: DataFrame, degree: int
) -> DataFrame:
    """Build one candidate set, keyed by ``circle``, from each node's neighbours.

    A member's ``reach`` is the distance threshold below which it accepts a new neighbour.
    """
    thresholds = edges.groupBy("node").agg(
        F.when(F.count("*") >= degree, F.max("distance")).alias("reach")
    )
    members = nodes.join(thresholds, "node", "left").fillna(math.inf, ["reach"])
    candidate_sets = _add_reverse_edges(edges, degree).select(
        F.col("node").alias("circle"), F.col("neighbour").alias("node"), "fresh"
    )
    return join_aggregate(candidate_sets, members, ["node"])


def _local_join(candidate_sets: DataFrame, max_neighbours: int) -> DataFrame:
    """Generate edges from each node to its ``max_neighbours`` nearest nodes in each candidate set.

    Only edges shorter than the node's ``reach`` are kept. Pairs in which neither node is ``fresh``
    in the set have already been compared and are skipped.
    """

    def generate_edges(group: pa.Table) -> pa.Table:
        group = group.sort_by([("circle", "ascending"), ("node", "ascending")])
        nodes, is_new, thresholds = (
            group[name].to_numpy() for name in ("node", "fresh", "reach")
        )
        codes = _decode(group["code"].combine_chunks()).astype(float)
        sq_norms = np.einsum("ij,ij->i", codes, codes)
        set_starts = np.unique(group["circle"].to_numpy(), return_index=True)[1]
        edge_batches = []
        for rows in (slice(*bounds) for bounds in pairwise([*set_starts, len(group)])):
            distances = (
                sq_norms[rows, None] + sq_norms[rows] - 2 * codes[rows] @ codes[rows].T
            )
            distances[~(is_new[rows, None] | is_new[rows])] = np.inf
            np.fill_diagonal(distances, np.inf)
            if len(distances) > max_neighbours:
                pruned = np.argpartition(distances, max_neighbours, axis=1)[
                    :, max_neighbours:
                ]
                np.put_along_axis(distances, pruned, np.inf, axis=1)
            src, dst = np.nonzero(distances < thresholds[rows, None])
            edge_batches.append(
                (nodes[rows][src], nodes[rows][dst], distances[src, dst])
            )
        column_names = ["node", "neighbour", "distance"]
        candidate_edges = pa.table(
            [np.concatenate(chunks) for chunks in zip(*edge_batches, strict=True)],
            column_names,
        )
        return candidate_edges.group_by(column_names, use_threads=False).aggregate([])

    candidate_edges = candidate_sets.groupBy("group").applyInArrow(
        generate_edges, _CANDIDATE_EDGE_SCHEMA
    )
    return candidate_edges.withColumn("fresh", F.lit(True))


def _keep_nearest_edges(edges: DataFrame, max_neighbours: int) -> DataFrame:
    """Keep and deduplicate each node's ``max_neighbours`` nearest edges.

    An edge is marked ``fresh`` only if all its duplicates are.
    """
    distance_window = Window.partitionBy("node").orderBy("distance", "neighbour")
    return (
        edges.withColumn("place", F.dense_rank().over(distance_window))
        .filter(F.col("place") <= max_neighbours)
        .groupBy("node", "neighbour", "distance")
        .agg(F.bool_and("fresh").alias("fresh"))
    )


def _add_reverse_edges(edges: DataFrame, degree: int) -> DataFrame:
    reverse_edges = edges.withColumns(
        {"node": F.col("neighbour"), "neighbour": F.col("node")}
    )
    return _keep_nearest_edges(edges.unionByName(reverse_edges), 2 * degree)


def _new_edge_fraction(edges: DataFrame) -> float:
    return edges.agg(F.zeroifnull(F.avg(F.col("fresh").cast("int")))).first()[0]


def _decode(codes: pa.Array) -> np.ndarray:
    byte_width = len(codes[0].as_py())
    packed = codes.cast(pa.binary(byte_width))
    buffer = packed.buffers()[1].slice(
        packed.offset * byte_width, len(codes) * byte_width
    )
    return np.frombuffer(buffer, "<i2").reshape(len(codes), -1)
