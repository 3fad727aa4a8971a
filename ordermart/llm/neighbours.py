"""Approximate nearest neighbour search by inner product on a sharded proximity graph.

Vectors are hash-partitioned by id into shards of bounded size, so even a vector shared by a third
of all rows causes no skew. Each shard's graph is built in one task, and the index is a regular
table of nodes and edges. Queries run against every shard in blocks of bounded size, and the top
results from each shard are scored exactly and merged per query.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from ordermart.llm.proximity_graph import NO_NODE, build_edges, search_max_inner_product
from ordermart.llm.ragged import Ragged, matrix_to_list_array, concat_ranges
from ordermart.llm.storage import repartition_for_compute, store
from ordermart.operators.frames import join_null_safe
from ordermart.sources.scratch import release
from ordermart.workers import ship_package_to_executors

_INDEX_SCHEMA = "dimension int, shard long, node int, ids array<long>, vector array<double>, edges array<int>"


@dataclass(frozen=True)
class GraphSettings:
    """Settings for building and searching the graph index.

    Each node has up to ``degree`` edges, chosen from ``build_beam`` candidates with pruning factor
    ``alpha``. A wider ``search_beam`` improves recall. A task holds about ``shard_rows`` vectors and
    ``block_rows`` queries; larger shards mean fewer searches per query.
    """

    degree: int = 32
    alpha: float = 1.2
    build_beam: int = 64
    search_beam: int = 96
    shard_rows: int = 4096
    block_rows: int = 4096
    seed: int = 0


def build_index(
    embeddings: DataFrame, settings: GraphSettings = GraphSettings()
) -> DataFrame:
    """Materialize a graph index on ``embedding``, with one row per distinct vector in each shard.

    Rows with a null ``vec_id`` are skipped, as are vectors that are null, empty or zero or contain
    a null or non-finite component. Duplicate ids keep the lexicographically smallest vector.
    Vectors of different dimensions are sharded separately.
    """
    ship_package_to_executors(embeddings.sparkSession)
    vectors = _store_valid_vectors(embeddings)
    sharded = _assign_partitions(
        vectors, _count_partitions(vectors, settings.shard_rows), "shard"
    )

    def build(shard: pa.Table) -> pa.Table:
        return _build_shard(shard, settings)

    index = store(
        _repartition_and_group(sharded, "dimension", "shard").applyInArrow(
            build, _INDEX_SCHEMA
        ),
        "graph-index",
    )
    release(vectors)
    return index


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    settings: GraphSettings = GraphSettings(),
    exclude_self: bool = True,
) -> DataFrame:
    """Return the top ``k`` neighbours per query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``queries`` has ``vec_id`` and ``embedding``, filtered and deduplicated as in :func:`build_index`.
    Each query is compared with vectors of the same dimension. The score is the double-precision
    inner product of the original vectors. Ranks start at 1, with ties broken by the smaller id.
    A query without candidates returns no rows.
    """
    ship_package_to_executors(index.sparkSession)
    queries = _store_valid_vectors(queries)
    block_counts = _count_partitions(queries, settings.block_rows)
    shard_counts = index.groupBy("dimension").agg((F.max("shard") + 1).alias("parts"))
    keys = ("dimension", "shard", "block")
    node_groups = _repartition_and_group(
        _replicate_to_partitions(index, block_counts, "block"), *keys
    )
    query_groups = _repartition_and_group(
        _replicate_to_partitions(
            _assign_partitions(queries, block_counts, "block"), shard_counts, "shard"
        ),
        *keys
    )

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(
            shard, block, k, max(settings.search_beam, 2 * k), exclude_self
        )

    candidates = node_groups.cogroup(query_groups).applyInArrow(
        search, "query_id long, vec_id long, score double"
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = candidates.select(
        "query_id", F.row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked.where(F.col("rank") <= k)


def _store_valid_vectors(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.selectExpr(
        "cast(vec_id AS long) AS id", "cast(embedding AS array<double>) AS vector"
    )
    # Spark orders NaN above infinity, so the infinity check also rejects NaN.
    valid = vectors.where(
        "id IS NOT NULL AND exists(vector, x -> x != 0) "
        "AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    )
    deduplicated = valid.groupBy("id").agg(F.min("vector").alias("vector"))
    return store(deduplicated.withColumn("dimension", F.size("vector")), "vectors")


def _count_partitions(vectors: DataFrame, rows_per_partition: int) -> DataFrame:
    return vectors.groupBy("dimension").agg(
        F.ceil(F.count("*") / rows_per_partition).alias("parts")
    )


def _with_partition_counts(df: DataFrame, counts: DataFrame) -> DataFrame:
    # Safe to broadcast: one row per dimension, so the row count is at most the longest vector's length.
    return join_null_safe(df, F.broadcast(counts), ["dimension"])


def _assign_partitions(
    vectors: DataFrame, counts: DataFrame, partition_col: str
) -> DataFrame:
    partition_id = F.pmod(F.xxhash64("id"), F.col("parts"))
    return (
        _with_partition_counts(vectors, counts)
        .withColumn(partition_col, partition_id)
        .drop("parts")
    )


def _replicate_to_partitions(
    df: DataFrame, counts: DataFrame, partition_col: str
) -> DataFrame:
    partition_ids = F.expr("explode(sequence(0L, parts - 1))")
    return (
        _with_partition_counts(df, counts)
        .withColumn(partition_col, partition_ids)
        .drop("parts")
    )


def _repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    return repartition_for_compute(df, *keys).groupBy(*keys)


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def _build_shard(shard: pa.Table, settings: GraphSettings) -> pa.Table:
    distinct, inverse = np.unique(
        _to_matrix(shard["vector"]), axis=0, return_inverse=True
    )
    insertion_order = np.random.default_rng(settings.seed).permutation(len(distinct))
    vectors = distinct[insertion_order]
    nodes = np.argsort(insertion_order)[inverse]
    edges = build_edges(vectors, settings.degree, settings.build_beam, settings.alpha)

    ids = shard["id"].to_numpy()
    ids_by_node = Ragged.of_lengths(ids[np.lexsort((ids, nodes))], np.bincount(nodes))
    return pa.table(
        {
            "dimension": shard["dimension"][: len(vectors)],
            "shard": shard["shard"][: len(vectors)],
            "node": np.arange(len(vectors), dtype=np.int32),
            "ids": ids_by_node.to_arrow(),
            "vector": matrix_to_list_array(vectors),
            "edges": matrix_to_list_array(edges),
        }
    )


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, beam_width: int, exclude_self: bool
) -> pa.Table:
    if not len(shard) or not len(block):
        empty = pa.array([], pa.int64())
        return pa.table(
            {"query_id": empty, "vec_id": empty, "score": empty.cast(pa.float64())}
        )
    shard = shard.sort_by("node")
    vectors = _to_matrix(shard["vector"])
    queries = _to_matrix(block["vector"])
    candidates = search_max_inner_product(
        vectors, _to_matrix(shard["edges"]), queries, beam_width
    )

    query_indices, _ = np.nonzero(candidates != NO_NODE)
    nodes = candidates[candidates != NO_NODE]
    # Sum in component order so that identical vectors get identical scores in every shard.
    scores = np.zeros(len(nodes))
    for query_component, node_component in zip(queries.T.copy(), vectors.T.copy()):
        scores += query_component[query_indices] * node_component[nodes]

    # A node's ids are sorted and share a score, so only the first k, excluding the query's own id,
    # can reach the top k.
    id_lists = shard["ids"].combine_chunks()
    ids_by_node = Ragged.of_lengths(
        id_lists.flatten().to_numpy(), id_lists.value_lengths().to_numpy()
    )
    counts = np.minimum(ids_by_node.lengths[nodes], k + 1)
    ids = ids_by_node.values[concat_ranges(ids_by_node.starts[nodes], counts)]
    query_ids = block["id"].to_numpy()[query_indices].repeat(counts)
    scores = scores.repeat(counts)

    order = np.lexsort((ids, -scores, query_ids))
    if exclude_self:
        order = order[(ids != query_ids)[order]]
    ranks = np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order])
    top_k = order[ranks < k]
    return pa.table(
        {"query_id": query_ids[top_k], "vec_id": ids[top_k], "score": scores[top_k]}
    )
