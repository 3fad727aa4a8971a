"""Distributed union-find over a table of parent pointers, using joins and aggregations.

A forest is a materialized table mapping each non-root ``id`` to its root, ``component``. Each
iteration finds the roots of both endpoints of every edge, hooks each root under its smallest
adjacent root, and compresses the new paths by pointer jumping. Edges within a tree are then dropped,
so later iterations and calls process only unmerged components. Every two iterations at least halve
the number of unfinished trees. A node's children are never collected, so a root needs no more memory
than a leaf, regardless of component size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.storage import broadcast_if_small, store
from ordermart.operators.frames import join_null_safe
from ordermart.sources.scratch import release


def union_links(edges: DataFrame, forest: DataFrame | None = None) -> DataFrame:
    """Return the forest of connected components of ``edges``, each rooted at its smallest id.

    If ``forest`` is given, the edges extend it. It is returned unchanged if they merge nothing, and
    released otherwise. Duplicate edges, self-loops and edges with a null endpoint have no effect.
    """
    edges = edges.toDF("a", "b")
    if forest is not None:
        edges = _replace_with_parents(edges, _parent_lookup(forest), "a", "b")
    pending = store(edges.where("a != b"), "links")
    while not pending.isEmpty():
        by_larger_id = pending.groupBy(F.greatest("a", "b").alias("id"))
        hooks = _compress_paths(
            by_larger_id.agg(F.min(F.least("a", "b")).alias("component"))
        )
        parents = _parent_lookup(hooks)
        prev_pending = pending
        pending = store(
            _replace_with_parents(pending, parents, "a", "b").where("a != b"), "links"
        )
        new_forest = hooks.select("id", "component")
        if forest is not None:
            new_forest = new_forest.unionByName(
                _replace_with_parents(forest, parents, "component")
            )
        prev_forest = forest
        forest = store(new_forest, "forest")
        release(prev_pending, hooks, *([] if prev_forest is None else [prev_forest]))
    if forest is None:
        return pending.toDF("id", "component")
    release(pending)
    return forest


def with_components(nodes: DataFrame, forest: DataFrame) -> DataFrame:
    """Add the root of each node's ``id`` as ``component``; an isolated node is its own root."""
    return _replace_with_parents(
        nodes.withColumn("component", F.col("id")), _parent_lookup(forest), "component"
    )


def _parent_lookup(pointers: DataFrame) -> DataFrame:
    return broadcast_if_small(pointers.select("id", "component"), pointers)


def _replace_with_parents(
    df: DataFrame, parents: DataFrame, *id_cols: str
) -> DataFrame:
    """Replace the id in each of ``id_cols`` with its parent, if it has one."""
    for id_col in id_cols:
        df = join_null_safe(df, parents.toDF(id_col, "_parent"), [id_col], "left")
        df = df.withColumn(id_col, F.coalesce("_parent", id_col)).drop("_parent")
    return df


def _compress_paths(hooks: DataFrame) -> DataFrame:
    """Point each node directly at its root and materialize the result; each pass shortens paths 4x."""
    pointers = store(hooks, "hooks")
    while True:
        parents = _parent_lookup(pointers)
        compressed = _replace_with_parents(pointers, parents, "component", "component")
        compressed = _replace_with_parents(
            compressed.withColumn("before", F.col("component")), parents, "component"
        )
        prev_pointers = pointers
        pointers = store(compressed, "hooks")
        release(prev_pointers)
        if pointers.where("before != component").isEmpty():
            return pointers
