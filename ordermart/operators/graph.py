"""Connected components and PageRank for undirected graphs, using joins and aggregations.

Each edge appears once, as a row with columns ``a`` and ``b``. Adjacency lists are never collected,
so high-degree nodes need no more memory than other nodes. Each pass materializes its result and
releases the previous one, which bounds both the query plan size and the recomputation needed after
an executor failure.
"""

import math
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.frames import join_null_safe, stack
from ordermart.sources.scratch import materialize, release

_MAX_PASSES = 100
_MAX_STEPS_PER_PASS = 8
# Divided by 1 - damping, either term bounds the relative error of the PageRank masses. The first
# normalizes residuals by the teleport mass, the second by node strength (weighted degree).
_RESIDUAL_BOUND = """least(
    max(abs(residual)),
    try_divide(max(abs(residual) / strength), greatest(min(previous / strength), 0))
)"""


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, the smallest reachable node.

    Uses the large-star/small-star algorithm (Kiveris et al., 2014), which rewires edges towards
    smaller nodes until every component is a star. The number of passes is logarithmic, rather than
    linear, in the length of the longest path.
    """
    links = edges.where("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS component"
    )
    for _ in range(_MAX_PASSES):
        prev_links = links
        links = materialize(_small_star(_large_star(links)), "components")
        release(prev_links)
        if links.where("moved").isEmpty():
            roots = links.selectExpr("component AS node", "component").distinct()
            return links.drop("moved").unionByName(roots)
    raise RuntimeError(f"components did not settle in {_MAX_PASSES} passes")


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("component").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(links).withColumnRenamed("node", "component")
    return join_null_safe(links, min_neighbours, ["component"], "left").selectExpr(
        "node", "coalesce(least, component) AS component", "least IS NOT NULL AS moved"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node's smaller neighbours to its minimum neighbour."""
    rewired = join_null_safe(links, _min_neighbours(links), ["node"]).selectExpr(
        "if(component = least, node, component) AS node",
        "least AS component",
        "moved OR component != least AS moved",
    )
    return rewired.groupBy("node", "component").agg(F.bool_or("moved").alias("moved"))


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Return each ``node`` with its degree (``neighbours``) and weighted PageRank ``score``.

    ``edges`` must have a ``weight`` column. Iteration stops once the residual guarantees that every
    score's relative error is within ``tolerance``. An undirected graph has a real spectrum, so
    Chebyshev acceleration (Golub and Varga, 1961) applies and saves about two thirds of the steps.
    """
    nodes, arcs = _build_indexed_graph(edges)
    # Mass is the score scaled by the node count, so the mean mass is 1.
    state = nodes.selectExpr("node", "1D AS mass", "1D AS previous")
    momenta = _chebyshev_momenta(damping)
    convergence_factor = damping / (1 + math.sqrt(1 - damping**2))
    steps_needed = _MAX_STEPS_PER_PASS
    for _ in range(_MAX_PASSES):
        prev_state = state
        for momentum in islice(momenta, min(steps_needed, _MAX_STEPS_PER_PASS)):
            state = _step(state, arcs, damping, momentum)
        state = materialize(state, "pagerank")
        release(prev_state)
        node_count, error = state.select(F.count("*"), F.expr(_RESIDUAL_BOUND)).first()
        error_ratio = error / (1 - damping) / tolerance if node_count else 0
        if error_ratio <= 1:
            release(arcs)
            score = F.expr("previous + residual") / max(node_count, 1)
            named = state.join(nodes, "node")
            return named.select(
                F.col("name").alias("node"), "neighbours", score.alias("score")
            )
        steps_needed = math.ceil(-math.log(error_ratio, convergence_factor))
    raise RuntimeError(f"PageRank did not converge in {_MAX_PASSES} passes")


def _build_indexed_graph(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return indexed nodes and arcs in both directions, with transition probability ``share``."""
    arcs = edges.selectExpr("stack(2, a, b, b, a) AS (name, target_name)", "weight")
    degrees = arcs.groupBy("name").agg(
        F.count("*").alias("neighbours"), F.sum("weight").alias("strength")
    )
    # Iterations shuffle integer IDs instead of names. Materialize to keep the IDs stable.
    nodes = materialize(
        degrees.withColumn("node", F.monotonically_increasing_id()), "nodes"
    )
    transitions = (
        arcs.join(nodes, "name")
        .join(nodes.selectExpr("name AS target_name", "node AS target"), "target_name")
        .selectExpr("node", "target", "weight / strength AS share")
    )
    # A self-loop with a null share propagates each node's own state to the next step.
    self_loops = nodes.selectExpr("node", "node AS target", "strength")
    return nodes, materialize(stack([transitions, self_loops]), "arcs")


def _chebyshev_momenta(damping: float) -> Iterator[float]:
    yield 1.0
    momentum = 2.0
    while True:
        momentum = 1 / (1 - momentum * damping**2 / 4)
        yield momentum


def _step(
    state: DataFrame, arcs: DataFrame, damping: float, momentum: float
) -> DataFrame:
    state_cols = ("strength", "mass", "previous")
    aggregated = (
        join_null_safe(arcs, state.select("node", "mass", "previous"), ["node"])
        .groupBy("target")
        .agg(
            F.expr(f"{1 - damping}D + {damping}D * sum(share * mass) AS received"),
            *(
                F.expr(f"max(if(share IS NULL, {name}, NULL)) AS {name}")
                for name in state_cols
            ),
        )
    )
    return aggregated.selectExpr(
        "target AS node",
        "strength",
        "received - mass AS residual",
        f"previous + {momentum}D * (received - previous) AS mass",
        "mass AS previous",
    )
