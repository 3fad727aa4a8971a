"""Build and search a shard's directed graph with robust pruning (Vamana; Subramanya et al., 2019).

A graph is stored as a matrix with one row of out-neighbours per node, padded with :data:`NO_NODE`.
Search and pruning are vectorized over batches of points to keep the loops in NumPy.
"""

import numpy as np

NO_NODE = -1

_POINTS_PER_BATCH = 256
_EXPANSIONS_PER_STEP = 4
# When building the graph, norms are clamped to at least this fraction of the largest norm.
_MIN_RELATIVE_NORM = 1e-6


def build_edges(
    vectors: np.ndarray, degree: int, beam_width: int, alpha: float
) -> np.ndarray:
    """Build the graph from ``vectors``, which must be non-zero and in random order.

    Nodes are inserted in batches that are small relative to the current graph. Greedy search finds
    each new node's candidate neighbours, pruning selects its edges, and reverse edges are added.
    A node may accumulate ``2 * degree`` edges before it is pruned again.

    Distances are computed after inversion in the unit sphere (Zhou et al., 2019). This has no
    effect on vectors of equal norm. Otherwise it moves the high-norm vectors, which dominate inner
    product rankings, to the centre of the graph.
    """
    points = _invert_vectors(vectors)
    # Augment the points so that ranking by inner product is equivalent to ranking by distance.
    targets = np.column_stack([points, -0.5 * np.einsum("ij,ij->i", points, points)])
    queries = np.column_stack([points, np.ones(len(points), np.float32)])

    edges = np.full((len(points), 2 * degree), NO_NODE, np.int32)
    num_inserted = 1
    while num_inserted < len(points):
        new_nodes = np.arange(
            num_inserted, min(num_inserted + max(num_inserted // 8, 1), len(points))
        )
        candidates = _beam_search(
            targets[:num_inserted], edges[:num_inserted], queries[new_nodes], beam_width
        )
        edges[new_nodes, :degree] = robust_prune(
            points, new_nodes, candidates, degree, alpha
        )
        _add_reverse_edges(points, edges, new_nodes, degree, alpha)
        num_inserted += len(new_nodes)
    over_degree = np.flatnonzero(edges[:, degree] != NO_NODE)
    edges[over_degree, :degree] = robust_prune(
        points, over_degree, edges[over_degree], degree, alpha
    )
    return edges[:, :degree]


def search_max_inner_product(
    vectors: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Return each query's approximate top ``beam_width`` nodes by inner product, with padding."""
    # Scaling preserves the ranking and lets vectors of any magnitude fit in float32.
    vectors = vectors / np.abs(vectors).max()
    queries = queries / np.abs(queries).max(axis=1, keepdims=True)
    return _beam_search(
        vectors.astype(np.float32), edges, queries.astype(np.float32), beam_width
    )


def _invert_vectors(vectors: np.ndarray) -> np.ndarray:
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled_norms = np.linalg.norm(vectors / max_abs, axis=1, keepdims=True)
    norms = scaled_norms * (max_abs / max_abs.max())
    relative_norms = np.maximum(norms / norms.max(), _MIN_RELATIVE_NORM)
    return (vectors / max_abs / scaled_norms / relative_norms).astype(np.float32)


def _beam_search(
    vectors: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    batches = np.split(
        queries, range(_POINTS_PER_BATCH, len(queries), _POINTS_PER_BATCH)
    )
    return np.vstack(
        [_search_batch(vectors, edges, batch, beam_width) for batch in batches]
    )


def _search_batch(
    vectors: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Expand each query's highest-scoring open nodes until none remain in its beam.

    The beam is initialized with the first nodes, which are a random sample, because a single entry
    point could trap the search in a cluster of near-duplicates.
    """
    nodes = np.full((len(queries), beam_width), NO_NODE, np.int32)
    scores = np.full(nodes.shape, -np.inf, np.float32)
    is_open = np.zeros(nodes.shape, bool)
    # NO_NODE (-1) indexes the extra last column.
    visited = np.zeros((len(queries), len(vectors) + 1), bool)
    visited[:, NO_NODE] = True

    active = np.arange(len(queries))
    candidates = np.tile(
        np.arange(min(beam_width, len(vectors)), dtype=np.int32), (len(queries), 1, 1)
    )
    while len(active):
        is_new = np.empty(candidates.shape, bool)
        for i in range(candidates.shape[1]):
            is_new[:, i] = ~visited[active[:, None], candidates[:, i]]
            visited[active[:, None], candidates[:, i]] = True
        is_new = is_new.reshape(len(active), -1)
        candidates = np.where(is_new, candidates.reshape(is_new.shape), NO_NODE)
        query_indices = active[np.nonzero(is_new)[0]]
        new_scores = np.full(candidates.shape, -np.inf, np.float32)
        new_scores[is_new] = np.einsum(
            "ij,ij->i",
            queries.take(query_indices, 0),
            vectors.take(candidates[is_new], 0),
        )

        top_indices = np.argsort(
            -np.hstack([scores[active], new_scores]), kind="stable"
        )[:, :beam_width]
        for current, new in (
            (nodes, candidates),
            (scores, new_scores),
            (is_open, is_new),
        ):
            current[active] = np.take_along_axis(
                np.hstack([current[active], new]), top_indices, 1
            )

        active = active[is_open[active].any(axis=1)]
        positions = np.argsort(~is_open[active], kind="stable")[
            :, :_EXPANSIONS_PER_STEP
        ]
        expanded = (active[:, None], positions)
        candidates = np.where(
            is_open[expanded][..., None], edges[nodes[expanded]], NO_NODE
        )
        is_open[expanded] = False
    return nodes


def robust_prune(
    vectors: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` diverse neighbours for each node from its row of ``candidates``.

    Candidates are processed nearest first and skipped if they are closer to a selected neighbour
    than to the node. A second, relaxed pass fills the remaining slots, skipping only candidates
    that are ``alpha`` times closer to a selected neighbour.
    """
    selected = np.full((len(nodes), degree), NO_NODE, np.int32)
    batch_size = max(1, (1 << 21) // candidates.shape[1] ** 2)
    for start in range(0, len(nodes), batch_size):
        rows = slice(start, start + batch_size)
        neighbours = _prune(vectors, nodes[rows], candidates[rows], degree, alpha)
        selected[rows, : neighbours.shape[1]] = neighbours
    return selected


def _prune(
    vectors: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    # Centre on the node to keep the tiny squared distances between near-duplicates accurate.
    offsets = vectors[candidates] - vectors[nodes, None]
    dist_to_node = np.where(
        candidates == NO_NODE, np.inf, np.einsum("ijk,ijk->ij", offsets, offsets)
    )
    order = (np.arange(len(nodes))[:, None], np.argsort(dist_to_node, kind="stable"))
    candidates, dist_to_node, offsets = (
        array[order] for array in (candidates, dist_to_node, offsets)
    )
    pairwise_dist = (
        dist_to_node[:, :, None]
        + dist_to_node[:, None, :]
        - 2 * offsets @ offsets.transpose(0, 2, 1)
    )

    is_selected = np.zeros(candidates.shape, bool)
    dist_to_selected = np.full(candidates.shape, np.inf, np.float32)
    free_slots = np.full(len(nodes), degree)
    for relaxation in (1.0, alpha**2):
        for i in range(candidates.shape[1]):
            is_diverse = relaxation * dist_to_selected[:, i] > dist_to_node[:, i]
            rows = np.flatnonzero(is_diverse & ~is_selected[:, i] & (free_slots > 0))
            is_selected[rows, i] = True
            free_slots[rows] -= 1
            dist_to_selected[rows] = np.minimum(
                dist_to_selected[rows], pairwise_dist[rows, i]
            )
    return _compact_nodes(np.where(is_selected, candidates, NO_NODE))[:, :degree]


def _add_reverse_edges(
    vectors: np.ndarray,
    edges: np.ndarray,
    new_nodes: np.ndarray,
    degree: int,
    alpha: float,
) -> None:
    rows, columns = np.nonzero(edges[new_nodes] != NO_NODE)
    by_target = np.argsort(edges[new_nodes[rows], columns], kind="stable")
    sources = new_nodes[rows][by_target]
    targets = edges[new_nodes[rows], columns][by_target]
    # Add at most `degree` edges per node in each batch, so candidate rows stay bounded for hubs.
    batch_ids, slots = np.divmod(
        np.arange(len(targets)) - np.searchsorted(targets, targets), degree
    )
    for batch_id in np.unique(batch_ids):
        in_batch = batch_ids == batch_id
        nodes, node_indices = np.unique(targets[in_batch], return_inverse=True)
        reverse_edges = np.full((len(nodes), degree), NO_NODE, np.int32)
        reverse_edges[node_indices, slots[in_batch]] = sources[in_batch]
        merged = _compact_nodes(np.hstack([edges[nodes], reverse_edges]))
        overflows = merged[:, edges.shape[1]] != NO_NODE
        merged[overflows, :degree] = robust_prune(
            vectors, nodes[overflows], merged[overflows], degree, alpha
        )
        merged[overflows, degree:] = NO_NODE
        edges[nodes] = merged[:, : edges.shape[1]]


def _compact_nodes(nodes: np.ndarray) -> np.ndarray:
    return np.take_along_axis(nodes, np.argsort(nodes == NO_NODE, kind="stable"), 1)
