"""Directed proximity graph for one shard of the vector index (Subramanya et al., "DiskANN", 2019).

Search and pruning are vectorized over blocks of points.
"""

import numpy as np

from trialmill.llm.batches import lengths_to_offsets

BLOCK = 128

_EXPANDED_PER_STEP = 4
_POINTS_PER_ENTRY = 32
_MIN_ENTRIES, _MAX_ENTRIES = 64, 512


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of the ``k`` largest values in each row, unordered."""
    return np.argpartition(-values, min(k, values.shape[1]) - 1, axis=1)[:, :k]


def beam_search(
    points: np.ndarray,
    edges: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Return the approximate top ``beam_width`` nodes by inner product for each query.

    Starting from the entry points, the search greedily expands the best unexpanded nodes in the beam until none
    remain. In ``edges`` and in the result, ``len(points)`` is the sentinel for a missing node.
    """
    sentinel = len(points)
    rows = np.arange(len(queries))[:, None]
    visited = np.zeros((len(queries), sentinel + 1), bool)
    visited[:, entry_points] = visited[:, sentinel] = True
    nodes = np.tile(
        np.append(entry_points, np.full(beam_width, sentinel)), (len(queries), 1)
    )
    scores = np.hstack(
        [queries @ points[entry_points].T, np.full((len(queries), beam_width), -np.inf)]
    )
    frontier_scores = scores.copy()
    while True:
        beam = _top_k_indices(scores, beam_width)
        nodes = nodes[rows, beam]
        scores = scores[rows, beam]
        frontier_scores = frontier_scores[rows, beam]
        selected = _top_k_indices(frontier_scores, _EXPANDED_PER_STEP)
        expanded = np.where(
            frontier_scores[rows, selected] > -np.inf, nodes[rows, selected], sentinel
        )
        if (expanded == sentinel).all():
            return nodes
        frontier_scores[rows, selected] = -np.inf
        neighbours = np.sort(edges[expanded].reshape(len(queries), -1), axis=1)
        is_new = ~visited[rows, neighbours] & (
            np.diff(neighbours, axis=1, prepend=-1) > 0
        )
        neighbours = np.sort(np.where(is_new, neighbours, sentinel), axis=1)[
            :, : is_new.sum(axis=1).max()
        ]
        visited[rows, neighbours] = True
        new_scores = np.full(neighbours.shape, -np.inf)
        for row, count in enumerate(is_new.sum(axis=1).tolist()):
            if count:
                new_scores[row, :count] = (
                    points.take(neighbours[row, :count], axis=0) @ queries[row]
                )
        nodes = np.hstack([nodes, neighbours])
        scores = np.hstack([scores, new_scores])
        frontier_scores = np.hstack([frontier_scores, new_scores])


def tune_beam_width(
    points: np.ndarray,
    edges: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
    k: int,
    min_recall: float,
) -> int:
    """Double ``beam_width`` until mean recall@k on the sample ``queries`` reaches ``min_recall``.

    Points tied with a true top-k neighbour count as hits. Tuning also stops once the beam can hold all points.
    """
    scores = queries @ points.T
    k = min(k, len(points))
    is_top_k = np.pad(
        scores >= np.partition(scores, -k, axis=1)[:, [-k]], ((0, 0), (0, 1))
    )
    while beam_width < len(points):
        hits = np.take_along_axis(
            is_top_k,
            beam_search(points, edges, entry_points, queries, beam_width),
            axis=1,
        ).sum(axis=1)
        if np.minimum(hits, k).mean() >= min_recall * k:
            break
        beam_width *= 2
    return beam_width


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    max_degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``max_degree`` diverse neighbours for each node from its candidates. Points must be unit vectors.

    Candidates are selected nearest first, skipping any that are closer to a selected neighbour than to the node.
    Remaining slots go to candidates for which no selected neighbour is ``alpha`` times closer than the node.
    """
    sentinel = len(points)
    rows = np.arange(len(nodes))[:, None]
    candidates = np.sort(
        np.pad(candidates, ((0, 0), (0, max_degree)), constant_values=sentinel), axis=1
    )
    is_valid = (
        (candidates != sentinel)
        & (candidates != nodes[:, None])
        & (np.diff(candidates, axis=1, prepend=-1) > 0)
    )
    candidates = np.sort(np.where(is_valid, candidates, sentinel), axis=1)[
        :, : max(is_valid.sum(axis=1).max(), max_degree)
    ]
    num_candidates = candidates.shape[1]
    occlusion_masks = np.zeros((2, num_candidates, len(nodes), num_candidates), bool)
    for row, size in enumerate(is_valid.sum(axis=1).tolist()):
        vectors = points.take(candidates[row, :size], axis=0)
        # For unit vectors, half the squared distance equals 1 minus the inner product.
        distances = 1 - vectors @ points[nodes[row]]
        order = np.argsort(distances)
        candidates[row, :size], vectors, distances = (
            candidates[row, order],
            vectors[order],
            distances[order],
        )
        similarities = vectors @ vectors.T
        occlusion_masks[0, :size, row, :size] = similarities >= 1 - distances
        occlusion_masks[1, :size, row, :size] = similarities >= 1 - distances / alpha**2
    selected = np.zeros(candidates.shape, bool)
    free_slots = np.full(len(nodes), max_degree)
    for occlusion_mask in occlusion_masks[: 1 + (alpha > 1)]:
        pruned = candidates == sentinel
        for rank in range(num_candidates):
            newly_selected = ~pruned[:, rank] & ~selected[:, rank] & (free_slots > 0)
            selected[:, rank] |= newly_selected
            free_slots -= newly_selected
            pruned |= occlusion_mask[rank] & selected[:, rank, None]
    selected_indices = np.argsort(~selected, axis=1, kind="stable")[:, :max_degree]
    return np.where(selected, candidates, sentinel)[rows, selected_indices]


def _project_to_unit_sphere(vectors: np.ndarray) -> np.ndarray:
    """Scale and augment vectors to unit length, reducing maximum inner product search to nearest neighbour search."""
    vectors = vectors / np.abs(vectors).max()
    squared_norms = (vectors**2).sum(axis=1)
    return np.column_stack(
        [vectors, np.sqrt(squared_norms.max() - squared_norms)]
    ) / np.sqrt(squared_norms.max())


def _select_entry_points(points: np.ndarray) -> np.ndarray:
    """Select entry points by farthest-point sampling from the most central point, so every cluster is reachable."""
    entry_points = [int(np.argmax(points @ points.mean(axis=0)))]
    max_similarity = np.full(len(points), -np.inf)
    for _ in range(
        min(
            len(points),
            max(len(points) // _POINTS_PER_ENTRY, _MIN_ENTRIES),
            _MAX_ENTRIES,
        )
        - 1
    ):
        max_similarity = np.maximum(max_similarity, points @ points[entry_points[-1]])
        max_similarity[entry_points[-1]] = np.inf
        entry_points.append(int(np.argmin(max_similarity)))
    return np.array(entry_points)


def _get_incoming_neighbours(edges: np.ndarray, limit: int) -> np.ndarray:
    """Return up to ``limit`` in-neighbours of each node, starting with those that rank it highest."""
    sentinel = len(edges) - 1
    targets = edges.T.ravel()
    sources = np.tile(np.arange(sentinel + 1), edges.shape[1])
    order = np.argsort(targets, kind="stable")
    targets, sources = targets[order], sources[order]
    ranks = np.arange(len(targets)) - lengths_to_offsets(np.bincount(targets))[targets]
    incoming = np.full((sentinel + 1, limit), sentinel)
    within_limit = ranks < limit
    incoming[targets[within_limit], ranks[within_limit]] = sources[within_limit]
    return incoming


def build_graph(
    vectors: np.ndarray, max_degree: int, beam_width: int, alpha: float
) -> tuple[np.ndarray, np.ndarray]:
    """Build a graph over distinct non-zero vectors and return its edges (sentinel row last) and entry points.

    Edges are initialized randomly. Each pass searches for every node, prunes the results together with its current
    neighbours, then adds reverse edges and prunes again. The first pass prunes strictly; the second uses ``alpha``.
    """
    points = _project_to_unit_sphere(vectors)
    num_nodes = len(vectors)
    entry_points = _select_entry_points(points)
    rng = np.random.default_rng(0)
    edges = np.vstack(
        [
            rng.integers(num_nodes, size=(num_nodes, max_degree)),
            np.full(max_degree, num_nodes),
        ]
    ).astype(np.int32)
    blocks = np.array_split(rng.permutation(num_nodes), -(-num_nodes // BLOCK))
    for pass_alpha in (1.0, alpha):
        for nodes in blocks:
            candidates = beam_search(
                points, edges, entry_points, points[nodes], beam_width
            )
            edges[nodes] = robust_prune(
                points,
                nodes,
                np.hstack([candidates, edges[nodes]]),
                max_degree,
                pass_alpha,
            )
        incoming = _get_incoming_neighbours(edges, 2 * max_degree)
        for nodes in blocks:
            edges[nodes] = robust_prune(
                points,
                nodes,
                np.hstack([incoming[nodes], edges[nodes]]),
                max_degree,
                pass_alpha,
            )
    return edges, entry_points
