"""A vantage-point routing tree that finds the cells that may contain a query's neighbours.

The tree is fitted on a sample, but its radii define the cells, so its bounds hold for every vector.
Node ``n`` has near child ``2n`` and far child ``2n + 1``, and each leaf is a cell.
"""

from collections.abc import Iterator

import numpy as np

ROOT_NODE = 1

# Nodes with more sample rows than this are split.
SAMPLE_PER_CELL = 64

# Allows for rounding error in chord distances near zero, so that ties are never pruned.
CHORD_TOLERANCE = 1e-6

# Maps each internal node to its vantage point and the radius of its near child.
Routes = dict[int, tuple[np.ndarray, float]]


def chord_distance(cosines: np.ndarray) -> np.ndarray:
    """Convert cosine similarities to Euclidean distances between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def fit_routes(unit_vectors: np.ndarray, node: int = ROOT_NODE) -> Routes:
    """Recursively split a shuffled sample at the median distance, keeping duplicates together."""
    if len(unit_vectors) <= SAMPLE_PER_CELL:
        return {}
    distances = _vantage_distances(unit_vectors, unit_vectors[0])
    radius = float(np.median(distances))
    is_near = distances <= radius
    if is_near.mean() > 0.75:
        return {}
    near = fit_routes(unit_vectors[is_near][1:], 2 * node)
    far = fit_routes(unit_vectors[~is_near], 2 * node + 1)
    return {node: (unit_vectors[0], radius), **near, **far}


def assign_cells(routes: Routes, unit_vectors: np.ndarray) -> np.ndarray:
    """Return the cell id of each vector."""
    cells = np.full(len(unit_vectors), ROOT_NODE)
    for node, (vantage, radius) in sorted(routes.items()):
        indices = np.flatnonzero(cells == node)
        cells[indices] = 2 * node + (
            _vantage_distances(unit_vectors[indices], vantage) > radius
        )
    return cells


def find_cells_in_radius(
    routes: Routes, unit_vectors: np.ndarray, search_radii: np.ndarray
) -> np.ndarray:
    """Return (vector index, cell) pairs for cells that may be within range, sorted by vector."""

    def descend(node: int, queries: np.ndarray) -> Iterator[np.ndarray]:
        if node not in routes or not len(queries):
            yield np.column_stack([queries, np.full(len(queries), node)])
            return
        vantage, radius = routes[node]
        margin = _vantage_distances(unit_vectors[queries], vantage) - radius
        limit = search_radii[queries] + CHORD_TOLERANCE
        yield from descend(2 * node, queries[margin <= limit])
        yield from descend(2 * node + 1, queries[-margin <= limit])

    pairs = np.concatenate([*descend(ROOT_NODE, np.arange(len(unit_vectors)))])
    return pairs[np.argsort(pairs[:, 0], kind="stable")]


def _vantage_distances(unit_vectors: np.ndarray, vantage: np.ndarray) -> np.ndarray:
    """Compute distances with row-wise sums, so equal vectors route identically in any batch."""
    return chord_distance((unit_vectors * vantage).sum(axis=1))
