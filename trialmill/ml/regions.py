"""NumPy routines for nearest-neighbour search: k-d tree partitioning and search within a single block.

A point has numeric features (``numbers``) and category ``codes``. Each categorical feature adds the same squared
distance as its one-hot encoding would: 0 if equal, 2 if not, and 1 if the query's value was unseen in training.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

UNSEEN = -1
DECIMALS = 6
LEAF_ROWS = 256
QUERY_CHUNK_ROWS = 2_048


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a 2D NumPy array."""
    values = pc.list_flatten(list_array).to_numpy()
    return values.reshape(len(list_array), len(values) // max(len(list_array), 1))


@dataclass(frozen=True)
class Points:
    """Matrices of numeric features and category codes, with one row per point."""

    numbers: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Points":
        return cls(to_matrix(table["numbers"]), to_matrix(table["codes"]))

    def __len__(self) -> int:
        return len(self.numbers)

    def __getitem__(self, indices: np.ndarray) -> "Points":
        return Points(self.numbers[indices], self.codes[indices])


@dataclass(frozen=True)
class Region:
    """A k-d tree node covering cells ``first`` to ``end - 1``: a leaf cell, or two children split at ``edge``."""

    first: int
    end: int
    axis: int = 0
    edge: float = 0.0
    halves: tuple["Region", ...] = ()

    @classmethod
    def carve(
        cls, points: np.ndarray, max_points: int, min_points: int, first_cell: int = 0
    ) -> "Region":
        """Split recursively on the highest-variance axis until no cell exceeds ``max_points``, where ties allow."""
        if len(points) > max_points:
            for axis in np.argsort(-points.var(axis=0)):
                values = np.sort(points[:, axis])
                splits = np.flatnonzero(values[1:] > values[:-1]) + 1
                min_child_size = max(min_points, len(values) // 16)
                splits = splits[
                    (splits >= min_child_size)
                    & (splits <= len(values) - min_child_size)
                ]
                if len(splits):
                    split = splits[np.abs(splits - len(values) / 2).argmin()]
                    threshold = min(
                        values[split - 1 : split + 1].mean(),
                        np.nextafter(values[split], -np.inf),
                    )
                    left = cls.carve(
                        points[points[:, axis] <= threshold],
                        max_points,
                        min_points,
                        first_cell,
                    )
                    right = cls.carve(
                        points[points[:, axis] > threshold],
                        max_points,
                        min_points,
                        left.end,
                    )
                    return cls(
                        first_cell,
                        right.end,
                        int(axis),
                        float(threshold),
                        (left, right),
                    )
        return cls(first_cell, first_cell + 1)

    def cells_of(self, points: np.ndarray) -> np.ndarray:
        """Return the ID of the cell containing each point."""
        cells = np.full(len(points), self.first, dtype=np.int32)
        if self.halves and len(points):
            above_split = points[:, self.axis] > self.edge
            for child, mask in zip(self.halves, (~above_split, above_split)):
                cells[mask] = child.cells_of(points[mask])
        return cells

    def cells_near(
        self, points: np.ndarray, reach: np.ndarray, effort: float
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each nearby cell with the indices of the points within squared distance ``reach * effort`` of it."""
        stack = [(self, np.arange(len(points)), np.zeros_like(points))]
        while stack:
            region, indices, axis_distances = stack.pop()
            in_range = (
                axis_distances.sum(axis=1) <= reach[indices] * effort + 10.0**-DECIMALS
            )
            indices = indices[in_range]
            axis_distances = axis_distances[in_range]
            if len(indices) and not region.halves:
                yield region.first, indices
            elif len(indices):
                offsets = points[indices, region.axis] - region.edge
                for child, is_outside in zip(
                    region.halves, (offsets > 0, offsets <= 0)
                ):
                    child_distances = axis_distances.copy()
                    child_distances[is_outside, region.axis] = offsets[is_outside] ** 2
                    stack.append((child, indices, child_distances))


def squared_distances(queries: Points, train_points: Points) -> np.ndarray:
    """Compute rounded squared distances from each query (rows) to each training point (columns)."""
    distances = np.zeros((len(queries), len(train_points)))
    for query_values, train_values in zip(queries.numbers.T, train_points.numbers.T):
        difference = query_values[:, None] - train_values
        distances += difference * difference
    mismatches = np.zeros(distances.shape, dtype=np.int16)
    for query_values, train_values in zip(queries.codes.T, train_points.codes.T):
        mismatches += query_values[:, None] != train_values
    return np.round(
        distances
        + (2 * mismatches - (queries.codes == UNSEEN).sum(axis=1, keepdims=True)),
        DECIMALS,
    )


def search_block(
    queries: Points, reach: np.ndarray, train_points: Points, k: int, effort: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return squared distances and indices of each query's ``k`` nearest training points within its ``reach``.

    Ties are broken by the lower index. Results with fewer than ``k`` matches are padded with ``len(train_points)``
    as the index.
    """
    tree = Region.carve(train_points.numbers, LEAF_ROWS, k)
    indices_by_cell = _group_indices_by_cell(
        tree.cells_of(train_points.numbers), tree.end
    )
    home_cells = tree.cells_of(queries.numbers)
    distances = np.repeat(reach[:, None].astype(float), k, axis=1)
    neighbour_indices = np.full(distances.shape, len(train_points))

    def update_top_k(query_indices: np.ndarray, candidates: np.ndarray) -> None:
        new_distances = squared_distances(
            queries[query_indices], train_points[candidates]
        )
        in_range = new_distances <= distances[query_indices, -1:]
        if len(candidates) > k and in_range.sum() > k * len(query_indices):
            in_range &= (
                new_distances
                <= np.partition(new_distances, k - 1, axis=1)[:, k - 1 : k]
            )
        match_rows, match_cols = np.nonzero(in_range)
        updated_queries = query_indices[np.unique(match_rows)]
        merged_queries = np.concatenate(
            [np.repeat(updated_queries, k), query_indices[match_rows]]
        )
        merged_distances = np.concatenate(
            [distances[updated_queries].ravel(), new_distances[match_rows, match_cols]]
        )
        merged_indices = np.concatenate(
            [neighbour_indices[updated_queries].ravel(), candidates[match_cols]]
        )
        order = np.lexsort((merged_indices, merged_distances, merged_queries))
        top_k = order[
            np.searchsorted(merged_queries[order], updated_queries)[:, None]
            + np.arange(k)
        ]
        distances[updated_queries], neighbour_indices[updated_queries] = (
            merged_distances[top_k],
            merged_indices[top_k],
        )

    def search_cell(cell: int, query_indices: np.ndarray) -> None:
        for i in range(0, len(query_indices), QUERY_CHUNK_ROWS):
            for j in range(0, len(indices_by_cell[cell]), LEAF_ROWS):
                update_top_k(
                    query_indices[i : i + QUERY_CHUNK_ROWS],
                    indices_by_cell[cell][j : j + LEAF_ROWS],
                )

    for cell, query_indices in enumerate(_group_indices_by_cell(home_cells, tree.end)):
        search_cell(cell, query_indices)
    # The last column is passed as a view, so the search radius shrinks as closer neighbours are found.
    for cell, query_indices in tree.cells_near(
        queries.numbers, distances[:, -1], effort
    ):
        search_cell(cell, query_indices[home_cells[query_indices] != cell])
    return distances, neighbour_indices


def _group_indices_by_cell(cells: np.ndarray, count: int) -> list[np.ndarray]:
    order = np.argsort(cells, kind="stable")
    return np.split(order, np.searchsorted(cells[order], np.arange(1, count)))
