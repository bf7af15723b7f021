"""A balanced kd-tree over a bounded set of low-dimensional points."""

from collections.abc import Iterator

import numpy as np


class KdTree:
    """Partitions the whole space into ``2 ** depth`` leaf boxes with balanced point counts."""

    def __init__(self, points: np.ndarray, depth: int):
        inf_bound = np.full(points.shape[1], np.inf)
        boxes = [(np.arange(len(points)), -inf_bound, inf_bound)]
        axes, thresholds = [], []
        for _ in range(depth):
            child_boxes = []
            for indices, low, high in boxes:
                axis = points[indices].var(axis=0).argmax()
                indices = indices[np.argsort(points[indices, axis], kind="stable")]
                left, right = np.split(indices, [len(indices) // 2])
                threshold = points[right[0], axis]
                axis_mask = np.arange(len(low)) == axis
                child_boxes.append((left, low, np.where(axis_mask, threshold, high)))
                child_boxes.append((right, np.where(axis_mask, threshold, low), high))
                axes.append(axis)
                thresholds.append(threshold)
            boxes = child_boxes
        self._depth = depth
        self._axes = np.array(axes)
        self._cuts = np.array(thresholds)
        self._leaves, lows, highs = zip(*boxes)
        self._lows = np.array(lows)
        self._highs = np.array(highs)

    def box_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf box containing each query point."""
        nodes = np.zeros(len(points), np.int32)
        for _ in range(self._depth):
            is_right = (
                points[np.arange(len(points)), self._axes[nodes]] >= self._cuts[nodes]
            )
            nodes = 2 * nodes + 1 + is_right
        return nodes - len(self._cuts)

    def gaps(self, query: np.ndarray) -> np.ndarray:
        """Return the squared distance from ``query`` to each leaf box."""
        offsets = np.maximum(np.maximum(self._lows - query, query - self._highs), 0)
        return np.einsum("ij,ij->i", offsets, offsets)

    def nearest_first(
        self, points: np.ndarray, query: np.ndarray, batch: int
    ) -> Iterator[tuple[np.ndarray, float]]:
        """Yield batches of indices into ``points``, by increasing distance from ``query``.

        ``points`` must be the array the tree was built from. Each batch comes with a lower bound on
        the squared distance of all remaining points. Leaf boxes are visited lazily.
        """
        box_distances = self.gaps(query)
        unvisited = np.argsort(box_distances)
        indices, distances, n_to_visit = np.empty(0, int), np.empty(0), 1
        while len(unvisited):
            new_indices = np.concatenate(
                [self._leaves[box] for box in unvisited[:n_to_visit]]
            )
            unvisited, n_to_visit = unvisited[n_to_visit:], 4 * n_to_visit
            offsets = points[new_indices] - query
            distances = np.concatenate(
                [distances, np.einsum("ij,ij->i", offsets, offsets)]
            )
            order = np.argsort(distances)
            indices = np.concatenate([indices, new_indices])[order]
            distances = distances[order]
            lower_bound = box_distances[unvisited[0]] if len(unvisited) else np.inf
            n_ready = np.searchsorted(distances, lower_bound, "right")
            for start in range(0, n_ready + 1, batch):
                end = min(start + batch, n_ready)
                yield indices[start:end], distances[end : end + 1].min(
                    initial=lower_bound
                )
            indices = indices[n_ready:]
            distances = distances[n_ready:]
