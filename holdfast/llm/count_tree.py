"""Set similarity self-join within a tile, using an R-tree over count vectors.

Tokens are hashed into groups, and each set is represented by its vector of counts per group. The
overlap of two sets is at most the sum of their element-wise minima, and the upper corners of two
bounding boxes bound that sum for all sets inside them. See Zhang, Li, Wang, Zhang, Xing and Yuan,
"An efficient framework for exact set similarity search using tree structure indexes" (2017).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from holdfast.llm.blocks import (
    lengths_to_offsets,
    owners,
    slice_by_weight,
    expand_ranges,
    splitmix64,
    union_components,
)

GROUPS = 64
FANOUT = 8

_BOX_PAIR_BATCH_SIZE = 256
_TOKEN_BATCH_SIZE = 2**16


class IdSets:
    """Sets of small non-negative ids, concatenated into one flat array."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        self.ids = ids
        self.lengths = lengths
        self.offsets = lengths_to_offsets(lengths)

    def overlaps(self, pairs: np.ndarray) -> np.ndarray:
        """Return the intersection size of the two sets in each column of ``pairs``."""
        side_keys = [
            owners(self.lengths[side]) << 32
            | self.ids[expand_ranges(self.offsets[side], self.lengths[side])]
            for side in pairs
        ]
        keys = np.sort(np.concatenate(side_keys))
        return np.bincount(
            keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=pairs.shape[1]
        )


class _BoundingBoxes(NamedTuple):
    """One level of the tree. The children of box i start at index i * FANOUT in the level below."""

    corners: np.ndarray
    least_size: np.ndarray
    first_tile: np.ndarray
    last_tile: np.ndarray

    def parents(self) -> _BoundingBoxes:
        starts = np.arange(0, len(self.corners), FANOUT)
        ufuncs = (np.maximum, np.minimum, np.minimum, np.maximum)
        return _BoundingBoxes(
            *(
                ufunc.reduceat(values, starts)
                for ufunc, values in zip(ufuncs, self, strict=True)
            )
        )


def _bulk_load_order(points: np.ndarray, tiles: np.ndarray) -> np.ndarray:
    """Return the point order for top-down bulk loading, splitting each box along its widest axis."""
    order, span = np.arange(len(points)), FANOUT
    while span < len(points):
        span *= FANOUT
    while span > 1:
        box_idx = np.arange(len(points)) // span
        starts = np.arange(0, len(points), span)
        ordered = points[order]
        split_axis = (
            np.maximum.reduceat(ordered, starts) - np.minimum.reduceat(ordered, starts)
        ).argmax(axis=1)
        order = order[
            np.lexsort((points[order, split_axis[box_idx]], tiles[order], box_idx))
        ]
        span //= FANOUT
    return order


class CountTree:
    """R-tree index over the token sets concatenated in ``tokens``. Only sets in the same tile are compared."""

    def __init__(
        self,
        tokens: np.ndarray,
        sizes: np.ndarray,
        tiles: np.ndarray,
        threshold: Fraction,
    ) -> None:
        self.threshold, self.sizes = threshold, sizes
        # Skip tokens that occur in only one set of a tile, since they cannot contribute to any overlap.
        set_idx = owners(sizes)
        _, ids, frequencies = np.unique(
            tokens ^ splitmix64(tiles)[set_idx], return_inverse=True, return_counts=True
        )
        is_shared = frequencies[ids] > 1
        points = np.bincount(
            set_idx[is_shared] * GROUPS + ids[is_shared] % GROUPS,
            minlength=len(sizes) * GROUPS,
        )
        points = points.astype(np.int32).reshape(-1, GROUPS)
        self.shared = IdSets(ids[is_shared], points.sum(axis=1))

        eligible = np.flatnonzero(
            self._similar(self.shared.lengths, sizes + self.shared.lengths)
            & (sizes > 0)
        )
        self.sets = eligible[
            _bulk_load_order(
                np.column_stack([points, sizes])[eligible], tiles[eligible]
            )
        ]
        self.levels = [
            _BoundingBoxes(
                *(values[self.sets] for values in (points, sizes, tiles, tiles))
            )
        ]
        while len(self.levels) == 1 or len(self.levels[-1].corners) > 1:
            self.levels.append(self.levels[-1].parents())

    def _similar(self, overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return (
            overlap * self.threshold.denominator
            >= (size_sum - overlap) * self.threshold.numerator
        )

    def _surviving_children(
        self, level: int, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the pairs of child boxes that may contain similar sets, as a (2, n) array."""
        boxes = self.levels[level - 1]
        offsets = np.divmod(np.arange(FANOUT**2), FANOUT)
        pairs = np.stack(
            [
                (side[:, None] * FANOUT + offset).ravel()
                for side, offset in zip((left, right), offsets)
            ]
        )
        pairs = pairs[:, (pairs[0] <= pairs[1]) & (pairs[1] < len(boxes.corners))]
        left, right = pairs = pairs[
            :, boxes.last_tile[pairs[0]] >= boxes.first_tile[pairs[1]]
        ]
        max_overlap = np.minimum(boxes.corners[left], boxes.corners[right]).sum(axis=1)
        return pairs[
            :,
            self._similar(
                max_overlap, boxes.least_size[left] + boxes.least_size[right]
            ),
        ]

    def _candidates(
        self, prune_boxes: Callable[[int, np.ndarray], np.ndarray]
    ) -> Iterator[np.ndarray]:
        """Self-join the tree depth-first and yield the candidate set pairs that remain after pruning."""
        stack = (
            [(len(self.levels) - 1, np.zeros((2, 1), np.int64))]
            if len(self.sets)
            else []
        )
        while stack:
            level, pairs = stack.pop()
            pairs = self._surviving_children(level, *prune_boxes(level, pairs))
            if level == 1:
                yield self.sets[pairs[:, pairs[0] != pairs[1]]]
            else:
                split_points = range(
                    _BOX_PAIR_BATCH_SIZE, pairs.shape[1], _BOX_PAIR_BATCH_SIZE
                )
                stack += [
                    (level - 1, batch)
                    for batch in np.split(pairs, split_points, axis=1)
                ]

    def _verified(
        self, pairs: np.ndarray, predicate: Callable[[np.ndarray], np.ndarray]
    ) -> Iterator[np.ndarray]:
        """Yield batches of pairs that satisfy ``predicate`` and whose exact Jaccard similarity meets the threshold."""
        for batch in slice_by_weight(
            self.shared.lengths[pairs].sum(axis=0), _TOKEN_BATCH_SIZE
        ):
            if (candidates := pairs[:, batch][:, predicate(pairs[:, batch])]).size:
                yield candidates[
                    :,
                    self._similar(
                        self.shared.overlaps(candidates),
                        self.sizes[candidates].sum(axis=0),
                    ),
                ]

    def similar_pairs(
        self, predicate: Callable[[np.ndarray], np.ndarray]
    ) -> Iterator[np.ndarray]:
        """Yield each pair of similar sets that satisfies ``predicate`` exactly once, in (2, n) arrays."""
        for pairs in self._candidates(lambda level, boxes: boxes):
            yield from self._verified(pairs, predicate)

    def connect(self, labels: np.ndarray) -> np.ndarray:
        """Return the minimum label in each set's connected component, linking similar sets and equal labels.

        Box pairs already within one component are pruned, so a cluster of near-duplicates needs a
        few verifications per member rather than one per pair.
        """
        unique_labels, label_idx = np.unique(labels, return_inverse=True)
        roots = np.arange(len(unique_labels))

        def prune_connected_boxes(level: int, boxes: np.ndarray) -> np.ndarray:
            components = roots[label_idx[self.sets]]
            starts = np.arange(0, len(self.sets), FANOUT**level)
            min_component = np.minimum.reduceat(components, starts)[boxes].min(axis=0)
            return boxes[
                :,
                min_component
                != np.maximum.reduceat(components, starts)[boxes].max(axis=0),
            ]

        def in_different_components(pairs: np.ndarray) -> np.ndarray:
            return np.not_equal(*roots[label_idx[pairs]])

        for pairs in self._candidates(prune_connected_boxes):
            # Verify one pair per set first; for near-duplicates this makes the remaining pairs redundant.
            first_pairs = [
                pairs[:, np.unique(side, return_index=True)[1]] for side in pairs
            ]
            for candidates in (*first_pairs, pairs):
                for matches in self._verified(candidates, in_different_components):
                    union_components(roots, *label_idx[matches])
        return unique_labels[roots[label_idx]]
