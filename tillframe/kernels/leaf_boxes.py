"""Represent a fitted forest as weighted leaf boxes to predict many rows over a feature grid.

Each leaf is a box with one interval per feature. When the swept features are fixed to a grid point,
a row reaches the leaf if the point is within the swept intervals and the row is within the rest.
The row check is independent of the grid point, so it runs once per row instead of once per point.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Sized so that the working set of rows and leaves fits in the CPU cache.
LEAVES_PER_BATCH = 256
ROWS_PER_BATCH = 1024

# Maps each swept feature's index in the model to its grid values, in ascending order.
Sweep = Mapping[int, np.ndarray]


class LeafBoxes(NamedTuple):
    """Leaf ``i`` adds ``weight[i]`` where ``low[i, f] < x[f] <= high[i, f]`` for every feature."""

    low: np.ndarray
    high: np.ndarray
    weight: np.ndarray


def build_leaf_boxes(nodes: pa.Table, feature_count: int) -> LeafBoxes:
    """Build leaf boxes from tree nodes, numbered from 0 per tree. Leaves have no ``left`` child."""
    nodes = nodes.sort_by([(name, "ascending") for name in ("tree", "node")])
    columns = ("node", "left", "right", "feature", "threshold", "value")
    node, left, right, feature, threshold, value = (
        nodes[name].to_numpy() for name in columns
    )
    root_row = np.arange(len(node)) - node
    low = np.full((len(node), feature_count), -np.inf)
    high = np.full((len(node), feature_count), np.inf)

    level = np.flatnonzero(node == 0)
    tree_count = len(level)
    while len(parents := level[left[level] >= 0]):
        left_idx = root_row[parents] + left[parents]
        right_idx = root_row[parents] + right[parents]
        low[left_idx] = low[right_idx] = low[parents]
        high[left_idx] = high[right_idx] = high[parents]
        high[left_idx, feature[parents]] = low[right_idx, feature[parents]] = threshold[
            parents
        ]
        level = np.concatenate([left_idx, right_idx])
    is_leaf = left < 0
    return LeafBoxes(low[is_leaf], high[is_leaf], value[is_leaf] / tree_count)


def grid_totals(
    boxes: LeafBoxes, sweeps: Sequence[Sweep], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the predictions of all rows at each grid point of each sweep, for ``mapInArrow``."""
    leaf_counts = np.zeros((len(sweeps), len(boxes.weight)))
    row_count = 0
    for batch in batches:
        for sweep_idx, leaf_slice, bitsets in _iter_row_bitsets(
            boxes, sweeps, np.column_stack(batch.columns)
        ):
            leaf_counts[sweep_idx, leaf_slice] += np.bitwise_count(bitsets).sum(axis=1)
        row_count += batch.num_rows
    if not row_count:
        return
    for sweep_idx, sweep in enumerate(sweeps):
        points, masks, leaf_to_mask = _compute_grid_coverage(boxes, sweep)
        yield pa.record_batch(
            {
                "sweep_no": pa.array([sweep_idx] * len(points), pa.int32()),
                "steps": pa.array(points.tolist(), pa.list_(pa.int32())),
                "plot_count": pa.array([row_count] * len(points), pa.int64()),
                "total": np.bincount(
                    leaf_to_mask, leaf_counts[sweep_idx] * boxes.weight
                )
                @ masks,
            }
        )


def predict_grid(
    boxes: LeafBoxes, sweep: Sweep, features: pa.ListArray
) -> pa.ListArray:
    """Return each feature vector's prediction at every grid point. The last axis varies fastest."""
    points, masks, leaf_to_mask = _compute_grid_coverage(boxes, sweep)
    rows = (
        features.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(-1, boxes.low.shape[1])
    )
    predictions = np.empty((len(rows), len(points)))
    for start in range(0, len(rows), ROWS_PER_BATCH):
        batch = rows[start : start + ROWS_PER_BATCH]
        mask_weights = np.zeros((len(batch), len(masks)))
        for _, leaf_slice, bitsets in _iter_row_bitsets(boxes, [sweep], batch):
            in_leaf = np.unpackbits(bitsets.view(np.uint8)).view(bool)
            leaf_idx, row_idx = np.divmod(
                np.flatnonzero(in_leaf), 64 * bitsets.shape[1]
            )
            flat_idx = row_idx * len(masks) + leaf_to_mask[leaf_slice][leaf_idx]
            np.add.at(
                mask_weights.ravel(), flat_idx, boxes.weight[leaf_slice][leaf_idx]
            )
        predictions[start : start + ROWS_PER_BATCH] = mask_weights @ masks
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * len(points)
    return pa.ListArray.from_arrays(offsets, predictions.ravel())


def _compute_grid_coverage(
    boxes: LeafBoxes, sweep: Sweep
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the grid point indices, the distinct coverage masks, and each leaf's mask index."""
    bound_indices = [
        [
            np.searchsorted(grid, bounds[:, feature], "right")
            for feature, grid in sweep.items()
        ]
        for bounds in (boxes.low, boxes.high)
    ]
    spans, leaf_to_mask = np.unique(
        np.moveaxis(bound_indices, 2, 0), axis=0, return_inverse=True
    )
    points = np.array(list(np.ndindex(*map(len, sweep.values()))))
    covered = (spans[:, None, 0] <= points) & (points < spans[:, None, 1])
    return points, covered.all(axis=2).astype(float), leaf_to_mask.ravel()


def _iter_row_bitsets(
    boxes: LeafBoxes, sweeps: Sequence[Sweep], rows: np.ndarray
) -> Iterator[tuple[int, slice, np.ndarray]]:
    """Yield bitsets of the rows in each box, ignoring swept features, per sweep and leaf batch."""
    cumulative_bitsets, edge_indices = [], []
    for feature, column in enumerate(rows.T):
        bounds = np.stack([boxes.low[:, feature], boxes.high[:, feature]])
        edges = np.unique(bounds)
        cumulative_bitsets.append(_pack_bitsets(column <= edges[:, None]))
        edge_indices.append(np.searchsorted(edges, bounds))
    all_rows = _pack_bitsets(np.ones((LEAVES_PER_BATCH, len(rows)), bool))

    for start in range(0, len(boxes.weight), LEAVES_PER_BATCH):
        leaf_slice = slice(start, start + LEAVES_PER_BATCH)
        in_bounds = [
            bits[high[leaf_slice]] ^ bits[low[leaf_slice]]
            for bits, (low, high) in zip(cumulative_bitsets, edge_indices)
        ]
        for sweep_idx, sweep in enumerate(sweeps):
            unswept = (
                bits for feature, bits in enumerate(in_bounds) if feature not in sweep
            )
            yield sweep_idx, leaf_slice, reduce(
                np.bitwise_and, unswept, all_rows[: len(in_bounds[0])]
            )


def _pack_bitsets(mask: np.ndarray) -> np.ndarray:
    """Pack each row of a boolean matrix into 64-bit words."""
    padded = np.pad(mask, [(0, 0), (0, -mask.shape[1] % 64)])
    return np.packbits(padded, axis=1).view(np.uint64)
