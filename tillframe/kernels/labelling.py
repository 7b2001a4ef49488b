"""In-memory connected-component labelling for a single pixel tile or a small graph."""

import numpy as np
import pyarrow as pa

# Pixel coordinates are packed into one row-major integer so that they sort by y, then x.
ROW_STRIDE = 2**31

FRAGMENT_SCHEMA = pa.schema(
    {
        "scene_id": pa.int64(),
        "first_position": pa.int64(),
        "pixel_count": pa.int64(),
        "max_y": pa.int32(),
        "min_x": pa.int32(),
        "max_x": pa.int32(),
        "ndvi_sum": pa.float64(),
        "seams": pa.list_(pa.int64()),
    }
)


def label_components(node_count: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest ID in its connected component. IDs are zero-based."""
    parent = np.arange(node_count)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        unmerged = parent[src] != parent[dst]
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
    return parent


def label_graph(edges: pa.Table) -> pa.Table:
    """Return each ``node`` in the (a, b) edges with its ``component``. Used with ``applyInArrow``."""
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = label_components(len(nodes), *np.split(node_indices, 2))
    return pa.table({"node": nodes, "component": nodes[roots]})


def label_tile(pixels: pa.Table, tile_size: int) -> pa.Table:
    """Return one row per 4-connected component (fragment) of a tile. Used with ``applyInArrow``.

    A fragment's ``seams`` identify its pixel edges on the tile boundary. Connected fragments in
    adjacent tiles share a seam ID.
    """
    pixels = pixels.sort_by([("y", "ascending"), ("x", "ascending")])
    y, x = (pixels[axis].to_numpy().astype(np.int64) for axis in ("y", "x"))
    position = y * ROW_STRIDE + x

    run_ids = np.cumsum(np.diff(position, prepend=-2) != 1) - 1
    below_index = np.searchsorted(position, position + ROW_STRIDE).clip(
        max=len(position) - 1
    )
    has_pixel_below = position[below_index] == position + ROW_STRIDE
    roots = label_components(
        run_ids[-1] + 1, run_ids[has_pixel_below], run_ids[below_index[has_pixel_below]]
    )
    fragment_ids = np.unique(roots, return_inverse=True)[1][run_ids]

    sort_order = np.argsort(fragment_ids, kind="stable")
    sizes = np.bincount(fragment_ids)
    starts = np.cumsum(sizes) - sizes

    # A seam ID encodes the position of the pixel to its left or above it, and its orientation.
    borders = [
        (x % tile_size == tile_size - 1, 2 * position),
        ((x % tile_size == 0) & (x > 0), 2 * (position - 1)),
        (y % tile_size == tile_size - 1, 2 * position + 1),
        ((y % tile_size == 0) & (y > 0), 2 * (position - ROW_STRIDE) + 1),
    ]
    seam_fragment_ids = np.concatenate([fragment_ids[mask] for mask, _ in borders])
    seams = np.concatenate([seam[mask] for mask, seam in borders])[
        np.argsort(seam_fragment_ids)
    ]
    seam_offsets = np.append(
        0, np.cumsum(np.bincount(seam_fragment_ids, minlength=len(sizes)))
    )

    columns = [
        np.full(len(sizes), pixels["scene_id"][0].as_py()),
        position[sort_order[starts]],
        sizes,
        np.maximum.reduceat(y[sort_order], starts),
        np.minimum.reduceat(x[sort_order], starts),
        np.maximum.reduceat(x[sort_order], starts),
        np.bincount(fragment_ids, pixels["ndvi"].to_numpy()),
        pa.ListArray.from_arrays(seam_offsets.astype(np.int32), seams),
    ]
    return pa.table(columns, schema=FRAGMENT_SCHEMA)
