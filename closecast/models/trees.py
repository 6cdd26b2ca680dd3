"""Vectorized tree traversal that runs on the executors."""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Serialize this module with task closures, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# node_id = tree_id * NODE_IDS_PER_TREE + the node's number within its tree.
NODE_IDS_PER_TREE = 2**32

# Node table columns required for scoring.
TRAVERSAL_COLUMNS = (
    "node_id",
    "node_depth",
    "feature_index",
    "threshold",
    "left_id",
    "right_id",
    "node_value",
)

# (Row, tree) pairs per step: enough to amortize NumPy's call overhead, few enough to fit in the CPU cache.
_PAIRS_PER_STEP = 32_768

# Large batches traverse the upper levels as bitsets if there are few enough distinct split conditions to precompute.
# The number of bitsets doubles with each level, so per-row traversal is cheaper at deeper levels.
_SWEEP_LEVELS = 8
_MIN_SWEEP_ROWS = 2_048
_MAX_SWEEP_ROWS = 16_384
_PAIRS_PER_SWEEP = 2**21
_MAX_TESTS_PER_TREE = 32


def to_matrix(columns: Sequence[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Stack double columns into a matrix of shape (rows, columns). Nulls become NaN."""
    return np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in columns]
    )


def pack_nodes(nodes: pa.Table) -> dict[str, np.ndarray]:
    """Convert a node table to arrays in which children are referenced by index.

    Nodes with the same split condition (feature and threshold) share a ``test`` id. ``tester`` maps each id to a
    representative node.
    """
    nodes = nodes.sort_by("node_id")
    node_ids = nodes["node_id"].to_numpy()
    children = [
        np.searchsorted(node_ids, nodes[side].to_numpy())
        for side in ("right_id", "left_id")
    ]
    features = nodes["feature_index"].to_numpy().astype(np.intp)
    thresholds = nodes["threshold"].to_numpy()
    split_ids = _factorize((_factorize(thresholds) << 32) + features)
    node_by_split = np.empty(split_ids.max(initial=-1) + 1, np.intp)
    node_by_split[split_ids] = np.arange(len(split_ids))
    return {
        "depth": nodes["node_depth"].to_numpy(),
        "feature": features,
        "threshold": thresholds,
        "test": split_ids.astype(np.int32),
        "tester": node_by_split,
        "children": np.column_stack(children),
        "value": nodes["node_value"].to_numpy(),
    }


def iter_leaf_indices(
    forest: dict[str, np.ndarray], rows: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield a matrix of leaf indices, of shape (trees, rows), for each consecutive slice of ``rows``."""
    roots = np.flatnonzero(forest["depth"] == 0)
    max_depth = forest["depth"].max()
    has_few_splits = len(forest["tester"]) <= _MAX_TESTS_PER_TREE * len(roots)
    num_batches = (
        max(len(rows) // _MAX_SWEEP_ROWS, len(rows) * len(roots) // _PAIRS_PER_SWEEP)
        + 1
    )
    for batch in np.array_split(rows, num_batches):
        sweep_depth = (
            min(max_depth, _SWEEP_LEVELS)
            if has_few_splits and len(batch) >= _MIN_SWEEP_ROWS
            else 0
        )
        start_nodes = (
            _sweep_with_bitsets(forest, batch, roots, sweep_depth)
            if sweep_depth
            else np.broadcast_to(roots, (len(batch), len(roots))).T
        )
        num_chunks = len(batch) * len(roots) // _PAIRS_PER_STEP + 1
        for chunk, nodes in zip(
            np.array_split(batch, num_chunks),
            np.array_split(start_nodes, num_chunks, axis=1),
        ):
            nodes = np.ascontiguousarray(nodes, np.intp)
            row_offsets = np.arange(len(chunk)) * rows.shape[1]
            for _ in range(max_depth - sweep_depth):
                goes_left = chunk.take(
                    forest["feature"].take(nodes) + row_offsets
                ) <= forest["threshold"].take(nodes)
                nodes = forest["children"].take(2 * nodes + goes_left)
            yield nodes


def mean_over_trees(values: np.ndarray) -> np.ndarray:
    """Average over trees, summing in tree order so that a row's result does not depend on the rest of its batch."""
    return np.clip(
        values.cumsum(axis=0)[-1] / len(values), values.min(axis=0), values.max(axis=0)
    )


def predict(forest: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            mean_over_trees(forest["value"].take(leaves))
            for leaves in iter_leaf_indices(forest, rows)
        ]
    )


def compute_path_contributions(
    forest: dict[str, np.ndarray], feature_count: int
) -> np.ndarray:
    """Compute each feature's cumulative contribution to the prediction along the path from the root to every node."""
    contributions = np.zeros((len(forest["value"]), feature_count))
    for depth in range(forest["depth"].max()):
        parents = np.flatnonzero(forest["depth"] == depth)
        for children in forest["children"][parents].T:
            contributions[children] = contributions[parents]
            contributions[children, forest["feature"][parents]] += (
                forest["value"][children] - forest["value"][parents]
            )
    return contributions


def _sweep_with_bitsets(
    forest: dict[str, np.ndarray], rows: np.ndarray, roots: np.ndarray, levels: int
) -> np.ndarray:
    """Return each row's node in each tree after ``levels`` levels. Per-path bitsets route 64 rows per operation."""
    columns = np.zeros((rows.shape[1], -(-len(rows) // 64) * 64), rows.dtype)
    columns[:, : len(rows)] = rows.T
    splits = zip(
        forest["feature"][forest["tester"]], forest["threshold"][forest["tester"]]
    )
    split_masks = np.array(
        [np.packbits(columns[feature] <= threshold) for feature, threshold in splits]
    ).view(np.uint64)

    # A path id is one byte, with bit n set if the path takes the left branch at level n.
    path_masks, left_by_level = (
        np.empty((count, split_masks.shape[1]), np.uint64)
        for count in (2**levels, levels)
    )
    end_nodes = np.empty((len(roots), len(rows)), np.int32)
    powers = 2 ** np.arange(levels, dtype=np.uint8)[:, None]
    for tree_index, root in enumerate(roots):
        nodes, path_masks[0] = np.array([root]), ~np.uint64(0)
        for level in range(levels):
            right_masks = path_masks[: len(nodes)]
            left_masks = path_masks[len(nodes) : 2 * len(nodes)]
            split_masks.take(
                forest["test"].take(nodes), axis=0, out=left_masks, mode="clip"
            )
            left_masks &= right_masks
            np.bitwise_or.reduce(left_masks, out=left_by_level[level])
            if level + 1 < levels:
                right_masks ^= left_masks
            nodes = forest["children"].take(nodes, axis=0).T.ravel()
        path_ids = (np.unpackbits(left_by_level.view(np.uint8), axis=1) * powers).sum(
            axis=0, dtype=np.uint8
        )
        end_nodes[tree_index] = nodes.take(path_ids[: len(rows)])
    return end_nodes


def _factorize(values: np.ndarray) -> np.ndarray:
    """Encode values as zero-based integer codes, with equal values sharing a code."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)
