"""Per-task graph contraction for connected components."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartlode.kernels.blocks import Batches, blocks


def contract(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Rewrite each block's edges so the `parent` of each non-root `node` is its component's minimum."""
    for block in blocks(batches):
        node_names = pc.unique(
            pa.chunked_array(block["node"].chunks + block["parent"].chunks)
        ).sort()
        edges = np.stack(
            [pc.index_in(column, node_names).to_numpy() for column in block.columns]
        )
        labels = label_connected_components(edges, len(node_names))
        non_roots = np.flatnonzero(labels != np.arange(len(node_names)))
        yield pa.record_batch(
            {
                "node": node_names.take(non_roots),
                "parent": node_names.take(labels[non_roots]),
            }
        )


def label_connected_components(edges: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each node with the smallest index in its component. `edges` has one column per edge."""
    labels = np.arange(n_nodes)
    while ((endpoint_labels := labels[edges])[0] != endpoint_labels[1]).any():
        np.minimum.at(labels, endpoint_labels.max(axis=0), endpoint_labels.min(axis=0))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels
