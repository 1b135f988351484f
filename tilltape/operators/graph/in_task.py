"""Task-local graph operations on chunks of edges, with the chunk size bounded by ``TASK_EDGES``."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle these functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_roots(
    share_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each chunk of arcs, yield every ``node`` with its ``root``, the lowest-hash node in its local component."""
    chunk: list[pa.RecordBatch] = []
    for batch in batches:
        chunk.append(batch)
        if sum(map(len, chunk)) >= share_size:
            yield _find_roots(pa.concat_batches(chunk))
            chunk = []
    if chunk:
        yield _find_roots(pa.concat_batches(chunk))


def _find_roots(arcs: pa.RecordBatch) -> pa.RecordBatch:
    """Run union-find: link trees to their smallest neighbours and compress paths until no arc joins two trees."""
    hash_order = np.argsort(
        np.concatenate([arcs["src_hash"], arcs["dst_hash"]]), kind="stable"
    )
    encoded = (
        pa.concat_arrays([arcs["src"], arcs["dst"]])
        .take(hash_order)
        .dictionary_encode()
    )
    nodes = encoded.dictionary
    endpoints = np.empty_like(hash_order)
    endpoints[hash_order] = encoded.indices
    active_arcs = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while active_arcs.size:
        np.minimum.at(parent, active_arcs.max(axis=0), active_arcs.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        active_arcs = parent[active_arcs]
        active_arcs = active_arcs[:, active_arcs[0] != active_arcs[1]]
    return pa.record_batch({"node": nodes, "root": nodes.take(parent)})
