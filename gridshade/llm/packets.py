"""Shuffle billions of small integer records as a few compressed rows.

One Spark row per n-gram costs about 40 bytes and a microsecond. A packet instead holds all records
that one text block sends to one shard. The layout is columnar, with each column split into byte
planes, so small and slowly changing values compress very well.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from gridshade.llm.word_arrays import run_start_mask

PACKET_SCHEMA = "shard int, packet binary"


def pack(shards: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """Pack records into one compressed row per shard, preserving their order within each shard."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    shards = shards[order]
    column_bytes = [
        column[order].view(np.uint8).reshape(-1, column.itemsize) for column in columns
    ]
    planes = np.array(
        [plane for byte_matrix in column_bytes for plane in byte_matrix.T]
    )
    starts = np.flatnonzero(run_start_mask(shards))
    compressor = zstandard.ZstdCompressor(level=1)
    shard_ranges = pairwise([*starts, len(order)])
    packets = [
        _compress(compressor, planes[:, start:end]) for start, end in shard_ranges
    ]
    return pa.record_batch(
        {
            "shard": shards[starts].astype(np.int32),
            "packet": pa.array(packets, pa.binary()),
        }
    )


def unpack(batch: pa.RecordBatch, dtypes: Sequence[type]) -> list[np.ndarray]:
    """Decode a batch of packets into one array per column."""
    offsets = np.cumsum([0, *(np.dtype(dtype).itemsize for dtype in dtypes)])
    decompress = zstandard.ZstdDecompressor().decompress
    planes = np.hstack(
        [
            np.frombuffer(decompress(packet.as_buffer()), np.uint8).reshape(
                offsets[-1], -1
            )
            for packet in batch["packet"]
        ]
    )
    return [
        planes[start:end].T.copy().view(dtype).ravel()
        for dtype, (start, end) in zip(dtypes, pairwise(offsets), strict=True)
    ]


def _compress(compressor: zstandard.ZstdCompressor, planes: np.ndarray) -> bytes:
    """Compress byte planes, giving each its own block and entropy code if it is large enough."""
    if planes.shape[1] < 256:
        return compressor.compress(planes.tobytes())
    stream = compressor.compressobj(size=planes.size)
    blocks = [
        stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join(blocks) + stream.flush()
