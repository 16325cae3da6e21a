"""Route packets through a two-stage shuffle to avoid tiny packets at high shard counts.

Text blocks have a fixed size, while the shard count grows with the corpus. Routing a block directly
to a million shards would produce one packet per record. Above `DIRECT_SHARDS`, records first go to
one of about sqrt(shards) relays. Each relay combines records from many blocks and redistributes
them to about sqrt(shards) shards.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from gridshade.llm import packets, tasks
from gridshade.llm.tasks import Batches

# A function that yields the record columns for each block of input rows.
Records = Callable[[Batches], Iterable[Sequence[np.ndarray]]]

# Up to this shard count, small packets are cheaper than a second shuffle.
DIRECT_SHARDS = 8192

_BUFFER_BYTES = 8 << 20


@dataclass(frozen=True)
class ShardRouter:
    """Routes records with the given column `types` to shards, keyed on their first column."""

    types: Sequence[type]
    shards: int
    shard_of: Callable[[np.ndarray], np.ndarray]

    def send(self, df: DataFrame, extract_records: Records) -> DataFrame:
        """Extract records from `df` and pack them into packets by destination shard."""
        fan_out = 1 if self.shards <= DIRECT_SHARDS else math.isqrt(self.shards)
        packets_df = tasks.map_batches(
            df, partial(self._packed, extract_records, fan_out), packets.PACKET_SCHEMA
        )
        if fan_out == 1:
            return packets_df
        # A skewed relay can safely be split across tasks because it only forwards records.
        relay_df = packets_df.hint("rebalance", "shard").sortWithinPartitions("shard")
        forward = partial(self._packed, self._gathered, 1)
        return tasks.map_batches(relay_df, forward, packets.PACKET_SCHEMA)

    def _packed(
        self, extract_records: Records, fan_out: int, batches: Batches
    ) -> Batches:
        for columns in extract_records(batches):
            yield packets.pack(self.shard_of(columns[0]) // fan_out, *columns)

    def _gathered(self, batches: Batches) -> Iterator[list[np.ndarray]]:
        for _, relay_batches in tasks.groups(batches, ["shard"]):
            for chunk in tasks.text_blocks(relay_batches, "packet", _BUFFER_BYTES):
                yield packets.unpack(chunk, self.types)
