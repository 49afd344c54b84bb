"""Packet DataFrames, grouped by the logical partition that each packet is addressed to.

A partition carries state forward by sending it to itself, so every step is one grouped map whose
output is written to shared storage. After an executor failure, only its running tasks are rerun.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probelake.llm.arrays import Batches, release_memory
from probelake.llm.packets import pack, unpack
from probelake.sources.folders import Folder
from probelake.workspace import new_folder

PACKET_SCHEMA = (
    "recipient long, sender long, data binary, totals array<long>, kind string"
)

_ARROW_PACKET_SCHEMA = pa.schema(
    {
        "recipient": pa.int64(),
        "sender": pa.int64(),
        "data": pa.binary(),
        "totals": pa.list_(pa.int64()),
        "kind": pa.string(),
    }
)


class Packet(NamedTuple):
    """Serialized arrays for one partition, with optional counters to sum across packets."""

    kind: str
    recipient: int
    sender: int
    data: bytes
    totals: list[int] | None = None


class PartitionPackets:
    """The packets of one partition, grouped by kind and sorted by sender."""

    def __init__(self, packets: pa.Table | pa.RecordBatch):
        # A new partition starts here, so the previous partition's memory can be released.
        release_memory()
        self.part: int = packets["recipient"][0].as_py()
        self._packets = defaultdict(list)
        for packet in sorted(packets.to_pylist(), key=lambda packet: packet["sender"]):
            self._packets[packet["kind"]].append(packet)

    def each(self, kind: str) -> Iterable[tuple[int, list[np.ndarray]]]:
        """Iterate over the sender and deserialized arrays of each packet of the given kind."""
        return (
            (packet["sender"], unpack(packet["data"])) for packet in self._packets[kind]
        )

    def joined(self, kind: str) -> list[np.ndarray]:
        """Concatenate corresponding arrays across all packets of the given kind."""
        return [
            np.concatenate(chunks)
            for chunks in zip(*(arrays for _, arrays in self.each(kind)))
        ]

    def keep(self, kind: str, *arrays: np.ndarray, version: int = 0) -> Packet:
        """Build a packet addressed to this partition, to carry state to a later step."""
        return Packet(kind, self.part, version, pack(*arrays))


Step = Callable[[PartitionPackets], Iterable[Packet]]


def packets_to_batch(packets: Iterable[Packet]) -> pa.RecordBatch:
    """Convert packets to a record batch matching `PACKET_SCHEMA`."""
    return pa.RecordBatch.from_pylist(
        [packet._asdict() for packet in packets], _ARROW_PACKET_SCHEMA
    )


def map_packets(packets_df: DataFrame, step: Step) -> DataFrame:
    """Apply `step` to each packet individually, without a shuffle."""

    def process_batches(batches: Batches) -> Batches:
        for batch in batches:
            for row_idx in range(len(batch)):
                yield packets_to_batch(step(PartitionPackets(batch.slice(row_idx, 1))))

    return packets_df.mapInArrow(process_batches, PACKET_SCHEMA)


def apply_per_partition(
    dfs: Iterable[DataFrame],
    func: Callable[[PartitionPackets], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Union `dfs`, group the packets by recipient, and apply `func` to produce rows of `schema`."""

    def process_group(packets: pa.Table) -> pa.Table:
        return pa.table(func(PartitionPackets(packets)))

    return (
        reduce(DataFrame.union, dfs)
        .groupBy("recipient")
        .applyInArrow(process_group, schema)
    )


def exchange_packets(dfs: Iterable[DataFrame], step: Step) -> DataFrame:
    """Shuffle the packets in `dfs` to their recipients and return the packets that `step` emits."""
    return apply_per_partition(
        dfs, lambda packets: packets_to_batch(step(packets)), PACKET_SCHEMA
    )


class StoredPackets:
    """Packets materialized in a new directory on shared storage, partitioned by kind."""

    def __init__(self, packets_df: DataFrame):
        spark = packets_df.sparkSession
        self._folder = Folder(spark, new_folder(spark, "packets"))
        packets_df.write.partitionBy("kind").parquet(
            self._folder.path, compression="none"
        )
        self._packets = spark.read.schema(PACKET_SCHEMA).parquet(self._folder.path)

    def of(self, *kinds: str) -> DataFrame:
        """Return the packets of the given kinds."""
        return self._packets.filter(F.col("kind").isin(*kinds))

    def totals(self, kind: str, num_totals: int) -> list[int]:
        """Sum the first `num_totals` counters element-wise across packets of the given kind."""
        sums = (F.sum(F.col("totals")[i]) for i in range(num_totals))
        return [total or 0 for total in self.of(kind).agg(*sums).first()]

    def discard(self, *kinds: str) -> None:
        """Delete packets of the given kinds. Call once their recipients' output is persisted."""
        for kind in kinds:
            self._folder.discard(f"kind={kind}")
