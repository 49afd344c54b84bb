"""Multi-hop all-to-all routing between partitions with bounded fan-out.

A direct exchange between n partitions produces n squared packets, whose overhead would eventually
dominate. Instead, each partition writes a bounded number of packets. When there are more recipients
than that, items are bundled, and each further shuffle regroups them by one more digit of the
recipient. A fan-out of 256 reaches 65,000 partitions in two shuffles and 16 million in three.
"""

import math
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from probelake.llm.arrays import HASH_MULTIPLIER, group_positions
from probelake.llm.exchange import PartitionPackets, Packet, exchange_packets
from probelake.llm.packets import pack


class Router:
    """Routes items, stored as parallel arrays, between `parts` partitions.

    `shared` maps an item kind to the number of leading arrays that draw on the same small set of
    values. Those arrays are dictionary-encoded with one shared dictionary per packet.
    """

    def __init__(self, parts: int, max_fan_out: int, shared: Mapping[str, int]):
        self._hops = max(1, math.ceil(math.log(parts, max_fan_out)))
        self._base = math.ceil(parts ** (1 / self._hops))
        self._shared = shared

    def send(
        self,
        inbox: PartitionPackets,
        kind: str,
        recipients: np.ndarray,
        *arrays: np.ndarray
    ) -> Iterator[Packet]:
        """Build the first-hop packets for a partition's items."""
        senders = np.full(len(recipients), inbox.part)
        return self._bundle(inbox, kind, 1, [*arrays, senders, recipients])

    def arrived(self, packets: DataFrame, kind: str) -> DataFrame:
        """Forward sent packets until each is addressed to the final recipient of its items."""
        for hop in range(2, self._hops + 1):
            packets = exchange_packets([packets], partial(self._forward, kind, hop))
        return packets

    def receive(self, inbox: PartitionPackets, kind: str) -> list[np.ndarray]:
        """Return the item arrays followed by the sender array, or `[]` if nothing was received.

        Items are sorted by sender, then by send order.
        """
        columns = self._unbundle(inbox, kind)[:-1]
        order = np.argsort(columns[-1], kind="stable") if columns else []
        return [columns.pop(0)[order] for _ in range(len(columns))]

    def answers(
        self, inbox: PartitionPackets, kind: str, recipients: np.ndarray
    ) -> list[np.ndarray]:
        """Return the responses to items sent to `recipients`, in the original request order."""
        inverse_order = np.empty(len(recipients), np.int64)
        inverse_order[np.argsort(recipients, kind="stable")] = np.arange(
            len(recipients)
        )
        return [array[inverse_order] for array in self.receive(inbox, kind)[:-1]]

    def _forward(
        self, kind: str, hop: int, inbox: PartitionPackets
    ) -> Iterator[Packet]:
        return self._bundle(inbox, kind, hop, self._unbundle(inbox, kind))

    def _bundle(
        self, inbox: PartitionPackets, kind: str, hop: int, columns: list[np.ndarray]
    ) -> Iterator[Packet]:
        *_, senders, addresses = columns
        if hop < self._hops:
            # A relay address combines the recipient's low hash digits with the sender's high ones.
            modulus = self._base**hop
            addresses = (
                self._digits(addresses) % modulus
                + self._digits(senders) // modulus * modulus
            )
        n_shared = self._shared.get(kind, 0)
        for address, indices in group_positions(addresses):
            items = [column[indices] for column in columns]
            dictionary, codes = np.unique(items[:n_shared], return_inverse=True)
            payload = pack(
                dictionary, *codes.reshape(n_shared, len(indices)), *items[n_shared:]
            )
            yield Packet(kind, address, inbox.part, payload)

    def _unbundle(self, inbox: PartitionPackets, kind: str) -> list[np.ndarray]:
        n_shared = self._shared.get(kind, 0)
        packets = (
            [*map(dictionary.take, columns[:n_shared]), *columns[n_shared:]]
            for _, (dictionary, *columns) in inbox.each(kind)
        )
        return [np.concatenate(chunks) for chunks in zip(*packets)]

    def _digits(self, parts: np.ndarray) -> np.ndarray:
        return (parts.astype(np.uint64) * HASH_MULTIPLIER >> 32).astype(
            np.int64
        ) % self._base**self._hops
