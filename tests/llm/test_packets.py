"""Test packet serialization round trips and bounded routing fan-out."""

import numpy as np

from probelake.llm.exchange import PartitionPackets, Packet, packets_to_batch
from probelake.llm.packets import pack, unpack
from probelake.llm.routing import Router


def test_int64_arrays_round_trip():
    limits = np.iinfo(np.int64)
    hashes = np.random.default_rng(1).integers(limits.min, limits.max, 5000).tolist()
    arrays = [
        [],
        [0],
        [7] * 9,
        [limits.min, limits.max],
        [3, -1, 256],
        hashes,
        sorted(hashes),
    ]
    assert [array.tolist() for array in unpack(pack(*arrays))] == arrays


def test_partition_fan_out_is_bounded_with_many_recipients():
    inbox = PartitionPackets(packets_to_batch([Packet("state", 5, 5, pack())]))
    recipients = np.arange(10**6)
    packets = list(
        Router(10**6, max_fan_out=256, shared={}).send(inbox, "items", recipients)
    )
    sizes = [len(unpack(packet.data)[-1]) for packet in packets]
    assert len(packets) <= 256 and sum(sizes) == 10**6 and max(sizes) < 2 * min(sizes)
