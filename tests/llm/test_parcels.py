import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import group_by_destination
from tickframe.llm.parcels import (
    FAN_OUT,
    Exchange,
    make_records,
    unpack_records,
    unpack_payload,
)

RECORD_DTYPE = np.dtype([("number", "u4"), ("size", "u1")])


@pytest.mark.parametrize("fan_out, hops", [(60, 1), (8, 2), (4, 3), (2, 6)])
def test_delivers_every_record_with_sender_and_payload(fan_out, hops):
    exchange = Exchange(60, fan_out)
    rng = np.random.default_rng(0)
    outgoing, sent, received = [], [], []
    for sender in range(60):
        receivers, sizes = rng.integers(0, [[60], [4]], (2, 200 if sender else 0))
        payloads = [rng.bytes(size) for size in sizes]
        records = make_records(RECORD_DTYPE, np.arange(len(sizes)), sizes)
        outgoing.append(
            exchange.post(sender, receivers, records, pa.array(payloads, pa.binary()))
        )
        sent += [
            (sender, number, *rest)
            for number, rest in enumerate(zip(receivers, payloads))
        ]

    assert exchange.hops == hops
    for hop in range(1, hops + 1):
        by_destination = group_by_destination(outgoing)
        assert max(map(len, outgoing)) <= fan_out
        assert (
            max(
                len(unpack_records(batches, RECORD_DTYPE)[0])
                for batches in by_destination.values()
            )
            < 2 * 200
        )
        if hop < hops:
            outgoing = [
                exchange.forward(batches, hop + 1)
                for batches in by_destination.values()
            ]

    for receiver, batches in by_destination.items():
        records, senders = unpack_records(batches, RECORD_DTYPE)
        payloads = np.split(
            unpack_payload(batches), np.cumsum(records["size"], dtype=int)
        )
        for sender, number, payload in zip(senders, records["number"], payloads):
            received.append((sender, number, receiver, payload.tobytes()))
    assert sorted(received) == sent


@pytest.mark.parametrize("addresses", [FAN_OUT, 25_000_000, 2**31])
def test_rows_per_sender_are_bounded_regardless_of_receiver_count(addresses):
    receivers = np.random.default_rng(0).integers(addresses, size=500_000)
    batches = Exchange(addresses).post(
        7, receivers, make_records(RECORD_DTYPE, np.arange(500_000), 0)
    )
    assert len(batches) <= FAN_OUT and batches["letters"].nbytes < 6 * len(receivers)


def test_rejects_fan_out_of_one():
    with pytest.raises(ValueError, match="at least 2"):
        Exchange(10, fan_out=1)
