"""Exchange NumPy records between numbered row groups, with a bounded number of rows per sender.

All records from one sender to one receiver form a message. With millions of receivers, a message
holds only a record or two, and the overhead of one row per message would exceed its payload.
Messages are therefore grouped into compressed batches, and each shuffle routes them by one more
digit of the receiver ID. An intermediate node receives a similar share from as many senders as it
has downstream nodes, so it holds about as much data as one sender produced. With at most
``fan_out`` receivers, IDs have a single digit and only one shuffle is needed.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from tickframe.llm.arrays import (
    from_byte_buffer,
    to_byte_buffer,
    sizes_to_offsets,
    is_run_start,
)

# Above roughly this many receivers, splitting a few megabytes per sender into small batches costs
# more bytes than a second shuffle. Two hops can address a billion receivers.
FAN_OUT = 2**15

# ``stop`` is the ID of the batch's next node, and ``letters`` holds its message headers.
MESSAGE_BATCH_SCHEMA = "stop long, letters binary, records binary, data binary"

# A message header holds the sender, the receiver and the message's byte size in each payload field.
_PAYLOAD_FIELDS = ("records", "data")
_MESSAGE_HEADER_DTYPE = np.dtype(
    [(name, "u4") for name in ("sender", "receiver", *_PAYLOAD_FIELDS)]
)
_BYTE_DTYPE = np.dtype("u1")


def make_records(dtype: np.dtype, *columns: np.ndarray | int) -> np.ndarray:
    """Build a structured array from the given columns, broadcasting scalars."""
    return np.asarray(np.rec.fromarrays(np.broadcast_arrays(*columns), dtype))


def _compress_chunks(values: np.ndarray, chunk_starts: np.ndarray) -> pa.Array:
    compress = zstandard.ZstdCompressor(level=1).compress
    chunks = np.split(values, chunk_starts)[1:]
    return pa.array(
        [compress(chunk.tobytes()) if len(chunk) else b"" for chunk in chunks],
        pa.binary(),
    )


def _decompress_chunks(column: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    decompress = zstandard.ZstdDecompressor().decompress
    return np.frombuffer(
        b"".join(map(decompress, filter(None, column.to_pylist()))), dtype
    )


def get_receiver(batches: pa.Table) -> int:
    """Return the receiver ID of a group of delivered batches."""
    return batches["stop"][0].as_py()


def unpack_records(batches: pa.Table, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Return the records in the delivered batches and the sender ID of each record."""
    headers = _decompress_chunks(batches["letters"], _MESSAGE_HEADER_DTYPE)
    senders = np.repeat(
        headers["sender"].astype(np.int64), headers["records"] // dtype.itemsize
    )
    return _decompress_chunks(batches["records"], dtype), senders


def unpack_payload(batches: pa.Table) -> np.ndarray:
    """Return the bytes attached to the records, concatenated in ``unpack_records`` order."""
    return _decompress_chunks(batches["data"], _BYTE_DTYPE)


@dataclass(frozen=True)
class Exchange:
    """Routes messages between senders and receivers whose IDs are less than ``addresses``.

    Each shuffle uses at least ``partitions`` partitions, regardless of the session configuration.
    """

    addresses: int
    fan_out: int = FAN_OUT
    partitions: int = 1

    def __post_init__(self):
        if self.fan_out < 2:
            raise ValueError("The fan-out must be at least 2.")

    @property
    def hops(self) -> int:
        return next(
            num_hops
            for num_hops in count(1)
            if self.fan_out**num_hops >= self.addresses
        )

    def _parcels(
        self, hop: int, headers: np.ndarray, *payloads: np.ndarray
    ) -> pa.Table:
        """Pack messages, already sorted by receiver, into one batch per node of this ``hop``."""
        num_hops = self.hops
        radix = next(radix for radix in count(1) if radix**num_hops >= self.addresses)
        senders, receivers = (
            headers[name].astype(np.int64) for name in ("sender", "receiver")
        )
        # A node ID is the leading digits of the receiver ID followed by those of the sender ID.
        node_ids = (
            receivers - receivers % radix ** (num_hops - hop) + senders // radix**hop
        )
        batch_starts = np.flatnonzero(is_run_start(node_ids))
        compressed = {
            name: _compress_chunks(
                payload, sizes_to_offsets(headers[name])[batch_starts]
            )
            for name, payload in zip(_PAYLOAD_FIELDS, payloads)
        }
        return pa.table(
            {
                "stop": node_ids[batch_starts],
                "letters": _compress_chunks(headers, batch_starts),
                **compressed,
            }
        )

    def post(
        self,
        sender: int,
        receivers: np.ndarray,
        records: np.ndarray,
        data: pa.Array | None = None,
    ) -> pa.Table:
        """Pack records and their ``data`` into at most ``fan_out`` batches, routed by receiver."""
        order = np.argsort(receivers, kind="stable")
        bounds = np.append(np.flatnonzero(is_run_start(receivers[order])), len(order))
        data_bytes, data_sizes = np.empty(0, np.uint8), 0
        if data is not None:
            data_bytes, offsets = to_byte_buffer(data.take(order))
            data_sizes = np.diff(offsets[bounds])
        record_sizes = np.diff(bounds) * records.itemsize
        headers = make_records(
            _MESSAGE_HEADER_DTYPE,
            sender,
            receivers[order[bounds[:-1]]],
            record_sizes,
            data_sizes,
        )
        return self._parcels(1, headers, records.take(order).view(np.uint8), data_bytes)

    def forward(self, batches: pa.Table, hop: int) -> pa.Table:
        """Regroup the messages at an intermediate node into batches for the next ``hop``."""
        headers = _decompress_chunks(batches["letters"], _MESSAGE_HEADER_DTYPE)
        order = np.lexsort([headers["sender"], headers["receiver"]])
        payloads = []
        for name in _PAYLOAD_FIELDS:
            message_payloads = from_byte_buffer(
                _decompress_chunks(batches[name], _BYTE_DTYPE),
                sizes_to_offsets(headers[name]),
            )
            payloads.append(to_byte_buffer(message_payloads.take(order))[0])
        return self._parcels(hop, headers.take(order), *payloads)

    def grouped(self, df: DataFrame, id_col: str) -> GroupedData:
        """Group rows by sender or receiver ID, co-partitioned with the delivered batches."""
        if self.partitions > int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        ):
            df = df.repartition(self.partitions, id_col)
        return df.groupBy(id_col)

    def deliver(self, batches_df: DataFrame, hop: int = 1) -> GroupedData:
        """Route batches from ``post`` through their remaining hops and group them by receiver."""
        grouped_by_node = self.grouped(batches_df, "stop")
        if hop == self.hops:
            return grouped_by_node
        forwarded_df = grouped_by_node.applyInArrow(
            lambda batches: self.forward(batches, hop + 1), MESSAGE_BATCH_SCHEMA
        )
        return self.deliver(forwarded_df, hop + 1)
