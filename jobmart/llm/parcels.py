"""Shuffle large numbers of small records as one compressed payload per batch and destination.

One Spark row per word would produce shuffle files several times the size of the corpus. Payloads
have the same problem once the number of destinations approaches the batch size, so the fan-out per
batch is capped. Above the cap, each payload covers a range of destinations, and an additional
shuffle groups that range's payloads and repartitions their records into narrower ranges.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession

from jobmart.llm.batches import Columns, sizes_to_offsets, map_groups, run_offsets
from jobmart.llm.words import text_bytes

PAYLOAD_SCHEMA = "destination long, parcel binary"
# Session config for the maximum number of payloads that one batch of records is partitioned into.
FAN_OUT_CONF_KEY = "spark.jobmart.parcelFanOut"
_DEFAULT_FAN_OUT = "4096"


@dataclass(frozen=True)
class Records:
    """Equal-length columns of 64-bit integers, with an optional text column."""

    columns: Sequence[np.ndarray]
    texts: pa.Array | None = None

    def parcel(self, indices: np.ndarray, targets: np.ndarray | None = None) -> bytes:
        """Serialise the records at `indices`, including their `targets` if they will be relayed."""
        columns = [column[indices] for column in self.columns]
        text = b""
        lengths = np.zeros(len(indices), np.int64)
        if self.texts is not None:
            data, offsets = text_bytes(self.texts.take(indices))
            text, lengths[:] = data.tobytes(), np.diff(offsets)
        return encode_payload(
            *(columns if targets is None else [targets, lengths, *columns]), text=text
        )


class ShuffleRouter:
    """Routes records through one or more shuffles to destinations numbered from 0."""

    def __init__(self, spark: SparkSession, num_destinations: int):
        fan_out = int(spark.conf.get(FAN_OUT_CONF_KEY, _DEFAULT_FAN_OUT))
        if fan_out < 2:
            raise ValueError(f"{FAN_OUT_CONF_KEY} must be at least 2")
        hops = next(hops for hops in count(1) if fan_out**hops >= num_destinations)
        hop_fan_out = min(fan_out, math.ceil(num_destinations ** (1 / hops)))
        self.destinations = num_destinations
        # Number of consecutive destinations that share a payload in each shuffle.
        self.strides = [hop_fan_out**hop for hop in reversed(range(hops))]

    def address(
        self,
        records: Records,
        indices: np.ndarray,
        targets: np.ndarray,
        hot_indices: np.ndarray,
    ) -> Columns:
        """Partition a batch of records into `PAYLOAD_SCHEMA` rows.

        Records at `indices` are routed to `targets`, which must be sorted. Records at `hot_indices`
        stay in one payload with its own destination, avoiding the skew of grouping by hot keys.
        """
        rows = self._deal(self.strides[0], records, indices, targets)
        if len(hot_indices):
            rows["parcel"].append(records.parcel(hot_indices))
            rows["destination"].append(
                -1 - (xxhash.xxh3_64_intdigest(rows["parcel"][-1]) >> 1)
            )
        return rows

    def deliver(
        self, payloads: DataFrame, func: Callable[[pa.Table], Columns], schema: str
    ) -> DataFrame:
        """Shuffle payloads to their final destinations and apply `func` to each group."""
        for stride in self.strides[1:]:
            payloads = map_groups(
                payloads, ["destination"], partial(self._relay, stride), PAYLOAD_SCHEMA
            )
        return map_groups(payloads, ["destination"], func, schema)

    def _deal(
        self, stride: int, records: Records, indices: np.ndarray, targets: np.ndarray
    ) -> Columns:
        """Build one payload per destination range and hash it to one of the range's relays.

        A range has one relay per destination, so a relay's expected load is the destinations' mean.
        """
        rows = {"destination": [], "parcel": []}
        for start, end in pairwise(run_offsets(targets // stride)):
            payload = records.parcel(
                indices[start:end], targets[start:end] if stride > 1 else None
            )
            range_start = int(targets[start]) // stride * stride
            num_relays = min(stride, self.destinations - range_start)
            rows["destination"].append(
                range_start + xxhash.xxh3_64_intdigest(payload) % num_relays
            )
            rows["parcel"].append(payload)
        return rows

    def _relay(self, stride: int, group: pa.Table) -> Columns:
        if group["destination"][0].as_py() < 0:
            return group
        (targets, lengths, *columns), texts = decode_payloads(group)
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(lengths)),
            pa.py_buffer(b"".join(texts)),
        ]
        texts = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)
        records = Records(columns, texts if lengths.any() else None)
        order = np.lexsort((columns[0], targets))
        return self._deal(stride, records, order, targets[order])


def encode_payload(keys: np.ndarray, *columns: np.ndarray, text: bytes = b"") -> bytes:
    """Compress equal-length 64-bit integer columns and optional text. Sorted keys compress best."""
    deltas = np.diff(keys, prepend=keys.dtype.type(0))
    table = np.stack(
        [column.view(np.uint8).reshape(-1, 8).T for column in (deltas, *columns)]
    )
    stream = zstandard.ZstdCompressor(level=1).compressobj(8 + table.size + len(text))
    parts = [stream.compress(np.array([len(table), len(keys)], "<u4").tobytes())]
    # The n-th bytes of a column are similar, so give each byte plane its own entropy coding table.
    for plane in table.reshape(8 * len(table), -1):
        parts += stream.compress(plane.tobytes()), stream.flush(
            zstandard.COMPRESSOBJ_FLUSH_BLOCK
        )
    return b"".join([*parts, stream.compress(text), stream.flush()])


def decode_payloads(group: pa.Table) -> tuple[np.ndarray, Sequence[bytes]]:
    """Decode a group's payloads into an int64 array (a row per column) and each payload's text."""
    decompressor = zstandard.ZstdDecompressor()
    tables = []
    texts = []
    for payload in group["parcel"]:
        data = decompressor.decompress(payload.as_buffer())
        num_columns, num_records = np.frombuffer(data, "<u4", 2).tolist()
        planes = np.frombuffer(
            data, np.uint8, 8 * num_columns * num_records, 8
        ).reshape(num_columns, 8, num_records)
        table = (
            planes.transpose(0, 2, 1)
            .copy()
            .view(np.int64)
            .reshape(num_columns, num_records)
        )
        np.cumsum(table[0], out=table[0])
        tables.append(table)
        texts.append(data[8 + planes.size :])
    return np.concatenate(tables, axis=1), texts
