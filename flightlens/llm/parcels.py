"""Shuffle large numbers of small records in packed binary blocks, since one row per record takes ten times the space.

A map task writes one block per destination address. With millions of addresses each block would hold a single record,
so blocks are then shuffled by address range first and repacked: a radix partitioning, with as many shuffles as needed.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod, xxhash64

from flightlens.llm.batches import mark_run_starts

SHUFFLE_BLOCK_SCHEMA = "address bigint, records binary"
FAN_OUT = 16_384


@dataclass(frozen=True)
class ShuffleRoute:
    """Routes records with the given `fields` to `addresses` destinations, with at most `fan_out` blocks per task."""

    fields: list[tuple[str, str]]
    addresses: int
    fan_out: int = FAN_OUT

    @property
    def _kind(self) -> np.dtype:
        return np.dtype([("to", "<u4"), *self.fields])

    @property
    def _block_sizes(self) -> list[int]:
        range_sizes = [1]
        while range_sizes[0] * self.fan_out < self.addresses:
            range_sizes.insert(0, range_sizes[0] * self.fan_out)
        return range_sizes

    def send(self, to: np.ndarray, **values: np.ndarray | int) -> pa.Table:
        """Pack one record per entry of `to` into a table with `SHUFFLE_BLOCK_SCHEMA`."""
        records = np.empty(len(to), self._kind)
        for name, value in (values | {"to": to}).items():
            records[name] = value
        return self._pack(records, self._block_sizes[0])

    def deliver(self, blocks: DataFrame) -> GroupedData:
        """Shuffle the blocks and group them by final destination address."""
        for range_size, next_range_size in zip(
            self._block_sizes, self._block_sizes[1:]
        ):
            blocks = self._repack(blocks, range_size, next_range_size)
        return blocks.groupBy("address")

    def receive(self, blocks: pa.Table) -> np.ndarray:
        """Unpack shuffle blocks into records, in no particular order."""
        record_size = self._kind.itemsize
        byte_planes = [
            np.frombuffer(payload, np.uint8).reshape(record_size, -1)
            for payload in blocks["records"].to_pylist()
        ]
        return (
            np.ascontiguousarray(
                np.hstack([np.empty((record_size, 0), np.uint8), *byte_planes]).T
            )
            .ravel()
            .view(self._kind)
        )

    def _repack(
        self, blocks: DataFrame, range_size: int, next_range_size: int
    ) -> DataFrame:
        """Repack into narrower ranges, salting each range `range_size` ways to limit groups to one address's volume."""
        salted_groups = blocks.withColumn(
            "share", pmod(xxhash64("records"), lit(range_size))
        ).groupBy("address", "share")
        return salted_groups.applyInArrow(
            lambda group: self._pack(self.receive(group), next_range_size),
            SHUFFLE_BLOCK_SCHEMA,
        )

    def _pack(self, records: np.ndarray, range_size: int) -> pa.Table:
        """Pack records into one block per address range.

        Bytes are transposed (all first bytes, then all second bytes and so on) to improve shuffle compression.
        """
        range_ids = records["to"] // range_size
        order = np.argsort(range_ids, kind="stable")
        byte_planes = records.take(order).view(np.uint8).reshape(-1, records.itemsize).T
        starts = np.flatnonzero(mark_run_starts(range_ids[order]))
        payloads = pa.array(
            (chunk.tobytes() for chunk in np.split(byte_planes, starts, axis=1)[1:]),
            pa.binary(),
        )
        return pa.table(
            {"address": range_ids[order[starts]].astype(np.int64), "records": payloads}
        )
