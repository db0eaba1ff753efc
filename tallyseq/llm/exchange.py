"""Shuffle small integer records, one per word or window of the corpus, in compressed packets.

As individual Spark rows, these records would take ten times their payload size, so each task packs all its records
for a destination into a single row. To keep packets full regardless of the number of destinations, each task has a
bounded fan-out, and additional shuffle stages route the records digit by digit, like a radix sort.
"""

import functools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession

from tallyseq.llm.arrays import argsort_buckets, lengths_to_offsets, run_offsets

FAN_OUT = "spark.tallyseq.llm.fanOut"
PACKET_SCHEMA = "route int, n_records long, planes array<binary>"


class Field(NamedTuple):
    """An unsigned integer field. Set ``ascending`` to delta-encode values that mostly increase within a task."""

    n_bytes: int
    ascending: bool = False


def group_by_partition_id(df: DataFrame, id_col: str, n_groups: int) -> GroupedData:
    """Assign each equal-sized group to its own partition by id. Hash partitioning would put several in one task."""
    return (
        df.withColumn(id_col, df[id_col].cast("int"))
        .repartitionById(n_groups, id_col)
        .groupBy(id_col)
    )


class Exchange:
    """Shuffles records with the given fields to zero-indexed buckets. Bytes above a field's width are truncated."""

    def __init__(self, spark: SparkSession, n_buckets: int, *fields: Field):
        self.n_buckets, self._fields = n_buckets, fields
        fan_out = int(spark.conf.get(FAN_OUT, "512"))
        self._strides = [1]
        while self._strides[0] * fan_out < n_buckets:
            self._strides.insert(0, self._strides[0] * fan_out)

    def pack(
        self, sender_id: int, buckets: np.ndarray, *columns: np.ndarray
    ) -> pa.Table:
        """Encode records as ``PACKET_SCHEMA`` rows. Sender ids need only be well distributed to balance relay load."""
        return self._pack(self._strides[0], sender_id, buckets, columns)

    def deliver(self, packets: DataFrame) -> GroupedData:
        """Shuffle and group packets by destination bucket. In the result, ``route`` is the bucket id."""
        for stride in self._strides[1:]:
            packets = group_by_partition_id(
                packets, "route", self.n_buckets
            ).applyInArrow(self._relay(stride), PACKET_SCHEMA)
        return group_by_partition_id(packets, "route", self.n_buckets)

    def unpack(self, packets: pa.Table) -> list[np.ndarray]:
        """Decode delivered packets into one uint64 array per field."""
        return _decode(packets, self._fields)

    def _relay(self, stride: int):
        def repack(packets: pa.Table) -> pa.Table:
            *columns, buckets = _decode(packets, (*self._fields, Field(4)))
            return self._pack(stride, packets["route"][0].as_py(), buckets, columns)

        return repack

    def _pack(
        self, stride: int, sender_id: int, buckets: np.ndarray, columns
    ) -> pa.Table:
        if stride == 1:
            return _encode(buckets, 1, 0, columns, self._fields)
        return _encode(
            buckets // stride,
            stride,
            sender_id % stride,
            (*columns, buckets),
            (*self._fields, Field(4)),
        )


def _encode(
    digits: np.ndarray, stride: int, route_offset: int, columns, fields
) -> pa.Table:
    """Encode records as packets, compressing each byte plane separately and omitting unused high-order planes."""
    order = argsort_buckets(digits)
    digits = digits[order]
    offsets = run_offsets(digits)
    planes = []
    for values, field in zip(columns, fields, strict=True):
        n_planes = (
            field.n_bytes
            if field.ascending
            else (int(values.max(initial=0)).bit_length() + 7) // 8
        )
        values = values.astype(
            np.min_scalar_type(256**n_planes - 1).newbyteorder("<"), copy=False
        ).take(order)
        if field.ascending:
            base_values = values[offsets[:-1]]
            values[1:] = np.diff(values)
            values[offsets[:-1]] = base_values
        field_planes = [
            values.view(np.uint8)[byte :: values.itemsize].copy()
            for byte in range(min(n_planes, field.n_bytes))
        ]
        planes += field_planes + [None] * (field.n_bytes - len(field_planes))
    compress = functools.partial(pa.Codec("zstd", 1).compress, asbytes=True)
    compressed = [
        [None if plane is None else compress(plane[start:end]) for plane in planes]
        for start, end in zip(offsets, offsets[1:])
    ]
    return pa.table(
        {
            "route": digits[offsets[:-1]].astype(np.int32) * stride + route_offset,
            "n_records": np.diff(offsets),
            "planes": pa.array(compressed, pa.list_(pa.binary())),
        }
    )


def _decode(packets: pa.Table, fields) -> list[np.ndarray]:
    sizes = packets["n_records"].to_pylist()
    compressed = packets["planes"].to_pylist()
    codec = pa.Codec("zstd")
    starts = lengths_to_offsets(sizes)[:-1]
    columns = []
    plane_idx = 0
    for field in fields:
        values = np.zeros(sum(sizes), "<u8")
        for byte in range(field.n_bytes):
            for planes, start, size in zip(compressed, starts.tolist(), sizes):
                if planes[plane_idx]:
                    plane = np.frombuffer(
                        codec.decompress(planes[plane_idx], size), np.uint8
                    )
                    values[start : start + size].view(np.uint8)[byte::8] = plane
            plane_idx += 1
        if field.ascending and sizes:
            prefix_sums = np.cumsum(values)
            values = prefix_sums - np.repeat(
                prefix_sums[starts] - values[starts], sizes
            )
            values &= np.uint64(256**field.n_bytes - 1)
        columns.append(values)
    return columns
