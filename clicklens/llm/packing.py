"""Packing documents into training sequences of several permitted lengths."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CAPACITIES = (2048, 4096, 8192, 16384)
SCHEMA = ("sequence_id long, capacity int, used int, doc_ids array<{0}>, "
          "pieces array<struct<doc_id: {0}, start: long, length: int, text: string>>")


def cut(text: str, most: int) -> Iterator[tuple[int, bytes]]:
    """Pieces of at most so many bytes, each with its first byte; characters stay whole."""
    data, start = text.encode("utf-8", "replace"), 0
    while start < len(data) or start == 0:
        end = min(len(data), start + most)
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end -= 1
        yield start, data[start:end]
        start = end
        if end == len(data):
            break


def best_fit(lengths: list[int], capacities: tuple[int, ...], fixed: float, quadratic: float) -> list[list[int]]:
    """Indexes of the pieces of each bin.

    Longest pieces first, each goes to the open bin that it leaves fullest.  If none has room,
    a new bin opens at the size whose cost for each unit it will hold is least: a bin of size c
    costs fixed + c + quadratic * c * c, and can hold the piece and what is still to come.
    """
    bins: list[list[int]] = []
    room: list[tuple[int, int]] = []
    rest = sum(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        at = bisect_left(room, (lengths[i], -1))
        if at < len(room):
            left, b = room.pop(at)
        else:
            cost = lambda c: (fixed + c + quadratic * c * c) / min(c, rest)
            left, b = min((c for c in capacities if c >= lengths[i]), key=cost), len(bins)
            bins.append([])
        bins[b].append(i)
        rest -= lengths[i]
        insort(room, (left - lengths[i], b))
    return bins


def pack_documents(documents: DataFrame, capacities: tuple[int, ...] = CAPACITIES, fixed: float = 512.0,
                   quadratic: float = 1 / 65536, buffer_bytes: int = 32 << 20,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack whole texts into sequences; lengths are UTF-8 bytes, the tokens of a byte-level model.

    Every piece takes its bytes and one more for an end mark.  Texts longer than the largest
    capacity are cut into pieces that fill it, so nothing is lost.  Each task packs its rows in
    buffers of `buffer_bytes`, without a shuffle; each bin then shrinks to the smallest
    permitted capacity that holds its pieces.  Nulls and empty texts have no bytes and take no
    place in any sequence.  Repeated rows are packed as often as they occur.

    Returns a row for each sequence: sequence_id, capacity, used, doc_ids and its pieces.
    """
    sizes = tuple(sorted(capacities))
    schema = StructType.fromDDL(SCHEMA.format(documents.schema[doc_id].dataType.simpleString()))
    columns = to_arrow_schema(schema)

    def packed(held: list[tuple[object, int, bytes]], first: int) -> pa.RecordBatch:
        bins = best_fit([len(p[2]) + 1 for p in held], sizes, fixed, quadratic)
        rows = []
        for n, own in enumerate(bins):
            pieces = [{"doc_id": d, "start": s, "length": len(t), "text": t.decode()} for d, s, t in map(held.__getitem__, own)]
            used = sum(p["length"] + 1 for p in pieces)
            rows.append({"sequence_id": first + n, "capacity": next(c for c in sizes if c >= used), "used": used,
                         "doc_ids": [p["doc_id"] for p in pieces], "pieces": pieces})
        return pa.RecordBatch.from_pylist(rows, schema=columns)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, first = [], 0, TaskContext.get().partitionId() << 33
        for batch in batches:
            for row_id, row_text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for start, piece in cut(row_text, sizes[-1] - 1):
                    held.append((row_id, start, piece))
                    size += len(piece) + 1
                if size >= buffer_bytes:
                    out = packed(held, first)
                    first, held, size = first + out.num_rows, [], 0
                    yield out
        if held:
            yield packed(held, first)

    rows = documents.select(F.col(doc_id).alias("d"), F.col(text).alias("t")).where(F.length("t") > 0)
    return rows.mapInArrow(pack, schema)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the whole document table."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
