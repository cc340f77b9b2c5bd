"""Rearranging texts so that a model learns to fill in their middle.

A text is cut at two places into prefix, middle and suffix, which are then put in another
order behind markers.  The cuts and the order follow from a hash of the document's id, so a
second run gives the same texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
ORDERS = {"psm": [PREFIX, SUFFIX, MIDDLE], "spm": [SUFFIX, PREFIX, MIDDLE]}
SECTION = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
LAST = 3
PIECE_UNITS = 2048
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

FACTS = "id string, n long, form string, prefix_chars long, middle_chars long"
PIECES = f"row long, place long, piece binary, {FACTS}"
ORDERED = f"row long, section int, place long, piece binary, {FACTS}, output binary, output_sha256 string"


def unit_ends(data: bytes) -> np.ndarray:
    """Where each unit of a UTF-8 text ends: a word with the white space before it, or white space at the end."""
    if not data:
        return np.zeros(0, np.int64)
    space = SPACE[np.frombuffer(data, np.uint8)]
    return np.r_[np.flatnonzero(~space[:-1] & space[1:]) + 1, len(data)]


def characters(data: bytes) -> int:
    return int(np.count_nonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80))


def plan(number: str, data: bytes, units: int, seed: int, rate: int, spm_rate: int) -> tuple[str, int, int]:
    """The form of a document and the units after which its prefix and its middle end."""
    digest = hashlib.sha256(f"{seed}:{number}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    first, second = sorted((h1 % (units + 1), h2 % (units + 1)))
    if not data or h3 % 100 >= rate or any(marker in data for marker in SECTION):
        return "plain", 0, 0
    return "spm" if h4 % 100 < spm_rate else "psm", first, second


def cut(data: bytes, ends: np.ndarray, begin: int, end: int) -> Iterator[bytes]:
    """The units from `begin` to `end` in pieces of bounded length."""
    for at in range(begin, end, PIECE_UNITS):
        upto = min(at + PIECE_UNITS, end)
        yield data[ends[at - 1] if at else 0 : ends[upto - 1]]


def table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def arrow_schema(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in map(str.split, ddl.split(", "))])


def in_batches(rows: Iterator[tuple], ddl: str, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Arrow batches of bounded size from single rows."""
    schema, batch, held = arrow_schema(ddl), [], 0
    for row in rows:
        batch.append(row)
        held += 100 + sum(len(v) for v in row if isinstance(v, bytes))
        if held >= most_bytes:
            yield table(batch, schema)
            batch, held = [], 0
    if batch:
        yield table(batch, schema)


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def fill_in_middle(documents: DataFrame, number: str = "doc_id", text: str = "text", seed: int = 42,
                   rate: int = 50, spm_rate: int = 80, keep_text: bool = True) -> DataFrame:
    """Rearrange `rate` percent of the texts, `spm_rate` percent of those with the suffix first.

    Every text leaves its task as pieces of at most `PIECE_UNITS` units, keyed by the row and
    their place in the output.  One shuffle deals the pieces out by row and sorts them (the
    DataFrame form of repartitionAndSortWithinPartitions), and a running digest takes them in
    one by one.  The text is then restored from the output's own pieces: the markers tell which
    section a piece belongs to, a second sort inside the same partitions puts the sections back
    in their order, and another digest runs over them.  So without `keep_text` no task holds a
    whole text after the first step, however long texts are.

    Returns for each row: the id, n (units), form (plain, psm or spm), prefix_chars and
    middle_chars (code points; null if plain), output (the new text; null without `keep_text`),
    output_sha256 and restored_sha256.  A null text counts as empty and stays plain, as does a
    text that holds a marker.  Equal rows come back one by one; a null id is hashed as an empty
    one.  Other columns are not read.  `documents` should read alike each time, as a stored
    table does, because rows are numbered by their place in it.
    """
    source = documents.select(F.monotonically_increasing_id().alias("row"), F.col(number).cast("string").alias("id"),
                              F.col(text).alias("text"))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for row, key, content in rows_of(batches):
                data = (content or "").encode()
                ends = unit_ends(data)
                form, first, second = plan(key or "", data, len(ends), seed, rate, spm_rate)
                if form == "plain":
                    parts, sizes = cut(data, ends, 0, len(ends)), (None, None)
                else:
                    limits = {PREFIX: (0, first), MIDDLE: (first, second), SUFFIX: (second, len(ends))}
                    parts = (p for marker in ORDERS[form] for p in (marker, *cut(data, ends, *limits[marker])))
                    sizes = [characters(b"".join(cut(data, ends, *limits[m]))) for m in (PREFIX, MIDDLE)]
                yield row, 0, None, key, len(ends), form, *sizes
                for place, piece in enumerate(parts, 1):
                    yield row, place, piece, None, None, None, None, None

        return in_batches(rows(), PIECES)

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each output piece with its section, and a last row with the document's facts and digest."""
        def rows() -> Iterator[tuple]:
            for row, group in groupby(rows_of(batches), itemgetter(0)):
                facts, digest, held, section = next(group)[3:], hashlib.sha256(), [], 0
                for _, place, piece, *_ in group:
                    digest.update(piece)
                    if keep_text:
                        held.append(piece)
                    if facts[2] != "plain" and piece in SECTION:
                        section = SECTION[piece]
                    else:
                        yield row, section, place, piece, *[None] * 7
                yield row, LAST, 0, None, *facts, b"".join(held) if keep_text else None, digest.hexdigest()

        return in_batches(rows(), ORDERED)

    result = f"{FACTS}, output string, output_sha256 string, restored_sha256 string"

    def restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            digest = hashlib.sha256()
            for _, section, _, piece, *facts, output, output_sha in rows_of(batches):
                if section == LAST:
                    yield *facts, None if output is None else output.decode(), output_sha, digest.hexdigest()
                    digest = hashlib.sha256()
                else:
                    digest.update(piece)

        return in_batches(rows(), result)

    return (source.mapInArrow(pieces, PIECES)
            .repartition("row").sortWithinPartitions("row", "place").mapInArrow(digested, ORDERED)
            .sortWithinPartitions("row", "section", "place").mapInArrow(restored, result)
            .withColumn("id", F.col("id").cast(documents.schema[number].dataType)).withColumnRenamed("id", number))


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The form, section lengths and digests of every rearranged and restored document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return fill_in_middle(documents, keep_text=False).drop("output")
