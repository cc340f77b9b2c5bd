"""Subword encoding that knows which bytes of the original text every piece covers."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType
from sentencepiece import sentencepiece_model_pb2

from clicklens.llm.shingles import portions

WINDOW = 1 << 20
MOST_HELD = 1 << 22
SPACE, ESCAPED = b" ", "▁".encode()


@dataclass
class Normaliser:
    """A model's text normalisation, with the place in the source of every byte it writes.

    `units` is the compiled character map, a double-array trie over UTF-8 bytes, and
    `replacements` holds its texts, each ended by a zero byte.  `kept` are symbols that the map
    doesn't touch.
    """

    units: np.ndarray
    replacements: bytes
    kept: list[str]
    dummy_prefix: bool
    single_spaces: bool
    escape_spaces: bool

    @classmethod
    def of(cls, model: sentencepiece_model_pb2.ModelProto) -> Normaliser:
        spec, symbols = model.normalizer_spec, [p.piece for p in model.pieces if p.type == p.USER_DEFINED]
        if model.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("models that mark spaces behind words are not supported")
        size = int.from_bytes(spec.precompiled_charsmap[:4], "little")
        return cls(np.frombuffer(spec.precompiled_charsmap[4 : 4 + size], "<u4"), spec.precompiled_charsmap[4 + size :], symbols,
                   spec.add_dummy_prefix, spec.remove_extra_whitespaces, spec.escape_whitespaces)

    @cached_property
    def symbols(self) -> re.Pattern[bytes] | None:
        longest_first = sorted((s.encode() for s in self.kept), key=len, reverse=True)
        return re.compile(b"(?=(" + b"|".join(map(re.escape, longest_first)) + b"))") if longest_first else None

    def longest_prefixes(self, data: np.ndarray) -> dict[int, tuple[int, bytes]]:
        """For each place where a key of the map begins: the longest key's length and its replacement.

        All places of a window walk down the trie together and leave when their bytes lead nowhere.
        """
        found: dict[int, tuple[int, bytes]] = {}
        if not len(self.units):
            return found
        padded = np.r_[data, np.zeros(1, np.uint8)]
        for begin in range(0, len(data), WINDOW):
            at = begin + np.flatnonzero((data[begin : begin + WINDOW] & 0xC0) != 0x80)
            node, length = np.full(len(at), self.children(self.units[:1])[0], np.int64), 0
            while len(at):
                byte = padded[np.minimum(at + length, len(data))]
                node = node ^ byte
                unit = self.units[node]
                going = (unit & 0x800000FF) == byte
                at, node, unit, length = at[going], (node ^ self.children(unit))[going], unit[going], length + 1
                for i in np.flatnonzero(unit >> 8 & 1):
                    text = int(self.units[node[i]] & 0x7FFFFFFF)
                    found[int(at[i])] = length, self.replacements[text : self.replacements.index(b"\0", text)]
        return found

    @staticmethod
    def children(unit: np.ndarray) -> np.ndarray:
        """The distance from a node to the block of its children."""
        unit = unit.astype(np.int64)
        return (unit >> 10) << ((unit & 0x200) >> 6)

    def __call__(self, text: str) -> tuple[bytes, np.ndarray]:
        """The normalised text, and for each of its bytes and its end the place in the source's bytes."""
        source = text.encode()
        data = np.frombuffer(source, np.uint8)
        changes = self.longest_prefixes(data)
        for match in self.symbols.finditer(source) if self.symbols else ():
            changes[match.start()] = len(match[1]), match[1]
        places = np.maximum.accumulate(np.where((data & 0xC0) != 0x80, np.arange(len(data)), 0)) if len(data) else np.zeros(0, np.int64)
        parts, origins, done = [], [], 0
        for at in sorted(changes):
            if at >= done:
                length, new = changes[at]
                parts += [source[done:at], new]
                origins += [places[done:at], np.full(len(new), at)]
                done = at + length
        out, origin, end = b"".join([*parts, source[done:]]), np.concatenate([*origins, places[done:]]), len(source)
        if self.single_spaces:
            space = np.frombuffer(out, np.uint8) == SPACE[0]
            stays = ~(space & np.r_[True, space[:-1]][: len(space)])
            last, marks = len(out), (SPACE, ESCAPED) if self.escape_spaces else (SPACE,)
            while mark := next((m for m in marks if out.endswith(m, 0, last)), None):
                last -= len(mark)
            end = int(origin[last]) if last < len(origin) else end
            stays[last:] = False
            out, origin = np.frombuffer(out, np.uint8)[stays].tobytes(), origin[stays]
        prefix = SPACE if out and self.dummy_prefix else b""
        out, origin = prefix + out, np.concatenate([origin[: len(prefix)], origin, [end]])
        if self.escape_spaces:
            origin = np.repeat(origin, np.where(np.frombuffer(out + b"\0", np.uint8) == SPACE[0], len(ESCAPED), 1))
            out = out.replace(SPACE, ESCAPED)
        return out, origin


class Encoder:
    """Splits normalised text into a model's pieces and projects them to the original bytes.

    Where no piece goes on across a space, words are split one by one and remembered.
    """

    def __init__(self, model_file: bytes) -> None:
        model = sentencepiece_model_pb2.ModelProto.FromString(model_file)
        self.normalise = Normaliser.of(model)
        spec = model.normalizer_spec
        spec.precompiled_charsmap = b""
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = spec.escape_whitespaces = False
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
        self.lengths = np.array([1 if p.type == p.BYTE else len(p.piece.encode()) for p in model.pieces])
        joined = any(re.search("[^▁]▁", p.piece) for p in model.pieces)
        self.words = re.compile("(?s).+" if joined else "▁*[^▁]+|▁+")
        self.known: dict[str, bytes] = {}
        self.held = 0
        self.unknown = self.pieces.unk_id()

    def __call__(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each text the ids of its pieces, and where each begins and ends in the text's UTF-8 form."""
        if self.held > MOST_HELD:
            self.known, self.held = {}, 0
        normal = [self.normalise(text) for text in texts]
        words = [self.words.findall(data.decode()) for data, _ in normal]
        new = [w for w in set(chain.from_iterable(words)) if w not in self.known]
        found = self.pieces.encode(new, num_threads=1)
        coded = np.array(list(chain.from_iterable(found)), np.int32).tobytes()
        limits = np.cumsum([0, *map(len, found)]) * 4
        self.known.update((w, coded[a:b]) for w, a, b in zip(new, limits.tolist(), limits[1:].tolist()))
        self.held += sum(map(len, new))
        for (data, origin), own in zip(normal, words):
            ids = np.frombuffer(b"".join(map(self.known.__getitem__, own)), np.int32)
            lengths = self.lengths[ids]
            if (ids == self.unknown).any():
                lengths = np.array([len(p.encode()) for w in own for p in self.pieces.encode(w, out_type=str)])
            ends = np.cumsum(lengths)
            if len(data) != (ends[-1] if len(ends) else 0):
                raise ValueError("the pieces don't cover the normalised text")
            yield ids, origin[ends - lengths], origin[ends]


def encode_pieces(documents: DataFrame, model_path: str, text: str = "text", end_id: bool = True) -> DataFrame:
    """Add ids, begins and ends: a text's pieces and the bytes of the original text that each covers.

    The text is normalised by the model's own character map, longest key first, and every byte
    written keeps its place in the source.  Of the pieces that spell out one character in bytes, the
    last covers it and the others cover nothing.  With `end_id`, the end-of-text id follows, at the
    text's end.  The model file is read where the job starts and sent to the tasks.

    A null or empty text has no pieces but the end id.  Other columns stay; old columns with the
    names of the new ones are replaced.
    """
    with open(model_path, "rb") as file:
        model_file = file.read()
    documents = documents.drop("ids", "begins", "ends")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model_file)
        last = [encoder.pieces.eos_id()] if end_id else []
        for batch in batches:
            texts = batch.column(text).to_pylist()
            for part in portions(texts):
                found = list(encoder([t or "" for t in texts[part]]))
                sizes = [len((t or "").encode()) if last else 0 for t in texts[part]]
                offsets = pa.array(np.r_[0, np.cumsum([len(ids) + len(last) for ids, _, _ in found])], pa.int32())
                ids = np.concatenate([a for ids, _, _ in found for a in (ids, last)]).astype(np.int32)
                begins, ends = (np.concatenate([a for f, size in zip(found, sizes) for a in (f[k], [size] * len(last))]).astype(np.int64)
                                for k in (1, 2))
                rows = batch.slice(part.start, part.stop - part.start)
                lists = [pa.ListArray.from_arrays(offsets, pa.array(values)) for values in (ids, begins, ends)]
                yield pa.RecordBatch.from_arrays([*rows.columns, *lists], [*rows.schema.names, "ids", "begins", "ends"])

    new = [StructField("ids", ArrayType(IntegerType())), StructField("begins", ArrayType(LongType())), StructField("ends", ArrayType(LongType()))]
    return documents.mapInArrow(encode, StructType([*documents.schema, *new]))


def decode_pieces(encoded: DataFrame, model_path: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the text that a row's ids stand for; null ids give an empty text."""
    with open(model_path, "rb") as file:
        model_file = file.read()
    encoded = encoded.drop(decoded)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model_file)
        for batch in batches:
            lists = batch.column(ids).fill_null([])
            values, limits = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_pylist()
            texts = [processor.decode(values[a:b].tolist()) for a, b in zip(limits, limits[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, decoded])

    return encoded.mapInArrow(decode, StructType([*encoded.schema, StructField(decoded, StringType())]))


def encoded_documents(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """The number and digest of each document's ids, and the digest of the text decoded from them."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode_pieces(documents, path).select("doc_id", "ids")
    return decode_pieces(encoded, path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
