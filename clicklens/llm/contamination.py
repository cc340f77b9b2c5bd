"""Finding benchmark items in documents, with a bounded number of edits."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from clicklens.llm.storage import stored

WORD = re.compile(r"\w+")
BLOCK_CHARACTERS = 4_000_000
HITS = "array<struct<item_id: long, start: int, end: int, distance: int>>"


def plain(text: str | None) -> str:
    """The words of a text in lower case, each between two spaces; empty without words.

    The outer spaces make an item match whole words only, unless its edits allow more.
    """
    words = WORD.findall(text or "")
    return f" {' '.join(words)} ".lower() if words else ""


def nearest(pattern: str, text: str) -> tuple[int, int]:
    """The least edit distance of `pattern` to any part of `text`, and where the first such part ends.

    Myers' bit-parallel recurrence: one machine-independent integer holds a column of the table.
    """
    bits: dict[str, int] = defaultdict(int)
    for i, c in enumerate(pattern):
        bits[c] |= 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    plus, minus, score = full, 0, len(pattern)
    best = (score, 0)
    for at, c in enumerate(text, 1):
        match = bits.get(c, 0)
        across = (((match & plus) + plus) ^ plus) | match | minus
        up, down = minus | (full & ~(across | plus)), plus & across
        score += bool(up & top) - bool(down & top)
        up, down = (up << 1) & full, (down << 1) & full
        plus, minus = down | (full & ~((match | minus) | up)), up & (match | minus)
        best = min(best, (score, at))
    return best


class ItemSearch:
    """An automaton over the pieces of all items of a block."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        self.items, pieces = [], defaultdict(list)
        for item_id, text in items:
            pattern = plain(text)
            budget = int((len(pattern) - 2) * error_rate)
            if pattern:
                cuts = [len(pattern) * k // (budget + 1) for k in range(budget + 2)]
                for a, b in zip(cuts, cuts[1:]):
                    pieces[pattern[a:b]].append((len(self.items), b))
                self.items.append((item_id, pattern, budget))
        self.automaton = ahocorasick.Automaton()
        for piece, owners in pieces.items():
            self.automaton.add_word(piece, owners)
        if pieces:
            self.automaton.make_automaton()

    def find(self, text: str | None) -> list[dict]:
        """Every item within its error budget: id, character span in the text, edit distance."""
        own = plain(text)
        if not self.items or not own:
            return []
        found, tried, ends = [], set(), {}
        for end, owners in self.automaton.iter(own):
            for i, offset in owners:
                item_id, pattern, budget = self.items[i]
                start = end + 1 - offset
                if (i, start) in tried or start < ends.get(i, 0):
                    continue
                tried.add((i, start))
                begin = max(0, start - budget)
                distance, stop = nearest(pattern, own[begin : start + len(pattern) + budget])
                if distance <= budget:
                    back = nearest(pattern[::-1], own[begin : begin + stop][::-1])[1]
                    found.append((item_id, begin + stop - back, begin + stop, distance))
                    ends[i] = begin + stop
        if not found:
            return []
        words = list(WORD.finditer(text))
        spans, firsts = [m.span() for m in words], [*accumulate((len(m[0].lower()) + 1 for m in words), initial=1)]
        word = lambda at: min(len(spans) - 1, bisect_right(firsts, at) - 1)
        return [{"item_id": i, "start": spans[word(a + (own[a] == " "))][0], "end": spans[word(b - 1)][1], "distance": d} for i, a, b, d in found]


def find_items(documents: DataFrame, benchmark: DataFrame, error_rate: float = 0.06, text: str = "text",
               hits: str = "hits") -> DataFrame:
    """Add the benchmark items that occur in each text, as (item_id, start, end, distance).

    Texts are compared by their words in lower case.  An item of n characters may differ by
    error_rate * n edits: of one more piece than that, at least one occurs unchanged, and only
    texts around such a piece are verified.  Items match whole words.  The benchmark is read in
    blocks of bounded size, one after the other, and the hits of each are stored before the next.  Null and empty items
    match nothing, null and empty texts hold nothing, and equal items are reported each.
    An existing column named `hits` is replaced.
    """
    total = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(total) // BLOCK_CHARACTERS + 1

    def search(items: list[tuple[int, str]]):
        @pandas_udf(HITS)
        def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            own = ItemSearch(items, error_rate)
            for texts in batches:
                yield texts.map(own.find)

        return found(F.col(text))

    found = documents.withColumn(hits, F.array().cast(HITS))
    for b in range(blocks):
        own = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).select("item_id", "text")
        found = found.withColumn(hits, F.concat(hits, search([tuple(r) for r in own.collect()])))
        if blocks > 1:
            found = stored(found, "benchmark-hits")
    return found


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every occurrence of a benchmark item in a document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_items(documents, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", F.explode("hits").alias("hit")).select("doc_id", "hit.*")
