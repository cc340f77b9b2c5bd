"""Divergence of sources against a plain version over whole counts; all texts are made up."""

import random
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest

from clicklens.llm import divergence

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_version(rows, min_documents=3, k=200):
    uses, holders = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        found = [t.translate(LOWER) for t in TERM.findall(text or "")]
        uses[lang or "", source or ""].update(found)
        holders[lang or ""].update(set(found))
    out = []
    for lang, held in holders.items():
        kept = [t for t, n in held.items() if n >= min_documents]
        groups = {s: c for (own, s), c in uses.items() if own == lang}
        whole = sum(groups.values(), Counter())

        def shares(counts, kept=kept):
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // total for t in kept}

        p, q = {s: shares(c) for s, c in groups.items()}, shares(whole)
        for s in groups:
            pairs = [(sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in groups if o != s]
            terms = [((p[s][t] - q[t]) ** 2 // q[t], t) for t in kept if groups[s][t] and p[s][t] > q[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, k)):
                best = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:most]
                out += [(lang, s, part, item, value, rank) for rank, (value, item) in enumerate(best, 1)]
    return sorted(out)


def made_up(seed, n, sources):
    draw = random.Random(seed)
    words = ["the", "THE", "Été", "ÉTÉ", "don't", "x1y", "漢字", "ﬁn", "z" * 300, *(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300))]
    for _ in range(n):
        source = draw.choice(sources)
        own = words[:: 1 + sources.index(source) % 5]
        yield " ".join(own[int(len(own) * draw.random() ** 2)] for _ in range(draw.randrange(30))), draw.choice(["en", "en", "de", None]), source


@pytest.mark.parametrize(("block", "chunk", "k"), [(64, 4096, 200), (2, 16, 5)])
def test_equals_the_plain_version(spark, monkeypatch, block, chunk, k):
    monkeypatch.setattr(divergence, "BLOCK", block)
    monkeypatch.setattr(divergence, "CHUNK", chunk)
    rows = [*made_up(1, 600, ["a", "b", "c", "d", None, ""]), (None, "fr", "a"), ("une deux", "fr", "b"), ("", "it", "only")]
    df = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, term int").repartition(5)
    got = divergence.source_divergence(df, k=k).collect()
    assert sorted(map(tuple, got)) == plain_version(rows, k=k)


def test_no_rows(spark):
    df = spark.createDataFrame([], "text string, lang string, source string")
    assert divergence.source_divergence(df).count() == 0


def test_skyband_keeps_whatever_can_rank():
    draw = random.Random(2)
    rows = pd.DataFrame({"n": [draw.randrange(9) for _ in range(700)], "lang_n": [draw.randrange(9) for _ in range(700)],
                         "term": [f"t{i}" for i in range(700)]})
    kept = set(divergence.skyband(rows, 4)["term"])
    for t in rows.itertuples():
        better = sum(o.n >= t.n and o.lang_n <= t.lang_n and o.term < t.term for o in rows.itertuples())
        assert (t.term in kept) == (better < 4)


def test_query_equals_the_plain_version(spark, data_root):
    for folder in ("sf0.001", "odd"):
        rows = [(r.text, r.lang, r.source) for r in spark.read.parquet(f"{data_root}/{folder}/documents.parquet").collect()]
        got = divergence.documents_by_source(spark, f"{data_root}/{folder}").collect()
        assert sorted(map(tuple, got)) == plain_version(rows)
