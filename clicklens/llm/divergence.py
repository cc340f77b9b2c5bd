"""Which sources of a language write differently, and in which terms it shows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.llm.storage import stored

TERM = re.compile(rb"[a-z\x80-\xff]+")
SCALE = 1_000_000_000
MOST_TERMS = 500_000
BLOCK = 64
CHUNK = 4096
ROWS = 4096
SHARE_ROWS = 500_000


def term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each (lang, source, term), summed over as many texts as fit."""
    uses, holders = defaultdict(Counter), defaultdict(Counter)

    def summed() -> pa.RecordBatch:
        rows = [(*group, term, n, holders[group][term]) for group, terms in uses.items() for term, n in terms.items()]
        lang, source, term, n, docs = zip(*rows) if rows else [[]] * 5
        uses.clear(), holders.clear()
        return pa.RecordBatch.from_arrays([pa.array(lang, pa.string()), pa.array(source, pa.string()), pa.array(term, pa.binary()).cast(pa.string()),
                                           pa.array(n, pa.int64()), pa.array(docs, pa.int64())], ["lang", "source", "term", "n", "docs"])

    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
            found = TERM.findall(text.encode().lower())
            uses[lang, source].update(found)
            holders[lang, source].update(set(found))
            if sum(map(len, uses.values())) > MOST_TERMS:
                yield summed()
    yield summed()


def share(n: str, total: str) -> Column:
    """The smoothed share of a term in billionths, in exact whole numbers; V is the number of kept terms."""
    return F.expr(f"1 + CAST({n} + 1 AS DECIMAL(20, 0)) * {SCALE} div ({total} + V)")


def skyband(rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The rows that fewer than k others beat: at least as many uses here, at most as many in the language, and an earlier term."""
    terms = np.array([t.encode() for t in rows["term"]], object)
    small = np.int16 if len(rows) < 2**15 else np.int64
    n, lang_n, order = (np.unique(c, return_inverse=True)[1].astype(small) for c in (rows["n"], rows["lang_n"], terms))
    beaten = np.zeros(len(rows), np.int64)
    for i in range(0, len(rows), 256):
        own = slice(i, i + 256)
        beaten[own] = np.count_nonzero((n >= n[own, None]) & (lang_n <= lang_n[own, None]) & (order < order[own, None]), axis=1)
    return rows[beaten < k]


def leading_terms(batches: Iterator[pd.DataFrame], k: int, chunk: int) -> Iterator[pd.DataFrame]:
    """The skyband of each (lang, source) among a partition's rows, held in bounded memory."""
    best, waiting = {}, defaultdict(list)

    def settle(group: tuple) -> None:
        best[group] = skyband(pd.concat([*([best[group]] if group in best else []), *waiting.pop(group)]), k)

    for batch in batches:
        for group, rows in batch.groupby(["lang", "source"], sort=False):
            for i in range(0, len(rows), chunk):
                waiting[group].append(rows.iloc[i : i + chunk])
                if sum(map(len, waiting[group])) >= chunk:
                    settle(group)
    for group in list(waiting):
        settle(group)
    yield from best.values()


def pair_sums(terms: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """For every two sources of two blocks, the divergence summed over one share of the terms.

    `groups` has each source with p0, its share for terms it doesn't use.  Terms that no source of
    the two blocks uses are absent; `seen` counts the others, and `unused` is what each absent one adds.
    """
    groups = groups.sort_values("s")
    zero, number = groups["p0"].fillna(0).to_numpy(np.int64), groups["s"].to_numpy()
    sums = np.zeros((len(groups), len(groups)), np.int64)
    row, distinct = pd.factorize(terms["term"])
    column, p = np.searchsorted(number, terms["s"]), terms["p"].to_numpy(np.int64)
    order = np.argsort(row, kind="stable")
    for begin in range(0, len(distinct), ROWS):
        own = order[slice(*np.searchsorted(row[order], [begin, begin + ROWS]))]
        shares = np.repeat(zero[:, None], min(ROWS, len(distinct) - begin), axis=1)
        shares[column[own], row[own] - begin] = p[own]
        for i, mine in enumerate(shares):
            sums[i] += ((mine - shares) ** 2 // shares).sum(axis=1)
    block, one = groups["own"].to_numpy(), groups["low"].iloc[0] == groups["high"].iloc[0]
    a, b = np.nonzero(number[:, None] != number if one else block[:, None] != block)
    source, unused = groups["source"].to_numpy(), (zero[a] - zero[b]) ** 2 // np.maximum(zero[b], 1)
    return pd.DataFrame({"lang": groups["lang"].iloc[0], "source": source[a], "item": source[b], "value": sums[a, b],
                         "seen": len(distinct), "unused": unused, "V": groups["V"].iloc[0]})


def source_divergence(documents: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                      min_documents: int = 3, k: int = 200) -> DataFrame:
    """How far the sources of each language diverge from each other, and by which terms from the language.

    A term is a run of letters, with A-Z lower-cased and all signs beyond ASCII as letters.  Each
    language keeps those in at least `min_documents` of its documents.  Every source gives each kept
    term the share p = 1 + floor(10^9 (count + 1) / (N + V)), with N its uses of kept terms and V
    their number.  Two shares diverge by floor((p - q)^2 / q).

    Part `pair` ranks all other sources of the language by the sum over all kept terms.  The terms
    are dealt over tasks, and sources into blocks, so a task compares bounded tables.
    Part `term` ranks the `k` terms that a source uses most beyond the language's own share.  A
    term can only be among them if fewer than `k` others beat it in uses here, in rarity in the
    language and in order, whatever the totals are.  Partitions keep only such terms, their
    selections are merged by the same rule, and what is left is ranked exactly.

    Returns lang, source, part, item, value and rank (from 1, larger values first, then earlier
    items).  Null texts, languages and sources count as empty ones; other columns are not read.
    Sources without any kept term take part in the pairs, with value 0 if their language has none.
    """
    spark = documents.sparkSession
    rows = documents.select(*(F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"), (text, "text"))))
    counts = rows.mapInArrow(term_counts, "lang string, source string, term string, n long, docs long").groupBy(
        "lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    same = Window.partitionBy("lang", "term")
    kept = stored(counts.withColumns({"lang_n": F.sum("n").over(same), "docs": F.sum("docs").over(same), "first": F.min("source").over(same)})
                  .where(F.col("docs") >= min_documents)
                  .select("lang", "source", "term", "n", "lang_n", (F.col("first") == F.col("source")).cast("long").alias("first")), "kept-terms")
    langs = kept.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.sum("first").alias("V"))
    groups = stored(rows.select("lang", "source").distinct()
                    .join(kept.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
                    .join(langs, "lang", "left").fillna(0, ["total", "lang_total", "V"])
                    .withColumn("s", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1)
                    .withColumn("p0", F.when(F.col("V") > 0, share("0", "total"))), "sources")
    terms = kept.join(groups, ["lang", "source"])

    blocks = (groups.agg(F.max("s")).first()[0] or 0) // BLOCK + 1
    shares = kept.count() // SHARE_ROWS + 1

    def in_blocks(df: DataFrame) -> DataFrame:
        both = df.withColumns({"own": F.floor(F.col("s") / BLOCK), "other": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))})
        return both.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})

    key = ["lang", "low", "high", "part"]
    pairs = in_blocks(terms.select("lang", "s", "term", share("n", "total").alias("p"), F.pmod(F.hash("term"), F.lit(shares)).alias("part")))
    zeros = in_blocks(groups.toDF(*groups.columns).select("lang", "source", "s", "p0", "V", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("part")))
    values = (pairs.groupBy(key).cogroup(zeros.groupBy(key)).applyInPandas(pair_sums, "lang string, source string, item string, value long, seen long, unused long, V long")
              .groupBy("lang", "source", "item")
              .agg((F.sum("value") + (F.max("V") - F.sum("seen")) * F.max("unused")).alias("value")))

    beyond = terms.where(share("n", "total") > share("lang_n", "lang_total")).select("lang", "source", "term", "n", "lang_n")
    local = beyond.mapInPandas(lambda batches: leading_terms(batches, k, CHUNK), beyond.schema)
    merged = local.repartition("lang", "source").mapInPandas(lambda batches: leading_terms(batches, k, CHUNK), beyond.schema)
    telling = (merged.join(groups, ["lang", "source"]).withColumns({"p": share("n", "total"), "q": share("lang_n", "lang_total")})
               .select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value")))

    def ranked(df: DataFrame, part: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
        return df.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank.alias("rank"))

    return ranked(values, "pair").union(ranked(telling, "term").where(F.col("rank") <= k))


def documents_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The divergence of all sources of the document table."""
    return source_divergence(spark.read.parquet(f"{data_dir}/documents.parquet"))
