"""Similarity join of documents on word shingles, by chosen paths."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BinaryType, LongType, StructType

from clicklens.llm.components import connected_components
from clicklens.llm.shingles import ODD, mixed, overlaps, portions, shingle_hashes, signatures, word_hashes
from clicklens.llm.storage import stored
from clicklens.workspace import unique_name

WORDS = 5
WIDTH = 64
RUNS = 12
BUCKET = 2048
LEVELS = 4
BLOCK = 256
SKETCH = StructType().add("key", LongType()).add("signature", BinaryType())


@pandas_udf(SKETCH)
def sketches(texts: pd.Series) -> pd.DataFrame:
    """A hash of all words in order (null without words), and the MinHash signature of the shingles."""
    values, keys, rows = texts.tolist(), [], []
    for part in portions(values):
        words, begins, _ = word_hashes(values[part])
        places = np.arange(len(words)) - np.repeat(begins[:-1], np.diff(begins))
        sums = np.r_[np.uint64(0), np.cumsum(mixed(words + places.astype(np.uint64) * ODD[9]))]
        for key, empty in zip(mixed(sums[begins[1:]] - sums[begins[:-1]]).view(np.int64).tolist(), np.diff(begins) == 0):
            keys.append(None if empty else key)
        rows += [r.tobytes() for r in signatures(*shingle_hashes(words, begins, WORDS), WIDTH)]
    return pd.DataFrame({"key": pd.Series(keys, dtype="Int64"), "signature": rows})


def chosen_paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Send every record of a path on to the paths below it.

    A path chooses one signature position, and a second one in a quarter of the cases, by its
    own hash; records that agree there stay together.  Two texts with a similarity of 0.8
    so share one path below theirs on average.  The last columns hold two bits of every
    position, enough to estimate similarities within a path.
    """
    for batch in batches:
        rows = np.frombuffer(b"".join(batch["signature"]), np.uint32).reshape(-1, WIDTH).astype(np.uint64)
        low = [np.packbits((rows >> np.uint64(b) & np.uint64(1)).astype(np.uint8), axis=1).view(np.int64).ravel() for b in (7, 8)]
        paths, out = batch["path"].to_numpy().view(np.uint64), []
        for nth in (0, 1):
            draw = mixed(paths + ODD[nth + 11])
            at = np.arange(len(rows)) if nth == 0 else np.flatnonzero(draw >> np.uint64(8) & np.uint64(3) == 0)
            position = (draw[at] % np.uint64(WIDTH)).astype(np.int64)
            path = mixed(draw[at] ^ mixed(rows[at, position] + ODD[13]))
            out.append(pd.DataFrame({"path": path.view(np.int64), "key": batch["key"].to_numpy()[at], "a": low[0][at], "b": low[1][at]}))
        yield pd.concat(out)


def spread(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect what similar pairs connect: every record is compared with those not reached yet."""
    rest = np.arange(n)
    while len(rest):
        seed, front, rest = rest[0], [rest[0]], rest[1:]
        while front and len(rest):
            hit = near(front.pop(), rest)
            for other in rest[hit].tolist():
                yield seed, other
                front.append(other)
            rest = rest[~hit]


def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare all records of each path; batches come sorted by path, which may continue in the next one."""
    least = WIDTH * 0.7

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        path, key = rows["path"].to_numpy(), rows["key"].to_numpy()
        a, b, out = rows["a"].to_numpy().view(np.uint64), rows["b"].to_numpy().view(np.uint64), []
        edges = np.r_[0, np.flatnonzero(path[1:] != path[:-1]) + 1, len(path)]
        for i, j in zip(edges, edges[1:]):
            near = lambda x, rest: WIDTH - np.bitwise_count((a[i + rest] ^ a[i + x]) | (b[i + rest] ^ b[i + x])) >= least
            out += [(key[i + x], key[i + y]) for x, y in (spread(j - i, near) if j > i + 1 else ())]
        return pd.DataFrame(out, columns=["a", "b"], dtype="int64")

    held = None
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch])
        last = (rows["path"] == rows["path"].iloc[-1]).to_numpy() if len(rows) else np.zeros(0, bool)
        held = rows[last]
        yield compare(rows[~last])
    if held is not None:
        yield compare(held)


def in_blocks(rows: DataFrame, group: str, size: str, limit: int) -> DataFrame:
    """Deal groups of more than `limit` records into parts and meet every two parts once.

    Each record goes to one block for each part, as (group, left, right) with its own part.
    """
    parts = F.ceil(F.col(size) / limit).cast("int")
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("key"), parts).cast("int"))
    return (dealt.withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
            .withColumn("left", F.least("part", "other")).withColumn("right", F.greatest("part", "other")))


def candidate_links(records: DataFrame) -> DataFrame:
    """Pairs of keys that connect similar records, found in small buckets of chosen paths."""
    starts = F.explode(F.array(*[F.lit(int(x)) for x in mixed(np.arange(RUNS, dtype=np.uint64) + ODD[17]).view(np.int64)]))
    level, links = records.select(starts.alias("path"), "key", "signature"), []
    for depth in range(1, LEVELS + 1):
        rows = stored(level.mapInPandas(chosen_paths, "path long, key long, a long, b long"), "paths")
        sizes = rows.groupBy("path").agg(F.count("*").alias("n")).where("n > 1")
        shared = rows.join(sizes, "path")
        small = shared.where(F.col("n") <= BUCKET) if depth < LEVELS else in_blocks(shared, "path", "n", BUCKET).withColumn(
            "path", F.when(F.col("n") <= BUCKET, F.col("path")).otherwise(F.xxhash64("path", "left", "right")))
        links.append(small.select("path", "key", "a", "b").repartition("path").sortWithinPartitions("path").mapInPandas(linked, "a long, b long"))
        large = sizes.where(F.col("n") > BUCKET)
        if depth == LEVELS or not large.head(1):
            break
        level = rows.join(large, "path").select("path", "key").join(records, "key").select("path", "key", "signature")
    out = links[0]
    for more in links[1:]:
        out = out.union(more)
    return out.distinct()


def exact_links(rows: pd.DataFrame) -> pd.DataFrame:
    """Compare the shingle sets of two parts of a group: links of every text, and what they connect."""
    left, right = int(rows["left"].iloc[0]), int(rows["right"].iloc[0])
    texts, sets = rows["text"].tolist(), []
    for part in portions(texts):
        shingles, begins = shingle_hashes(*word_hashes(texts[part])[:2], WORDS)
        sets += [np.unique(shingles[a:b]) for a, b in zip(begins, begins[1:])]
    ours, key = rows["part"].to_numpy() == left, rows["key"].to_numpy()
    one, two = np.flatnonzero(ours), np.flatnonzero(ours if left == right else ~ours)
    if not len(one) or not len(two):
        return pd.DataFrame({"key": [], "other": [], "links": []}, dtype="int64")
    lengths = np.array([len(s) for s in sets])
    common = overlaps([sets[i] for i in one], [sets[i] for i in two])
    near = common * 5 >= 4 * (lengths[one][:, None] + lengths[two][None, :] - common)
    if left == right:
        np.fill_diagonal(near, False)
    copies = rows["copies"].to_numpy()
    whole = np.zeros((len(rows), len(rows)), bool)
    whole[np.ix_(one, two)] = near
    whole |= whole.T
    joins = pd.DataFrame([(key[x], key[y], 0) for x, y in spread(len(rows), lambda x, rest: whole[x, rest])],
                         columns=["key", "other", "links"], dtype="int64")
    counts = pd.DataFrame({"key": key, "other": key, "links": whole @ copies})
    return pd.concat([joins, counts])


def similarity_classes(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The text key of each row (doc_id, text, row), and each key's class and links.

    A class is named by its smallest id and keeps the `row` of one document with that id.
    """
    records = stored(rows.select("row", "doc_id", sketches("text").alias("s")).select("row", "doc_id", "s.*"), "sketches")
    distinct = stored(records.where("key is not null").groupBy("key").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("least"), F.min_by("row", F.struct(F.col("doc_id").isNull(), "doc_id")).alias("row"),
        F.any_value("signature").alias("signature")), "distinct-texts")
    groups = connected_components(candidate_links(distinct.select("key", "signature")))
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    members = groups.withColumnRenamed("node", "key").join(sizes, "component").join(distinct.select("key", "row", "copies"), "key")
    texts = rows.select("row", "text").join(members, "row").dropDuplicates(["row"])
    found = stored(in_blocks(texts, "component", "size", BLOCK).groupBy("component", "left", "right")
                   .applyInPandas(exact_links, "key long, other long, links long"), "links")
    classes = connected_components(found.where("key <> other").select(F.col("key").alias("a"), F.col("other").alias("b")))
    links = found.where("key = other").groupBy("key").agg(F.sum("links").alias("links"))
    named = (distinct.drop("signature").join(classes.withColumnRenamed("node", "key"), "key", "left")
             .join(links, "key", "left").withColumn("component", F.coalesce("component", "key")))
    first = named.groupBy("component").agg(F.min("least").alias("class_id"),
                                           F.min_by("row", F.struct(F.col("least").isNull(), "least", "row")).alias("kept"))
    return records.select("row", "doc_id", "key"), named.drop("row").join(first, "component").select(
        "key", "class_id", "kept", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))


def similar_documents(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Join documents that share at least 80 percent of their distinct five-word shingles.

    Texts with the same words count once, with their number of copies.  Chosen paths split
    the signatures of distinct texts recursively into small buckets, in repeated runs; texts
    connected there are then compared exactly, so every link between them is counted.
    Groups of any size are dealt into parts, and no task holds more than two of them.

    Returns (doc_id, class_id, n_links) for every row: the smallest id that links lead to, and
    the number of similar rows.  Rows without words link to nothing and are their own class.
    """
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(doc_id, text).alias("row"))
    records, classes = similarity_classes(rows)
    return records.join(classes, "key", "left").select(
        "doc_id", F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def one_of_each(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one document of each class of similar documents: that with the smallest id.

    All columns stay as they are.  Rows without words stay; rows equal in id and text are one.
    """
    name = unique_name("row")
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(doc_id, text).alias("row"))
    records, classes = similarity_classes(rows)
    kept = classes.select("kept").union(records.where("key is null").select("row")).distinct().toDF(name)
    return documents.withColumn(name, F.xxhash64(doc_id, text)).join(kept, name).dropDuplicates([name]).drop(name)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class and the number of links of every document."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
