"""Finding passages that documents share, to keep one copy of each."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.llm.components import connected_components
from clicklens.llm.shingles import mixed, portions, shingle_hashes, word_hashes
from clicklens.llm.storage import stored

# Two paragraphs of 25 words with the same beginning or end and a similarity of 0.8 (on
# five-word shingles) have 23 words in a row in common.
RUN = 23
WINDOW = 10


def run_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every RUN consecutive words, and where each text's runs begin."""
    words, begins, _ = word_hashes(texts)
    hashes, offsets = shingle_hashes(words, begins, RUN)
    long = np.diff(begins) >= RUN
    return hashes[np.repeat(long, np.diff(offsets))], np.r_[0, np.cumsum(np.diff(offsets) * long)]


def anchors(runs: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The places of the runs that are the least of any WINDOW consecutive ones of their text.

    Of equal ones, all count, so the choice depends on the words alone and two texts choose alike.
    """
    if not len(runs):
        return np.zeros(0, np.int64)
    order = mixed(runs)
    owner = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    reach = np.minimum(WINDOW, np.diff(begins))[owner]
    last = begins[1:][owner] - reach
    padded = np.r_[order, np.full(WINDOW, ~np.uint64(0))]
    least = np.full(len(order), ~np.uint64(0))
    for step in range(WINDOW):
        np.minimum(least, np.where(step < reach, padded[step : step + len(order)], least), out=least)
    at, chosen = np.arange(len(order)), np.zeros(len(order), bool)
    for step in range(WINDOW):
        begin = at - step
        fits = (begin >= begins[:-1][owner]) & (begin <= last)
        chosen |= fits & (least[np.maximum(begin, 0)] == order)
    return np.flatnonzero(chosen)


def repeated_passages(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Passages of at least 23 words that also stand in an earlier document, and the copy to keep.

    The hashes of 23 words in a row (runs) are compared, wherever they stand.  First only one
    run in about five is, chosen by its hash among its neighbours: texts with 32 words in a row in
    common always choose one alike there, and shorter passages mostly do.  Around each shared one, all
    runs are then looked up, so that a passage reaches as far as any earlier text agrees with it.
    A run goes if a text with a smaller document id holds it, so the first copy always stays.
    Overlapping or adjoining runs make one passage, and passages that share a run one cluster.

    Returns a row for each passage to remove: doc_id, first_word (from 0), n_words, cluster and
    kept_doc_id.  Texts that are equal as a whole are one passage.  Nulls and texts of under 23
    words have no passages, and repeats inside one text don't count.
    """
    own = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).where("text is not null").withColumn("same", F.xxhash64("text"))

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, same = batch["text"].tolist(), batch["same"].to_numpy()
            for part in portions(texts):
                runs, begins = run_hashes(texts[part])
                places = anchors(runs, begins)
                owner = np.searchsorted(begins, places, "right") - 1
                yield pd.DataFrame({"same": same[part][owner], "run": runs[places].view(np.int64)}).drop_duplicates()

    chosen = stored(own.select("same", "text").mapInPandas(mark, "same long, run long"), "chosen-runs")
    shared = chosen.groupBy("run").agg(F.min("same").alias("low"), F.max("same").alias("high")).where("low < high").select("run")
    wanted = chosen.join(shared, "run").groupBy("same").agg(F.collect_set("run").alias("marks"))
    words = F.size(F.regexp_extract_all("text", F.lit(r"[\p{L}\p{N}_]+"), F.lit(0)))
    ids = stored(own.select("doc_id", "same", F.xxhash64("doc_id", "text").alias("row"), words.alias("n_words")), "text-ids")
    texts = ids.groupBy("same").agg(F.min("row").alias("row"), F.min("doc_id").alias("least"), F.count("*").alias("copies"))

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same, least, texts, marks = batch.columns
            texts, ends = texts.to_pylist(), np.r_[0, np.cumsum(marks.value_lengths().to_numpy())]
            marks = marks.flatten().to_numpy().view(np.uint64)
            for part in portions(texts):
                runs, begins = run_hashes(texts[part])
                owner = np.repeat(np.arange(part.stop - part.start), np.diff(begins))
                shared = np.zeros(len(runs), bool)
                for i in range(part.stop - part.start):
                    mine = slice(begins[i], begins[i + 1])
                    shared[mine] = np.isin(runs[mine], marks[ends[part.start + i] : ends[part.start + i + 1]])
                near = shared.copy()
                for step in range(1, WINDOW):
                    near[step:] |= shared[:-step] & (owner[step:] == owner[:-step])
                    near[:-step] |= shared[step:] & (owner[step:] == owner[:-step])
                at = np.flatnonzero(near)
                rows = pa.array(owner[at] + part.start)
                yield pa.RecordBatch.from_arrays([same.take(rows), least.take(rows), pa.array((at - begins[owner[at]]).astype(np.int32)),
                                                  pa.array(runs[at].view(np.int64)), pa.array(shared[at])], ["same", "least", "at", "run", "chosen"])

    kind = documents.schema[doc_id].dataType.simpleString()
    holders = own.withColumn("row", F.xxhash64("doc_id", "text")).drop("same", "doc_id").join(
        texts.select("same", "row", "least").join(wanted, "same"), "row").dropDuplicates(["row"])
    runs = stored(holders.select("same", "least", "text", "marks").mapInArrow(
        around, f"same long, least {kind}, at int, run long, chosen boolean"), "runs")
    first = runs.groupBy("run").agg(F.min("least").alias("kept"), F.count("*").alias("n")).where("n > 1 and kept is not null").select("run", "kept")
    later = runs.withColumn("mark", F.when(F.col("chosen"), F.col("run"))).drop("chosen").join(first, "run").where("least is null or least > kept")
    in_order = Window.partitionBy("same").orderBy("at")
    before = F.lag("at").over(in_order)
    spans = (later.select("same", "least", "at", "mark", "kept")
             .withColumn("opens", F.when(before + RUN >= F.col("at"), None).otherwise(F.col("at")))
             .withColumn("opens", F.max("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("passage", F.xxhash64("same", "opens")))
    spans = stored(spans, "passages")
    clusters = connected_components(spans.where("mark is not null").select(F.col("passage").alias("a"), F.col("mark").alias("b")))
    passages = spans.groupBy("passage", "least", "opens").agg((F.max("at") + RUN - F.col("opens")).alias("n_words"), F.min("kept").alias("kept"))
    partial = passages.join(clusters, F.col("passage") == F.col("node"), "left").select(
        F.col("least").alias("doc_id"), F.col("opens").alias("first_word"), "n_words",
        F.coalesce("component", "passage").alias("cluster"), F.col("kept").alias("kept_doc_id"))
    copies = ids.where(F.col("n_words") >= RUN).join(texts.where("copies > 1").select("same", "least"), "same")
    whole = copies.where("doc_id <> least").select(
        "doc_id", F.lit(0).alias("first_word"), "n_words", F.col("same").alias("cluster"), F.col("least").alias("kept_doc_id"))
    return partial.union(whole)


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage that an earlier document already holds."""
    return repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
