"""Operators on documents, against brute force over small rows that the tests make up."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from clicklens.llm import contamination, line_dedup, near_join, packing, passages, quality
from clicklens.llm.components import connected_components

SCHEMA = "doc_id long, text string, hits string, score string"
ODD = [(900, None, "x", "y"), (901, "", None, None), (None, "\n\n", "x", None), (902, "one", None, None), (902, "one", None, None)]


def words(seed, n):
    draw = random.Random(seed)
    return [draw.choice("alpha beta gamma delta eps zeta eta theta iota kappa mu nu xi".split()) + str(draw.randrange(40)) for _ in range(n)]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "kept", "kept") for i, t in enumerate(texts)] + ODD, SCHEMA)


def test_common_lines_go_everywhere(spark):
    texts = [f"own line {i}\n  Common LINE \r\n\nrare" if i < 12 else f"own {i}\ncommon line" for i in range(15)]
    df = frame(spark, texts)
    got = {(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in line_dedup.remove_common_lines(df, 10).collect()}
    counts = Counter(k for t in texts for k in {x.strip().lower() for x in t.split("\n")} if k)
    for i, t in enumerate(texts):
        left = [x for x in t.split("\n") if counts[x.strip().lower()] < 10]
        assert (i, "\n".join(left), t.count("\n") + 1, t.count("\n") + 1 - len(left)) in got
    assert {(900, "", 1, 0), (901, "", 1, 0), (None, "\n\n", 3, 0), (902, "one", 1, 0)} <= got
    assert line_dedup.remove_common_lines(df.limit(0)).count() == 0
    assert line_dedup.remove_common_lines(df).columns == [*df.columns, "n_lines", "n_dropped"]


def test_one_of_many_copies_stays_whole(spark):
    """Exact copies with blank lines inside, and copies that differ in one line."""
    copy = "First line of a text that many share.\n\nIts second line, " + " ".join(words(1, 40)) + "\n\nfirst line"
    near = " ".join(words(2, 60)) + "\n" + " ".join(words(3, 60)) + "\nown "
    own = " ".join(words(4, 50))
    texts = [copy] * 20 + [near + str(i) for i in range(20)] + [own + "\nfirst line", None, "", " \n\n", "...\n-"]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long").repartition(5)
    whole = {r.text for r in line_dedup.remove_common_lines(docs, 10, most_dropped=0.5).collect()}
    assert {copy, near + "7", own} <= whole
    left = corpus_pipeline.without_near_duplicates(spark, corpus_pipeline.without_common_lines(spark, docs, ""), "")
    assert sorted(map(tuple, left.collect())) == [(0, copy, len(copy)), (20, near + "0", len(near) + 1), (40, own, len(own))]


def test_line_index_is_minimal_and_perfect():
    keys = np.random.default_rng(1).integers(1, 2**63, 5000).astype(np.uint64)
    levels, numbers = line_dedup.build_index(keys)
    assert sorted(numbers) == list(range(5000)) and (line_dedup.look_up(levels, keys) == numbers).all()


def test_similar_documents_equal_brute_force(spark):
    base, texts = [words(s, 60) for s in range(6)], []
    for s, own in enumerate(base):
        for copy in range(5):
            changed = list(own)
            for at in random.Random(s * 10 + copy).sample(range(60), copy % 3):
                changed[at] = "other"
            texts.append(" ".join(changed))
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in (re.findall(r"\w+", t) for t in texts)]
    near = lambda a, b: len(a & b) * 5 >= 4 * len(a | b)
    links = [sum(near(a, b) for b in sets) - 1 for a in sets]
    df = frame(spark, texts)
    got = {r.doc_id: r for r in near_join.similar_documents(df).collect()}
    assert [got[i].n_links for i in range(len(texts))] == links
    assert got[900].n_links == got[901].n_links == 0 and got[902].n_links == 1 and got[901].class_id == 901
    kept = near_join.one_of_each(df)
    assert kept.columns == df.columns and kept.where("doc_id < 100").count() == len({got[i].class_id for i in range(len(texts))})
    assert kept.where("doc_id = 902").count() == 1 and kept.where("doc_id in (900, 901)").count() == 2
    assert near_join.similar_documents(df.limit(0)).count() == 0


def test_passages_within_other_text(spark):
    shared = " ".join(words(99, 60))
    texts = [" ".join(words(i, 80)) for i in range(6)]
    for i in (1, 4):
        texts[i] = " ".join(words(i, 33)) + " " + shared + " " + " ".join(words(i + 50, 40))
    got = passages.repeated_passages(frame(spark, texts)).collect()
    assert {(r.doc_id, r.kept_doc_id) for r in got} == {(4, 1)}
    # 25 words with two others at one end still have a similarity of 0.8.
    assert all(31 <= r.first_word and r.first_word + r.n_words <= 95 for r in got)
    whole = passages.repeated_passages(frame(spark, [texts[0], texts[0]])).collect()
    assert [(r.doc_id, r.first_word, r.n_words, r.kept_doc_id) for r in whole] == [(1, 0, 80, 0)]


def test_passages_reach_as_far_as_texts_agree(spark):
    shared = words(98, 50)
    tokens = [words(i, 80) for i in range(5)]
    # The first text holds every few words of the passage, each time between others.
    tokens[0] = [w for at in range(46) for w in (*shared[at : at + 5], f"stray{at}")]
    tokens[2][20:20] = shared
    tokens[3] = ["early", *shared[20:25], *tokens[3][:30], *shared, *tokens[3][30:50], *shared, *tokens[3][50:]]
    got = passages.repeated_passages(frame(spark, [" ".join(t) for t in tokens])).collect()
    assert sorted((r.doc_id, r.first_word, r.n_words, r.kept_doc_id) for r in got) == [(3, 36, 50, 2), (3, 106, 50, 2)]
    assert len({r.cluster for r in got}) == 1


def test_passages_agree_with_the_longest_of_several_texts(spark):
    shared = words(97, 90)
    tokens = [words(i, 30) + shared[a:b] + words(i + 20, 30) for i, (a, b) in enumerate([(30, 62), (0, 90), (0, 90)])]
    got = passages.repeated_passages(frame(spark, [" ".join(t) for t in tokens])).collect()
    assert sorted((r.doc_id, r.first_word, r.n_words, r.kept_doc_id) for r in got) == [(1, 60, 32, 0), (2, 30, 90, 0)]


def distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(pattern, 1):
        last, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
    return min(row)


def test_edit_distance_equals_the_table():
    draw = random.Random(3)
    for _ in range(200):
        a, b = ("".join(draw.choice("abc") for _ in range(draw.randrange(1, n))) for n in (9, 20))
        assert contamination.nearest(a, b)[0] == distance(a, b)


def test_benchmark_items_with_edits(spark):
    item, text = " ".join(words(5, 30)), " ".join(words(6, 50))
    edited = item.replace("alpha", "alpho", 2)
    df = frame(spark, [f"{text} {item}, {text}", f"{text}\n{edited.upper()}", text])
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    rows = contamination.find_items(df, benchmark).where(F.size("hits") > 0).orderBy("doc_id").collect()
    assert [(r.doc_id, [h.item_id for h in r.hits]) for r in rows] == [(0, [7]), (1, [7])]
    assert rows[0].text[rows[0].hits[0].start : rows[0].hits[0].end] == item and rows[0].hits[0].distance == 0


def test_benchmark_items_match_whole_words(spark, monkeypatch):
    df = frame(spark, ["start here", "our eyes.", "Art: yes!", "yes"])
    benchmark = spark.createDataFrame([(1, "art"), (2, "Yes."), (3, "here")], "item_id long, text string")
    for size in (contamination.BLOCK_CHARACTERS, 4):  # one block of items, and several
        monkeypatch.setattr(contamination, "BLOCK_CHARACTERS", size)
        rows = contamination.find_items(df, benchmark).where(F.size("hits") > 0).collect()
        assert {r.doc_id: sorted((h.item_id, r.text[h.start : h.end]) for h in r.hits) for r in rows} == {
            0: [(3, "here")], 2: [(1, "Art"), (2, "yes")], 3: [(2, "yes")]}


def test_packing_is_an_exact_round_trip(spark):
    texts = ["ß" * n for n in (1, 40, 63, 64, 65, 500)] + ["a" * 10] * 30
    df = frame(spark, texts)
    rows = packing.pack_documents(df, capacities=(32, 64, 128)).collect()
    parts = {}
    for r in rows:
        assert r.used == sum(p.length + 1 for p in r.pieces) <= r.capacity and r.capacity == min(c for c in (32, 64, 128) if c >= r.used)
        for p in r.pieces:
            parts.setdefault(p.doc_id, []).append((p.start, p.text))
    assert all("".join(t for _, t in sorted(parts[i])) == t for i, t in enumerate(texts))
    assert len({r.sequence_id for r in rows}) == len(rows) and len(parts[902]) == 2


def test_quality_on_held_out_rows(spark):
    texts = [" ".join(words(i, 60)) if i % 2 else "buy now!!! " * (5 + i % 7) for i in range(200)]
    df = frame(spark, texts)
    labels = spark.createDataFrame([(i, i % 2) for i in range(140)] + [(3, None), (None, 1)], "doc_id long, quality int")
    got = {r.doc_id: float(r.score) for r in quality.fit_quality(df, labels).score(df).collect()}
    assert all((got[i] > 0.5) == bool(i % 2) for i in range(140, 200)) and 0 <= got[900] == got[901] <= 1
    assert quality.fit_quality(df, labels.limit(0)).score(df).where("score <> 0.5").count() == 0


def test_components(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 200), (200, 150), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {100: 100, 200: 100, 150: 100}


def test_all_stages_together(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    docs = before = spark.read.parquet(f"{data_dir}/documents.parquet")
    items = [r.text.lower() for r in spark.read.parquet(f"{data_dir}/benchmark.parquet").collect() if r.text]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, data_dir).collect(), before.schema)
        assert 0 < docs.count() <= before.count(), name
        before = docs
    texts = [r.text for r in docs.collect()]
    assert len(set(texts)) == len(texts) and all(re.search(r"\w", t) for t in texts)
    assert not any(item in t.lower() for item in items for t in texts)
    packed = corpus_pipeline.training_sequences(spark, docs, data_dir)
    assert packed.count() > 0 and corpus_pipeline.run(spark, data_dir).columns == packed.columns
