"""Rearranged texts against a plain version over whole strings; all texts are made up."""

import hashlib
import re

from clicklens.llm import infilling

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
TEXTS = [None, "", " ", "one", " \n two\twords ", "holds <S> itself", "a < S> b <P", "é ü wide space \U0001f600", "x\n\n" * 6000,
         *(f"some words number {i}\nand  more of them " * (i % 5 + 1) for i in range(60))]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_version(number, text, seed=42, rate=50, spm_rate=80):
    text = text or ""
    units = UNIT.findall(text)
    digest = sha(f"{seed}:{'' if number is None else number}")
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    first, second = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return number, len(units), "plain", None, None, text, sha(text), sha(text)
    prefix, middle, suffix = ("".join(p) for p in (units[:first], units[first:second], units[second:]))
    form = "spm" if h[3] % 100 < spm_rate else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return number, len(units), form, len(prefix), len(middle), output, sha(output), sha(text)


def ordered(rows):
    return sorted(map(tuple, rows), key=str)


def test_texts_equal_the_plain_version(spark):
    rows = [*enumerate(TEXTS), (None, "text without an id"), (7, TEXTS[7]), (7, TEXTS[7])]
    df = spark.createDataFrame([(i, t, "kept", 1) for i, t in rows], "doc_id long, text string, form string, row int").repartition(4)
    for options in ({}, {"seed": 7, "rate": 100, "spm_rate": 0}, {"rate": 100, "spm_rate": 100}):
        got = infilling.fill_in_middle(df, **options).collect()
        assert ordered(got) == ordered(plain_version(i, t, **options) for i, t in rows)
    digests = infilling.fill_in_middle(df, keep_text=False).collect()
    assert ordered(digests) == ordered((*r[:5], None, *r[6:]) for r in (plain_version(i, t) for i, t in rows))


def test_no_rows_and_text_ids(spark):
    df = spark.createDataFrame([("a", "one two three")], "name string, body string")
    assert infilling.fill_in_middle(df.limit(0), number="name", text="body").count() == 0
    assert ordered(infilling.fill_in_middle(df, "name", "body", rate=100).collect()) == [plain_version("a", "one two three", rate=100)]


def test_query_covers_every_document(spark, data_root):
    for folder in ("sf0.001", "odd"):
        documents = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").collect()
        got = infilling.infilled_documents(spark, f"{data_root}/{folder}").collect()
        assert ordered(got) == ordered((*r[:5], *r[6:]) for r in (plain_version(d.doc_id, d.text) for d in documents))
