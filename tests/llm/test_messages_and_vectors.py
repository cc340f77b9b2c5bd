"""Surrogates, quoted messages, token files and vector search, on data made up for the tests."""

import re

import numpy as np
from pyspark.sql import functions as F

from clicklens.llm import quotes, surrogates, token_counts, top_products


def test_surrogates_keep_form_and_identity(spark):
    # All addresses, numbers, names and passwords here are invented.
    texts = ["Mail a.bee@mail.example.com or A.Bee@mail.example.com, call +1 (212) 555-0187 or 212-555-0187.",
             "Mr. John Smith met Mrs Smith; card 4111 1111 1111 1111, not 4111 1111 1111 1112.",
             "password=hunter22secret from 10.20.30.40", "nothing here, 12 apples", None, ""]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, n_replaced string")
    got = {r.doc_id: r for r in surrogates.replace_entities(df, "key").collect()}
    mails = re.findall(r"\S+@\S+?(?=[, ])", got[0].text)
    assert len(set(mails)) == 1 and mails[0].endswith(".com") and "bee" not in mails[0]
    phones = re.findall(r"\(?\d{3}\)?[ -]\d{3}-\d{4}", got[0].text)
    assert len({re.sub(r"\D", "", p) for p in phones}) == 1 and "+1 (" in got[0].text and "5550187" not in re.sub(r"\D", "", got[0].text)
    card = re.search(r"card ([\d ]{19})", got[1].text)[1].replace(" ", "")
    assert sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(card[::-1])) % 10 == 0 and card[0] == "4"
    assert "4111 1111 1111 1112" in got[1].text and got[1].text.startswith("Mr. ") and "Smith" not in got[1].text
    assert "hunter22secret" not in got[2].text and "10.20.30.40" not in got[2].text
    assert [got[i].text for i in (3, 4, 5)] == texts[3:] and got[3].n_replaced == 0
    again = {r.doc_id: r.text for r in surrogates.replace_entities(df, "key").collect()}
    assert again == {i: r.text for i, r in got.items()}


def test_phones_in_pairs_and_later_mentions_of_names(spark):
    # All numbers and names here are invented.
    texts = ["Tel. 01 23 45 67 89 ou +33 1 23 45 67 89, móvil 612 34 56 78.", "Dr Anna Schmidt came. Schmidt's talk was long, said Anna Schmidt; Schmidtke left.",
             "Rows 10 20 30 40 50 and 612 34 56 78 90 12."]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: r for r in surrogates.replace_entities(df, "key").collect()}
    first, second, third = re.fullmatch(r"Tel\. 0([\d ]{13}) ou \+33 ([\d ]{13}), móvil ([\d ]{12})\.", got[0].text).groups()
    assert first == second != "1 23 45 67 89" and third != "612 34 56 78" and got[0].n_replaced == 3
    one, two = re.match(r"Dr (\w+) (\w+) came", got[1].text).groups()
    assert got[1].text == f"Dr {one} {two} came. {two}'s talk was long, said {one} {two}; Schmidtke left."
    assert "Schmidt" != two and got[1].n_replaced == 4 and got[2].text == texts[2]


def test_initials_apostrophes_and_very_long_texts(spark):
    # All names and addresses here are invented; the long texts are built to strain the patterns.
    texts = ["Ask Mr J. Smith or Mr. O’Brien today.", "a@" + "b." * 30000 + "b", "Mr Ab" + "'bb" * 30000, "b." * 3000 + "c@d.org"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: r.text for r in surrogates.replace_entities(df, "key").collect()}
    assert re.fullmatch(r"Ask Mr [A-Z]\. [A-Z][a-z]+ or Mr\. [A-Z][a-z]+ today\.", got[0]) and "Smith" not in got[0] and "Brien" not in got[0]
    assert got[1] == texts[1] and "c@d" not in got[3]


def test_short_names_never_collide(spark, monkeypatch):
    monkeypatch.setattr(surrogates, "LATIN", (["ba", "bo"], ("n", "na")))
    names = spark.createDataFrame([("name", f"mr a{chr(97 + i % 26)}{chr(97 + i // 26)}") for i in range(60)], "kind string, known string")
    drawn = [r.surrogate for r in surrogates.distinct_surrogates(names, "key").collect()]
    assert len(set(drawn)) == 60


def test_different_messages_may_share_an_id(spark):
    # An invented conversation with a repeated number.
    rows = [("t", 1, 1, "user", None), ("t", 1, 1, "user", "Where is it?"), ("t", 1, 1, "user", "Where is it?"), ("t", 1, 1, "user", "Hello"),
            ("t", 2, 2, "assistant", "> Where is it?\nHere.")]
    df = spark.createDataFrame(rows, "thread string, message_id int, sent int, role string, text string")
    got = {r.text: r for r in quotes.link_conversations(df).collect()}
    assert set(got) == {"", "Where is it?", "Hello", "Here."} and quotes.link_conversations(df).count() == 4
    assert got["Here."].parent_key == got["Here."].conversation_key == got["Where is it?"].message_key != got["Hello"].message_key


def test_quotes_lead_to_their_messages(spark):
    # An invented conversation; message 4 quotes 1, and 3 nests two levels.
    rows = [("t", 1, 1, "user", "How long does\nthe trip take?"), ("t", 2, 2, "assistant", "> the trip take?\nTwo hours."),
            ("t", 3, 3, "user", ">> the trip take?\n> Two  HOURS\n\nThanks!"), ("t", 4, 4, "user", "> How long does\nI wonder too."),
            ("u", 1, 1, "user", "> Two hours.\nUnrelated"), ("u", 2, 2, None, None),
            (None, 1, 1, "user", "> Lost\nfirst"), (None, 1, 1, "user", "second"), ("u", None, 3, "user", "third")]
    df = spark.createDataFrame(rows, "thread string, message_id int, sent int, role string, text string")
    linked = quotes.link_conversations(df).collect()
    assert sorted(r.text for r in linked if r.thread is None or r.message_id is None) == ["first", "second", "third"]
    got = {(r.thread, r.message_id): (r.conversation, r.depth, r.parent_id, r.text) for r in linked if r.thread and r.message_id}
    assert got == {("t", 1): (1, 0, None, rows[0][4]), ("t", 2): (1, 1, 1, "Two hours."), ("t", 3): (1, 2, 2, "Thanks!"),
                   ("t", 4): (1, 1, 1, "I wonder too."), ("u", 1): (1, 0, None, "Unrelated"), ("u", 2): (2, 0, None, "")}


def test_token_files_across_blocks(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_counts, "BLOCK_TOKENS", 4)
    lengths = [3, 0, 9, 1, 17, 2]
    data = b"".join(np.array([5] * n + [0], "<u2").tobytes() for n in lengths) + np.array([8, 8], "<u2").tobytes()
    with open(f"{scratch}/one.bin", "wb") as file:
        file.write(data)
    open(f"{scratch}/empty.bin", "wb").close()
    got = token_counts.count_tokens(spark, scratch, end_id=0).orderBy("document").collect()
    assert [r.n_tokens for r in got] == [*lengths, 2] and [r.document for r in got] == list(range(7))


def test_token_files_are_never_loaded_whole(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_counts, "BLOCK_TOKENS", 1000)
    with open(f"{scratch}/one file.bin", "wb") as file:
        file.write(np.array(([5] * 9 + [0]) * 800, "<u2").tobytes())
    spark.conf.set("spark.sql.sources.binaryFile.maxLength", 100)
    try:
        got = token_counts.count_tokens(spark, scratch, end_id=0).collect()
    finally:
        spark.conf.unset("spark.sql.sources.binaryFile.maxLength")
    assert len(got) == 800 and {r.n_tokens for r in got} == {9}


def test_top_products_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    x = draw.integers(-5, 6, (300, 6))
    x[50:90] = x[50]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000, None), (1001, [1, None, 2, 3, 4, 5]), (1002, [1, 2]), (None, [1] * 6)]
    df = spark.createDataFrame(rows, "vec_id long, x array<long>")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_products.largest_products(df, F.col("vec_id") % 50 == 0, 7).collect()}
    for q in range(0, 300, 50):
        scores = x @ x[q]
        best = sorted((i for i in range(300) if i != q), key=lambda i: (-scores[i], i))[:7]
        assert [got[q, n + 1] for n in range(7)] == [(i, scores[i]) for i in best]
    assert top_products.largest_products(df.limit(0), F.lit(True)).count() == 0
