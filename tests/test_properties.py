"""Property tests: the Spark column expressions against plain-Python
statements of the same rules, on generated text (one DataFrame per
property, so Spark runs once per batch of examples)."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clicklens.functions.cleaning import share, strict_long, strict_time
from clicklens.functions.idlists import integer_items
from clicklens.functions.records import record_field, set_record_field

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
PIECE = st.text(alphabet="ab=-|, 0159\t", max_size=12)


def run(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {kind}")
    return [r["r"] for r in df.select("i", expr.alias("r")).orderBy("i").collect()]


def py_long(s):
    if s is None or not re.fullmatch(r"-?[0-9]+", s):
        return None
    v = int(s)
    return v if -(2 ** 63) <= v < 2 ** 63 else None


def py_time(s):
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def py_field(record, key):
    if record is None:
        return None
    for piece in record.split("|"):
        m = re.fullmatch(re.escape(key) + r"=([^=]+)=*", piece)
        if m:
            return m.group(1)
    return None


def py_set_field(record, key, value):
    if record is None:
        return None
    pieces = record.split("|")
    while pieces and pieces[-1] == "":
        pieces.pop()
    for i, p in enumerate(pieces):
        if p.split("=", 1)[0] == key:
            pieces[i] = f"{key}={value}"
            break
    return "|".join(pieces)


def py_items(s):
    if s is None:
        return None
    out = []
    for item in s.split(","):
        v = py_long(item.strip(" \t\n\r\x0b\f"))
        if v is not None:
            out.append(v)
    return out


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.from_regex(r"-?[0-9]{1,21}", fullmatch=True), PIECE), min_size=1, max_size=40))
def test_strict_long(spark, values):
    assert run(spark, values, strict_long("v")) == [py_long(v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(
    st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2100, 1, 1)).map(
        lambda d: d.strftime("%Y-%m-%d %H:%M:%S")),
    st.from_regex(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", fullmatch=True),
    PIECE), min_size=1, max_size=40))
def test_strict_time(spark, values):
    assert run(spark, values, strict_time("v")) == [py_time(v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.lists(st.sampled_from(["a=1", "a=", "a=2=", "a=3=4", "b=5", "", "a", "=1"]),
                                               max_size=6).map("|".join)), min_size=1, max_size=40))
def test_record_field_and_update(spark, values):
    assert run(spark, values, record_field("v", "a")) == [py_field(v, "a") for v in values]
    assert run(spark, values, set_record_field("v", "a", "9")) == [py_set_field(v, "a", "9") for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.lists(st.sampled_from(["5", " 7", "x", "", "null", "-3", " 12 ", "1e3"]),
                                               max_size=6).map(",".join)), min_size=1, max_size=40))
def test_integer_items(spark, values):
    assert run(spark, values, integer_items("v")) == [py_items(v) for v in values]


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 10 ** 9), st.integers(0, 10 ** 9)), min_size=1, max_size=40))
def test_share_is_exact_half_up(spark, pairs):
    df = spark.createDataFrame([(i, n, d) for i, (n, d) in enumerate(pairs)], "i int, n long, d long")
    got = [r["r"] for r in df.select("i", share("n", "d").alias("r")).orderBy("i").collect()]
    want = [None if d == 0 else ((2 * n * 10000 + d) // (2 * d)) / 10000 for n, d in pairs]
    assert got == want
