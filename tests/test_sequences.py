"""Frequent page sequences against a plain search, on made-up sessions and on the small tables."""

import itertools
import pathlib
import random

import pytest

from clicklens.operators import sequences
from clicklens.plans import history
from tests.fixtures import D20, action, actions_df


def follows(session, pages):
    rest = iter(session)
    return all(p in rest for p in pages)


def plain_search(sessions, least_share):
    """Every frequent sequence, by trying each known one with each further page."""
    found, level = {}, [()]
    while level:
        grown = {}
        for pages in level:
            for page in set(itertools.chain(*sessions)):
                n = sum(follows(s, (*pages, page)) for s in sessions)
                if n / len(sessions) >= least_share:
                    grown[(*pages, page)] = n
        found |= grown
        level = list(grown)
    return {pages: n for pages, n in found.items() if len(pages) > 1}


def found_in(spark, sessions, least_share, per_second=1, **options):
    """The operator's answer; `per_second` rows share a time, so those must be sorted already."""
    rows = [action(D20, 1, f"s{i}", page, f"2018-09-20 {at // 3600:02}:{at // 60 % 60:02}:{at % 60:02}")
            for i, s in enumerate(sessions) for k, page in enumerate(s) for at in [k // per_second]]
    random.Random(1).shuffle(rows)
    got = sequences.frequent_sequences(actions_df(spark, rows), least_share, **options).collect()
    assert all(r["share"] == r["sessions"] / len(sessions) for r in got)
    assert len({tuple(r["pages"]) for r in got}) == len(got)
    return {tuple(r["pages"]): r["sessions"] for r in got}


# With long_session=4, the longer sessions of a test are spread over tasks; with 0, all are.
@pytest.mark.parametrize("long_session", [10_000, 4, 0])
def test_sequences_equal_a_plain_search(spark, long_session):
    rng = random.Random(7)
    sessions = [[rng.choice((1, 1, 2, 3, 4)) for _ in range(rng.randint(1, 7))] for _ in range(40)]
    assert found_in(spark, sessions, 0.2, long_session=long_session) == plain_search(sessions, 0.2)


@pytest.mark.parametrize("long_session", [10_000, 0])
def test_repeated_rows_count_one_by_one(spark, long_session):
    sessions = [[1, 1, 1, 2], [1, 1, 2, 2], [2, 2, 2, 2]]
    assert found_in(spark, sessions, 0.6, per_second=4, long_session=long_session) == plain_search(sessions, 0.6)


def test_sessions_are_stored_once(spark, scratch, monkeypatch):
    """No length of sequence stores or shuffles rows for each session again."""
    monkeypatch.setattr(sequences, "new_run_dir", lambda spark, purpose: f"{scratch}/{purpose}")
    found_in(spark, [[1, 2, 3]] * 50, 0.5)
    sizes = [spark.read.parquet(str(folder)).count() for folder in pathlib.Path(scratch, "page-sequences").iterdir()]
    assert sorted(n for n in sizes if n >= 50) == [50]


@pytest.mark.parametrize("long_session", [10_000, 100])
def test_long_sessions_span_blocks(spark, long_session):
    """A page may come again only hundreds of rows later."""
    filler = [None] * 700
    sessions = [[1, *filler[:600], 2, 3, *filler, 1], [1, 2, *filler, 3, 1], [3], [2]]
    # Every filler row has a page of its own, so none of them is frequent.
    rows = [action(D20, 1, f"s{i}", page or 1000 * (i + 1) + 10000 * k, f"2018-09-20 {k // 3600:02}:{k // 60 % 60:02}:{k % 60:02}")
            for i, s in enumerate(sessions) for k, page in enumerate(s)]
    got = {tuple(r["pages"]): r["sessions"] for r in sequences.frequent_sequences(actions_df(spark, rows), 0.5, long_session).collect()}
    assert got == plain_search([[p for p in s if p] for s in sessions], 0.5)
    assert (1, 2, 3, 1) in got


def test_no_usable_rows(spark):
    rows = [action(D20, 1, None, 1, "2018-09-20 09:00:00"), action(D20, 1, "s", None, "2018-09-20 09:00:00"),
            action(D20, 1, "s", 1, "2018-09-31 09:00:00")]
    assert sequences.frequent_sequences(actions_df(spark, rows), 0.02).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_whole_table(spark, data_root, folder):
    found = {tuple(r["pages"]): r["sessions"] for r in history.frequent_page_sequences(spark, f"{data_root}/{folder}").collect()}
    rows = spark.read.parquet(f"{data_root}/{folder}/visit_actions.parquet").where(
        "session_id is not null and page_id is not null and try_cast(action_time as timestamp_ntz) is not null"
        r" and action_time rlike '^\\d{4}-\\d\\d-\\d\\d \\d\\d:\\d\\d:\\d\\d$'").collect()
    sessions = {}
    for r in sorted(rows, key=lambda r: (r["action_time"], r["page_id"])):
        sessions.setdefault(r["session_id"], []).append(r["page_id"])
    assert found == plain_search(list(sessions.values()), 0.02)
