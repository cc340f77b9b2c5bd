"""Small hand-built tables.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from clicklens.schemas import ACTION_LOG_LINES, USER_PROFILES, VISIT_ACTIONS


def action(day, user, session, page, time, keyword=None, click_cat=None, click_prod=None,
           order_cats=None, order_prods=None, pay_cats=None, pay_prods=None, city=1):
    return (day, user, session, page, time, keyword, click_cat, click_prod, order_cats, order_prods,
            pay_cats, pay_prods, city)


D20 = dt.date(2018, 9, 20)
D21 = dt.date(2018, 9, 21)

# Four sessions: out-of-order and tied times, a carried-over click
# category, stray commas, a zero-length session and an unknown user whose
# session crosses midnight.
SESSION_ROWS = [
    action(D20, 1, "s1", 1, "2018-09-20 09:00:03", None, 5, 50),
    action(D20, 1, "s1", 0, "2018-09-20 09:00:00", "雨伞", 5, None),
    action(D20, 1, "s1", 2, "2018-09-20 09:00:03", None, 5, None, "5,7", "50"),
    action(D20, 2, "s2", 1, "2018-09-20 10:00:00", None, 7, 70),
    action(D20, 2, "s2", 3, "2018-09-20 10:00:30", None, 7, None, None, None, ",7,", "70"),
    action(D20, 3, "s3", 0, "2018-09-20 11:00:00", "lamp"),
    action(D20, 9, "s4", 1, "2018-09-20 23:59:30", None, 5, 51),
    action(D21, 9, "s4", 1, "2018-09-21 00:00:30", None, 5, 52),
]

USERS = [
    (1, "u1", "One", 30, "teacher", "Halvik", "female"),
    (2, "u2", "Two", 41, "chef", "Rundle", "male"),
    (3, "u3", "Three", None, "teacher", "Halvik", "Female"),
]


def actions_df(spark, rows=None):
    return spark.createDataFrame(rows if rows is not None else SESSION_ROWS, VISIT_ACTIONS)


def users_df(spark, rows=None):
    return spark.createDataFrame(rows if rows is not None else USERS, USER_PROFILES)


def lines_df(spark, rows):
    return spark.createDataFrame(rows, ACTION_LOG_LINES)


def log_line(the_date="2018-09-20", user="1", session="s1", page="1", time="2018-09-20 09:00:00",
             keyword="null", click_cat="null", click_prod="null", order_cats="null", order_prods="null",
             pay_cats="null", pay_prods="null", city="1", level="[INFO]"):
    fields = ["2018-09-20 09:00:00,123", "[main]", "[shop.Recorder]", level, the_date, user, session,
              page, time, keyword, click_cat, click_prod, order_cats, order_prods, pay_cats, pay_prods, city]
    return "\t".join(fields)


def write_tables(spark, folder, **tables):
    """Write DataFrames as <folder>/<name>.parquet, the layout jobs read."""
    for name, df in tables.items():
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
