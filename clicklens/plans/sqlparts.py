"""DuckDB SQL fragments that state, independently of the Spark code, what
the jobs return.  The job modules compose them into one check query per
job; tests run those queries with DuckDB over the same Parquet files."""

from __future__ import annotations


def clean(x: str) -> str:
    """NULL for NULL, 'null', '\\N' and ''."""
    return f"(CASE WHEN {x} NOT IN ('null', '\\N', '') THEN {x} END)"


def keyword(x: str) -> str:
    """A keyword in lower case without surrounding white space."""
    return f"lower(regexp_replace({clean(x)}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g'))"


def int64(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '-?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END)"


def int32(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '-?[0-9]+') THEN TRY_CAST({x} AS INTEGER) END)"


def day(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END)")


def ts(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, "
            f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') "
            f"THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') END)")


def hour(x: str) -> str:
    return f"strftime({x}, '%Y-%m-%d_%H')"


def share(n: str, d: str) -> str:
    return f"(CAST((2 * CAST({n} AS BIGINT) * 10000 + {d}) // (2 * nullif({d}, 0)) AS DOUBLE) / 10000)"


def raw_items(x: str) -> str:
    return f"list_filter(string_split({x}, ','), lambda e: e <> '')"


def int_items(x: str) -> str:
    trimmed = f"list_transform(string_split({x}, ','), lambda e: regexp_replace(e, '^\\s+|\\s+$', '', 'g'))"
    return (f"list_transform(list_filter({trimmed}, lambda e: regexp_full_match(e, '-?[0-9]+') "
            f"AND TRY_CAST(e AS BIGINT) IS NOT NULL), lambda e: CAST(e AS BIGINT))")


def strip_cr(x: str) -> str:
    return f"(CASE WHEN suffix({x}, chr(13)) THEN left({x}, length({x}) - 1) ELSE {x} END)"


LOG_FIELD_TYPES = [
    ("log_date", "s"), ("log_thread", "s"), ("log_class", "s"), ("log_info", "s"),
    ("the_date", "d"), ("user_id", "i"), ("session_id", "s"), ("page_id", "i"),
    ("action_time", "s"), ("search_keyword", "s"), ("click_category_id", "i"),
    ("click_product_id", "i"), ("order_category_ids", "s"), ("order_product_ids", "s"),
    ("pay_category_ids", "s"), ("pay_product_ids", "s"), ("city_id", "i"),
]


def log_fields(parts: str = "parts") -> str:
    """Select list of the 17 typed fields from a list of tab parts."""
    out = []
    for i, (name, kind) in enumerate(LOG_FIELD_TYPES, start=1):
        raw = clean(f"{parts}[{i}]")
        value = {"s": raw, "i": int64(raw), "d": day(raw)}[kind]
        out.append(f"{value} AS {name}")
    return ", ".join(out)


def parsed_lines(where: str = "TRUE") -> str:
    """Subquery of parsed lines (line key plus 17 fields)."""
    return (
        f"(SELECT log_dir, file_name, line_no, {log_fields()} FROM "
        f"(SELECT *, string_split({strip_cr('line')}, chr(9)) AS parts FROM action_log_lines "
        f"WHERE {where}) l)"
    )


def task_text(key: str) -> str:
    return (f"(CASE WHEN json_valid(task_param) AND json_type(task_param) = 'OBJECT' "
            f"THEN nullif(json_extract_string(task_param, '$.{key}'), '') END)")


ACTION_COLS = ("the_date, user_id, session_id, page_id, action_time, search_keyword, "
               "click_category_id, click_product_id, order_category_ids, order_product_ids, "
               "pay_category_ids, pay_product_ids, city_id")
