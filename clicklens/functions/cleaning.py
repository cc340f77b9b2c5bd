"""Cleaning and strict parsing of the text fields that arrive in the logs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that stand for a missing field: the producer writes Java's
# null as the word, and some loads carry Hive's escape or an empty field.
NULL_TOKENS = ("null", "\\N", "")

# The patterns end in \z: $ would also accept a line break after the value.
INTEGER_PATTERN = r"^-?[0-9]+\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Exact zero-padded wall-clock time; the calendar check is left to the cast
# to TIMESTAMP_NTZ, which rejects dates such as 30 February.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

# Text layouts of wall-clock times, each cut from the canonical text
# yyyy-MM-dd HH:mm:ss as (characters kept, characters translated, their
# replacements): canonical time, and day, hour and minute keys.
TIME_LAYOUT = (19, "", "")  # yyyy-MM-dd HH:mm:ss
DAY_KEY_LAYOUT = (10, "-", "")  # yyyyMMdd
HOUR_KEY_LAYOUT = (13, " ", "_")  # yyyy-MM-dd_HH
MINUTE_KEY_LAYOUT = (16, "- :", "")  # yyyyMMddHHmm


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """NULL when the text is NULL or one of the missing-field tokens."""
    c = as_col(c)
    return F.when(~c.isin(*NULL_TOKENS), c)


def whole_json(text: Column | str) -> Column:
    """The JSON value that makes up the whole text as a VARIANT, else NULL.

    The parser stops after one value.  So the text is parsed as the only item of an array and
    as the only value of an object: whatever follows the value breaks one of the two, also a
    closing bracket."""
    text = as_col(text)
    array = F.call_function("try_parse_json", F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.call_function("try_parse_json", F.concat(F.lit('{"value":'), text, F.lit("}")))
    return F.when(in_object.isNotNull(), F.call_function("try_variant_get", array, F.lit("$[0]"), F.lit("variant")))


def strict_long(c: Column | str) -> Column:
    """A 64-bit integer when the text is an optional minus sign and digits."""
    c = as_col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def strict_int(c: Column | str) -> Column:
    """A 32-bit integer when the text is an optional minus sign and digits."""
    c = as_col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def strict_date(c: Column | str) -> Column:
    """A date when the text is a real, zero-padded yyyy-MM-dd date."""
    c = as_col(c)
    return F.when(c.rlike(DATE_PATTERN), F.call_function("try_to_date", c, F.lit("yyyy-MM-dd")))


def strict_time(c: Column | str) -> Column:
    """A TIMESTAMP_NTZ when the text is an exact zero-padded
    yyyy-MM-dd HH:mm:ss naming a real date and time, else NULL.

    The pattern fixes the layout and the cast checks the calendar.  A cast
    to TIMESTAMP_NTZ uses no time zone, so a wall-clock time in a
    daylight-saving gap of the session zone is kept as written.  The text is
    referenced twice only: a caller's expression for it (a field of a split
    line, say) is not repeated once per date part.
    """
    c = as_col(c)
    return F.when(c.rlike(TIME_PATTERN), c.try_cast("timestamp_ntz"))


def time_text(ts: Column | str, layout: str) -> Column:
    """A TIMESTAMP_NTZ (or its canonical text) written in one of the layouts
    above, NULL for NULL.

    A TIMESTAMP_NTZ becomes text without a time zone; date_format would
    pass through the session zone and move a wall-clock time that falls in
    a daylight-saving gap.  The time is referenced once, so an expression
    passed in is evaluated once per row."""
    keep, chars, into = layout
    text = F.substring(as_col(ts).cast("string"), 1, keep)
    return F.translate(text, chars, into) if chars else text


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from start to end of two wall-clock times.  Subtracting
    TIMESTAMP_NTZ values needs no time zone; timestampdiff would convert
    both through the session zone and lose an hour across a gap."""
    return (as_col(end) - as_col(start)).cast("interval second").cast("bigint")


def hour_key(ts: Column | str) -> Column:
    """'yyyy-MM-dd_HH' of a wall-clock time."""
    return time_text(ts, HOUR_KEY_LAYOUT)


def share(n: str, d: str, scale: int = 4) -> Column:
    """Column n / column d rounded half-up to `scale` decimals, computed
    exactly in integer arithmetic; NULL when d is 0."""
    unit = 10 ** scale
    return F.expr(
        f"cast((2 * cast(`{n}` as bigint) * {unit} + `{d}`) div (2 * nullif(`{d}`, 0)) as double) / {unit}"
    )
