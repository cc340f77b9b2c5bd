"""Packed records: pipe-separated key=value pairs from an older export.

A key's value is taken from the first piece of the form key '=' value, where
the value has at least one character, none of them '=', optionally followed
by trailing '=' characters.  Pieces such as 'k=' or 'k=a=b' are skipped.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicklens.functions.cleaning import as_col


def record_field(record: Column | str, key: str, delimiter: str = "|") -> Column:
    """The value of `key` in a packed record, or NULL."""
    pattern = "^" + re.escape(key) + r"=([^=]+)=*\z"
    pieces = F.split(as_col(record), re.escape(delimiter), -1)
    matching = F.filter(pieces, lambda p: p.rlike(pattern))
    first = F.get(matching, 0)
    return F.regexp_extract(first, pattern, 1)


def set_record_field(record: Column | str, key: str, value: str, delimiter: str = "|") -> Column:
    """Replace the first piece named `key` with key=value; never add one.
    Trailing empty pieces are dropped and pieces are joined with a pipe.
    A piece's name is its text before the first '=' (all of it without one)."""
    record = as_col(record)
    pieces = F.split(record, re.escape(delimiter), -1)
    # Drop trailing empty pieces: keep up to the last non-empty one.
    last = F.array_max(
        F.transform(pieces, lambda p, i: F.when(p != "", i + 1).otherwise(F.lit(0)))
    )
    kept = F.filter(pieces, lambda p, i: i < last)
    names = F.transform(kept, lambda p: F.substring_index(p, "=", 1))
    position = F.array_position(names, F.lit(key))
    replaced = F.transform(
        kept,
        lambda p, i: F.when((i + 1) == position, F.lit(f"{key}={value}")).otherwise(p),
    )
    return F.when(record.isNotNull(), F.array_join(replaced, "|"))
