"""Comma-separated id and text lists, as stored in the fact table and the
task parameters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicklens.functions.cleaning import INTEGER_PATTERN, as_col


def raw_items(c: Column | str) -> Column:
    """The non-empty comma items, kept exactly (white space and case)."""
    return F.filter(F.split(as_col(c), ",", -1), lambda x: x != "")


def trimmed_items(c: Column | str) -> Column:
    """Comma items with surrounding white space removed; empty ones dropped."""
    trimmed = F.transform(
        F.split(as_col(c), ",", -1), lambda x: F.regexp_replace(x, r"^\s+|\s+$", "")
    )
    return F.filter(trimmed, lambda x: x != "")


def integer_items(c: Column | str) -> Column:
    """Items that are integers after trimming, as bigint, in order; repeats
    kept.  Stray commas, 'null', '\\N' and other text give no item."""
    kept = F.filter(trimmed_items(c), lambda x: x.rlike(INTEGER_PATTERN) & x.try_cast("bigint").isNotNull())
    return F.transform(kept, lambda x: x.try_cast("bigint"))
