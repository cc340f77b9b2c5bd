"""User profiles: unpacking exported records, rewriting them, and merging
the latest export of each user into the user table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions.cleaning import strict_int
from clicklens.functions.records import record_field, set_record_field
from clicklens.schemas import USER_COLUMNS

PROFILE_FIELDS = ["age", "professional", "city", "sex"]


def unpack_records(exports: DataFrame, delimiter: str = "|") -> DataFrame:
    r = F.col("record")
    tags = record_field(r, "tags", delimiter)
    return exports.select(
        "export_id", "user_id", "exported_at",
        strict_int(record_field(r, "age", delimiter)).alias("age"),
        record_field(r, "professional", delimiter).alias("professional"),
        record_field(r, "city", delimiter).alias("city"),
        record_field(r, "sex", delimiter).alias("sex"),
        strict_int(record_field(r, "vip_level", delimiter)).alias("vip_level"),
        F.filter(F.split(tags, ",", -1), lambda x: x != "").alias("tags"),
    )


def update_records(exports: DataFrame, key: str, value: str) -> DataFrame:
    return exports.select("export_id", "record", set_record_field("record", key, value).alias("record_new"))


def latest_profiles(exports: DataFrame) -> DataFrame:
    """Each user's latest export with a record (greatest exported_at, then
    export_id), unpacked.  Re-delivered copies of an export are one row.
    max_by over a struct is an aggregate, so a user with many exports is
    combined on the map side."""
    unpacked = unpack_records(exports.where(F.col("record").isNotNull()))
    latest = unpacked.groupBy("user_id").agg(
        F.max_by(F.struct(*PROFILE_FIELDS), F.struct("exported_at", "export_id")).alias("p")
    )
    return latest.select("user_id", *[F.col("p")[c].alias(c) for c in PROFILE_FIELDS])


def upsert_profiles(users: DataFrame, exports: DataFrame) -> DataFrame:
    """Users updated with their latest export: a non-NULL exported value
    replaces the stored one; exported users not yet known are inserted
    with NULL username and name."""
    latest = latest_profiles(exports).select(
        "user_id", *[F.col(c).alias(f"new_{c}") for c in PROFILE_FIELDS]
    )
    merged = users.join(latest, on="user_id", how="full_outer")
    return merged.select(
        "user_id", "username", "name",
        *[F.coalesce(F.col(f"new_{c}"), F.col(c)).alias(c) for c in PROFILE_FIELDS],
    ).select(*USER_COLUMNS)


def preview(df: DataFrame, n: int, order_by: str) -> DataFrame:
    """The first n rows in a repeatable order."""
    return df.orderBy(F.col(order_by).asc()).limit(n)
