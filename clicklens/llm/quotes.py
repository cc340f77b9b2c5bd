"""Rebuilding conversations from messages that quote each other, with Spark's own functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.llm.storage import stored


def passages(text: Column) -> Column:
    """The lines of a message: quote level, text without quote marks, and a key of its words.

    Each `>` before a line is one level.  The key ignores case, punctuation and spacing.
    """
    def parsed(line: Column) -> Column:
        marks = F.regexp_extract(line, r"^[\s>]*", 0)
        plain = F.substr(line, F.length(marks) + 1)
        words = F.trim(F.regexp_replace(F.lower(plain), r"[^\p{L}\p{N}]+", " "))
        level = F.length(F.regexp_replace(marks, r"[^>]", ""))
        return F.struct(level.alias("level"), F.when(level == 0, line).otherwise(plain).alias("line"),
                        F.when(words != "", F.xxhash64(words)).alias("key"))

    return F.transform(F.split(F.coalesce(text, F.lit("")), "\r?\n"), parsed)


def unquoted(lines: Column) -> Column:
    """The text that a message adds itself, from its parsed lines."""
    text = F.array_join(F.transform(F.filter(lines, lambda x: x["level"] == 0), lambda x: x["line"]), "\n")
    return F.trim(F.regexp_replace(text, r"^\n+|\n+$", ""))


def link_conversations(messages: DataFrame) -> DataFrame:
    """Order messages (thread, message_id, sent, role, text) by what they reply to.

    Every line quoted at the outermost level is looked up among the lines that the thread's
    messages wrote themselves.  The earlier message with the most of them is the parent, and
    of equals the latest.  A line that several messages wrote belongs to the first of them.
    Deeper levels quote the parent's own quotes, so they serve only if the outermost level
    leads nowhere.  A message without a known parent opens a conversation.

    Returns thread, conversation (its first message), depth, message_id, parent_id, role and
    text without quotes; depth, then message_id, is the reply order.  Different messages may share
    a message_id, so message_key, parent_key and conversation_key tell them apart.  Only rows equal
    in every column are merged.  Every row without thread or message_id is a conversation of its
    own.  Null texts become empty.
    """
    content = F.xxhash64("message_id", "sent", F.col("sent").isNull(), "role", F.col("role").isNull(), "text", F.col("text").isNull())
    messages = messages.withColumn("message_id", F.struct(F.col("message_id").alias("id"), content.alias("key")))
    known = F.col("thread").isNotNull() & F.col("message_id.id").isNotNull()
    own = messages.where(known).select("thread", "message_id", "sent", "role", "text").dropDuplicates(["thread", "message_id"])
    lines = own.withColumn("lines", passages(F.col("text")))
    parsed = stored(lines.select("thread", "message_id", "sent", "role", unquoted(F.col("lines")).alias("text"),
                                 F.array_distinct(F.transform(F.filter("lines", lambda x: x["key"].isNotNull()), lambda x: F.struct(x["level"].alias("level"), x["key"].alias("key")))).alias("keys")), "messages")
    each = parsed.select("thread", "message_id", "sent", F.explode("keys").alias("k")).select("thread", "message_id", "sent", "k.*")
    written = each.where("level = 0").groupBy("thread", "key").agg(F.min(F.struct("sent", "message_id")).alias("origin"))
    votes = (each.where("level > 0").join(written, ["thread", "key"]).where(F.col("origin") < F.struct("sent", "message_id"))
             .groupBy("thread", "message_id", "level", "origin").agg(F.count("*").alias("n")))
    parents = votes.groupBy("thread", "message_id").agg(F.max_by("origin.message_id", F.struct(-F.col("level"), "n", "origin")).alias("parent_id"))
    state = stored(parsed.select("thread", "message_id").join(parents, ["thread", "message_id"], "left").select(
        "thread", "message_id", "parent_id", F.coalesce("parent_id", "message_id").alias("top"),
        F.col("parent_id").isNotNull().cast("int").alias("depth"), F.col("parent_id").isNotNull().alias("open")), "replies")
    while state.where("open").head(1):
        above = state.select("thread", F.col("message_id").alias("top"), F.struct("top", "depth", "open").alias("above"))
        further = state.where("open").join(above, ["thread", "top"]).select(
            "thread", "message_id", "parent_id", "above.top", (F.col("depth") + F.col("above.depth")).alias("depth"), "above.open")
        state = stored(state.where("not open").union(further), "replies")
    linked = parsed.drop("keys", "sent").join(state, ["thread", "message_id"]).select(
        "thread", F.col("top").alias("conversation"), "depth", "message_id", "parent_id", "role", "text")
    alone = messages.where(~known).withColumn("lines", passages(F.col("text"))).select(
        "thread", F.col("message_id").alias("conversation"), F.lit(0).alias("depth"), "message_id",
        F.lit(None).cast(messages.schema["message_id"].dataType).alias("parent_id"), "role", unquoted(F.col("lines")).alias("text"))
    return linked.union(alone).select(
        "thread", F.col("conversation.id").alias("conversation"), "depth", F.col("message_id.id").alias("message_id"),
        F.col("parent_id.id").alias("parent_id"), "role", "text", F.col("message_id.key").alias("message_key"),
        F.col("parent_id.key").alias("parent_key"), F.col("conversation.key").alias("conversation_key"))
