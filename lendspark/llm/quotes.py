"""Conversations from mail-like messages that quote each other.

A line that begins with n signs ">" quotes a message n replies back.  Each
quoted line is normalised and hashed, and joined to the line of an earlier
message between the same two parties; the message that holds most of the
nearest quoted lines is the one replied to.  Following the replies up gives
every message its conversation and its turn, and the quotes are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .scratch import saved

_MARKS = "> \t"


def _lines(text: Column) -> Column:
    """For each line how deep it is quoted, the line itself, and the line without its quote signs."""
    # Expressions inside a transform are evaluated as often as they are written, so each step names its result.
    split = F.transform(F.split(F.coalesce(text, F.lit("")), "\r?\n"), lambda line: F.struct(line.alias("line"), F.ltrim(line, F.lit(_MARKS)).alias("bare")))
    marks = lambda l: l.line.substr(F.lit(1), F.length(l.line) - F.length(l.bare))
    return F.transform(split, lambda l: F.struct(F.length(F.translate(marks(l), " \t", "")).alias("level"), l.line.alias("line"), l.bare.alias("bare")))


def _keys(lines: Column) -> Column:
    return F.transform(lines, lambda l: F.struct(l.level.alias("level"), _key(l.bare).alias("key")))


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " ")))


def replies(messages: DataFrame) -> DataFrame:
    """(id, parent) for messages that quote an earlier one; ``messages`` has (id, pair, lines: levels and keys)."""
    lines = messages.select("id", "pair", F.explode("lines").alias("l")).select("id", "pair", "l.level", "l.key")
    lines = lines.where(F.col("key") != _key(F.lit(""))).repartition("pair", "key").groupBy("pair", "key", "id", "level").count()
    earlier = Window.partitionBy("pair", "key").orderBy("id").rangeBetween(Window.unboundedPreceding, -1)
    own = F.when(F.col("level") == 0, F.col("id"))
    found = lines.withColumn("parent", F.max(own).over(earlier)).where("level > 0 and parent is not null")
    votes = found.groupBy("id", "level", "parent").agg(F.sum("count").alias("votes"))
    return votes.groupBy("id").agg(F.max_by("parent", F.struct(-F.col("level"), "votes", "parent")).alias("parent"))


def roots(links: DataFrame) -> DataFrame:
    """(id, root, turn) for every reply: each round doubles the distance that is followed up."""
    reached = saved(links.select("id", F.col("parent").alias("root"), F.lit(1).alias("turn")), "replies")
    while True:
        above = reached.select(F.col("id").alias("root"), F.col("root").alias("higher"), F.col("turn").alias("more"))
        if not reached.join(above, "root", "left_semi").take(1):
            return reached
        reached = saved(reached.join(above, "root", "left").select(
            "id", F.coalesce("higher", "root").alias("root"), (F.col("turn") + F.coalesce("more", F.lit(0))).alias("turn")), "replies")


def conversations(messages: DataFrame, id_col: str = "message_id", sender_col: str = "sender", recipient_col: str = "recipient",
                  text_col: str = "text") -> DataFrame:
    """(conversation_id, turn, message_id, sender, text) for every message with an id.

    Ids are in order of arrival.  ``turn`` is 0 for the first message, 1 for
    replies to it, and so on; ordered by turn and message_id, a conversation
    reads in order of reply.  ``conversation_id`` is the id of its first message.
    A message that quotes nothing known begins a conversation.  Null texts and
    parties count as empty; of rows that repeat an id, one is taken.
    """
    party = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    lines = F.col("lines")
    quoted = F.filter(lines, lambda l: (l.level > 0) & (l.bare != ""))
    read = messages.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), party(sender_col).alias("sender"), party(recipient_col).alias("recipient"), _lines(F.col(text_col)).alias("lines"))
    read = read.withColumn("nearest", F.coalesce(F.array_min(F.transform(quoted, lambda l: l.level)), F.lit(0)))
    own = F.array_join(F.transform(F.filter(lines, lambda l: l.level == 0), lambda l: l.line), "\n")
    near = _keys(F.filter(lines, lambda l: (l.level == 0) | (l.level == F.col("nearest"))))
    message = [F.col("sender"), F.col("recipient"), F.trim(F.regexp_replace(own, r"\s+$", "")).alias("text"), near.alias("lines"),
               F.exists(lines, lambda l: l.level > F.col("nearest")).alias("deeper")]
    pair = F.xxhash64(F.least("m.sender", "m.recipient"), F.greatest("m.sender", "m.recipient")).alias("pair")

    # Mail that quotes all before it is many times larger than what it says, so only the nearest quotes are looked up at first.
    parsed = saved(read.groupBy("id").agg(F.min(F.struct(*message)).alias("m")).select("id", pair, "m.*"), "messages")
    links = saved(replies(parsed), "links")
    unknown = saved(parsed.where("deeper").join(links, "id", "left_anti").select("id"), "unknown")
    if unknown.take(1):
        rest = read.join(unknown, "id", "left_semi").groupBy("id").agg(F.min(F.struct(*message, _keys(quoted).alias("all"))).alias("m"))
        said = parsed.select("id", "pair", F.filter("lines", lambda l: l.level == 0).alias("lines"))
        links = links.unionAll(replies(said.unionAll(rest.select("id", pair, F.col("m.all")))))
    return parsed.select("id", "sender", "text").join(roots(links), "id", "left").select(
        F.coalesce("root", "id").alias("conversation_id"), F.coalesce("turn", F.lit(0)).alias("turn"), F.col("id").alias("message_id"), "sender", "text")
