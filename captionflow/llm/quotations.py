"""Conversations from messages that quote what they answer.

A reply repeats the message it answers with ``>`` before each line, and that message's own quotes one
level deeper.  Taking one level away gives back the whole text of the answered message, so its hash
finds the original.  Some writers quote only the words of the message they answer, without its quotes;
its own text finds that one.  Equal messages stand in many conversations (greetings, copies); a reply belongs to
the nearest one before it.  A reply that quotes only parts of a message is linked by the hashes of the quoted
passages: each names the nearest earlier message that holds it, and the message named most often is answered.  Following these links leads from each message to the start of its conversation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from captionflow.llm.staging import Workspace, latest_before, text_batches

QUOTE = r"^\s*>"
MARKS = re.compile(r"[>\s]*")


def own_text(text: Column) -> Column:
    """The lines that are not quoted."""
    return F.trim(F.array_join(F.filter(F.split(text, "\n"), lambda line: ~line.rlike(QUOTE)), "\n"))


def quoted_text(text: Column) -> Column:
    """The quoted lines with one level of quoting removed."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(QUOTE))
    return F.array_join(F.transform(lines, lambda line: F.regexp_replace(line, r"^\s*> ?", "")), "\n")


def _level(text: Column) -> Column:
    """How deep the deepest quote is; 0 without quotes."""
    marks = F.transform(F.split(text, "\n"), lambda line: F.length(F.regexp_replace(F.regexp_extract(line, r"^[>\s]*", 0), r"\s", "")))
    return F.array_max(marks)


def _key(text: Column) -> Column:
    """Hash of a text that ignores case, spacing and how quote marks are spaced; null if nothing is left."""
    plain = F.trim(F.regexp_replace(F.regexp_replace(F.lower(text), r"(?m)^[>\s]+", " "), r"\s+", " "))
    depth = F.regexp_replace(text, "[^>]", "")
    return F.when(plain != "", F.sha2(F.concat_ws("\n", plain, F.length(depth).cast("string"), _level(text).cast("string")), 256))


def passages(text: str, level: int) -> list[int]:
    """Hashes of the passages at one quote level, and of each two that follow one another there.

    A passage is a run of lines of one level without an empty line; case, spacing and line breaks don't count.
    """
    found: list[list[str]] = []
    last = None
    for line in text.split("\n"):
        marks = MARKS.match(line)[0]
        words = line[len(marks):].lower().split()
        now = marks.count(">") if words else None
        if now == level:
            if last != level:
                found.append([])
            found[-1] += words
        last = now
    plain = [" ".join(words) for words in found]
    return [xxh3_64_intdigest(key.encode("utf-8", "replace")) >> 1 for key in [*plain, *map("\n".join, zip(plain, plain[1:]))]]


def _answers_to_parts(messages: DataFrame, reached: DataFrame, work: Workspace) -> DataFrame:
    """``message_id`` and ``parent_id`` of messages without a parent that quote passages of an earlier one.

    The parent's conversation must begin before the message, so that no links form a circle.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            rows = [(message, level == 0, key) for message, text in zip(*(c.to_pylist() for c in batch.columns))
                    for level in (0, 1) for key in set(passages(text, level))]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["message_id", "own", "passage"])
    schema = "message_id long, own boolean, passage long"
    open_ends = reached.where("parent_id is null").select("message_id")
    quoting = messages.where(F.col("text").rlike("(?m)" + QUOTE)).join(open_ends, "message_id", "left_semi")
    quoted = work.save(quoting.select("message_id", "text").mapInArrow(split, schema).where("not own"), "quoted")
    if quoted.isEmpty():
        return quoted.select("message_id", F.col("message_id").alias("parent_id"))
    held = work.save(messages.where("text is not null").select("message_id", "text").mapInArrow(split, schema).where("own")
                     .join(quoted.select("passage").distinct(), "passage", "left_semi").select(quoted.columns), "held")
    named = (latest_before(held.union(quoted), "passage", "message_id", F.col("own"), "holder", work)
             .where("not own and holder is not null").groupBy("message_id", "holder").agg(F.count("*").alias("times")))
    begun = reached.select(F.col("message_id").alias("holder"), "root")
    most = Window.partitionBy("message_id").orderBy(F.desc("times"), F.desc("holder"))
    return (named.join(begun, "holder").where("root < message_id").withColumn("place", F.row_number().over(most))
            .where("place = 1").select("message_id", F.col("holder").alias("parent_id")))


def _follow(links: DataFrame, work: Workspace, name: str) -> DataFrame:
    """Follow ``parent_id`` to the start of each conversation: adds ``root`` and ``turn``.

    Each round doubles the distance that a message looks back.  Links must have no circle.
    """
    reached = work.save(links.select("message_id", "parent_id", F.coalesce("parent_id", "message_id").alias("root"),
                                     F.col("parent_id").isNotNull().cast("long").alias("turn"),
                                     F.col("parent_id").isNull().alias("ended")).dropDuplicates(["message_id"]), f"{name}-0")
    step = 0
    while not reached.where("not ended").isEmpty():
        step += 1
        further = reached.select(F.col("message_id").alias("_at"), F.col("root").alias("_root"), F.col("turn").alias("_more"), F.col("ended").alias("_ended"))
        # messages that have reached the start look at themselves, so that a long conversation stays spread
        moved = (reached.withColumn("_at", F.when(F.col("ended"), F.col("message_id")).otherwise(F.col("root"))).join(further, "_at"))
        reached = work.save(moved.select(
            "message_id", "parent_id", F.col("_root").alias("root"),
            F.when(F.col("ended"), F.col("turn")).otherwise(F.col("turn") + F.col("_more")).alias("turn"), F.col("_ended").alias("ended")), f"{name}-{step}")
    return reached


def conversations(messages: DataFrame) -> DataFrame:
    """Link messages (``message_id`` long, ``text``) into conversations.

    Returns ``message_id``, ``parent_id`` (null: it answers none), ``conversation_id`` (the first
    message's id), ``turn`` (answers before it) and ``text`` without quotes.  Sort by conversation and turn to
    read in reply order.  Of equal originals the one with the highest id below the reply's is answered, or
    the smallest id if all come later.  A message that quotes parts of others answers the earlier one that most passages
    lead to, the latest of several.  A quote without an original starts a conversation, and so does
    a null or empty text.
    """
    work = Workspace(messages.sparkSession, "quotations")
    # a message without quotes gets a key of its own, which nothing matches
    reply = F.coalesce(_key(quoted_text(F.col("text"))), F.col("message_id").cast("string"))
    keyed = messages.select("message_id", F.explode(F.array(
        F.struct(_key(F.col("text")).alias("key"), F.lit("whole").alias("kind")),
        F.struct(F.when(_level(F.col("text")) == 1, _key(own_text(F.col("text")))).alias("key"), F.lit("own").alias("kind")),
        F.struct(reply.alias("key"), F.lit("reply").alias("kind")))).alias("_")).select("message_id", "_.*").where("key is not null")
    # stored, since dealing rows in ranges reads them twice
    keyed = work.save(keyed, "keyed")
    near = work.save(latest_before(keyed, "key", "message_id", F.col("kind") != "reply", "earlier", work), "near")
    first = near.where("kind = 'whole'").groupBy("key").agg(F.min("message_id").alias("first"))
    late = near.where("kind = 'reply' and earlier is null").join(first, "key", "left")
    links = (near.where("kind = 'reply' and earlier is not null").select("message_id", F.col("earlier").alias("parent_id"))
             .union(late.select("message_id", F.when(F.col("first") != F.col("message_id"), F.col("first")))))
    # a parent's quotes are less deep than its reply's, or as deep and its id is lower, so these links have no circle
    reached = _follow(links, work, "whole")
    parts = work.save(_answers_to_parts(messages, reached, work), "parts")
    if not parts.isEmpty():
        more = parts.withColumnRenamed("parent_id", "_part")
        reached = _follow(reached.join(more, "message_id", "left").withColumn("parent_id", F.coalesce("parent_id", "_part")), work, "parts-too")
    return (messages.select("message_id", own_text(F.coalesce("text", F.lit(""))).alias("text"))
            .join(reached, "message_id")
            .select("message_id", "parent_id", F.col("root").alias("conversation_id"), "turn", "text"))
