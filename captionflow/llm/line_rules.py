"""Quality rules for documents: measures of each text, and lines that many documents share.

A document fails the base rules when it is short or repeats itself.  Lines that stand in many
documents of one host (menus, licences, notices) are boilerplate: they are removed, and a document
with too few words left is rejected as depleted.

Copies of a document share all their lines, which does not make those lines boilerplate.  So a line
is counted by the different contents it occurs with: equal texts count once, and so do all documents that have
no whole line of their own beside frequent lines of their host.  Copies with changed words are among
these; removing them is the task of deduplication.

All steps are built-in column functions.  Results per document: a null or empty text has no words
and fails the base rules; a null host is a host of its own; repeated rows give repeated results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from captionflow.llm.staging import Workspace

SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rules:
    """Limits of the rules."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 20


def _words(text: Column) -> Column:
    """Words between ASCII white space; splitting at one plain character is Java's fast way."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\t-\r]", " "), " "), "")


def _tidy(line: Column) -> Column:
    """A line in lower case with single spaces between its words."""
    return F.lower(F.trim(F.regexp_replace(line, r"[ \t-\r]{2,}|[\t-\r]", " ")))


def _window_keys(words: Column) -> Column:
    """Each window of three words: a hash of the words, and its place."""
    def key(word: Column, at: Column) -> Column:
        return F.struct(F.xxhash64(word, F.get(words, at + 1), F.get(words, at + 2)).alias("hash"), at.alias("at"))
    return F.slice(F.transform(words, key), F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))


def _equal_to_next(keys: Column) -> Column:
    """Indexes into the sorted ``keys`` of windows with the same words as the one after them."""
    return F.array_remove(F.transform(keys, lambda key, at: F.when(
        key["hash"] == F.get(keys, at + 1)["hash"], at).otherwise(-1)), -1)


def _repeated_places(keys: Column, equal: Column) -> Column:
    """Places, in order, of the windows whose words occur at least twice."""
    both = F.flatten(F.transform(equal, lambda at: F.array(F.get(keys, at)["at"], F.get(keys, at + 1)["at"])))
    return F.sort_array(F.array_distinct(both))


def _covered(places: Column) -> Column:
    """Words that lie in at least one of the three-word windows at ``places``."""
    steps = F.transform(places, lambda p, at: F.least(F.lit(3), F.coalesce(F.get(places, at + 1) - p, F.lit(3))))
    return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)


def measure(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Add the base measures of ``text`` and ``base_failed``; no shuffle."""
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    symbols = F.regexp_replace("text", f"[^{SYMBOLS}]+", "")
    return (docs.withColumn("text", F.coalesce("text", F.lit("")))
            .withColumn("_words", _words(F.col("text")))
            .withColumn("_lines", lines)
            .withColumn("_keys", F.sort_array(_window_keys(F.col("_words"))))
            .withColumn("_equal", _equal_to_next(F.col("_keys")))
            .withColumn("_places", _repeated_places(F.col("_keys"), F.col("_equal")))
            .withColumn("n_words", F.size("_words").cast("long"))
            .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
            .withColumn("n_symbols", F.length(symbols).cast("long"))
            .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
            .withColumn("n_repeat_words", _covered(F.col("_places")))
            .withColumn("base_failed", (F.col("n_words") < rules.min_words)
                        | (100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")))
            .drop("_words", "_lines", "_keys", "_equal", "_places"))


def _frequent(lines: DataFrame, rules: Rules) -> DataFrame:
    """Lines (``source``, ``line``) that occur in more rows than the limit."""
    return (lines.groupBy("source", "line").agg(F.count("*").alias("_documents"))
            .where(F.col("_documents") > rules.max_line_documents).select("source", "line"))


def _own_content(docs: DataFrame, shared: DataFrame, frequent: DataFrame, rules: Rules, work: Workspace) -> DataFrame:
    """Documents made up mostly of frequent lines that have whole lines of their own: ``doc_id`` and a
    hash of these ``own`` lines.

    A copy with a changed word has a new line too, but most words of that line still stand together in
    other documents.  So a line is a document's own only if none of its windows of three words is known.
    """
    def windows(line: Column) -> Column:
        words = F.split(line, " ")
        return F.array_distinct(F.transform(words, lambda word, at: F.xxhash64(word, F.get(words, at + 1), F.get(words, at + 2))))

    mostly = shared.where(2 * F.col("_shared") > F.col("_total"))
    known = (shared.groupBy("source", "line").agg(F.first("_tidy").alias("_tidy"))
             .select("source", F.explode(windows(F.col("_tidy"))).alias("window")))
    ids = work.save(mostly.select("doc_id").distinct(), "mostly")  # few, so texts need not be shuffled
    rest = work.save(
        docs.join(ids, "doc_id").select("doc_id", "source", F.explode(F.split("text", "\n")).alias("text"))
        .withColumn("_tidy", _tidy(F.col("text"))).where("_tidy != ''").withColumn("line", F.xxhash64("_tidy"))
        .join(frequent, ["source", "line"], "left_anti")
        .select("doc_id", "source", "line", F.explode(windows(F.col("_tidy"))).alias("window")).distinct(), "rest")
    often = _frequent(rest.select("source", "doc_id", F.col("window").alias("line")).distinct(), rules)
    known = work.save(known.union(often).distinct(), "known").withColumn("_known", F.lit(1))
    return (rest.join(known, ["source", "window"], "left").groupBy("doc_id", "line").agg(F.max("_known").alias("_known"))
            .where("_known is null").groupBy("doc_id").agg(F.bit_xor("line").alias("own")))


def common_lines(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Boilerplate lines of each document that has any: ``doc_id``, and ``lines`` with the key,
    words and place of each.

    Only counts per host and line are shuffled for all lines; everything after that handles the
    frequent lines alone, whose stored size lets Spark choose the join.
    """
    docs = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("source"), "text")
    lines = F.split("text", "\n")
    once = docs.select("source", F.explode(F.array_distinct(F.transform(lines, lambda line: F.xxhash64(_tidy(line))))).alias("line"))
    work = Workspace(docs.sparkSession, "common-lines")
    frequent = work.save(_frequent(once.where(F.col("line") != F.xxhash64(F.lit(""))), rules), "frequent")
    placed = (docs.withColumn("_total", F.length("text")).withColumn("_text", F.xxhash64("text"))
              .select("doc_id", "source", "_total", "_text", F.posexplode(lines).alias("at", "text"))
              .withColumn("_tidy", _tidy(F.col("text")))
              .select("doc_id", "source", "_total", "_text", "_tidy", "at", F.xxhash64("_tidy").alias("line"),
                      F.length("text").alias("_chars"), F.size(F.split("_tidy", " ")).alias("words")))
    shared = work.save(
        placed.join(frequent, ["source", "line"])
        .withColumn("_shared", F.sum("_chars").over(Window.partitionBy("doc_id")))
        .withColumn("_nth", F.row_number().over(Window.partitionBy("doc_id", "source", "line").orderBy("at"))), "shared")
    own = _own_content(docs, shared, frequent, rules, work)
    content = F.when(2 * F.col("_shared") <= F.col("_total"), F.col("_text")).otherwise(F.coalesce("own", F.lit(0)))
    contents = shared.where("_nth = 1").join(own, "doc_id", "left").select("source", "line", content.alias("_content")).distinct()
    boilerplate = work.save(_frequent(contents, rules), "boilerplate")
    return (shared.join(boilerplate, ["source", "line"])
            .groupBy("doc_id").agg(F.collect_set(F.struct("line", "words", "at")).alias("lines")))


def judge(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Measure documents (``doc_id``, ``text``, ``source``), list their boilerplate lines in
    ``common_lines`` (null: none) and decide ``kept``.

    The result is narrow and stored: a filter on it must not make Spark measure texts again.
    """
    docs = docs.select("doc_id", "source", "text")
    removed = common_lines(docs, rules).select(F.col("doc_id").alias("_id"), F.col("lines").alias("common_lines"))
    left = F.col("n_words") - F.coalesce(F.aggregate(
        "common_lines", F.lit(0).cast("long"), lambda n, x: n + x["words"]), F.lit(0))
    judged = (measure(docs, rules).drop("source", "text").join(removed, F.col("doc_id") == F.col("_id"), "left").drop("_id")
              .withColumn("kept", ~F.col("base_failed") & (left >= rules.min_words)))
    return Workspace(docs.sparkSession, "line-rules").save(judged, "judged")


def without_lines(text: Column, removed: Column) -> Column:
    """``text`` without the lines at the places that ``removed`` lists (null: none)."""
    places = F.transform(removed, lambda x: x["at"])
    return F.when(removed.isNull(), text).otherwise(F.array_join(
        F.filter(F.split(text, "\n"), lambda line, at: ~F.array_contains(places, at)), "\n"))
