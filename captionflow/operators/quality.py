"""Cleaning and the silver data contract, evaluated per chosen track.

The contract rejects a whole video when one kept segment breaks a rule or any caption text is
null.  Segments are exploded from the chosen tracks, cleaned with Spark's string functions and
judged per video with a window that reuses the track choice's partitioning by video.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from captionflow.functions.hashing import fingerprint
from captionflow.functions.text import clean_tokens

# Contract rules, in the order they are checked and reported.
RULE_START = "start_ge_0"
RULE_DURATION = "duration_gt_0"
RULES = (RULE_START, RULE_DURATION)

# Quarantine reasons.
EMPTY_TEXT = "empty_text"
FAILED_RULE = "failed_rule"
REJECTED_VIDEO = "rejected_video"


def failed_rules(start: Column, duration: Column) -> Column:
    """The rules a segment breaks, in rule order (empty when none)."""
    bad_start = start.isNull() | F.isnan(start) | (start < 0)
    bad_duration = duration.isNull() | F.isnan(duration) | (duration <= 0)
    return F.filter(F.array(F.when(bad_start, F.lit(RULE_START)),
                            F.when(bad_duration, F.lit(RULE_DURATION))),
                    lambda r: r.isNotNull())


def cleaned_segments(tracks: DataFrame, *carry: str) -> DataFrame:
    """One row per segment with its cleaning results and the contract rules it breaks."""
    exploded = tracks.select("video_id", *carry, F.posexplode("segments").alias("_pos", "_s"))
    tokenized = exploded.select(
        "video_id", *carry, F.col("_pos").cast("bigint").alias("seq"),
        F.col("_s.text").alias("text"), F.col("_s.start").alias("start"),
        F.col("_s.duration").alias("duration"), clean_tokens(F.col("_s.text")).alias("_toks"))
    return tokenized.select(
        "*", F.array_join("_toks", " ").alias("clean_text"),
        F.coalesce(F.size("_toks"), F.lit(0)).cast("bigint").alias("n_words"),
        failed_rules(F.col("start"), F.col("duration")).alias("failed_rules")).drop("_toks")


def segment_rows(chosen: DataFrame, *carry: str, version: tuple[str, ...] = ()) -> DataFrame:
    """One row per segment of the chosen tracks with its cleaning and contract results.

    Columns: video_id, carried columns, seq, text, start, duration, clean_text, n_words,
    failed_rules, has_null_text and video_rejected.  Segments are exploded and cleaned with
    generated code; the per-video flags are a window over ``video_id``, which needs no shuffle
    because the track choice already grouped the rows by video.  ``version`` names carried
    columns that tell several tracks of one video apart (judged separately).
    """
    video = Window.partitionBy("video_id", *version)
    breaks = (F.col("n_words") > 0) & (F.size("failed_rules") > 0)
    return (cleaned_segments(chosen, *carry).withColumn("has_null_text", F.max(F.col("text").isNull()).over(video))
            .withColumn("video_rejected", F.col("has_null_text") | F.max(breaks).over(video)))


def _facts(rows: DataFrame, *track: str) -> DataFrame:
    """Facts per track, whose columns are ``track``, from its cleaned segments."""
    kept = F.col("n_words") > 0
    found = rows.groupBy(*track).agg(
        F.max(F.col("text").isNull()).alias("has_null_text"),
        *[F.max(kept & F.array_contains("failed_rules", r)).alias(f"_{r}") for r in RULES],
        F.count_if(kept).alias("_rows"),
        F.sum(F.when(kept, F.col("n_words"))).alias("_words"),
        F.sum(F.when(kept, F.col("duration"))).alias("_secs"))
    broken = F.filter(F.array(*[F.when(F.col(f"_{r}"), F.lit(r)) for r in RULES]), lambda r: r.isNotNull())
    judged = found.withColumn("broken_rules", broken).withColumn("rejected", F.col("has_null_text") | (F.size("broken_rules") > 0))
    return judged.select(
        *track, "has_null_text", "rejected", "broken_rules",
        *[F.when(~F.col("rejected"), F.col(f"_{c}")).cast(kind).alias(name)
          for c, name, kind in (("rows", "silver_rows", "bigint"), ("words", "words", "bigint"), ("secs", "seconds", "double"))])


def assess_tracks(chosen: DataFrame, rows: DataFrame) -> DataFrame:
    """Chosen tracks with per-video facts from their segment rows.

    Adds has_null_text, rejected, broken_rules (in rule order), silver_rows, words, seconds
    and content_hash.  A track with no segments is neither null-texted nor rejected.
    """
    none = {"has_null_text": False, "rejected": False, "silver_rows": 0, "words": 0, "seconds": 0.0}
    return chosen.join(_facts(rows, "video_id"), "video_id", "left").select(
        *chosen.columns, *[F.coalesce(c, F.lit(none[c])).alias(c) for c in ("has_null_text", "rejected")],
        F.coalesce("broken_rules", F.array().cast("array<string>")).alias("broken_rules"),
        *[F.coalesce(c, F.lit(none[c])).alias(c) for c in ("silver_rows", "words", "seconds")],
        fingerprint(F.col("segments")).alias("content_hash"))


def without_gaps(tracks: DataFrame) -> DataFrame:
    """Tracks in which one without segments has a single empty one, so that it keeps a row when exploded.
    An empty segment goes to no silver and breaks no rule."""
    kind = tracks.schema["segments"].dataType.elementType
    empty = F.array(F.struct(*[F.lit("" if f.name == "text" else None).cast(f.dataType).alias(f.name) for f in kind.fields]))
    return tracks.withColumn("segments", F.when(F.size("segments") > 0, F.col("segments")).otherwise(empty))


def assess_versions(rows: DataFrame, *track: str) -> DataFrame:
    """The facts of :func:`assess_tracks` for several tracks of a video, told apart by the columns ``track``.

    They come from the cleaned segments of :func:`without_gaps` alone, so whole transcripts aren't
    shuffled or sorted again to join them.
    """
    return _facts(rows, *track).fillna(0, ["silver_rows", "words"]).fillna(0.0, ["seconds"])


def is_silver() -> Column:
    """Whether a segment row goes to silver: non-empty clean text in an accepted video."""
    return (F.col("n_words") > 0) & ~F.col("video_rejected")


def quarantine_reason() -> Column:
    """Why a segment row is not in silver: empty text, a broken rule, or its video rejected."""
    return (F.when(F.col("n_words") == 0, F.lit(EMPTY_TEXT))
            .when(F.size("failed_rules") > 0, F.lit(FAILED_RULE))
            .otherwise(F.lit(REJECTED_VIDEO)))


def silver_rows(rows: DataFrame, dt: Column, *carry: str) -> DataFrame:
    """Silver projection: kept segments of accepted videos, ``seq`` keeps its gaps."""
    return rows.where(is_silver()).select(
        "video_id", "seq", "clean_text", "start", "duration", "n_words", "domain",
        dt.alias("dt"), *carry)


def quarantine_rows(rows: DataFrame, dt: Column) -> DataFrame:
    """Every segment not in silver, with its reason."""
    return rows.where(~is_silver()).select(
        "video_id", "seq", "text", "start", "duration", quarantine_reason().alias("reason"),
        "domain", dt.alias("dt"))


def to_silver(rows: DataFrame) -> DataFrame:
    """Segments whose clean text is non-empty, before the contract is applied."""
    return rows.where(F.col("n_words") > 0).select(
        "video_id", "seq", "clean_text", "start", "duration", "n_words")


def enforce_contract(rows: DataFrame) -> DataFrame:
    """Contract result for every non-empty segment: the rules it breaks and whether its video
    is rejected (a breaking kept segment or a null caption text anywhere in the track)."""
    return rows.where(F.col("n_words") > 0).select(
        "video_id", "seq", "failed_rules", "video_rejected")
