"""The ingestion ledger, channel marks and run log, updated without MERGE.

Every update is a join of the previous snapshot with the cycle's (small) outcome table,
producing a new full snapshot; nothing is mutated in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from captionflow.sources.schemas import LEDGER

DISCOVERED = "DISCOVERED"
INGESTED = "INGESTED"
FAILED = "FAILED"

OUT_INGESTED = "ingested"
OUT_SKIPPED = "skipped"
OUT_FAILED = "failed"

# Error texts recorded for failed videos (Portuguese, as the ledger's readers expect).
ERROR_NO_CAPTIONS = "sem legenda"
ERROR_NULL_TEXT = "legenda com texto nulo"
ERROR_CONTRACT = "contrato violado: "
ERROR_CHARS = 300

LEDGER_COLUMNS = [f.name for f in LEDGER.fields]


def register(ledger: DataFrame, selected: DataFrame, as_of: Column) -> DataFrame:
    """Ledger after inserting selected videos it does not know; known rows stay untouched."""
    new = selected.join(ledger.select("video_id"), "video_id", "left_anti").select(
        "video_id", "channel_id", "domain", "published_at", "title",
        F.lit(DISCOVERED).alias("status"),
        F.lit(None).cast("string").alias("content_hash"),
        F.lit(0).cast("bigint").alias("transcript_len"),
        F.lit(None).cast("string").alias("error"),
        as_of.alias("discovered_at"),
        F.lit(None).cast("timestamp").alias("ingested_at"),
        F.lit(0).cast("bigint").alias("attempts"),
        F.lit(None).cast("bigint").alias("ingest_cycle"))
    return ledger.select(*LEDGER_COLUMNS).unionByName(new)


def unchanged(prior_status: Column, prior_hash: Column, content_hash: Column) -> Column:
    """True exactly when the video is already ingested with the same (or no new) hash."""
    return (F.coalesce(prior_status == F.lit(INGESTED), F.lit(False))
            & (content_hash.isNull() | F.coalesce(content_hash == prior_hash, F.lit(False))))


def detect_changes(selected: DataFrame, facts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per selected video with a chosen track: new fingerprint, prior status and hash, changed."""
    prior = ledger.select("video_id", F.col("status").alias("prior_status"),
                          F.col("content_hash").alias("prior_hash"))
    rows = (selected.select("video_id").join(facts.select("video_id", "content_hash"), "video_id")
            .join(prior, "video_id", "left"))
    return rows.select("video_id", "content_hash", "prior_status", "prior_hash",
                       (~unchanged(F.col("prior_status"), F.col("prior_hash"), F.col("content_hash"))).alias("changed"))


def classify(selected: DataFrame, facts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Exactly one outcome per selected video; the first matching case wins.

    1 no chosen track or no segments: failed 'sem legenda'; 2 a null caption text: failed;
    3 unchanged against the ledger: skipped; 4 contract breach: failed; 5 ingested.
    ``facts`` are assessed chosen tracks (see ``quality.assess_tracks``).
    """
    f = facts.select("video_id", "n_segments", "has_null_text", "rejected", "broken_rules",
                     "content_hash", "silver_rows")
    prior = ledger.select("video_id", F.col("status").alias("_ps"), F.col("content_hash").alias("_ph"))
    rows = selected.select("video_id", "channel_id").join(f, "video_id", "left").join(prior, "video_id", "left")
    no_track = F.col("n_segments").isNull() | (F.col("n_segments") == 0)
    same = unchanged(F.col("_ps"), F.col("_ph"), F.col("content_hash"))
    outcome = (F.when(no_track, F.lit(OUT_FAILED)).when(F.col("has_null_text"), F.lit(OUT_FAILED))
               .when(same, F.lit(OUT_SKIPPED)).when(F.col("rejected"), F.lit(OUT_FAILED))
               .otherwise(F.lit(OUT_INGESTED)))
    error = (F.when(no_track, F.lit(ERROR_NO_CAPTIONS))
             .when(F.col("has_null_text"), F.lit(ERROR_NULL_TEXT))
             .when(same, F.lit(None))
             .when(F.col("rejected"), F.substring(
                 F.concat(F.lit(ERROR_CONTRACT), F.array_join("broken_rules", ", ")), 1, ERROR_CHARS)))
    return rows.select(
        "video_id", "channel_id", outcome.alias("outcome"), error.cast("string").alias("error"),
        F.when(no_track, F.lit(None)).otherwise(F.col("content_hash")).cast("string").alias("content_hash"),
        F.when(outcome == OUT_INGESTED, F.col("silver_rows")).cast("bigint").alias("transcript_len"))


def apply_outcomes(ledger: DataFrame, outcomes: DataFrame, as_of: Column, cycle_id: Column) -> DataFrame:
    """Ledger after recording ingested and failed outcomes; skipped and unknown ids change nothing.

    Ingested: status, new hash, silver row count, ingest time and cycle, one more attempt, no
    error.  Failed: status, error cut to 300 characters, one more attempt; the last good ingest
    (hash, length, time, cycle) stays.
    """
    o = outcomes.select("video_id", F.col("outcome").alias("_o"), F.col("error").alias("_e"),
                        F.col("content_hash").alias("_h"), F.col("transcript_len").alias("_n"))
    j = ledger.join(o, "video_id", "left")
    ing = F.col("_o") == OUT_INGESTED
    fail = F.col("_o") == OUT_FAILED
    touched = ing | fail
    return j.select(
        "video_id", "channel_id", "domain", "published_at", "title",
        F.when(ing, F.lit(INGESTED)).when(fail, F.lit(FAILED)).otherwise(F.col("status")).alias("status"),
        F.when(ing, F.col("_h")).otherwise(F.col("content_hash")).alias("content_hash"),
        F.when(ing, F.col("_n")).otherwise(F.col("transcript_len")).cast("bigint").alias("transcript_len"),
        F.when(ing, F.lit(None).cast("string")).when(fail, F.substring("_e", 1, ERROR_CHARS))
         .otherwise(F.col("error")).alias("error"),
        "discovered_at",
        F.when(ing, as_of).otherwise(F.col("ingested_at")).alias("ingested_at"),
        (F.col("attempts") + F.when(F.coalesce(touched, F.lit(False)), 1).otherwise(0)).cast("bigint").alias("attempts"),
        F.when(ing, cycle_id.cast("bigint")).otherwise(F.col("ingest_cycle")).alias("ingest_cycle"))


def advance_watermarks(marks: DataFrame, selected: DataFrame, outcomes: DataFrame, as_of: Column) -> DataFrame:
    """Marks after a cycle: channels that ingested something move to the greater of their old
    mark and the latest publish time among all their selected videos, add their ingest count
    and record the run time; every other row stays as it was."""
    stats = (selected.select("video_id", "channel_id", "published_at")
             .join(outcomes.select("video_id", "outcome"), "video_id")
             .groupBy("channel_id")
             .agg(F.max("published_at").alias("_max_pub"),
                  F.count_if(F.col("outcome") == OUT_INGESTED).alias("_n"))
             .where(F.col("_n") > 0))
    j = marks.join(stats, "channel_id", "full_outer")
    moved = F.col("_n").isNotNull()
    return j.select(
        "channel_id",
        F.when(moved, F.greatest("last_published_at", "_max_pub")).otherwise(F.col("last_published_at")).alias("last_published_at"),
        F.when(moved, as_of).otherwise(F.col("last_run_at")).alias("last_run_at"),
        F.when(moved, F.coalesce("videos_total", F.lit(0)) + F.col("_n")).otherwise(F.col("videos_total")).cast("bigint").alias("videos_total"))


def summarize_cycle(active: DataFrame, outcomes: DataFrame, as_of: Column, cycle_id: Column) -> DataFrame:
    """One run-log row per active channel, zeros when nothing was selected."""
    counts = outcomes.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("discovered"),
        F.count_if(F.col("outcome") == OUT_INGESTED).alias("ingested"),
        F.count_if(F.col("outcome") == OUT_SKIPPED).alias("skipped"),
        F.count_if(F.col("outcome") == OUT_FAILED).alias("failed"))
    j = active.select("channel_id", "name", "domain").join(counts, "channel_id", "left")
    zero = F.lit(0).cast("bigint")
    return j.select(
        cycle_id.cast("bigint").alias("cycle_id"), as_of.alias("run_at"),
        F.col("name").alias("channel_name"), "channel_id", "domain",
        *[F.coalesce(c, zero).cast("bigint").alias(c) for c in ("discovered", "ingested", "skipped", "failed")])
