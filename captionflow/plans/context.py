"""Shared, lazily built inputs of the jobs for one reporting instant ``as_of``."""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from captionflow.functions.times import to_utc, ts_literal
from captionflow.operators import channels as ch
from captionflow.operators import listing as ls
from captionflow.operators import mentions as mn
from captionflow.operators import metadata as md
from captionflow.operators import quality as q
from captionflow.operators import selection as sel
from captionflow.operators import tracks as tr
from captionflow.sources.landed import LandedTables

# Reporting instant used by the jobs when none is given (UTC).
DEFAULT_AS_OF = "2026-06-01T00:00:00+00:00"


class Context:
    """Inputs and derived frames shared by the jobs; every frame is lazy."""

    def __init__(self, spark: SparkSession, tables_dir: str, as_of: datetime | str = DEFAULT_AS_OF):
        self.spark = spark
        self.tables = LandedTables(spark, tables_dir)
        self.as_of_dt = to_utc(as_of)

    @property
    def as_of(self) -> Column:
        return ts_literal(self.as_of_dt)

    @property
    def dt(self) -> Column:
        """Processing day of silver rows: the UTC date of ``as_of``."""
        return F.to_date(self.as_of)

    # ---- settings ------------------------------------------------------------------------
    @cached_property
    def channels(self) -> DataFrame:
        return self.tables.channels()

    @cached_property
    def active(self) -> DataFrame:
        return ch.active_channels(self.channels)

    @cached_property
    def cap_bound(self) -> int:
        return sel.largest_cap(self.active)

    @cached_property
    def dterms(self) -> DataFrame:
        return ch.domain_terms(self.channels)

    @cached_property
    def term_span(self) -> int:
        row = self.dterms.agg(F.max("max_words").alias("m")).first()
        return int(row["m"] or 1)

    @cached_property
    def labels(self) -> DataFrame:
        return self.tables.labels()

    @cached_property
    def entity_span(self) -> int:
        return mn.longest_entity(self.labels)

    # ---- listing and metadata -------------------------------------------------------------
    @cached_property
    def listing(self) -> DataFrame:
        return self.tables.listing()

    @cached_property
    def landed(self) -> DataFrame:
        """Listing rows landed at or before ``as_of``."""
        return self.listing.where(F.col("landed_at") <= self.as_of)

    @cached_property
    def candidates(self) -> DataFrame:
        return ls.candidates(self.landed, self.active)

    @cached_property
    def meta_flat(self) -> DataFrame:
        return md.flatten_video_metadata(self.tables.video_meta())

    @cached_property
    def latest_meta(self) -> DataFrame:
        return md.latest_video_metadata(self.meta_flat, self.as_of)

    # ---- tracks ---------------------------------------------------------------------------
    @cached_property
    def video_prefs(self) -> DataFrame:
        return tr.video_channels(self.listing, self.channels)

    @cached_property
    def chosen(self) -> DataFrame:
        return tr.pick_caption_track(self.tables.tracks(), self.video_prefs, self.as_of)

    @cached_property
    def segment_rows(self) -> DataFrame:
        return q.segment_rows(self.chosen, "channel_id", "domain")

    @cached_property
    def assessed(self) -> DataFrame:
        return q.assess_tracks(self.chosen, self.segment_rows)

    @cached_property
    def silver(self) -> DataFrame:
        """Silver rows built from the chosen tracks, with the video's channel_id carried."""
        return q.silver_rows(self.segment_rows, self.dt, "channel_id")

    @cached_property
    def stored_silver(self) -> DataFrame:
        """Silver written once to the session's checkpoint folder, so analytics that scan it
        several times (gate, boundary terms, entity matching) do not rebuild it."""
        return self.silver.checkpoint(eager=True)

    @cached_property
    def quarantine(self) -> DataFrame:
        return q.quarantine_rows(self.segment_rows, self.dt)

    # ---- gold inputs ----------------------------------------------------------------------
    def gate(self, silver: DataFrame) -> DataFrame:
        return mn.topic_gate(silver, self.dterms, self.term_span)

    @cached_property
    def lexicon_keys(self) -> list[str] | None:
        """The lexicon as a sorted list when it is small enough to test inline, else None."""
        return mn.inline_lexicon(self.labels)

    def matched_segments(self, silver: DataFrame, *carry: str) -> DataFrame:
        """Segments of topic-gated videos with the sorted set of entities each names."""
        keys = self.lexicon_keys
        seg = mn.segment_entities(silver, self.labels, *carry, keys=keys,
                                  span=None if keys is not None else self.entity_span)
        return mn.match_entities(seg, self.gate(silver))

    def matches(self, silver: DataFrame, *carry: str) -> DataFrame:
        """One row per (segment, entity) of topic-gated videos."""
        return mn.explode_entities(self.matched_segments(silver, *carry), *carry)
