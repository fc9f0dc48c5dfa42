"""Channel settings: effective settings of active channels and per-domain trigger terms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from captionflow.functions.text import word_count

# Defaults for absent channel settings.
DEFAULT_MAX_VIDEOS = 5
DEFAULT_LOOKBACK_DAYS = 30
DEFAULT_INTERVAL_MIN = 60
# Caption languages tried in order when a channel lists none.
DEFAULT_LANGUAGES = ("pt", "pt-BR")
# Trigger terms used when a channel lists none: war, sanction, conflict, embargo, troops,
# border, agreement (Portuguese, unaccented).
DEFAULT_TERMS = ("guerra", "sancao", "conflito", "embargo", "tropas", "fronteira", "acordo")


def string_array(values) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


def effective_languages(languages: Column) -> Column:
    return F.coalesce(languages, string_array(DEFAULT_LANGUAGES))


def active_channels(channels: DataFrame) -> DataFrame:
    """One row per channel whose ``active`` flag is true or absent, absent settings defaulted.

    Terms are kept as given (order, case, accents) when non-empty; name and domain are kept
    exactly, nulls and trailing spaces included.
    """
    has_terms = F.coalesce(F.size("terms"), F.lit(0)) > 0
    return channels.where(F.col("active").isNull() | F.col("active")).select(
        "channel_id", "name", "domain",
        F.coalesce("interval_min", F.lit(DEFAULT_INTERVAL_MIN)).cast("int").alias("interval_min"),
        F.coalesce("max_videos", F.lit(DEFAULT_MAX_VIDEOS)).cast("int").alias("max_videos"),
        F.when(has_terms, F.col("terms")).otherwise(string_array(DEFAULT_TERMS)).alias("terms"),
        F.coalesce("lookback_days", F.lit(DEFAULT_LOOKBACK_DAYS)).cast("int").alias("lookback_days"),
        effective_languages(F.col("languages")).alias("languages"),
    )


def domain_terms(channels: DataFrame) -> DataFrame:
    """Trigger terms per configured domain: the union over its active channels' terms.

    A domain with no active channel uses the defaults.  ``max_words`` is the longest term in
    words, which bounds how many tokens a match can span.  One row per distinct domain.
    """
    per_domain = (active_channels(channels)
                  .select("domain", F.explode("terms").alias("term"))
                  .groupBy("domain").agg(F.array_sort(F.collect_set("term")).alias("terms")))
    terms = F.coalesce(F.col("terms"), string_array(sorted(DEFAULT_TERMS)))
    return (channels.select("domain").distinct()
            .join(per_domain, "domain", "left")
            .select("domain", terms.alias("terms"))
            .withColumn("max_words", F.array_max(F.transform("terms", word_count))))
