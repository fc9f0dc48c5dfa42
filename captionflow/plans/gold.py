"""Gold jobs: topic-gated entity mentions and co-mentions per domain, and their reports."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from captionflow.operators import mentions as mn
from captionflow.operators import reports as rp
from captionflow.operators.listing import dedupe_listing
from captionflow.plans.context import DEFAULT_AS_OF, Context
from captionflow.plans.selection import DEDUPE_LISTING_SQL
from captionflow.plans.silver import SILVER_SQL, build_silver
from captionflow.sources import schemas
from captionflow.sources.lake import Lake, read_or_empty, shared_work_root

DOMAIN_KEY = "domain_key"
GOLD_TABLES = {"mentions": schemas.MENTIONS, "co_mentions": schemas.CO_MENTIONS}


def _keyed(df: DataFrame) -> DataFrame:
    """Gold folders are keyed by a hash of the domain, so any domain text makes a safe name."""
    return df.withColumn(DOMAIN_KEY, F.xxhash64("domain"))


def write_gold(lake: Lake, mentions: DataFrame, pairs: DataFrame, domains: DataFrame) -> None:
    """Replace both gold tables for every domain in ``domains``, whole.

    Domains with rows are replaced by one dynamic-overwrite write per table; domains without any
    in that table get an empty typed table in their folder, so stale rows never survive.
    """
    for name, df in (("mentions", mentions), ("co_mentions", pairs)):
        (_keyed(df).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(DOMAIN_KEY).parquet(lake.path("gold", name)))
        empty = _keyed(domains.join(df.select("domain").distinct(), "domain", "left_anti"))
        for row in empty.select(DOMAIN_KEY).collect():
            (lake.spark.createDataFrame([], GOLD_TABLES[name]).write.mode("overwrite")
             .parquet(lake.path("gold", name, f"{DOMAIN_KEY}={row[DOMAIN_KEY]}")))


def read_gold(lake: Lake, name: str = "mentions") -> DataFrame:
    """A gold table with ``refreshed_at``: when its domain's folder was last written.  Empty before the first refresh."""
    schema = T.StructType([*GOLD_TABLES[name].fields, T.StructField(DOMAIN_KEY, T.LongType())])
    df = read_or_empty(lake.spark, lake.path("gold", name), schema)
    if not df.inputFiles():
        return df.drop(DOMAIN_KEY).withColumn("refreshed_at", F.lit(None).cast("timestamp"))
    stamped = df.select("*", F.col("_metadata.file_modification_time").alias("_mtime"))
    refreshed = stamped.groupBy(DOMAIN_KEY).agg(F.max("_mtime").alias("refreshed_at"))
    return stamped.drop("_mtime").join(refreshed, DOMAIN_KEY).drop(DOMAIN_KEY)


def stored_domains(lake: Lake) -> DataFrame:
    """Domains with rows in stored gold, as a frame that does not read gold again when gold is replaced."""
    found = [row["domain"] for row in read_or_empty(lake.spark, lake.path("gold", "mentions"), GOLD_TABLES["mentions"]).select("domain").distinct().collect()]
    return lake.spark.createDataFrame([(name,) for name in found], "domain string")


def rebuild_gold(ctx: Context, lake: Lake, silver: DataFrame) -> None:
    """Recompute and write both gold tables from ``silver`` for every domain that it or stored gold holds,
    so that a domain without silver loses its gold."""
    sets = ctx.matched_segments(silver).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_gold(lake, mn.mention_counts(mn.explode_entities(sets)), mn.co_mention_counts_from_sets(sets),
                   silver.select("domain").union(stored_domains(lake)).distinct())
    finally:
        sets.unpersist()


def gold_rebuild(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Rebuild silver from the tracks, then both gold tables per domain; returns mentions."""
    ctx = Context(spark, tables_dir)
    lake = Lake(spark, lake_root or shared_work_root(spark, "gold"))
    silver = build_silver(ctx, lake)
    rebuild_gold(ctx, lake, silver)
    return read_gold(lake, "mentions").select("domain", "entity", "mentions")


def gold_snapshot_read(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Gold mentions of every domain with the time that domain's gold was last written."""
    ctx = Context(spark, tables_dir)
    lake = Lake(spark, lake_root or shared_work_root(spark, "gold-read"))
    rebuild_gold(ctx, lake, build_silver(ctx, lake))
    return read_gold(lake, "mentions").select("domain", "entity", "mentions", "refreshed_at")


def assemble_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each video's clean segments as one document in spoken order."""
    return mn.assemble_documents(Context(spark, tables_dir).silver)


def topic_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Videos mentioning any trigger term of their domain, with the terms found."""
    ctx = Context(spark, tables_dir)
    return ctx.gate(ctx.stored_silver)


def match_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entities named by each segment of the topic-gated videos."""
    ctx = Context(spark, tables_dir)
    return ctx.matches(ctx.stored_silver).select("video_id", "seq", "entity", "domain")


def mention_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = Context(spark, tables_dir)
    return mn.mention_counts(ctx.matches(ctx.stored_silver))


def co_mention_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = Context(spark, tables_dir)
    return mn.co_mention_counts_from_sets(ctx.matched_segments(ctx.stored_silver))


def share_of_voice_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = Context(spark, tables_dir)
    return mn.share_of_voice_entity(ctx.matches(ctx.stored_silver))


def share_of_voice_bloc(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = Context(spark, tables_dir)
    return mn.share_of_voice_bloc(ctx.matches(ctx.stored_silver), ctx.labels)


def entity_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments where an entity and a trigger term of its domain occur together."""
    ctx = Context(spark, tables_dir)
    return mn.entity_context(ctx.matches(ctx.stored_silver), mn.segment_term_hits(ctx.stored_silver, ctx.dterms))


def mentions_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = Context(spark, tables_dir)
    return mn.mentions_by_channel(ctx.matches(ctx.stored_silver, "channel_id"))


def daily_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions per entity and UTC publication day of the video."""
    ctx = Context(spark, tables_dir)
    days = dedupe_listing(ctx.listing).select("video_id", F.to_date("published_at").alias("day"))
    return mn.daily_mentions(ctx.matches(ctx.stored_silver), days)


def mention_surges(spark: SparkSession, tables_dir: str, window: int = 7) -> DataFrame:
    """Each day's mentions of an entity against its daily average over the ``window`` days before."""
    return mn.mention_surges(daily_mentions(spark, tables_dir), window)


def entity_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When and on which channel an on-topic video first named each entity, by publication."""
    ctx = Context(spark, tables_dir)
    published = dedupe_listing(ctx.listing).select("video_id", "published_at")
    return mn.entity_first_seen(ctx.matches(ctx.stored_silver, "channel_id"), published)


def channel_topic_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each channel's on-topic videos that mention each trigger term."""
    ctx = Context(spark, tables_dir)
    return mn.channel_topic_mix(ctx.gate(ctx.stored_silver), ctx.video_prefs)


def entity_briefing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exposure, bloc, closest other entity and closest trigger term of every entity."""
    ctx = Context(spark, tables_dir)
    sets = ctx.matched_segments(ctx.stored_silver).checkpoint()
    matches = mn.explode_entities(sets)
    terms = mn.entity_context(matches, mn.segment_term_hits(ctx.stored_silver, ctx.dterms))
    return rp.entity_briefing(mn.share_of_voice_entity(matches), ctx.labels, mn.co_mention_counts_from_sets(sets), terms)


def labelled(ctx: Context) -> DataFrame:
    return rp.label_entities(mn.mention_counts(ctx.matches(ctx.stored_silver)), ctx.labels)


def label_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labelled(Context(spark, tables_dir))


def bloc_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.bloc_totals(labelled(Context(spark, tables_dir)))


def entity_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.entity_ranking(labelled(Context(spark, tables_dir)))


def top_pairs(spark: SparkSession, tables_dir: str, k: int = rp.TOP_PAIRS) -> DataFrame:
    ctx = Context(spark, tables_dir)
    return rp.top_pairs(mn.co_mention_counts_from_sets(ctx.matched_segments(ctx.stored_silver)), ctx.labels, k)




# DuckDB statements for the gold jobs: the gate and the matching are written as a theta join
# over whole documents and a self-join for pairs, independent of the in-row rewrite.
_GATED_SQL = SILVER_SQL + """,
active_terms AS (
  SELECT domain, unnest(CASE WHEN coalesce(len(terms), 0) > 0 THEN terms
                             ELSE ['guerra', 'sancao', 'conflito', 'embargo', 'tropas', 'fronteira', 'acordo'] END) AS term
  FROM channel_config WHERE active IS NULL OR active),
domain_terms AS (
  SELECT DISTINCT d.domain, coalesce(a.term, x.term) AS term
  FROM (SELECT DISTINCT domain FROM channel_config) d
  LEFT JOIN active_terms a USING (domain)
  LEFT JOIN (SELECT unnest(['guerra', 'sancao', 'conflito', 'embargo', 'tropas', 'fronteira', 'acordo']) AS term) x
         ON a.term IS NULL),
docs AS (SELECT video_id, domain, string_agg(clean_text, ' ' ORDER BY seq) AS document FROM silver GROUP BY video_id, domain),
gate AS (
  SELECT d.video_id, d.domain, list_sort(list(DISTINCT t.term)) AS matched_terms
  FROM docs d JOIN domain_terms t ON d.domain = t.domain AND contains(' ' || d.document || ' ', ' ' || t.term || ' ')
  GROUP BY d.video_id, d.domain),
matches AS (
  SELECT s.video_id, s.seq, e.entity, s.domain, s.duration
  FROM silver s JOIN entity_labels e ON contains(' ' || s.clean_text || ' ', ' ' || e.entity || ' ')
  WHERE s.video_id IN (SELECT video_id FROM gate))
"""

TOPIC_GATE_SQL = "WITH " + _GATED_SQL + "SELECT video_id, domain, matched_terms FROM gate"

MENTION_COUNTS_SQL = "WITH " + _GATED_SQL + "SELECT domain, entity, count(*) AS mentions FROM matches GROUP BY domain, entity"

CO_MENTION_COUNTS_SQL = "WITH " + _GATED_SQL + """
SELECT a.domain, a.entity AS entity_a, b.entity AS entity_b, count(*) AS co_mentions
FROM matches a JOIN matches b ON a.video_id = b.video_id AND a.seq = b.seq AND a.entity < b.entity
GROUP BY a.domain, a.entity, b.entity
"""

_DISPLAY_SQL = "coalesce(l.display_name, upper(left({k}, 1)) || substr({k}, 2))"

ASSEMBLE_DOCUMENTS_SQL = "WITH " + _GATED_SQL + """
SELECT d.video_id, d.domain, d.document, (SELECT count(*) FROM silver s WHERE s.video_id = d.video_id)::BIGINT AS n_segments
FROM docs d
"""

MATCH_ENTITIES_SQL = "WITH " + _GATED_SQL + "SELECT video_id, seq, entity, domain FROM matches"

SHARE_OF_VOICE_ENTITY_SQL = "WITH " + _GATED_SQL + """,
per AS (SELECT domain, entity, sum(duration) AS seconds FROM matches GROUP BY domain, entity)
SELECT domain, entity, seconds, seconds / 60.0 AS minutes, seconds / sum(seconds) OVER (PARTITION BY domain) AS share FROM per
"""

SHARE_OF_VOICE_BLOC_SQL = "WITH " + _GATED_SQL + """,
bloc_segments AS (SELECT DISTINCT m.video_id, m.seq, m.domain, coalesce(l.bloc, 'Outros / Global') AS bloc, m.duration
                  FROM matches m JOIN entity_labels l USING (entity)),
per AS (SELECT domain, bloc, sum(duration) AS seconds FROM bloc_segments GROUP BY domain, bloc)
SELECT domain, bloc, seconds, seconds / 60.0 AS minutes, seconds / sum(seconds) OVER (PARTITION BY domain) AS share FROM per
"""

ENTITY_CONTEXT_SQL = "WITH " + _GATED_SQL + """
SELECT m.domain, m.entity, t.term, count(*) AS segments
FROM matches m JOIN silver s ON s.video_id = m.video_id AND s.seq = m.seq
JOIN domain_terms t ON t.domain = m.domain AND contains(' ' || s.clean_text || ' ', ' ' || t.term || ' ')
GROUP BY m.domain, m.entity, t.term
"""

MENTIONS_BY_CHANNEL_SQL = "WITH " + _GATED_SQL + """
SELECT s.channel_id, m.entity, count(*) AS mentions, count(DISTINCT m.video_id) AS videos
FROM matches m JOIN silver s ON s.video_id = m.video_id AND s.seq = m.seq
GROUP BY s.channel_id, m.entity
"""

_LABELLED_SQL = _GATED_SQL + f""",
counts AS (SELECT domain, entity, count(*) AS mentions FROM matches GROUP BY domain, entity),
labelled AS (
  SELECT c.domain, c.entity, l.english_name, {_DISPLAY_SQL.format(k='c.entity')} AS display_name,
         coalesce(l.bloc, 'Outros / Global') AS bloc, c.mentions
  FROM counts c LEFT JOIN entity_labels l USING (entity))
"""

LABEL_ENTITIES_SQL = "WITH " + _LABELLED_SQL + "SELECT * FROM labelled"

BLOC_TOTALS_SQL = "WITH " + _LABELLED_SQL + """,
per AS (SELECT domain, bloc, sum(mentions)::BIGINT AS mentions FROM labelled GROUP BY domain, bloc)
SELECT domain, bloc, mentions, mentions / sum(mentions) OVER (PARTITION BY domain) AS share FROM per
"""

ENTITY_RANKING_SQL = "WITH " + _LABELLED_SQL + """
SELECT domain, english_name, display_name, sum(mentions)::BIGINT AS mentions
FROM labelled WHERE english_name IS NOT NULL GROUP BY domain, english_name, display_name
"""

TOP_PAIRS_SQL = "WITH " + _GATED_SQL + f""",
pairs AS (
  SELECT a.domain, a.entity AS entity_a, b.entity AS entity_b, count(*) AS co_mentions
  FROM matches a JOIN matches b ON a.video_id = b.video_id AND a.seq = b.seq AND a.entity < b.entity
  GROUP BY a.domain, a.entity, b.entity),
ranked_pairs AS (
  SELECT *, row_number() OVER (PARTITION BY domain ORDER BY co_mentions DESC, entity_a, entity_b)::INTEGER AS rank
  FROM pairs)
SELECT r.domain, r.rank, r.entity_a, r.entity_b,
       (SELECT {_DISPLAY_SQL.format(k='r.entity_a')} FROM (SELECT 1) LEFT JOIN entity_labels l ON l.entity = r.entity_a) AS display_a,
       (SELECT {_DISPLAY_SQL.format(k='r.entity_b')} FROM (SELECT 1) LEFT JOIN entity_labels l ON l.entity = r.entity_b) AS display_b,
       r.co_mentions
FROM ranked_pairs r WHERE r.rank <= 20
"""

DAILY_MENTIONS_SQL = "WITH " + _GATED_SQL + """,
days AS (SELECT video_id, CAST(timezone('UTC', published_at) AS DATE) AS day FROM (""" + DEDUPE_LISTING_SQL + """))
SELECT m.domain, m.entity, d.day, count(*) AS mentions
FROM matches m LEFT JOIN days d USING (video_id)
GROUP BY m.domain, m.entity, d.day
"""

MENTION_SURGES_SQL = "WITH d AS (" + DAILY_MENTIONS_SQL + """)
SELECT a.domain, a.entity, a.day, a.mentions, coalesce(sum(b.mentions), 0) / 7::DOUBLE AS baseline,
       a.mentions / (sum(b.mentions) / 7::DOUBLE) AS surge
FROM d a LEFT JOIN d b ON b.domain = a.domain AND b.entity = a.entity AND b.day >= a.day - 7 AND b.day < a.day
WHERE a.day IS NOT NULL GROUP BY a.domain, a.entity, a.day, a.mentions
"""

ENTITY_FIRST_SEEN_SQL = "WITH " + _GATED_SQL + """,
published AS (SELECT video_id, published_at FROM (""" + DEDUPE_LISTING_SQL + """)),
seen AS (
  SELECT m.domain, m.entity, p.published_at, s.channel_id, m.video_id,
         row_number() OVER (PARTITION BY m.domain, m.entity ORDER BY p.published_at ASC NULLS LAST, m.video_id) AS nth
  FROM matches m JOIN silver s ON s.video_id = m.video_id AND s.seq = m.seq LEFT JOIN published p ON p.video_id = m.video_id)
SELECT domain, entity, CAST(timezone('UTC', published_at) AS DATE) AS first_day, published_at, channel_id, video_id
FROM seen WHERE nth = 1
"""

CHANNEL_TOPIC_MIX_SQL = "WITH " + _GATED_SQL + """,
passed AS (SELECT c.channel_id, g.video_id, g.matched_terms
           FROM gate g JOIN (SELECT DISTINCT video_id, channel_id FROM silver) c ON c.video_id = g.video_id),
totals AS (SELECT channel_id, count(*) AS gated_videos FROM passed GROUP BY channel_id),
terms AS (SELECT channel_id, unnest(matched_terms) AS term FROM passed)
SELECT t.channel_id, t.term, count(*) AS videos, n.gated_videos, count(*) / n.gated_videos AS share
FROM terms t JOIN totals n ON n.channel_id = t.channel_id GROUP BY t.channel_id, t.term, n.gated_videos
"""

ENTITY_BRIEFING_SQL = "WITH " + _GATED_SQL + """,
partners AS (
  SELECT a.domain, a.entity, b.entity AS name, count(*) AS n,
         row_number() OVER (PARTITION BY a.domain, a.entity ORDER BY count(*) DESC, b.entity) AS nth
  FROM matches a JOIN matches b ON a.video_id = b.video_id AND a.seq = b.seq AND a.entity <> b.entity
  GROUP BY a.domain, a.entity, b.entity),
terms AS (
  SELECT domain, entity, term AS name, segments AS n,
         row_number() OVER (PARTITION BY domain, entity ORDER BY segments DESC, term) AS nth
  FROM (""" + ENTITY_CONTEXT_SQL + """)),
per AS (SELECT domain, entity, sum(duration) AS seconds FROM matches GROUP BY domain, entity)
SELECT per.domain, per.entity, coalesce(l.bloc, 'Outros / Global') AS bloc, seconds / 60.0 AS minutes,
       seconds / sum(seconds) OVER (PARTITION BY per.domain) AS share,
       p.name AS top_partner, coalesce(p.n, 0)::BIGINT AS partner_segments, t.name AS top_term, coalesce(t.n, 0)::BIGINT AS term_segments
FROM per LEFT JOIN entity_labels l ON l.entity = per.entity
LEFT JOIN partners p ON p.domain = per.domain AND p.entity = per.entity AND p.nth = 1
LEFT JOIN terms t ON t.domain = per.domain AND t.entity = per.entity AND t.nth = 1
"""
