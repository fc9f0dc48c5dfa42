"""Dashboard tables over gold: labelled counts, bloc shares, ranking and top pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from captionflow.functions.text import capitalize_first
from captionflow.operators.mentions import DEFAULT_BLOC

TOP_PAIRS = 20


def _display(labels: DataFrame, key: str, out: str) -> DataFrame:
    return labels.select(F.col("entity").alias(key), F.col("display_name").alias(out))


def label_entities(counts: DataFrame, labels: DataFrame) -> DataFrame:
    """English name (may be null), display name (label, else the key with its first character
    uppercased) and bloc (label, else the default bloc) per mention count row."""
    joined = counts.join(labels, "entity", "left")
    return joined.select(
        "domain", "entity", "english_name",
        F.coalesce("display_name", capitalize_first(F.col("entity"))).alias("display_name"),
        F.coalesce("bloc", F.lit(DEFAULT_BLOC)).alias("bloc"),
        "mentions")


def bloc_totals(labelled: DataFrame) -> DataFrame:
    """Mentions per bloc, before unnamed entities are dropped, and the bloc's domain share."""
    per = labelled.groupBy("domain", "bloc").agg(F.sum("mentions").cast("bigint").alias("mentions"))
    total = F.sum("mentions").over(Window.partitionBy("domain"))
    return per.withColumn("share", F.col("mentions") / total)


def entity_ranking(labelled: DataFrame) -> DataFrame:
    """Mentions per (English name, display name), unnamed entities dropped, ascending."""
    return (labelled.where(F.col("english_name").isNotNull())
            .groupBy("domain", "english_name", "display_name")
            .agg(F.sum("mentions").cast("bigint").alias("mentions"))
            .orderBy("domain", "mentions", "english_name", "display_name"))


def top_pairs(pairs: DataFrame, labels: DataFrame, k: int = TOP_PAIRS) -> DataFrame:
    """The ``k`` most frequent pairs per domain (ties by entity_a, entity_b), display names on
    both sides.  The literal rank limit lets Spark cut each task's rows before the shuffle."""
    order = Window.partitionBy("domain").orderBy(F.desc("co_mentions"), "entity_a", "entity_b")
    top = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= F.lit(int(k)))
    a = _display(labels, "entity_a", "_da")
    b = _display(labels, "entity_b", "_db")
    return (top.join(a, "entity_a", "left").join(b, "entity_b", "left").select(
        "domain", "rank", "entity_a", "entity_b",
        F.coalesce("_da", capitalize_first(F.col("entity_a"))).alias("display_a"),
        F.coalesce("_db", capitalize_first(F.col("entity_b"))).alias("display_b"),
        "co_mentions"))


def _most(counts: DataFrame, name: str, n: str, into: str, into_n: str) -> DataFrame:
    """The name with the greatest count per domain and entity, ties to the smallest name."""
    best = F.min(F.struct((-F.col(n)).alias("n"), F.col(name).alias("name")))
    return (counts.groupBy("domain", "entity").agg(best.alias("_b"))
            .select("domain", "entity", F.col("_b.name").alias(into), (-F.col("_b.n")).alias(into_n)))


def entity_briefing(voice: DataFrame, labels: DataFrame, pairs: DataFrame, terms: DataFrame) -> DataFrame:
    """Share of voice per entity with its bloc, the entity it shares the most segments with and the
    trigger term it occurs with most (null and 0 where there is none)."""
    sides = pairs.select("domain", F.explode(F.array(
        F.struct(F.col("entity_a").alias("entity"), F.col("entity_b").alias("partner")),
        F.struct(F.col("entity_b").alias("entity"), F.col("entity_a").alias("partner")))).alias("_s"), "co_mentions")
    partner = _most(sides.select("domain", "_s.*", "co_mentions"), "partner", "co_mentions", "top_partner", "partner_segments")
    term = _most(terms, "term", "segments", "top_term", "term_segments")
    return (voice.join(labels.select("entity", "bloc"), "entity", "left")
            .join(partner, ["domain", "entity"], "left").join(term, ["domain", "entity"], "left")
            .select("domain", "entity", F.coalesce("bloc", F.lit(DEFAULT_BLOC)).alias("bloc"), "minutes", "share",
                    "top_partner", F.coalesce("partner_segments", F.lit(0)).cast("bigint").alias("partner_segments"),
                    "top_term", F.coalesce("term_segments", F.lit(0)).cast("bigint").alias("term_segments")))
