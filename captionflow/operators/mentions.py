"""Topic gate, entity matching and the mention analytics built on the matches.

A key (trigger term or entity) matches text when ' ' + key + ' ' occurs in ' ' + text + ' '.
Trigger terms reach each segment through an equi-join on its domain and are tested with
``contains`` inside the row.  The entity lexicon is a small dimension: when it holds at most
``INLINE_LEXICON_LIMIT`` keys it is inlined as an array literal and tested the same way, so
each segment's row carries its entity set and pairs need no shuffle by segment.  A larger
lexicon is matched by an equi-join of the segment's n-grams with the keys instead (cleaned
text holds only ``a-z`` and single spaces, so a match is an n-gram equal to the key).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from captionflow.functions.text import ngrams, word_count

# Bloc of an entity whose label has none.
DEFAULT_BLOC = "Outros / Global"
# Largest lexicon tested inline per segment; beyond it entities are matched by a join.
INLINE_LEXICON_LIMIT = 2000


def _padded(col) -> Column:
    return F.concat(F.lit(" "), col, F.lit(" "))


def keys_in(text: Column, keys: Column) -> Column:
    """The keys (an array column) occurring in ``text`` as whole words, in key order.

    ``text`` is evaluated once, and word limits are only looked at for keys that occur at all.
    """
    return F.transform(F.array(text), lambda t: F.filter(
        keys, lambda k: t.contains(k) & _padded(t).contains(_padded(k))))[0]


def _tokens(silver: DataFrame) -> DataFrame:
    return silver.withColumn("_tok", F.split("clean_text", " "))


def assemble_documents(silver: DataFrame) -> DataFrame:
    """Each video's clean segments joined with single spaces in ascending ``seq`` order."""
    ordered = F.array_sort(F.collect_list(F.struct("seq", "clean_text")))
    return silver.groupBy("video_id", "domain").agg(
        F.array_join(F.transform(ordered, lambda x: x["clean_text"]), " ").alias("document"),
        F.count(F.lit(1)).alias("n_segments"))


def segment_term_hits(silver: DataFrame, dterms: DataFrame) -> DataFrame:
    """(video_id, domain, seq, term) for each domain term occurring inside one segment."""
    t = silver.join(dterms, "domain")
    return (t.select("video_id", "domain", "seq", keys_in(F.col("clean_text"), F.col("terms")).alias("_h"))
            .where(F.size("_h") > 0)
            .select("video_id", "domain", "seq", F.explode("_h").alias("term")))


def boundary_term_hits(silver: DataFrame, dterms: DataFrame, span: int) -> DataFrame | None:
    """(video_id, domain, term) for terms of up to ``span`` words crossing segment boundaries.

    Only each segment's first and last ``span - 1`` tokens move through the shuffle: the last
    tokens are joined with the first tokens of the following segments (each silver segment has
    at least one token, and a following segment's first tokens are taken whole only when they
    are the whole segment, so the joined tokens are always a contiguous run of the document).
    """
    if span < 2:
        return None
    k = span - 1
    tok = F.split("clean_text", " ")
    n = F.size(tok)
    edges = silver.select(
        "video_id", "domain", "seq",
        F.slice(tok, 1, k).alias("head"),
        F.slice(tok, F.greatest(n - k + 1, F.lit(1)), k).alias("tail"))
    following = Window.partitionBy("video_id").orderBy("seq").rowsBetween(1, k)
    joined = (edges.withColumn("_next", F.flatten(F.collect_list("head").over(following)))
              .where(F.size("_next") > 0)
              .join(dterms, "domain"))
    run = F.array_join(F.concat("tail", F.slice("_next", 1, k)), " ")
    multi = F.filter("terms", lambda t: t.contains(" "))
    return (joined.select("video_id", "domain", keys_in(run, multi).alias("_h")).where(F.size("_h") > 0)
            .select("video_id", "domain", F.explode("_h").alias("term")))


def topic_gate(silver: DataFrame, dterms: DataFrame, span: int) -> DataFrame:
    """Videos whose document holds any of their domain's terms as whole words, with the
    distinct matched terms in ascending order.  ``span`` is the longest term in words."""
    hits = segment_term_hits(silver, dterms).select("video_id", "domain", "term")
    cross = boundary_term_hits(silver, dterms, span)
    if cross is not None:
        hits = hits.unionByName(cross)
    return hits.groupBy("video_id", "domain").agg(F.array_sort(F.collect_set("term")).alias("matched_terms"))


def lexicon(labels: DataFrame) -> DataFrame:
    return labels.select("entity").where(F.col("entity").isNotNull()).distinct()


def inline_lexicon(labels: DataFrame, limit: int = INLINE_LEXICON_LIMIT) -> list[str] | None:
    """The lexicon keys, sorted, when there are at most ``limit`` (reads at most limit + 1)."""
    keys = [r["entity"] for r in lexicon(labels).limit(limit + 1).collect()]
    return None if len(keys) > limit else sorted(keys)


def longest_entity(labels: DataFrame) -> int:
    """Longest lexicon key in words (one scalar); bounds the n-grams to generate."""
    row = lexicon(labels).agg(F.max(word_count(F.col("entity"))).alias("m")).first()
    return int(row["m"] or 0)


def segment_entities(silver: DataFrame, labels: DataFrame, *carry: str,
                     keys: list[str] | None = None, span: int | None = None) -> DataFrame:
    """(video_id, seq, domain, duration, ..., entities) for every segment naming an entity;
    ``entities`` is the sorted set of keys it names.  Repeats in a segment count once,
    overlapping names all match and names never span segments.

    Pass ``keys`` from :func:`inline_lexicon` to test them inside each row; otherwise the
    segment's n-grams (up to ``span`` words) are equi-joined with the lexicon and regrouped.
    """
    cols = ["video_id", "seq", "domain", "duration", *carry]
    if keys is not None:
        found = keys_in(F.col("clean_text"), F.array(*[F.lit(k) for k in keys]).cast("array<string>"))
        return silver.select(*cols, found.alias("entities")).where(F.size("entities") > 0)
    grams = F.array_distinct(ngrams(F.split("clean_text", " "), F.lit(max(span or 0, 0))))
    hits = silver.select(*cols, F.explode(grams).alias("entity")).join(lexicon(labels), "entity")
    return hits.groupBy(*cols).agg(F.array_sort(F.collect_list("entity")).alias("entities"))


def entity_hits(silver: DataFrame, labels: DataFrame, span: int, *carry: str) -> DataFrame:
    """(video_id, seq, entity, domain, duration, ...) for every segment naming an entity."""
    seg = segment_entities(silver, labels, *carry, keys=inline_lexicon(labels), span=span)
    return explode_entities(seg, *carry)


def explode_entities(seg: DataFrame, *carry: str) -> DataFrame:
    return seg.select("video_id", "seq", F.explode("entities").alias("entity"), "domain", "duration", *carry)


def match_entities(hits: DataFrame, gated: DataFrame) -> DataFrame:
    """Entity hits (or segment entity sets) restricted to segments of topic-gated videos."""
    return hits.join(gated.select("video_id"), "video_id", "left_semi")


def mention_counts(matches: DataFrame) -> DataFrame:
    """Matching segments per (domain, entity)."""
    return matches.groupBy("domain", "entity").agg(F.count(F.lit(1)).alias("mentions"))


def co_mention_counts_from_sets(sets: DataFrame) -> DataFrame:
    """Segments naming each unordered pair of distinct entities, ``entity_a < entity_b``.

    Pairs are expanded inside each segment's row from its sorted entity set (at most
    n*(n-1)/2 for n entities named in one segment), so no self-join is needed.
    """
    pairs = F.flatten(F.transform(F.sequence(F.lit(1), F.size("entities")), lambda i: F.transform(
        F.slice("entities", i + 1, F.size("entities")),
        lambda b: F.struct(F.element_at("entities", i).alias("a"), b.alias("b")))))
    return (sets.where(F.size("entities") > 1).select("domain", F.explode(pairs).alias("p"))
            .groupBy("domain", F.col("p.a").alias("entity_a"), F.col("p.b").alias("entity_b"))
            .agg(F.count(F.lit(1)).alias("co_mentions")))


def segment_entity_sets(matches: DataFrame) -> DataFrame:
    """Sorted entity set per matching segment, from one-row-per-entity matches."""
    return matches.groupBy("video_id", "seq", "domain").agg(
        F.array_sort(F.collect_list("entity")).alias("entities"))


def co_mention_counts(matches: DataFrame) -> DataFrame:
    """Co-mention counts from one-row-per-entity matches (regrouped by segment first)."""
    return co_mention_counts_from_sets(segment_entity_sets(matches))


def _with_share(df: DataFrame, value: str) -> DataFrame:
    total = F.sum(value).over(Window.partitionBy("domain"))
    return df.withColumn("minutes", F.col(value) / 60.0).withColumn("share", F.col(value) / total)


def share_of_voice_entity(matches: DataFrame) -> DataFrame:
    """Seconds, minutes and domain share of exposure per entity; a segment gives its full
    duration to each entity it names."""
    per = matches.groupBy("domain", "entity").agg(F.sum("duration").alias("seconds"))
    return _with_share(per, "seconds").select("domain", "entity", "seconds", "minutes", "share")


def share_of_voice_bloc(matches: DataFrame, labels: DataFrame) -> DataFrame:
    """Exposure per bloc; a segment gives its duration once to each bloc it names."""
    blocs = labels.select("entity", F.coalesce("bloc", F.lit(DEFAULT_BLOC)).alias("bloc"))
    per_segment = (matches.join(blocs, "entity")
                   .groupBy("domain", "bloc", "video_id", "seq")
                   .agg(F.first("duration").alias("duration")))
    per = per_segment.groupBy("domain", "bloc").agg(F.sum("duration").alias("seconds"))
    return _with_share(per, "seconds").select("domain", "bloc", "seconds", "minutes", "share")


def entity_context(matches: DataFrame, term_hits: DataFrame) -> DataFrame:
    """Segments where an entity and a trigger term of the domain occur together."""
    terms = term_hits.select("video_id", "seq", "term")
    return (matches.join(terms, ["video_id", "seq"])
            .groupBy("domain", "entity", "term").agg(F.count(F.lit(1)).alias("segments")))


def mentions_by_channel(matches: DataFrame) -> DataFrame:
    """Mentions and distinct videos per (channel_id, entity); ``matches`` carries channel_id."""
    return matches.groupBy("channel_id", "entity").agg(
        F.count(F.lit(1)).alias("mentions"), F.count_distinct("video_id").alias("videos"))


def daily_mentions(matches: DataFrame, video_days: DataFrame) -> DataFrame:
    """Mentions per (domain, entity, UTC publication day of the video); day may be null."""
    return (matches.join(video_days.select("video_id", "day"), "video_id", "left")
            .groupBy("domain", "entity", "day").agg(F.count(F.lit(1)).alias("mentions")))


def mention_surges(daily: DataFrame, window: int = 7) -> DataFrame:
    """Mentions per day, their average over the ``window`` calendar days before (``baseline``; days
    without mentions count as 0) and the ratio of both (``surge``; null without a baseline)."""
    before = Window.partitionBy("domain", "entity").orderBy(F.unix_date("day")).rangeBetween(-window, -1)
    return (daily.where(F.col("day").isNotNull())
            .withColumn("baseline", F.coalesce(F.sum("mentions").over(before), F.lit(0)) / float(window))
            .withColumn("surge", F.when(F.col("baseline") > 0, F.col("mentions") / F.col("baseline")))
            .select("domain", "entity", "day", "mentions", "baseline", "surge"))


def entity_first_seen(matches: DataFrame, published: DataFrame) -> DataFrame:
    """The earliest-published video naming each entity; ``matches`` carries channel_id.  Videos
    without a publish time come last, ties go to the smallest video_id."""
    videos = matches.select("domain", "entity", "video_id", "channel_id").distinct()
    order = F.struct(F.col("published_at").isNull().alias("unknown"), "published_at", "video_id", "channel_id")
    return (videos.join(published, "video_id", "left").groupBy("domain", "entity").agg(F.min(order).alias("_f"))
            .select("domain", "entity", F.to_date("_f.published_at").alias("first_day"), "_f.published_at",
                    "_f.channel_id", "_f.video_id"))


def channel_topic_mix(gated: DataFrame, channels: DataFrame) -> DataFrame:
    """Topic-gated videos per channel and matched term, and their share of the channel's gated videos."""
    videos = gated.select("video_id", "matched_terms").join(channels.select("video_id", "channel_id"), "video_id")
    totals = videos.groupBy("channel_id").agg(F.count(F.lit(1)).alias("gated_videos"))
    per = (videos.select("channel_id", F.explode("matched_terms").alias("term"))
           .groupBy("channel_id", "term").agg(F.count(F.lit(1)).alias("videos")))
    return per.join(totals, "channel_id").select(
        "channel_id", "term", "videos", "gated_videos", (F.col("videos") / F.col("gated_videos")).alias("share"))
