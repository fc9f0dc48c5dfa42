from pyspark.sql import functions as F

from captionflow.functions.times import ts_literal
from captionflow.operators import channels as ch
from captionflow.operators import ledger as lg
from captionflow.operators import mentions as mn
from captionflow.operators import quality as q
from captionflow.operators import reports as rp
from captionflow.sources import schemas

from worked_example import AS_OF, CHANNEL, DOMAIN, PUBLISHED, chosen, channels, labels


def _silver(spark):
    rows = q.segment_rows(chosen(spark), "channel_id", "domain")
    return rows, q.silver_rows(rows, F.to_date(ts_literal(AS_OF)), "channel_id")


def _matches(spark):
    rows, silver = _silver(spark)
    dterms = ch.domain_terms(channels(spark))
    gated = mn.topic_gate(silver, dterms, 1)
    hits = mn.entity_hits(silver, labels(spark), 3)
    return silver, gated, mn.match_entities(hits, gated), dterms


def test_silver_and_quarantine(spark):
    rows, silver = _silver(spark)
    got = sorted((r.video_id, r.seq, r.clean_text, r.n_words) for r in silver.collect())
    assert got == [("v1", 0, "russia ucrania discutem acordo", 4), ("v1", 2, "russia russia china", 3),
                   ("v1", 3, "eua estados unidos africa sul", 5), ("v1", 4, "paquistao ira responder", 3),
                   ("v2", 0, "brasil argentina guerras futebol", 4)]
    quarantined = sorted((r.video_id, r.seq, r.reason) for r in q.quarantine_rows(rows, F.current_date()).collect())
    assert quarantined == [("v1", 1, "empty_text"), ("v3", 0, "rejected_video"), ("v3", 1, "failed_rule")]
    assert rows.count() == silver.count() + len(quarantined)


def test_gate_matches_and_counts(spark):
    silver, gated, matches, _ = _matches(spark)
    assert [(r.video_id, r.matched_terms) for r in gated.collect()] == [("v1", ["acordo"])]
    counts = {r.entity: r.mentions for r in mn.mention_counts(matches).collect()}
    assert counts == {"russia": 2, "china": 1, "estados unidos": 1, "eua": 1, "ira": 1, "paquistao": 1, "ucrania": 1}
    pairs = {(r.entity_a, r.entity_b): r.co_mentions for r in mn.co_mention_counts(matches).collect()}
    assert pairs == {("china", "russia"): 1, ("estados unidos", "eua"): 1, ("ira", "paquistao"): 1,
                     ("russia", "ucrania"): 1}


def test_reports(spark):
    _, _, matches, dterms = _matches(spark)
    labelled = rp.label_entities(mn.mention_counts(matches), labels(spark))
    blocs = {r.bloc: (r.mentions, r.share) for r in rp.bloc_totals(labelled).collect()}
    assert blocs == {"Bloco Sul": (3, 0.375), "Bloco Norte": (2, 0.25), "Bloco Leste": (1, 0.125),
                     "Bloco Centro": (1, 0.125), "Outros / Global": (1, 0.125)}
    ranking = {(r.english_name, r.display_name): r.mentions for r in rp.entity_ranking(labelled).collect()}
    assert len(ranking) == 6
    assert ranking[("United States", "Eua")] == 1 and ranking[("United States", "Estados Unidos")] == 1
    assert all(name != "Paquistão" for _, name in ranking)
    sov = {r.entity: r.seconds for r in mn.share_of_voice_entity(matches).collect()}
    assert sov == {"russia": 7.0, "estados unidos": 6.0, "eua": 6.0, "ucrania": 4.0, "china": 3.0, "ira": 2.0,
                   "paquistao": 2.0}
    sob = {r.bloc: r.seconds for r in mn.share_of_voice_bloc(matches, labels(spark)).collect()}
    assert sob["Bloco Norte"] == 6.0
    silver, _, _, _ = _matches(spark)
    ctx = {(r.entity, r.term): r.segments for r in mn.entity_context(matches, mn.segment_term_hits(silver, dterms)).collect()}
    assert ctx == {("russia", "acordo"): 1, ("ucrania", "acordo"): 1}
    top = rp.top_pairs(mn.co_mention_counts(matches), labels(spark)).collect()
    assert [(r.rank, r.entity_a, r.entity_b) for r in top][0] == (1, "china", "russia")
    assert {r.display_a for r in top} >= {"China", "Estados Unidos"}


def test_cycle_outcomes(spark):
    selected = spark.createDataFrame(
        [(v, CHANNEL, DOMAIN, p, f"title {v}") for v, p in PUBLISHED.items()],
        "video_id string, channel_id string, domain string, published_at string, title string"
    ).withColumn("published_at", F.col("published_at").cast("timestamp"))
    rows = q.segment_rows(chosen(spark), "channel_id", "domain")
    facts = q.assess_tracks(chosen(spark), rows)
    empty_ledger = spark.createDataFrame([], schemas.LEDGER)
    empty_marks = spark.createDataFrame([], schemas.MARKS)
    outcomes = lg.classify(selected, facts, empty_ledger)
    got = {r.video_id: (r.outcome, r.transcript_len, r.error) for r in outcomes.collect()}
    assert got["v1"] == ("ingested", 4, None) and got["v2"] == ("ingested", 1, None)
    assert got["v3"][0] == "failed" and "duration_gt_0" in got["v3"][2]
    assert got["v4"] == ("failed", None, "sem legenda")
    as_of = ts_literal(AS_OF)
    ledger = lg.apply_outcomes(lg.register(empty_ledger, selected, as_of), outcomes, as_of, F.lit(1))
    states = {r.video_id: (r.status, r.attempts, r.transcript_len) for r in ledger.collect()}
    assert states == {"v1": ("INGESTED", 1, 4), "v2": ("INGESTED", 1, 1), "v3": ("FAILED", 1, 0), "v4": ("FAILED", 1, 0)}
    marks = lg.advance_watermarks(empty_marks, selected, outcomes, as_of).collect()
    assert len(marks) == 1 and marks[0].videos_total == 2
    assert marks[0].last_published_at.strftime("%Y-%m-%d") == "2026-05-23"
    runs = lg.summarize_cycle(ch.active_channels(channels(spark)), outcomes, as_of, F.lit(1)).collect()
    assert [(r.discovered, r.ingested, r.skipped, r.failed) for r in runs] == [(4, 2, 0, 2)]
    # A second cycle over the same videos: everything ingested is now unchanged.
    again = {r.video_id: r.outcome for r in lg.classify(selected, facts, ledger).collect()}
    assert again["v1"] == "skipped" and again["v2"] == "skipped"


def test_two_word_term_spans_segments(spark):
    rows = spark.createDataFrame(
        [("w1", 0, "tropas cessar", 1.0, 1.0, 2, DOMAIN), ("w1", 1, "fogo agora", 2.0, 1.0, 2, DOMAIN),
         ("w2", 0, "cessar fogo", 0.0, 1.0, 2, DOMAIN)],
        "video_id string, seq bigint, clean_text string, start double, duration double, n_words bigint, domain string")
    dterms = spark.createDataFrame([(DOMAIN, ["cessar fogo"], 2)], "domain string, terms array<string>, max_words int")
    gated = {r.video_id: r.matched_terms for r in mn.topic_gate(rows, dterms, 2).collect()}
    assert gated == {"w1": ["cessar fogo"], "w2": ["cessar fogo"]}
    lex = spark.createDataFrame([("cessar fogo", None, None, None)], schemas.ENTITY_LABELS)
    hits = mn.entity_hits(rows, lex, 2).collect()
    assert [(r.video_id, r.seq) for r in hits] == [("w2", 0)]
