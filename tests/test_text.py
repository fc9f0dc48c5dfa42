import unicodedata
import re

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from captionflow.functions import text as tx
from captionflow.functions.hashing import fingerprint
from captionflow.functions.times import parse_instant


def python_fold(s):
    s = s.lower()
    s = "".join(c for c in unicodedata.normalize("NFD", s) if unicodedata.category(c) != "Mn")
    return re.sub(r"[^a-z]", " ", s)


def python_clean(s):
    return " ".join(t for t in python_fold(s).split() if len(t) >= 3 and t not in tx.STOPWORDS)


CASES = {
    "EUA-China: sanções": "eua china sancoes",
    "covid19brasil": "covid brasil",
    "Straße": "stra",
    "[Música]": "musica",
    "G20 em 2026": "",
    "Então, a RÚSSIA e a Ucrânia discutem um acordo!": "russia ucrania discutem acordo",
    "estados que unidos": "estados unidos",
}


def test_clean_examples(spark):
    df = spark.createDataFrame([(k,) for k in CASES], "t string")
    got = {r.t: r.c for r in df.select("t", tx.clean_text(F.col("t")).alias("c")).collect()}
    assert got == CASES


def test_null_text_stays_null(spark):
    row = spark.createDataFrame([(None,)], "t string").select(
        tx.normalize_text(F.col("t")).alias("n"), tx.clean_text(F.col("t")).alias("c")).first()
    assert row.n is None and row.c is None


@settings(max_examples=1, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40), min_size=30, max_size=60))
def test_fold_matches_unicode_rule_and_is_idempotent(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", tx.normalize_text(F.col("t")).alias("n"), tx.clean_text(F.col("t")).alias("c"),
                     tx.normalize_text(tx.normalize_text(F.col("t"))).alias("nn")).collect()
    for r in rows:
        assert r.n == python_fold(r.t)
        assert r.c == python_clean(r.t)
        assert r.nn == r.n
        assert set(r.n) <= set("abcdefghijklmnopqrstuvwxyz ")


def test_unusual_characters(spark):
    # Decomposed accents, supplementary marks, Hangul (expands to several jamo), emoji.
    texts = ["água", "x\U0001D167y", "한국 각", "❤️ olá", "İstanbul"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for r in df.select("t", tx.normalize_text(F.col("t")).alias("n")).collect():
        assert r.n == python_fold(r.t)


def test_fingerprint(spark):
    schema = "segments array<struct<text:string,start:double,duration:double>>"
    df = spark.createDataFrame([([("olá", 0.0, 1.0), ("mundo", 9.0, 2.0)],),
                                ([("olá", None, None), (None, 1.0, 1.0)],)], schema)
    got = [r.h for r in df.select(fingerprint(F.col("segments")).alias("h")).collect()]
    assert got == ["093ca12d5b187564", None]


def test_parse_instant(spark):
    cases = {
        "2026-05-14T20:01:10.000Z": "2026-05-14 20:01:10",
        "2026-05-20T10:02:17-03:00": "2026-05-20 13:02:17",
        "2026-05-20 10:02:17": "2026-05-20 10:02:17",
        "2026-05-20T10:02:17.123456Z": "2026-05-20 10:02:17.123456",
        "2026-02-30T10:00:00Z": None,
        "2026-05-20T10:02:17": None,
        "2026-05-20 10:02:17Z": None,
        "2026-05-20T10:02:17.1234567Z": None,
        "ontem": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: (None if r.t is None else r.t.strftime("%Y-%m-%d %H:%M:%S.%f").rstrip("0").rstrip("."))
           for r in df.select("s", parse_instant(F.col("s")).alias("t")).collect()}
    assert got == cases
