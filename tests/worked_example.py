"""A small made-up channel with four videos, used by several tests.

All rows here are invented for the tests: one channel, no mark, default trigger terms.
v1..v4 are published in that order inside the lookback; v4 has no caption track.
"""

from datetime import datetime, timezone

from captionflow.sources import schemas

AS_OF = datetime(2026, 6, 1, tzinfo=timezone.utc)
CHANNEL = "UC_example_channel_0001"
DOMAIN = "geopolitica"

SEGMENTS = {
    "v1": [("Então, a RÚSSIA e a Ucrânia discutem um acordo!", 0.0, 4.0),
           ("É, né?", 4.0, 1.0),
           ("Rússia, Rússia e China.", 5.0, 3.0),
           ("EUA, ou Estados Unidos, e a África do Sul", 8.0, 6.0),
           ("O Paquistão irá responder", 14.0, 2.0)],
    "v2": [("Brasil e Argentina: guerras no futebol", 0.0, 5.0)],
    "v3": [("Guerra na fronteira", 0.0, 2.0),
           ("Israel responde", 2.0, 0.0)],
}

PUBLISHED = {"v1": "2026-05-20T10:00:00Z", "v2": "2026-05-21T10:00:00Z",
             "v3": "2026-05-22T10:00:00Z", "v4": "2026-05-23T10:00:00Z"}

# Entity labels for the example (blocs and names invented for the test).
LABELS = [
    ("russia", "Russia", "Rússia", "Bloco Sul"),
    ("china", "China", "China", "Bloco Sul"),
    ("eua", "United States", None, "Bloco Norte"),
    ("estados unidos", "United States", "Estados Unidos", "Bloco Norte"),
    ("ucrania", "Ukraine", "Ucrânia", "Bloco Leste"),
    ("ira", "Iran", "Irã", "Bloco Centro"),
    ("israel", "Israel", "Israel", "Bloco Centro"),
    ("paquistao", None, "Paquistão", None),
    ("brasil", "Brazil", "Brasil", "Bloco Sul"),
    ("argentina", "Argentina", "Argentina", None),
    ("africa do sul", "South Africa", "África do Sul", "Bloco Sul"),
]


def tracks(spark):
    fetched = datetime(2026, 5, 25, tzinfo=timezone.utc)
    rows = [(vid, "pt", fetched, [tuple(s) for s in segs]) for vid, segs in SEGMENTS.items()]
    return spark.createDataFrame(rows, schemas.CAPTION_TRACKS)


def chosen(spark):
    from pyspark.sql import functions as F
    return (tracks(spark).withColumn("channel_id", F.lit(CHANNEL)).withColumn("domain", F.lit(DOMAIN))
            .withColumn("n_segments", F.size("segments").cast("bigint")))


def labels(spark):
    return spark.createDataFrame(LABELS, schemas.ENTITY_LABELS)


def channels(spark):
    return spark.createDataFrame([(CHANNEL, "Canal Exemplo", DOMAIN, 30, 13, None, True, 30, None)],
                                 schemas.CHANNEL_CONFIG)
