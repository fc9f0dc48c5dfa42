"""Content fingerprints of caption tracks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FINGERPRINT_HEX_DIGITS = 16


def fingerprint(segments: Column) -> Column:
    """First 16 hex digits of SHA-256 over the raw segment texts joined by one space.

    Starts and durations are ignored; texts are used as given.  Null when any text is null.
    """
    texts = F.transform(segments, lambda s: s["text"])
    digest = F.sha2(F.array_join(texts, " "), 256)
    return F.when(F.exists(segments, lambda s: s["text"].isNull()), F.lit(None).cast("string")) \
        .otherwise(F.substring(digest, 1, FINGERPRINT_HEX_DIGITS))
