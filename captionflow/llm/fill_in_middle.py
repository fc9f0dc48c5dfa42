"""Fill-in-the-middle texts: prefix, middle and suffix of a document in an order that trains infilling.

A text is cut between tokens, and a token is a run of ASCII letters or any other single character.
Where each token ends is kept in a learned rank index: a few straight lines predict the offset of the
k-th boundary to within a fixed error, and one stored byte per boundary corrects the prediction
exactly.  So any number of cuts can be looked up in a text of any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from captionflow.llm.staging import text_batches

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Forms of a document: as it is, prefix first, suffix first.
PLAIN, PSM, SPM = "plain", "psm", "spm"


def boundaries(text: str) -> np.ndarray:
    """Offsets, in characters, where the first 0, 1, 2, ... tokens of ``text`` end."""
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    letter = (codes | 32) - np.uint32(97) < 26
    inner = np.flatnonzero(~(letter[:-1] & letter[1:])) + 1
    return np.concatenate(([0], inner, [len(codes)] if len(codes) else [])).astype(np.int64)


@dataclass(frozen=True)
class RankIndex:
    """Boundary offsets as straight lines and one signed byte of correction per boundary."""

    first: np.ndarray
    base: np.ndarray
    slope: np.ndarray
    residual: np.ndarray

    @classmethod
    def fit(cls, offsets: np.ndarray, error: int = 126) -> RankIndex:
        """Cover ``offsets`` (ascending) with lines that miss none of them by more than ``error``.

        Each line starts at an offset and goes on for as long as some slope stays within the error.
        """
        lines, at, ahead = [], 0, 1024
        while at < len(offsets):
            rise = offsets[at + 1:at + 1 + ahead] - offsets[at]
            steps = np.arange(1, len(rise) + 1)
            least = np.maximum.accumulate((rise - error) / steps)
            most = np.minimum.accumulate((rise + error) / steps)
            length = int(np.searchsorted(least > most, True))
            if length == ahead and at + 1 + length < len(offsets):
                ahead *= 4  # the line may go on beyond what was looked at
                continue
            lines.append((at, offsets[at], (least[length - 1] + most[length - 1]) / 2 if length else 0.0))
            at += length + 1
        first, base, slope = (np.array(part, kind) for part, kind in zip(zip(*lines), (np.int64, np.int64, np.float64)))
        index = cls(first, base, slope, np.zeros(0, np.int8))
        return cls(first, base, slope, (offsets - index.predict(np.arange(len(offsets)))).astype(np.int8))

    def predict(self, ranks: np.ndarray) -> np.ndarray:
        line = np.searchsorted(self.first, ranks, "right") - 1
        return self.base[line] + np.floor(self.slope[line] * (ranks - self.first[line])).astype(np.int64)

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        """Exact offsets of the given boundaries."""
        return self.predict(ranks) + self.residual[ranks]


def draws(key: Column, seed: int) -> list[Column]:
    """Four even draws from 0 to 2^32 - 1 for each key; they depend on key and seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * n, 8), 16, 10).cast("long") for n in range(4)]


def fill_in_middle(docs: DataFrame, seed: int = 1, transformed_percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """Transform the ``text`` of every document, whole; one row per document.

    Columns: ``doc_id``, ``n`` (tokens), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.
    Both cuts are even draws among all boundaries.  A text stays as it is in (100 -
    ``transformed_percent``) % of cases, when it is null or empty (``output`` is then empty), and when it
    holds one of the markers, since it could not be told apart again; its ``*_chars`` are null.
    Repeated rows give equal results, a null ``doc_id`` draws like an empty one, other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            rows = []
            for key, text, *drawn in zip(*(column.to_pylist() for column in batch.columns)):
                rows.append((key, *transform(text or "", *drawn)))
            kinds = [batch.schema.field(0).type, pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

    def transform(text: str, one: int, other: int, whether: int, order: int) -> tuple:
        offsets = boundaries(text)
        n = len(offsets) - 1
        if not text or whether % 100 >= transformed_percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
            return n, PLAIN, None, None, text
        cuts = np.sort([one % (n + 1), other % (n + 1)])
        start, end = RankIndex.fit(offsets).offsets(cuts).tolist()
        prefix, middle, suffix = text[:start], text[start:end], text[end:]
        if order % 100 < suffix_first_percent:
            return n, SPM, start, end - start, "".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle))
        return n, PSM, start, end - start, "".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))

    drawn = [draw.alias(f"draw{n}") for n, draw in enumerate(draws(F.col("doc_id"), seed))]
    return docs.select("doc_id", "text", *drawn).mapInArrow(
        run, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that a transformed document was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")  # the first part, before the first marker, is empty
    return (F.when(form == PSM, F.concat(F.get(parts, 1), F.get(parts, 3), F.get(parts, 2)))
            .when(form == SPM, F.concat(F.get(parts, 2), F.get(parts, 3), F.get(parts, 1)))
            .otherwise(output))
