"""Pack tokenized documents into sequences of fixed length, with minimum bin slack.

Each document is cut into full sequences and a remainder.  How the remainders share sequences depends
only on how many there are of each length, a table with fewer rows than a sequence has tokens.  For
each new sequence a subset-sum table of bits finds the remaining lengths that fill it closest to the
brim, and tracing the table back gives how many of each length to take.  The same filling is repeated as long as the lengths last,
so the plan stays small however many documents there are.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from captionflow.llm.staging import Workspace, number_rows, text_batches

#: Separator of token numbers that are joined.
NOTHING = pa.scalar(b"", pa.large_binary())


class WordEncoder:
    """Token numbers of texts for a tokenizer that drops white space, so that words can be encoded
    one by one.  Each distinct word of the texts given together is encoded once; Arrow finds the distinct
    words and puts their numbers in the place of the words.

    Most words are Latin letters with or without punctuation behind them.  If the tokenizer marks where letters and
    punctuation end, their distinct parts are encoded many at a time and cut apart at these marks.
    """

    #: A word of letters and the punctuation behind them, whose tokens do not depend on each other.
    PARTS = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<rest>[!-/:-@\[-`{-~]*)$"
    #: Parts joined to one text, and texts given to the tokenizer at a time.
    TOGETHER = 300

    def __init__(self, tokenizer_file: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already keep all cores busy
        self.tokenizer = Tokenizer.from_buffer(tokenizer_file)
        mark = json.loads(tokenizer_file)["model"].get("end_of_word_suffix")
        vocabulary = self.tokenizer.get_vocab()
        self.ends_part = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.ends_part[[number for token, number in vocabulary.items() if mark and token.endswith(mark)]] = True
        self.folds = self._encode(["A"]) == self._encode(["a"])

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [one.ids for one in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _numbers(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The token numbers of all texts in a row, and where those of each text end."""
        found = [np.array(ids, "<u4") for at in range(0, len(texts), self.TOGETHER)
                 for ids in self._encode(texts[at:at + self.TOGETHER].to_pylist())]
        return np.concatenate([np.empty(0, "<u4"), *found]), np.cumsum([len(ids) for ids in found], dtype=np.int64)

    @staticmethod
    def _cut(numbers: np.ndarray, ends: np.ndarray) -> pa.Array:
        offsets = np.concatenate([[0], 4 * ends]).astype(np.int64)
        return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(numbers)])

    def _encode_parts(self, parts: pa.Array) -> pa.Array:
        """Token numbers of each part; null for null."""
        parts = parts.dictionary_encode()
        distinct = parts.dictionary
        groups = pa.array([*range(0, len(distinct), self.TOGETHER), len(distinct)], pa.int32())
        numbers, _ = self._numbers(pc.binary_join(pa.ListArray.from_arrays(groups, distinct), " "))
        return self._cut(numbers, np.flatnonzero(self.ends_part[numbers]) + 1).take(parts.indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Token numbers of each word."""
        if not self.ends_part.any():
            return self._cut(*self._numbers(words))
        parts = pc.extract_regex(words, self.PARTS)
        letters, rest = pc.struct_field(parts, "letters"), pc.struct_field(parts, "rest")
        letters = self._encode_parts(pc.utf8_lower(letters) if self.folds else letters)
        rest = self._encode_parts(pc.if_else(pc.equal(rest, ""), None, rest)).fill_null(b"")
        encoded = pc.binary_join_element_wise(letters, rest, NOTHING)
        others = encoded.is_null()
        return pc.replace_with_mask(encoded, others, self._cut(*self._numbers(words.filter(others))))

    def encode_all(self, texts: pa.Array | list[str]) -> Iterator[bytes]:
        """Token numbers of each text as little-endian unsigned 32-bit integers."""
        words = pc.ascii_split_whitespace(texts)
        found = words.values.dictionary_encode()
        numbers = self._encode_words(found.dictionary).take(found.indices)
        return (ids.as_py() for ids in pc.binary_join(pa.ListArray.from_arrays(words.offsets, numbers), NOTHING))


@lru_cache(2)
def _encoder(tokenizer_file: bytes) -> WordEncoder:
    return WordEncoder(tokenizer_file)


def joined_batches(batches: Iterator[pa.RecordBatch], most: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Join small batches and cut large ones to about ``most`` bytes, or a single longer text: the more texts
    are encoded together, the more words they share."""
    held, size = [], 0
    for batch in text_batches(batches, most=most):
        if held and size + batch.nbytes > most:
            yield pa.concat_batches(held)
            held, size = [], 0
        held.append(batch)
        size += batch.nbytes
    if held:
        yield pa.concat_batches(held)


def cut_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 4096) -> DataFrame:
    """Tokenize each ``text``, add ``end_id``, and cut it every ``capacity`` tokens.

    One row per piece: ``doc_id``, ``start``, ``length``, ``ids_crc32`` of the piece's numbers, and
    ``doc_tokens``.  A null or empty text is the end token alone.
    """
    with open(tokenizer_path, "rb") as file:
        shipped = docs.sparkSession.sparkContext.broadcast(file.read())
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shipped.value)
        for batch in joined_batches(batches):
            rows = []
            for key, ids in zip(batch.column(0).to_pylist(), encoder.encode_all(batch.column(1).fill_null(""))):
                ids += end
                for at in range(0, len(ids), 4 * capacity):
                    piece = ids[at:at + 4 * capacity]
                    rows.append((key, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
            kinds = [batch.schema.field(0).type, *[pa.int64()] * 4]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)
        pa.default_memory_pool().release_unused()  # the worker process may live on
    source = docs.select("doc_id", "text")
    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, "
                                  + ", ".join(f"{name} long" for name in names[1:]))


def fill_sequence(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many to take of each length so that they fill ``room`` as far as any choice can."""
    reached, steps = 1, []
    inside = (1 << (room + 1)) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, take = min(counts[length], room // length), 1
        while left and not reached >> room:  # 1, 2, 4, ... of a length together give every number of it
            take = min(take, left)
            steps.append((reached, length, take))
            reached |= (reached << (length * take)) & inside
            left, take = left - take, take * 2
        if reached >> room:
            break
    at, taken = reached.bit_length() - 1, {}
    for before, length, take in reversed(steps):
        if not before >> at & 1:
            at -= length * take
            taken[length] = taken.get(length, 0) + take
    return taken


def plan_sequences(counts: dict[int, int], capacity: int) -> tuple[list[tuple], int]:
    """Fill sequences until no length is left, the longest piece first.

    Returns the number of sequences and, per filling and length in it, (length, number of the
    first such piece taken, pieces per sequence, first sequence, offset in the sequence).
    """
    counts, used, plan, sequences = dict(counts), dict.fromkeys(counts, 0), [], 0
    while counts:
        longest = max(counts)
        rest = {**counts, longest: counts[longest] - 1}
        taken = fill_sequence({k: n for k, n in rest.items() if n}, capacity - longest)
        taken[longest] = taken.get(longest, 0) + 1
        times, offset = min(counts[length] // n for length, n in taken.items()), 0
        for length, n in taken.items():
            plan.append((length, used[length], n, sequences, offset))
            offset += length * n
            used[length] += n * times
            counts[length] -= n * times
            if not counts[length]:
                del counts[length]
        sequences += times
    return plan, sequences


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Give every piece (``doc_id``, ``start``, ``length``) its ``sequence_id`` and ``offset``.

    Only the count of pieces per length, at most ``capacity`` numbers, reaches the driver.  Pieces of
    one length are interchangeable: each gets a number, and the plan says where that number goes.
    """
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan, _ = plan_sequences(counts, capacity)
    table = np.array(sorted(plan), np.int64).reshape(-1, 5)
    shipped = pieces.sparkSession.sparkContext.broadcast(table)
    numbered = number_rows(pieces.withColumn("_piece", F.struct("doc_id", "start")), "length", "_piece", "_number").drop("_piece")
    at_length, at_number = numbered.columns.index("length"), numbered.columns.index("_number")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, firsts, per_sequence, sequence, offset = shipped.value.T
        for batch in batches:
            length, number = (batch.column(i).to_numpy() for i in (at_length, at_number))
            row = np.empty(len(length), np.int64)
            for value in np.unique(length):
                mine, start = length == value, np.searchsorted(lengths, value)
                end = np.searchsorted(lengths, value, "right")
                row[mine] = start + np.searchsorted(firsts[start:end], number[mine], "right") - 1
            inside = number - firsts[row]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(sequence[row] + inside // per_sequence[row]),
                 pa.array(offset[row] + inside % per_sequence[row] * length)],
                names=[*batch.schema.names, "sequence_id", "offset"])
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in numbered.schema)
    return numbered.mapInArrow(place, f"{kinds}, sequence_id long, offset long").drop("_number")


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 2, capacity: int = 4096) -> DataFrame:
    """Tokenize, cut and pack whole documents; one row per piece.  Texts are tokenized once."""
    work = Workspace(docs.sparkSession, "packing")
    return pack(work.save(cut_documents(docs, tokenizer_path, end_id, capacity), "pieces"), capacity)
