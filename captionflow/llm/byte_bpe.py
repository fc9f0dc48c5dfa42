"""Byte-pair encoding by prefix dynamic programming, and decoding.

Of all tokens that end at a given place in a text, exactly one can be the last token of the text up
to there: the one whose pairing with the last token before it survives merging.  Keeping that token
for every prefix gives the encoding of each prefix at once.  Appended bytes extend the table without
looking back further than the longest token, and an edit is encoded again only until the table
agrees with the old one.
"""

from __future__ import annotations

import base64
import hashlib
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from captionflow.llm.staging import text_batches

#: How the vocabulary's authors cut a text into pieces that are encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Vocabulary:
    """Tokens by their bytes; a smaller number is merged first."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.longest = max(map(len, ranks))
        self.suffixes: dict[bytes, int] = {}
        for token in ranks:
            for start in range(1, len(token)):
                self.suffixes.setdefault(token[start:], -1)
        self.suffixes |= ranks
        self.bytes_of = {number: token for token, number in ranks.items()}
        self.halves = lru_cache(None)(self._halves)
        self.joins = lru_cache(1 << 20)(self._joins)

    def merge(self, data: bytes, below: int = 1 << 60) -> list[int]:
        """Encode a few bytes by merging pairs of a rank under ``below``, the smallest first."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, below), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == below:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def _halves(self, token: int) -> list[int]:
        """The two tokens whose merge makes this one; a single byte has one half, itself, and a
        token that merging never makes has more."""
        return self.merge(self.bytes_of[token], token)

    def _joins(self, left: int, right: int) -> bool:
        """Whether the two tokens stay as they are when their bytes stand side by side.

        Merges are undone from the latest to the earliest.  At each point in that history the two
        parts that face each other would have merged across the border if their own rank came
        before that of the merge that took one of them away.
        """
        taken = 1 << 60
        while True:
            if self.ranks.get(self.bytes_of[left] + self.bytes_of[right], taken) < taken:
                return False
            can_left, can_right = len(self.bytes_of[left]) > 1, len(self.bytes_of[right]) > 1
            if not (can_left or can_right):
                return True
            if can_left and (left > right or not can_right):
                taken, left = left, self.halves(left)[-1]
            else:  # of equal merges the leftmost comes first
                taken, right = right + 1, self.halves(right)[0]

    def extend(self, data: bytes, last: list[int], end: int) -> None:
        """Add to ``last`` the last token of each prefix of ``data``, up to that of ``end`` bytes."""
        find, joins, halves = self.suffixes.get, self.joins, self.halves
        for stop in range(len(last) + 1, end + 1):
            for start in range(stop - 1, -1, -1):
                token = find(data[start:stop])
                if token is None:
                    raise ValueError("the vocabulary lacks a byte of the text")
                if token >= 0 and (joins(last[start - 1], token) if start else len(halves(token)) < 3):
                    last.append(token)
                    break


class PrefixTokens:
    """A byte string with the last token of each of its prefixes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", []
        self.append(data)

    def append(self, more: bytes) -> None:
        self.data += more
        self.vocabulary.extend(self.data, self.last, len(self.data))

    def become(self, data: bytes) -> list[int]:
        """Hold ``data`` instead, reusing the prefix it shares with the bytes held now."""
        same, most = 0, min(len(data), len(self.data))
        while same < most and data[same] == self.data[same]:
            same += 1
        del self.last[same:]
        self.data = self.data[:same]
        self.append(data[same:])
        return self.tokens()

    def replace(self, start: int, end: int, new: bytes) -> int:
        """Put ``new`` in the place of ``data[start:end]``; returns how many prefixes were redone."""
        tail, old = self.data[end:], self.last[end:]
        self.data, self.last = self.data[:start], self.last[:start]
        self.append(new)
        self.data += tail
        same = 0
        for at in range(len(tail)):
            if same == self.vocabulary.longest:
                self.last += old[at:]
                return len(new) + at
            self.vocabulary.extend(self.data, self.last, len(self.last) + 1)
            same = same + 1 if self.last[-1] == old[at] else 0
        return len(new) + len(tail)

    def tokens(self) -> list[int]:
        found, end = [], len(self.data)
        while end:
            found.append(self.last[end - 1])
            end -= len(self.vocabulary.bytes_of[found[-1]])
        return found[::-1]


#: White space outside ASCII: next to it, cutting a text before a space could change its pieces.
ODD_SPACE = re.compile("[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
#: A word with the white space before it.  A piece never holds a word's end and a space after it.
SPACED_WORD = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")


class Codec:
    """Encoder and decoder for whole texts; remembers up to ``most_words`` encoded words."""

    def __init__(self, rank_file: bytes, most_words: int = 1_000_000):
        pairs = (line.split() for line in rank_file.splitlines() if line)
        self.vocabulary = Vocabulary({base64.b64decode(token): int(rank) for token, rank in pairs})
        self.pieces = regex.compile(PATTERN)
        self.known: dict[str, bytes] = {}
        self.most_words = most_words

    def _learn(self, words: set[str]) -> None:
        """Encode new words.  In sorted order each shares a prefix with the one before it."""
        if len(self.known) > self.most_words:
            self.known.clear()
        cut = {word: self.pieces.findall(word) for word in words if word not in self.known}
        table, numbers = PrefixTokens(self.vocabulary), {}
        for piece in sorted({piece.encode() for pieces in cut.values() for piece in pieces}):
            numbers[piece.decode()] = array("I", table.become(piece)).tobytes()
        for word, pieces in cut.items():
            self.known[word] = b"".join(map(numbers.__getitem__, pieces))

    def encode_all(self, texts: list[str]) -> Iterator[bytes]:
        """Token numbers of each text as little-endian unsigned 32-bit integers."""
        words = [[text] if not text.isascii() and ODD_SPACE.search(text) else SPACED_WORD.findall(text)
                 for text in texts]
        self._learn(set().union(*words))
        for found in words:
            yield b"".join(map(self.known.__getitem__, found))

    def encode(self, text: str) -> bytes:
        return next(self.encode_all([text]))

    def decode(self, tokens: bytes) -> bytes:
        return b"".join(map(self.vocabulary.bytes_of.__getitem__, memoryview(tokens).cast("I")))


@lru_cache(2)
def _codec(rank_file: bytes) -> Codec:
    return Codec(rank_file)


def encode_documents(docs: DataFrame, rank_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text: ``key`` and ``tokens``, the numbers as little-endian 32-bit integers.

    A null or empty text has no tokens.  The rank file (a few MB) is read once and sent to the
    executors; texts are encoded where they are read, without a shuffle.
    """
    return _mapped(docs, rank_path, key, text, "tokens binary", lambda codec, tokens: (tokens,))


def round_trip(docs: DataFrame, rank_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text and decode it again, keeping checksums: ``n_tokens``, ``ids_sha256`` of
    the numbers and ``decoded_sha256`` of the decoded bytes."""
    def digests(codec: Codec, tokens: bytes) -> tuple:
        return (len(tokens) // 4, hashlib.sha256(tokens).hexdigest(),
                hashlib.sha256(codec.decode(tokens)).hexdigest())
    return _mapped(docs, rank_path, key, text, "n_tokens long, ids_sha256 string, decoded_sha256 string", digests)


def _mapped(docs: DataFrame, rank_path: str, key: str, text: str, columns: str, make) -> DataFrame:
    with open(rank_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    source = docs.select(key, text)
    schema = f"`{key}` {source.schema[key].dataType.simpleString()}, {columns}"
    names = [key, *(part.split()[0] for part in columns.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks.value)
        for batch in text_batches(batches):
            made = [make(codec, tokens) for tokens in codec.encode_all([v or "" for v in batch.column(1).to_pylist()])]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*made))], names=names)
    return source.mapInArrow(run, schema)
