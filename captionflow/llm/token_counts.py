"""Token counts of texts by a transducer compiled from a tokenizer's merges.

The tokenizer becomes a deterministic machine that reads bytes.  A state knows every token that may
still be open, each with the token before it; a transition says how the number of tokens changes,
which may be by less than one when an open token swallows finished ones.  Nothing is merged while
counting, and no token numbers are made.  States are compiled when a text first reaches them.

Long texts are counted in chunks.  A chunk cannot know what stands before it, so its result is a
state map: the bytes up to its first sure border, the tokens between sure borders, and the bytes after
the last one.  Maps of neighbours compose into the map of both, in a tree of pairwise steps.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from captionflow.llm.byte_bpe import ODD_SPACE, PATTERN, SPACED_WORD, Vocabulary
from captionflow.llm.staging import text_batches


def _byte_letters() -> dict[str, int]:
    """Letters that stand for bytes in the tokenizer's file: printable Latin-1 characters stand for
    themselves, and the other bytes, in order, are the characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


class Transducer:
    """Counts the tokens of one piece of text; compiled lazily, and afresh when it grows too large."""

    START = ((b"", -1, 0),)

    def __init__(self, vocabulary: Vocabulary, most_states: int = 150_000):
        self.vocabulary, self.most_states = vocabulary, most_states
        self.opening = {token[:end] for token in vocabulary.ranks for end in range(1, len(token))}
        self.states: dict[tuple, dict] = {}

    def _state(self, description: tuple) -> dict:
        return self.states.setdefault(description, {-1: description})

    def _compile(self, state: dict, byte: int) -> tuple[dict, int]:
        """Add the transition for ``byte``.  A description lists (bytes of an open token, the token
        before it or -1, tokens up to there less tokens up to here)."""
        still_open, ended, tokens = [], None, 0
        for opened, before, offset in state[-1]:
            grown = opened + bytes([byte])
            token = self.vocabulary.ranks.get(grown)
            if ended is None and token is not None and (
                    self.vocabulary.joins(before, token) if before >= 0 else len(self.vocabulary.halves(token)) < 3):
                ended, tokens = token, offset + 1
            if grown in self.opening:
                still_open.append((grown, before, offset))
        target = (*((grown, before, offset - tokens) for grown, before, offset in still_open), (b"", ended, 0))
        state[byte] = made = (self._state(target), tokens)
        return made

    def count(self, piece: bytes) -> int:
        if len(self.states) > self.most_states:
            self.states.clear()
        state, total = self._state(self.START), 0
        for byte in piece:
            state, tokens = state.get(byte) or self._compile(state, byte)
            total += tokens
        return total


class ChunkMap(NamedTuple):
    """What a chunk adds to a text: ``head`` and ``tail`` wait for the neighbours.  Without any sure
    border all of the chunk is ``head`` and ``tail`` is None."""

    head: str
    tokens: int
    tail: str | None


class Counter:
    """Token counts of whole texts for a byte-level BPE tokenizer file."""

    BORDER = regex.compile(r"(?<=\S)(?=\s)")

    def __init__(self, tokenizer_file: bytes, most_words: int = 1_000_000):
        parts = json.loads(tokenizer_file)
        letters = _byte_letters()
        merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in parts["model"]["merges"]]
        tokens = [*letters, *("".join(pair) for pair in merges)]
        self.transducer = Transducer(Vocabulary(
            {bytes(letters[c] for c in token): rank for rank, token in enumerate(tokens)}))
        self.pieces = regex.compile(PATTERN)
        self.special = [token["content"] for token in parts["added_tokens"]]
        self.cut = regex.compile("|".join(map(regex.escape, self.special)) or "(?!)")
        self.known: dict[str, int] = {}
        self.most_words = most_words

    def _words(self, text: str) -> int:
        """Tokens of a text without special tokens."""
        if not text.isascii() and ODD_SPACE.search(text):
            return sum(self.transducer.count(piece.encode()) for piece in self.pieces.findall(text))
        words = SPACED_WORD.findall(text)
        try:
            return sum(map(self.known.__getitem__, words))
        except KeyError:
            if len(self.known) > self.most_words:
                self.known.clear()
            for word in words:
                if word not in self.known:
                    self.known[word] = sum(self.transducer.count(p.encode()) for p in self.pieces.findall(word))
            return sum(map(self.known.__getitem__, words))

    def whole(self, text: str) -> int:
        """Tokens of a text; a special token written in it is one token."""
        if not any(token in text for token in self.special):
            return self._words(text)
        plain = self.cut.split(text)
        return len(plain) - 1 + sum(map(self._words, plain))

    def chunk(self, text: str) -> ChunkMap:
        """The state map of a chunk.  A piece never holds a word's end and white space after it."""
        borders = [found.start() for found in self.BORDER.finditer(text)]
        if not borders:
            return ChunkMap(text, 0, None)
        first, last = borders[0], borders[-1]
        return ChunkMap(text[:first], self.whole(text[first:last]), text[last:])

    def compose(self, left: ChunkMap, right: ChunkMap) -> ChunkMap:
        """The state map of two neighbours."""
        if left.tail is None:
            return ChunkMap(left.head + right.head, right.tokens, right.tail)
        middle = left.tail + right.head
        if right.tail is None:
            return ChunkMap(left.head, left.tokens, middle)
        return ChunkMap(left.head, left.tokens + self.whole(middle) + right.tokens, right.tail)

    def count(self, text: str, chunk_chars: int = 1 << 15) -> int:
        if len(text) <= chunk_chars:
            return self.whole(text)
        maps = [self.chunk(text[at:at + chunk_chars]) for at in range(0, len(text), chunk_chars)]
        while len(maps) > 1:
            maps = [self.compose(*maps[at:at + 2]) if at + 1 < len(maps) else maps[at] for at in range(0, len(maps), 2)]
        return self.whole(maps[0].head) + maps[0].tokens + self.whole(maps[0].tail or "")


@lru_cache(2)
def _counter(tokenizer_file: bytes) -> Counter:
    return Counter(tokenizer_file)


def count_tokens(docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Count the tokens of every text: ``key`` and ``n_tokens``.

    A null or empty text has none; special tokens are not added.  The tokenizer file (a few MB) is
    read once and sent to the executors, which count texts where they are read, without a shuffle.
    """
    with open(tokenizer_path, "rb") as file:
        shipped = docs.sparkSession.sparkContext.broadcast(file.read())
    source = docs.select(key, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shipped.value)
        for batch in text_batches(batches):
            counts = [counter.count(value.as_py() or "") for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], names=[key, "n_tokens"])
    return source.mapInArrow(run, f"`{key}` {source.schema[key].dataType.simpleString()}, n_tokens long")
