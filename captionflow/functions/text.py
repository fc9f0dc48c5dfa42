"""Caption text folding and tokenization as JVM-side column expressions.

Cleaning folds text to lowercase unaccented ASCII letters: lowercase, canonical decomposition
(NFD), removal of nonspacing marks (category Mn), and every other character outside ``a-z``
turned into one space.  Spark has no Unicode normalization function, so the decomposition is
precomputed once from Python's ``unicodedata`` into a ``translate`` table (letters that
decompose to an ASCII letter plus marks), a deletion set (the marks themselves) and a few
regular expressions for the rare characters that decompose into several base characters.
Everything then runs inside Spark's own string functions, with no Python UDF.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Portuguese filler words dropped from cleaned caption text.
STOPWORDS = ("entao", "olha", "ne", "tipo", "veja", "bem", "o", "a", "que",
             "de", "e", "aqui", "isso", "na", "pratica", "com", "para")
# Tokens shorter than this are dropped from cleaned text.
MIN_TOKEN_LEN = 3


def _base(ch: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFD", ch) if unicodedata.category(c) != "Mn")


def _assigned_planes():
    """Code points of the planes that hold decomposable characters or marks (0-3 and 14)."""
    for cp in range(0x40000):
        if not 0xD800 <= cp <= 0xDFFF:
            yield cp
    yield from range(0xE0000, 0xF0000)


# Unicode noncharacters (never valid in interchanged text) stand in, inside one ``translate``,
# for characters that decompose into several base characters; each is expanded afterwards.
PLACEHOLDER_BASE = 0xFDD0


@lru_cache(maxsize=1)
def fold_tables() -> tuple[str, str, tuple[tuple[str, str], ...]]:
    """(matching, replacement, expansions) derived from the Unicode database.

    ``matching``/``replacement`` feed ``translate``: characters whose decomposition minus marks
    is one ASCII letter map to it; characters that decompose into several base characters map
    to a placeholder; marks (and characters made only of marks) are deleted.  ``expansions``
    pairs each placeholder with its replacement, as many spaces (or letters) as base characters.
    """
    to_letter_src: list[str] = []
    to_letter_dst: list[str] = []
    deleted: list[str] = []
    multi: dict[str, list[str]] = {}
    for cp in _assigned_planes():
        ch = chr(cp)
        if unicodedata.category(ch) == "Mn":
            deleted.append(ch)
            continue
        if cp < 0x80:
            continue
        base = _base(ch)
        if base == ch:
            continue
        if len(base) == 0:
            deleted.append(ch)
        elif len(base) == 1:
            if "a" <= base <= "z":
                to_letter_src.append(ch)
                to_letter_dst.append(base)
        else:
            multi.setdefault("".join(c if "a" <= c <= "z" else " " for c in base), []).append(ch)
    expand_src: list[str] = []
    expand_dst: list[str] = []
    expansions = []
    for n, (repl, chars) in enumerate(sorted(multi.items())):
        holder = chr(PLACEHOLDER_BASE + n)
        expand_src.extend(chars)
        expand_dst.extend(holder * len(chars))
        expansions.append((holder, repl))
    matching = "".join(to_letter_src) + "".join(expand_src) + "".join(deleted)
    replacement = "".join(to_letter_dst) + "".join(expand_dst)
    return matching, replacement, tuple(expansions)


def normalize_text(col: Column) -> Column:
    """Lowercase, strip accents and turn every character outside ``a-z`` into one space.

    Spaces are neither collapsed nor trimmed; null stays null.
    """
    matching, replacement, expansions = fold_tables()
    out = F.translate(F.lower(col), matching, replacement)
    for holder, repl in expansions:
        out = F.regexp_replace(out, holder, F.lit(repl))
    return F.regexp_replace(out, "[^a-z]", " ")


@lru_cache(maxsize=1)
def case_fold_table() -> tuple[str, str]:
    """(matching, replacement) for one ``translate`` that lowercases and strips accents.

    Every character whose lowercase form, decomposed and stripped of marks, is one ASCII
    letter maps to that letter (ASCII capitals included); marks are deleted.  Anything else
    is left alone; for tokens it only matters that it is not a letter of ``a-z``.
    """
    src: list[str] = []
    dst: list[str] = []
    deleted: list[str] = []
    for cp in _assigned_planes():
        ch = chr(cp)
        if unicodedata.category(ch) == "Mn":
            deleted.append(ch)
            continue
        folded = _base(ch.lower())
        if folded == ch:
            continue
        if len(folded) == 1 and "a" <= folded <= "z":
            src.append(ch)
            dst.append(folded)
        elif len(folded) == 0:
            deleted.append(ch)
    return "".join(src) + "".join(deleted), "".join(dst)


def kept_tokens(tokens: Column) -> Column:
    """Tokens that survive the stopword and length filters, in order, repeats kept."""
    return F.filter(tokens, lambda t: (F.length(t) >= MIN_TOKEN_LEN) & ~t.isin(*STOPWORDS))


def tokens_of_normalized(norm: Column) -> Column:
    """Kept tokens of normalized text."""
    return kept_tokens(F.split(norm, " +"))


def clean_tokens(col: Column) -> Column:
    """Kept tokens of raw caption text (null for null text).

    Equal to the tokens of :func:`normalize_text` but cheaper: one case-folding ``translate``
    and one split on runs of non-letters, since token boundaries do not depend on how many
    spaces a character turns into.
    """
    matching, replacement = case_fold_table()
    return kept_tokens(F.split(F.translate(col, matching, replacement), "[^a-z]+"))


def clean_text(col: Column) -> Column:
    """Cleaned caption text: kept tokens joined by single spaces ('' when none, null for null)."""
    return F.array_join(clean_tokens(col), " ")


def ngrams(tokens: Column, max_n: Column, n_starts: Column | None = None) -> Column:
    """All runs of 1..max_n consecutive tokens, joined by spaces.

    Runs start at positions 1..n_starts (default: every position), so callers can restrict
    the starts to part of an extended token array.
    """
    n_tok = F.size(tokens)
    starts = n_tok if n_starts is None else F.least(n_starts, n_tok)
    grams = F.flatten(F.transform(
        F.sequence(F.lit(1), starts),
        lambda i: F.transform(F.sequence(F.lit(1), F.least(max_n, n_tok - i + 1)),
                              lambda n: F.array_join(F.slice(tokens, i, n), " "))))
    return F.when((starts >= 1) & (max_n >= 1), grams).otherwise(F.array().cast("array<string>"))


def word_count(col: Column) -> Column:
    """Number of space-separated words of a lexicon key or trigger term."""
    return F.size(F.split(col, " "))


def capitalize_first(col: Column) -> Column:
    """Uppercase only the first character ('arabia saudita' gives 'Arabia saudita')."""
    return F.concat(F.upper(F.substring(col, 1, 1)), F.substring(col, 2, 1 << 30))
