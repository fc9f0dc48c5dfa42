import os
import random

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from captionflow.llm.byte_bpe import PATTERN, Codec, PrefixTokens
from captionflow.llm.packing import WordEncoder, fill_sequence, joined_batches, plan_sequences
from captionflow.llm.token_counts import Counter

FOLDER = os.environ["TOKENIZER_DIR"]
LETTERS = [*" \n\tab'sCé=-ß日 ́", "<|endoftext|>", "the", " and"]


def read(name):
    with open(os.path.join(FOLDER, name), "rb") as file:
        return file.read()


def texts(n=1500):
    draw = random.Random(7)
    return ["", " ", "x" * 3000, *("".join(draw.choices(LETTERS, k=draw.randint(0, 40))) for _ in range(n))]


def test_encoding_matches_the_reference_library_and_decodes():
    codec = Codec(read("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=codec.vocabulary.ranks, special_tokens={})
    for text, found in zip(texts(), codec.encode_all(texts())):
        assert np.frombuffer(found, "<u4").tolist() == library.encode_ordinary(text)
        assert codec.decode(found) == text.encode()


def test_edits_redo_only_what_they_touch():
    vocabulary = Codec(read("byte_bpe_50k.tiktoken")).vocabulary
    data = b"incomprehensibilities" * 100
    table = PrefixTokens(vocabulary, data)
    redone = table.replace(30, 33, b"xyz")
    fresh = PrefixTokens(vocabulary, data[:30] + b"xyz" + data[33:])
    assert table.tokens() == fresh.tokens() and table.last == fresh.last and redone < 400


def test_counts_match_the_library_however_a_text_is_cut():
    counter, library = Counter(read("byte_bpe_50k.json")), Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    for text in texts(800):
        want = len(library.encode(text, add_special_tokens=False).ids)
        assert counter.count(text) == counter.count(text, chunk_chars=5) == want


def test_words_encode_like_whole_texts():
    encoder, library = WordEncoder(read("word_bpe_49k.json")), Tokenizer.from_file(os.path.join(FOLDER, "word_bpe_49k.json"))
    for text, found in zip(texts(), encoder.encode_all(texts())):
        assert np.frombuffer(found, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_new_words_are_encoded_together():
    encoder, library = WordEncoder(read("word_bpe_49k.json")), Tokenizer.from_file(os.path.join(FOLDER, "word_bpe_49k.json"))
    ends = ["", ",", "...", "'", "'s", "!'S", "<|", "-b", "1", "\u0301"]
    text = " ".join(word + end for word in ("Then", "then", "\u00c9t\u00e9", "stra\u00dfe", "\u00ffa", "x<|endoftext|>", "<|ENDOFTEXT|>") for end in ends)
    assert np.frombuffer(next(encoder.encode_all([text])), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    given, encode = [], encoder._encode
    encoder._encode = lambda texts: given.extend(texts) or encode(texts)
    words = [a + b + end for a in "abcdefghij" for b in "klmnopqrst" for end in ("", ",", ".")]
    assert len(list(encoder.encode_all([" ".join(words)]))) == 1 and len(given) < 5


def test_words_of_many_batches_are_encoded_once():
    encoder, library = WordEncoder(read("word_bpe_49k.json")), Tokenizer.from_file(os.path.join(FOLDER, "word_bpe_49k.json"))
    given, encode = [], encoder._encode
    encoder._encode = lambda texts: given.extend(texts) or encode(texts)
    rows = ["once upon 1 time,", "", "Upon a time", " \n", "1 once"] * 20
    batches = [pa.RecordBatch.from_pydict({"doc_id": [key], "text": [text]}) for key, text in enumerate(rows)]
    joined = list(joined_batches(iter(batches)))
    found = [ids for batch in joined for ids in encoder.encode_all(batch["text"])]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [library.encode(text, add_special_tokens=False).ids for text in rows]
    assert sorted(" ".join(given).split()) == [",", "1", "a", "once", "time", "upon"]
    cut = list(joined_batches(iter(joined), most=100))
    assert len(cut) > 1 and pa.Table.from_batches(cut)["doc_id"].to_pylist() == list(range(len(rows)))


def test_texts_without_words_have_no_tokens():
    assert list(WordEncoder(read("word_bpe_49k.json")).encode_all(["", " \n"])) == [b"", b""]


def test_fillings_leave_the_least_slack():
    draw = random.Random(3)
    for _ in range(200):
        counts = {draw.randint(1, 30): draw.randint(1, 3) for _ in range(4)}
        room, sums = draw.randint(1, 60), {0}
        for length, n in counts.items():
            sums = {s + length * k for s in sums for k in range(n + 1)}
        taken = fill_sequence(counts, room)
        assert sum(length * n for length, n in taken.items()) == max(s for s in sums if s <= room)
        assert all(n <= counts[length] for length, n in taken.items())


def test_plan_uses_every_piece_once():
    counts = {100: 7, 60: 9, 33: 5, 7: 40}
    plan, sequences = plan_sequences(counts, 100)
    assert sequences >= 7 and {length for length, *_ in plan} == set(counts) and plan_sequences({}, 100) == ([], 0)
