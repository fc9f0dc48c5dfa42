from collections import Counter

from captionflow.llm import line_rules
from captionflow.llm.line_rules import Rules

SCHEMA = "doc_id long, text string, source string, kept string"


def prose(seed, n):
    return " ".join(f"w{seed}x{i}" for i in range(n))


def repeated_words(words):
    found = Counter(zip(words, words[1:], words[2:]))
    return len({i + k for i in range(len(words) - 2) if found[tuple(words[i:i + 3])] > 1 for k in range(3)})


def test_measures_match_plain_python(spark):
    texts = [None, "", " \t\n ", "one", "a b c a b c", "a a a a a", "x  #y\n\nx  #y\nz|z\x0bé ü", "a b c d " * 40,
             "the cat sat. the cat ran\n" + prose(1, 30) + "\nthe cat ran"]
    docs = spark.createDataFrame([(i, t, None, "extra") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r for r in line_rules.measure(docs).collect()}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        lines = [line for line in (text or "").split("\n") if line.encode().split()]
        row = got[i]
        assert row.n_words == len(words)
        assert row.word_chars == sum(len(w.decode()) for w in words)
        assert row.n_symbols == sum((text or "").count(c) for c in line_rules.SYMBOLS)
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == repeated_words(words)
        assert row.base_failed == (len(words) < 50 or 100 * row.n_repeat_words > 50 * len(words))


def test_boilerplate_goes_and_copies_stay(spark):
    notice = "Subscribe to our   newsletter " + prose("n", 60)
    rows = [(i, f"{prose(i, 80)}\n{notice}", "host", None) for i in range(6)]
    rows += [(10, f"{notice}\n{prose(10, 5)}", "host", None), (11, f"{notice}\n{prose(11, 5)}", "elsewhere", None)]
    rows += [(20 + i, f"{prose('copy', 70)}\n{prose('same', 20)}", "host", None) for i in range(8)]
    docs = spark.createDataFrame(rows, SCHEMA)
    out = line_rules.judge(docs, Rules(max_line_documents=4))
    kept = {r.doc_id for r in out.where("kept").collect()}
    assert kept == {r[0] for r in rows} - {10}
    joined = docs.join(out.select("doc_id", "common_lines"), "doc_id")
    cleaned = {r.doc_id: r.t for r in joined.select("doc_id", line_rules.without_lines(
        joined["text"], joined["common_lines"]).alias("t")).collect()}
    assert cleaned[0] == prose(0, 80) and cleaned[11].startswith("Subscribe") and cleaned[20] == rows[8][1]


def test_a_host_of_pages_that_are_mostly_boilerplate(spark):
    rows = [(i, f"{prose('notice', 60)}\n{prose(i, 40)}", "host", None) for i in range(30)]
    out = line_rules.judge(spark.createDataFrame(rows, SCHEMA))
    assert {(r.kept, len(r.common_lines)) for r in out.collect()} == {(False, 1)}


def test_pages_with_few_own_words_beside_a_notice_are_depleted(spark):
    rows = [(i, f"{prose('notice', 60)}\n{prose(i, 1 + i % 20)}", "host", None) for i in range(200)]
    out = line_rules.judge(spark.createDataFrame(rows, SCHEMA))
    assert {(r.kept, len(r.common_lines)) for r in out.collect()} == {(False, 1)}


def test_slightly_changed_copies_stay(spark):
    rows = []
    for i in range(60):  # made-up copies of one text, each with another word changed
        words = prose("copy", 120).split()
        words[2 * i] = f"changed{i}"
        rows.append((i, "\n".join(" ".join(words[at:at + 12]) for at in range(0, 120, 12)), "host", None))
    out = line_rules.judge(spark.createDataFrame(rows, SCHEMA))
    assert {(r.kept, r.common_lines) for r in out.collect()} == {(True, None)}


def test_empty_table_and_repeated_rows(spark):
    assert line_rules.judge(spark.createDataFrame([], SCHEMA)).count() == 0
    row = (1, prose(1, 60), "host", None)
    assert [r.kept for r in line_rules.judge(spark.createDataFrame([row] * 3, SCHEMA)).collect()] == [True] * 3


def test_windows_with_partly_equal_hashes_are_no_repeat(spark):
    text = "w3370713 b c w3610234 b c"  # the first 40 bits of two windows' hashes are equal
    assert line_rules.measure(spark.createDataFrame([(1, text, None, None)], SCHEMA)).first().n_repeat_words == 0
