import re

from captionflow.llm.secret_parts import find_secrets

# all names, passwords, keys and addresses here are made up for the tests
KEY = "aB3" + "dE5fGh7jKl" * 3 + "mN9pQrS"


def spans(spark, *texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    return [[(s.kind, s.start, s.end) for s in row.spans] for row in find_secrets(docs).orderBy("doc_id").collect()]


def test_strong_parts_count_alone(spark):
    texts = ["é token = \"abcdefgh\" and Secret:'12345678'", "x AKIAABCDEFGHIJKL0 AKIASHORT", "日" + "0a" * 16 + " " + "f" * 31,
             "secret:token:abcdefgh", "password=" + "0123456789abcdef" * 2]
    assert spans(spark, *texts) == [[("assign", 2, 19), ("assign", 25, 41)], [("access", 2, 19)], [("hex", 1, 33)], [],
                                    [("assign", 0, 41), ("hex", 9, 41)]]


def test_weak_parts_count_only_together(spark):
    far = " word" * 80
    texts = [f"user: maria\npassword: ab12c", "password: ab12c", "user: maria https://db.example", f"user: maria{far} password: ab12c",
             "user: maria\n\npassword: ab12c", f"https://store.example {KEY}", KEY, "password: abcde user: maria"]
    found = spans(spark, *texts)
    assert found == [[("user", 0, 11), ("short", 12, 27)], [], [], [], [], [("address", 0, 21), ("key", 22, 62)], [], []]


def test_links_equal_a_comparison_of_all_pairs(spark):
    import random
    draw = random.Random(9)
    texts = ["".join(draw.choices(["user: maria ", "password: ab12c ", "https://db.example ", "word " * 20, "\n\n", "token=abcdefgh1 "], k=60))
             for _ in range(40)]
    roles = {"user": "i", "short": "s", "address": "e", "assign": "s"}
    looks = {"user": r"user: maria", "short": r"password: ab12c", "address": r"https://db\.example", "assign": r"token=abcdefgh1"}
    for text, found in zip(texts, spans(spark, *texts)):
        parts = [(m.start(), kind, m.end()) for kind, look in looks.items() for m in re.finditer(look, text)]
        want = [(kind, start, end) for start, kind, end in sorted(parts) if kind == "assign" or any(
            abs(start - s) <= 300 and "\n\n" not in text[min(start, s):max(start, s)]
            and {roles[kind], roles[k]} in ({"i", "s"}, {"s", "e"}) for s, k, _ in parts)]
        assert found == want


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, 1), (1, "", 1), (2, "token=abcdefgh", 1), (2, "token=abcdefgh", 1), (3, "token=12345678 " * 20_000, 1)],
                                 "doc_id int, text string, row int")
    assert sorted((row.doc_id or 0, len(row.spans)) for row in find_secrets(docs).collect()) == [(0, 0), (1, 0), (2, 1), (2, 1), (3, 20_000)]
    assert find_secrets(docs.limit(0)).count() == 0
