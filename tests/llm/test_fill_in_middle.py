import random
import re

import numpy as np
from pyspark.sql import functions as F

from captionflow.llm.fill_in_middle import MIDDLE, PLAIN, PREFIX, PSM, SPM, SUFFIX, RankIndex, boundaries, fill_in_middle, restored


def some_text(draw, length):
    return "".join(draw.choices(["word", "a", " ", ".", "é", "日", "\n", "😀", "7", "longerword" * 30], k=length))


def test_every_boundary_is_found_exactly():
    draw = random.Random(5)
    texts = ["", "a", "é", "x" * 100_000, " " * 5000, "x" * 9000 + " " * 3000, *(some_text(draw, draw.randint(1, 3000)) for _ in range(60))]
    for text in texts:
        ends = np.cumsum([0, *(len(token) for token in re.findall("[A-Za-z]+|[^A-Za-z]", text))])
        assert boundaries(text).tolist() == ends.tolist()
        index = RankIndex.fit(boundaries(text))
        assert index.offsets(np.arange(len(ends))).tolist() == ends.tolist()
        assert np.abs(index.predict(np.arange(len(ends))) - ends).max() <= 127


def test_few_lines_cover_a_long_text():
    ends = boundaries("some words of even length " * 40_000)
    assert len(RankIndex.fit(ends).first) < 20 < len(ends)


def test_documents_are_transformed_and_restored(spark):
    draw = random.Random(6)
    texts = [None, "", "with <S> inside", "x", "x" * 50_000, *(some_text(draw, 30) for _ in range(300))]
    rows = [(n, text, "y") for n, text in enumerate(texts)] + [(None, "no id", None), (7, texts[7], "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    made = fill_in_middle(docs).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    assert len(made) == len(rows) and {row.form for row in made} == {PLAIN, PSM, SPM}
    for row in made:
        text = "no id" if row.doc_id is None else texts[row.doc_id] or ""
        assert row.back == text and row.n == len(re.findall("[A-Za-z]+|[^A-Za-z]", text))
        if row.form == PLAIN:
            assert row.output == text and row.prefix_chars is None and row.middle_chars is None
            continue
        cut = row.prefix_chars, row.prefix_chars + row.middle_chars
        prefix, middle, suffix = text[:cut[0]], text[cut[0]:cut[1]], text[cut[1]:]
        first, second = ((SUFFIX, suffix), (PREFIX, prefix)) if row.form == SPM else ((PREFIX, prefix), (SUFFIX, suffix))
        assert row.output == "".join((*first, *second, MIDDLE, middle))
        assert not any(re.match("[A-Za-z]{2}", text[at - 1:at + 1]) for at in cut if at)  # no token is cut
    assert len({row for row in made if row.doc_id == 7}) == 1
    assert fill_in_middle(docs.limit(0)).count() == 0
