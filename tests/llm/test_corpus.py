import numpy as np
from pyspark.sql import functions as F

from captionflow.llm import near_duplicates, quotations, site_quality, vector_search
from captionflow.llm.near_duplicates import Likeness


def test_quotes_link_messages(spark):
    # made-up messages for the test
    first, second = "Hello all", "Hi\n> Hello all"
    rows = [(1, first), (2, second), (3, "Yes\n> Hi\n> > Hello all"), (4, "No\n>Hi\n>> hello  all"), (5, None), (6, "?\n> lost")]
    found = {r.message_id: r for r in quotations.conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert [found[i].parent_id for i in range(1, 7)] == [None, 1, 2, 2, None, None]
    assert [found[i].conversation_id for i in range(1, 7)] == [1, 1, 1, 1, 5, 6]
    assert [found[i].turn for i in range(1, 7)] == [0, 1, 2, 2, 0, 0] and found[3].text == "Yes"


def test_conversations_that_open_with_the_same_message(spark):
    # made-up messages for the test
    one = ["Hi", "Hello\n> Hi", "Bye\n> Hello\n> > Hi"]
    rows = [(10 * c + i, text) for c in (1, 2, 3) for i, text in enumerate(one)] + [(5, "Early\n> Hi")]
    found = {r.message_id: (r.parent_id, r.conversation_id, r.turn) for r in
             quotations.conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert found == {10 * c + i: (10 * c + i - 1 if i else None, 10 * c, i) for c in (1, 2, 3) for i in range(3)} | {5: (10, 10, 1)}


def test_replies_that_quote_only_the_words_they_answer(spark):
    # made-up messages for the test
    rows = [(1, "One"), (2, "Two\n> One"), (3, "Three\n> Two"), (4, "Two\n> Three"), (5, "Five\n> Two"), (6, "Six\n> Five")]
    found = {r.message_id: (r.parent_id, r.conversation_id, r.turn) for r in
             quotations.conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert found == {i: (i - 1 or None, 1, i - 1) for i in range(1, 7)}


def test_replies_that_quote_parts_of_a_message(spark):
    # made-up messages for the test; 5 and 6 quote parts of each other, and 7 quotes words that 1 and 2 both hold
    rows = [(1, "First part\ngoes on\n\nSecond part\n\nThird"), (2, "Second part\n\nAnother end"), (3, "Yes\n> first  part goes\n> on"),
            (4, "One\n> First part\n> goes on\nTwo\n> Second part"), (5, "Five\n\nfive\n> Six"), (6, "Six\n\nsix\n> Five"),
            (7, "Both\n> Second part"), (8, "Deep\n> One\n> > Second part"), (9, None), (10, "> nobody wrote this")]
    found = {r.message_id: (r.parent_id, r.conversation_id, r.turn) for r in
             quotations.conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert found == {1: (None, 1, 0), 2: (None, 2, 0), 3: (1, 1, 1), 4: (1, 1, 1), 5: (None, 5, 0), 6: (5, 5, 1), 7: (2, 2, 1),
                     8: (4, 1, 2), 9: (None, 9, 0), 10: (None, 10, 0)}


def test_near_duplicates_with_odd_rows(spark):
    words = [f"w{i}" for i in range(100)]
    rows = [(5, " ".join(words)), (9, " ".join(words).upper()), (7, " ".join([*words[:99], "new"])), (1, None), (2, " \n"), (3, "a b"), (4, "A  b")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, kept string")
    found = {r.doc_id: (r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs, Likeness(3, 85)).collect()}
    assert found == {5: (5, True), 9: (5, False), 7: (5, False), 1: (1, True), 2: (2, True), 3: (3, True), 4: (3, False)}


def test_near_duplicates_agree_with_comparing_all_pairs(spark):
    random, texts = np.random.default_rng(3), []
    for family in range(3):
        for _ in range(30):  # copies with up to seven other words: some are alike enough, some only through others
            words = [f"f{family}w{i}" for i in range(120)]
            for at in random.choice(120, random.integers(0, 8)):
                words[at] = f"new{random.integers(1 << 40)}"
            texts.append(words)
    sets, root = [{tuple(w[i:i + 3]) for i in range(118)} for w in texts], list(range(90))
    for a in range(90):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if x == high else x for x in root]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs, Likeness(3, 85)).collect()}
    assert [found[i] for i in range(90)] == root and 3 < len(set(root)) < 80


def test_nearest_vectors(spark):
    points = np.random.default_rng(1).normal(size=(300, 16))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    points[1:60] = points[0]
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16)]
    out = vector_search.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, 5).collect()
    assert [r.vec_id for r in sorted(out, key=lambda r: r["rank"]) if r.query_id == 40] == [0, 1, 2, 3, 4]
    scores, hits = points @ points.T, 0
    for query in range(60, 300, 20):
        scores[query, query] = -np.inf
        hits += len({r.vec_id for r in out if r.query_id == query} & set(np.lexsort((np.arange(300), -scores[query].round(9)))[:5].tolist()))
    assert hits >= 0.9 * 12 * 5 and {r.query_id for r in out} == set(range(0, 300, 20))


def test_small_tables_return_all_other_vectors(spark):
    rows = [(i, np.random.default_rng(i).normal(size=32).tolist()) for i in range(15)]
    found = vector_search.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 5 == 0)
    assert {(r.query_id, r.vec_id) for r in found.collect()} == {(q, i) for q in (0, 5, 10) for i in range(15) if i != q}


def test_clustered_vectors_are_found_in_few_buckets(spark):
    random = np.random.default_rng(5)
    points = np.repeat(random.normal(size=(40, 32)), 30, axis=0) + 0.1 * random.normal(size=(1200, 32))
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(2000, [1.0, 2.0]), (2001, [2.0, 1.0])]
    # ranges of buckets with more than 100 points are split
    found = vector_search.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, 10,
                                  vector_search.Index(task_points=100)).collect()
    scores, hits = points @ points.T, 0
    for query in range(0, 1200, 20):
        scores[query, query] = -np.inf
        hits += len({r.vec_id for r in found if r.query_id == query} & set(np.argsort(-scores[query])[:10].tolist()))
    assert hits >= 0.97 * 60 * 10 and [r.vec_id for r in found if r.query_id == 2000] == [2001]


def test_buckets_to_open_depend_on_how_near_neighbours_are(spark):
    index, vectors = vector_search.Index(), np.random.default_rng(2).normal(size=(4, 64))
    opened = [len(row) for row in vector_search.buckets_to_open(vectors, 0, index, np.array([0.9, 0.5, 0.3, -1.0]))]
    assert opened == sorted(opened) and opened[0] < 10 and opened[3] == 16_384
    assert len(vector_search.buckets_to_open(vectors, 1, index, np.full(4, -1.0))[0]) == 0
    # the same neighbours are found whether or not many vectors lie elsewhere
    random = np.random.default_rng(6)
    group = random.normal(size=64) + 0.3 * random.normal(size=(60, 64))
    others = -group.mean(axis=0) + random.normal(size=(3000, 64))
    def found(points):
        rows = [(i, p.tolist()) for i, p in enumerate(points)]
        return sorted(vector_search.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") < 5, 10).collect())
    assert found(group) == found(np.vstack([group, others]))


def test_no_vectors_give_no_neighbours(spark):
    assert vector_search.nearest(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>"), F.lit(True)).isEmpty()


def test_documents_stay_when_labels_allow_no_model(spark):
    docs = spark.createDataFrame([(i, f"some text {i}") for i in range(12)], "doc_id long, text string")
    for labels in ([], [(i, 1) for i in range(12)], [(i, 0) for i in range(12)], [(0, 1), (1, 0)]):
        judged = site_quality.classify(docs, spark.createDataFrame(labels, "doc_id long, good int"), F.lit("host"), F.lit("path"))
        assert [r.kept for r in judged.collect()] == [True] * 12
