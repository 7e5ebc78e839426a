"""Models learned from small made-up tables, judged on rows they have not seen."""

import numpy as np
from pyspark.sql import functions as F

from eodlake.llm import languages, neighbours, toxicity


def test_toxicity_of_unseen_documents(spark, documents):
    rng = np.random.default_rng(0)
    words = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]
    texts = [" ".join(rng.choice(words, 30)) + (" you grumblefoo" + "abcde"[i % 5] if i % 4 == 0 else "") for i in range(400)]
    docs = documents(*enumerate(texts), (900, None), (901, ""))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    scores = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()
    right = [(r.score >= 0.5) == (r.doc_id % 4 == 0) for r in scores if 300 <= r.doc_id < 400]
    assert np.mean(right) > 0.95 and len(scores) == 402 and all(0 <= r.score <= 1 for r in scores)
    alone = toxicity.fit_toxicity(docs, labels.limit(0))
    assert len({r.score for r in toxicity.score_toxicity(docs, alone).collect()}) == 1


def test_languages_of_unseen_documents(spark, documents):
    rng = np.random.default_rng(1)
    syllables = {"aa": ["ti", "on", "er", "sh"], "bb": ["ou", "eau", "ré", "on"], "cc": ["щи", "ба", "то", "ри"]}
    text = lambda lang: " ".join("".join(rng.choice(syllables[lang], 3)) for _ in range(20))
    docs = documents(*((i, text("aa")) for i in range(60)), lang="aa")
    for lang in ("bb", "cc"):
        docs = docs.union(documents(*((i, text(lang)) for i in range(60)), lang=lang))
    docs = docs.union(documents((200, None), (201, "12 !? "), lang=None))
    found = languages.identify(docs, languages.fit_languages(docs.where("doc_id < 40"))).collect()
    expected = [r.lang for r in docs.collect()]
    assert [r.lang_pred for r in found] == [lang or "und" for lang in expected]
    assert all(0 <= r.score <= 1 for r in found)
    nothing = languages.fit_languages(docs.limit(0))
    assert {r.lang_pred for r in languages.identify(docs, nothing).collect()} == {"und"}


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(400, 16)) * rng.uniform(0.5, 2, (400, 1))
    vectors[100:140] = vectors[100]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1020, [0.0] * 16), (1040, [float("nan")] * 16), (1060, [None] * 16), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") % 20 == 0, k=10).collect()
    assert {r.query_id for r in found} == set(range(0, 400, 20))
    hits = 0
    for query in range(0, 400, 20):
        score = (vectors * vectors[query]).sum(axis=1)
        best = [int(i) for i in np.lexsort((np.arange(400), -score)) if i != query][:10]
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 11))
        assert all(r.score == score[r.vec_id] for r in own)
        hits += len({r.vec_id for r in own} & set(best))
    assert hits >= 0.9 * 200
    assert neighbours.nearest(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_a_language_with_a_single_text_is_learned(spark):
    letters = "abcdefghijklmnopqrstuvwx"
    rows = [(i, " ".join([letters[3 * i : 3 * i + 3]] * 9), f"l{i}") for i in range(8)]  # made up for this test
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = languages.identify(docs, languages.fit_languages(docs))
    assert {r.doc_id: r.lang_pred for r in found.collect()} == {i: lang for i, _, lang in rows}
