"""Ids and columns of the caller come back unchanged from every text operator."""

from pyspark.sql import functions as F

from eodlake.llm.bpe import round_trip
from eodlake.llm.languages import fit_languages, identify
from eodlake.llm.near_duplicates import near_duplicates
from eodlake.llm.packing import pack
from eodlake.llm.quality import ledger
from eodlake.llm.repeats import remove_repeats
from eodlake.llm.runs import collapse_runs
from eodlake.llm.secrets import find_secrets, mask_secrets
from eodlake.llm.token_counts import count_tokens
from eodlake.llm.toxicity import fit_toxicity, score_toxicity

LARGE = 2**60 + 1


def test_large_ids_beside_a_missing_one_stay_exact(spark, documents, vocabulary):
    docs = documents((None, "some words without an id"), (LARGE, "other words, token=abcdef0123456789ab"), (5, None)).coalesce(1)
    labels = spark.createDataFrame([(5, 0), (LARGE, 1)], "doc_id long, toxic int")
    results = [
        round_trip(docs, vocabulary), find_secrets(docs), remove_repeats(docs), score_toxicity(docs, fit_toxicity(docs, labels)), ledger(docs),
        identify(docs, fit_languages(docs)), count_tokens(docs, vocabulary), near_duplicates(docs), pack(docs, vocabulary), collapse_runs(docs),
    ]
    for found in results:
        assert dict(found.dtypes)["doc_id"] == "bigint"
        assert {r.doc_id for r in found.select("doc_id").collect()} == {None, LARGE, 5}
    assert {r.component_id for r in near_duplicates(docs).collect()} == {None, LARGE, 5}


def test_masking_keeps_columns_named_like_its_own(spark, documents):
    # the credential is invented for this test
    docs = documents((1, "token=abcdef0123456789ab end"), (2, "nothing here")).withColumn("spans", F.lit("mine")).withColumn("doc", F.lit(7))
    found = mask_secrets(docs, find_secrets(docs)).orderBy("doc_id").collect()
    assert [(r.row, r.spans, r.doc, r.id) for r in found] == [(1, "mine", 7, 2)] * 2
    assert "[secret]" in found[0].text and found[0].n_chars == len(found[0].text) and found[1].text == "nothing here"
