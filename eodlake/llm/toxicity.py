"""Toxicity scores from a factorization machine over hashed terms.

Terms are words and their first letters, so inflected forms share evidence. Besides a weight,
each term has a short vector, and the products of these vectors score pairs of terms: an
insult next to the mention of a group can count for more than both alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eodlake.llm.words import alphabet, as_texts, blocks, id_text, mix, own_ids, split

#: Labelled documents that a model learns from at most; also bounds what is sent to all tasks.
TRAINING_DOCUMENTS = 20_000
#: Terms that a model knows: those whose frequencies differ most clearly between the labels.
KEPT_TERMS = 2048
FACTORS = 8
STEM_BYTES = (4, 5, 6)
_NO_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())


class Model(NamedTuple):
    term: np.ndarray
    bias: float
    weight: np.ndarray
    factor: np.ndarray

    def score(self, found: np.ndarray) -> np.ndarray:
        """Probabilities for rows of 0 and 1 that say which terms a text has."""
        pairs = ((found @ self.factor) ** 2 - found @ self.factor**2).sum(axis=1) / 2
        return 1 / (1 + np.exp(-np.clip(self.bias + found @ self.weight + pairs, -50, 50)))


def terms(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """(text number, code) of every term occurrence. Words are runs of letters, A-Z in lower case."""
    letters = alphabet(_NO_LETTERS, lower=True)
    words = split(texts, letters)
    docs, codes, stem = [words.doc], [words.code], np.zeros(len(words.code), dtype=np.uint64)
    for i in range(max(STEM_BYTES)):
        longer = words.end - words.start > i
        stem[longer] = stem[longer] << np.uint64(8) | letters.value[words.text[words.start[longer] + i]] - np.uint64(1)
        if i + 1 in STEM_BYTES:
            docs.append(words.doc[longer])
            codes.append(mix(stem[longer] ^ np.uint64(i + 1)))
    return np.concatenate(docs), np.concatenate(codes)


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[bytes | None]]]:
    for batch in batches:
        texts = batch["text"].tolist()
        for part in blocks(np.array([len(t or b"") for t in texts])):
            yield batch.iloc[part], texts[part]


def _presence(texts: list[bytes | None], term: np.ndarray) -> np.ndarray:
    found = np.zeros((len(texts), len(term)), dtype=np.float32)
    if len(term):
        doc, code = terms(texts)
        likely = np.zeros(1 << 16, dtype=bool)
        likely[term >> np.uint64(48)] = True
        maybe = likely[code >> np.uint64(48)]
        doc, code = doc[maybe], code[maybe]
        at = np.minimum(np.searchsorted(term, code), len(term) - 1)
        known = term[at] == code
        found[doc[known], at[known]] = 1
    return found


def _choose_terms(sample: DataFrame, positive: int, negative: int) -> np.ndarray:
    """Sorted codes of the terms with the clearest difference in document frequency."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, texts in _blocks(batches):
            doc, code = terms(texts)
            order = np.lexsort((doc, code))
            doc, code = doc[order], code[order]
            new = (np.diff(code, prepend=~code[:1]) != 0) | (np.diff(doc, prepend=-1) != 0)
            own, back = np.unique(code[new], return_inverse=True)
            toxic = np.bincount(back, weights=rows["toxic"].to_numpy()[doc[new]], minlength=len(own))
            total = np.bincount(back, minlength=len(own))
            yield pd.DataFrame({"term": own.view(np.int64), "toxic": toxic.astype(np.int64), "total": total})

    counts = sample.mapInPandas(counted, "term long, toxic long, total long").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("total").alias("total")
    )
    share = F.col("total") / (positive + negative)
    distance = F.abs(F.col("toxic") / positive - (F.col("total") - F.col("toxic")) / negative)
    clearness = distance / F.sqrt(F.greatest(share * (1 - share), F.lit(1e-9)))
    chosen = counts.where("total >= 4").orderBy(clearness.desc(), "term").limit(KEPT_TERMS).select("term").collect()
    return np.sort(np.array([r.term for r in chosen], dtype=np.int64).view(np.uint64))


def _learn(term: np.ndarray, found: np.ndarray, toxic: np.ndarray, epochs: int = 30, batch: int = 256) -> Model:
    """Gradient descent with adaptive steps on the logistic loss."""
    rng = np.random.default_rng(0)
    prior = (toxic.sum() + 1) / (len(toxic) + 2)
    values = [np.array([np.log(prior / (1 - prior))]), np.zeros(len(term)), rng.normal(0, 0.01, (len(term), FACTORS))]
    mean, square, step = [v * 0 for v in values], [v * 0 for v in values], 0
    for _ in range(epochs if len(term) else 0):
        order = rng.permutation(len(toxic))
        for rows in np.array_split(order, max(1, len(order) // batch)):
            x, model = found[rows].astype(np.float32), Model(term, values[0][0], values[1], values[2])
            error = (model.score(x) - toxic[rows]) / len(rows)
            on_weight, step = x.T @ error, step + 1
            on_factor = x.T @ (error[:, None] * (x @ values[2])) - values[2] * on_weight[:, None]
            for i, slope in enumerate((error.sum(keepdims=True), on_weight + 1e-5 * values[1], on_factor + 1e-4 * values[2])):
                mean[i] = 0.9 * mean[i] + 0.1 * slope
                square[i] = 0.999 * square[i] + 0.001 * slope**2
                values[i] = values[i] - 0.02 * mean[i] / (1 - 0.9**step) / (np.sqrt(square[i] / (1 - 0.999**step)) + 1e-8)
    return Model(term, float(values[0][0]), values[1].astype(np.float32), values[2].astype(np.float32))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn from up to ``TRAINING_DOCUMENTS`` labelled rows of ``labels`` (doc_id, toxic), chosen by a hash of the id.

    Rows with a NULL id or label are left out; of contradicting labels the toxic one counts.
    Without any labelled text the model knows no terms and scores every text alike.
    """
    chosen = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    )
    sample = as_texts(docs, doc_id="doc_id", text=F.col("text").cast("binary")).join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    counts = {r.toxic: r["count"] for r in chosen.groupBy("toxic").count().collect()}
    positive = sum(n for label, n in counts.items() if label)
    negative = sum(counts.values()) - positive
    term = _choose_terms(sample, positive, negative) if positive and negative else np.empty(0, np.uint64)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part, texts in _blocks(batches):
            found = [np.packbits(r > 0).tobytes() for r in _presence(texts, term)]
            yield pd.DataFrame({"toxic": part["toxic"].array, "found": found})

    learned = sample.mapInPandas(rows, "toxic int, found binary").toPandas()
    bits = np.frombuffer(b"".join(learned["found"]), np.uint8).reshape(len(learned), -(-len(term) // 8))
    found = np.unpackbits(bits, axis=1)[:, : len(term)] if len(term) else np.zeros((len(learned), 0), np.uint8)
    return _learn(term, found, learned["toxic"].to_numpy(dtype=float))


def score_toxicity(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: id, ``row`` (a hash of id and text) and ``score`` from 0 to 1.

    NULL and empty texts have no terms and get the score of a text without known terms.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = Model(*sent.value)
        for part, texts in _blocks(batches):
            yield pd.DataFrame({
                "id": part["id"].array, "row": part["row"].array, "score": own.score(_presence(texts, own.term)).astype(float),
            })

    rows = as_texts(docs, id=id_column, text=text_column).withColumn("row", F.xxhash64("id", "text"))
    rows = rows.select(id_text("id").alias("id"), "row", F.col("text").cast("binary").alias("text"))
    return own_ids(rows.mapInPandas(scored, "id string, row long, score double"), docs, id_column)


def held_out(folds: int, fold: int) -> Column:
    """Whether a document's checksum puts it in this fold."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out(5, 0))
    scores = score_toxicity(docs, fit_toxicity(docs, labels))
    return scores.select("doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
