"""Identify languages with character models.

Each language has an interpolated Kneser-Ney model over sequences of four characters. A text
gets the language whose model needs the fewest bits per character. All models share sorted
arrays of sequence codes, with one column of log probabilities for each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eodlake.llm.bpe import text_blocks
from eodlake.llm.toxicity import held_out
from eodlake.llm.words import as_texts, id_text, own_ids

ORDER = 4
#: Texts of each language that a first model learns from, and as many that set its limit, on average;
#: the final model learns from both.
TRAINING_DOCUMENTS = 2000
#: Share of a language's own texts that its limit accepts.
ACCEPTED = 0.999
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def sequences(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(text number, code) of four successive characters, 16 bits each, ending at every character.

    Letters are in lower case. Whatever lies between two words, and before the first, is one
    space; texts without letters have no characters.
    """
    parts = [t.lower() for t in texts]
    char = np.frombuffer(" ".join(["", *parts]).encode("utf-32-le"), dtype="<u4")
    doc = np.repeat(np.arange(len(parts)), [len(p) + 1 for p in parts])
    letter = _letters()[char]
    keep = letter | np.append(letter[1:], False)
    char, doc, letter = char[keep], doc[keep], letter[keep]
    code = np.where(letter, char & 0xFFFF, 32).astype(np.uint64)
    out, at = np.zeros(len(code), dtype=np.uint64), np.arange(len(code)) - np.searchsorted(doc, doc)
    for back in range(ORDER - 1, -1, -1):
        earlier = np.full(len(code), 32, dtype=np.uint64)
        inside = np.flatnonzero(at >= back)
        earlier[inside] = code[inside - back]
        out = out << np.uint64(16) | earlier
    return doc, out


class Level(NamedTuple):
    """Sequences of one length with log probabilities, and contexts with log weights of the next shorter length."""

    code: np.ndarray
    log: np.ndarray
    context: np.ndarray
    shorter: np.ndarray


def _index(sorted_codes: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(sorted_codes, codes), max(len(sorted_codes) - 1, 0))
    return at, (sorted_codes[at] == codes) if len(sorted_codes) else np.zeros(len(codes), dtype=bool)


def build(counts: list[tuple[np.ndarray, np.ndarray]]) -> list[Level]:
    """Models from each language's distinct sequences and their counts, shortest sequences first.

    Shorter sequences count in how many longer ones they end, not how often they occur.
    """
    by_length = []
    for code, count in counts:
        own = [(code, count.astype(float))]
        for length in range(ORDER - 1, 0, -1):
            shorter, found = np.unique(own[0][0] & np.uint64((1 << 16 * length) - 1), return_counts=True)
            own.insert(0, (shorter, found.astype(float)))
        by_length.append(own)
    levels: list[Level] = []
    for i in range(ORDER):
        every = np.unique(np.concatenate([own[i][0] for own in by_length]))
        contexts = np.unique(every >> np.uint64(16))
        log, weight = np.zeros((len(every), len(counts))), np.zeros((len(contexts), len(counts)))
        for language, own in enumerate(by_length):
            code, count = own[i]
            once, twice = (count == 1).sum(), (count == 2).sum()
            discount = min(max(once / max(once + 2 * twice, 1), 0.1), 0.9)
            at = np.searchsorted(contexts, code >> np.uint64(16))
            total, kinds = np.bincount(at, count, len(contexts)), np.bincount(at, minlength=len(contexts))
            left = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
            where = np.searchsorted(contexts, every >> np.uint64(16))
            below = np.full(len(every), 1 / 0x10000)
            if i:
                below = np.exp(score(levels, every & np.uint64((1 << 16 * i) - 1))[:, language])
            share = np.zeros(len(every))
            share[np.searchsorted(every, code)] = (count - discount) / total[at]
            log[:, language], weight[:, language] = np.log(share + left[where] * below), np.log(left)
        levels.append(Level(every, log, contexts, weight))
    return levels


def score(levels: list[Level], code: np.ndarray) -> np.ndarray:
    """Log probability of each sequence's last character after the ones before it, for every language."""
    level = levels[-1]
    at, known = _index(level.code, code)
    out = level.log[at]
    if not known.all():
        new = code[~known]
        at, seen = _index(level.context, new >> np.uint64(16))
        weight = np.where(seen[:, None], level.shorter[at], 0.0)
        if len(levels) > 1:
            out[~known] = weight + score(levels[:-1], new & np.uint64((1 << 16 * (len(levels) - 1)) - 1))
        else:
            out[~known] = weight - np.log(0x10000)
    return out


class Model(NamedTuple):
    languages: list[str]
    levels: list[Level]
    limit: np.ndarray


def _entropies(model: Model, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Characters of each text, and nats per character under every language."""
    doc, code = sequences(texts)
    count = np.bincount(doc, minlength=len(texts))
    distinct, back = np.unique(code, return_inverse=True)
    logs = score(model.levels, distinct)
    total = np.stack([np.bincount(doc, logs[back, i], len(texts)) for i in range(len(model.languages))], axis=1)
    return count, -total / np.maximum(count, 1)[:, None]


def fit_languages(docs: DataFrame) -> Model:
    """Learn a model for every language in ``lang`` from about twice ``TRAINING_DOCUMENTS`` of its texts, or all.

    Texts are chosen by a hash of ``doc_id``. A first model of one half of them is tried on the
    other half, which sets the limit of nats per character beyond which a text is rejected. The
    returned model learns from both halves, so a language with a single text is known too. Rows
    without text or language are left out; without any the model knows no language.
    """
    docs = as_texts(docs, doc_id="doc_id", text="text", lang="lang").where("text IS NOT NULL AND lang IS NOT NULL")
    totals = {r.lang: r["count"] for r in docs.groupBy("lang").count().collect()}
    languages = sorted(totals)
    if not languages:
        return Model([], [], np.empty(0))
    share = F.create_map(*(F.lit(x) for k in languages for x in (k, min(0.5, TRAINING_DOCUMENTS / totals[k]))))[F.col("lang")]
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    number = F.array_position(F.array(*map(F.lit, languages)), F.col("lang")).cast("int") - 1

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, texts in text_blocks(batches):
            doc, code = sequences(texts)
            own, first = rows["language"].to_numpy()[doc], rows["first"].to_numpy()[doc]
            for language in np.unique(own):
                distinct, back = np.unique(code[own == language], return_inverse=True)
                half = np.bincount(back, first[own == language]).astype(np.int64)
                yield pd.DataFrame({"language": language, "code": distinct.view(np.int64), "count": np.bincount(back), "half": half})

    learned = docs.where(place < 2 * share).select("text", number.alias("language"), (place < share).alias("first"))
    counts = learned.mapInPandas(counted, "language int, code long, count long, half long").groupBy("language", "code").agg(
        F.sum("count").alias("count"), F.sum("half").alias("half")
    ).toPandas()

    def tables(column: str) -> list[tuple[np.ndarray, np.ndarray]]:
        return [
            (t["code"].to_numpy().view(np.uint64)[o], t[column].to_numpy()[o])
            for t in (counts[(counts["language"] == i) & (counts[column] > 0)] for i in range(len(languages)))
            for o in [np.argsort(t["code"].to_numpy().view(np.uint64))]
        ]

    model = Model(languages, build(tables("half")), np.full(len(languages), np.inf))
    sent = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def needed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, texts in text_blocks(batches):
            count, nats = _entropies(Model(*sent.value), texts)
            own = rows["language"].to_numpy()
            yield pd.DataFrame({"language": own, "nats": nats[np.arange(len(own)), own]})[count > 0]

    others = docs.where((place >= share) & (place < 2 * share)).select("text", number.alias("language"))
    limits = others.mapInPandas(needed, "language int, nats double").groupBy("language").agg(
        F.percentile_approx("nats", ACCEPTED, 10_000).alias("limit")
    ).collect()
    for row in limits:
        model.limit[row.language] = row.limit
    return Model(languages, build(tables("count")), model.limit)


def identify(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: id, ``lang_pred``, ``score`` (its probability among the known languages) and ``rejected``.

    A text that is NULL or has no letter gets ``und`` and score 0. ``rejected`` marks texts that
    fit none of the known languages well; they keep the nearest one.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tuple(model))
    names = np.array([*model.languages, UNKNOWN], dtype=object)

    def identified(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = Model(*sent.value)
        for rows, texts in text_blocks(batches):
            best, chance, far = np.full(len(texts), -1), np.zeros(len(texts)), np.ones(len(texts), dtype=bool)
            if own.languages:
                count, nats = _entropies(own, texts)
                least = nats.min(axis=1)
                best = np.where(count > 0, nats.argmin(axis=1), -1)
                chance = np.where(count > 0, 1 / np.exp((least[:, None] - nats) * count[:, None]).sum(axis=1), 0.0)
                far = (count == 0) | (least > own.limit[best])
            yield pd.DataFrame({"id": rows["id"].array, "lang_pred": names[best], "score": chance, "rejected": far})

    found = as_texts(docs, id=id_text(id_column), text=text_column).mapInPandas(
        identified, "id string, lang_pred string, score double, rejected boolean"
    )
    return own_ids(found, docs, id_column)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the language column of two thirds of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = identify(docs, fit_languages(docs.where(~held_out(3, 1))))
    return found.select("doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score", "rejected")
