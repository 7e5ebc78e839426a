"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Texts with equal shingle sets form one class from the start. Each class gets a sketch by
rounds of hashed bin placement: in a round every shingle is thrown into one bin and empty
bins keep their smallest value, until all bins are filled. That costs about one hash per
shingle however long the sketch is. Bands of the sketch propose families of classes, and
inside a family similarities are computed on the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eodlake.llm.graph import components
from eodlake.llm.words import Alphabet, alphabet, as_texts, blocks, id_text, mix, own_ids, split, windows

#: Chance that all bands miss a pair exactly at the threshold.
MISSED = 1e-6
#: Members of a family that one task compares with each other, or with as many others.
FAMILY_BLOCK = 500
#: Shingles of different near copies compared in one task, which bounds its memory when texts are long.
FAMILY_SHINGLES = 1_000_000
_ROUND = 0x9E3779B97F4A7C15
_EMPTY = np.uint64(2**64 - 1)


def shingle_sets(texts: list[bytes | None], size: int, letters: Alphabet) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle codes of each text as (text number, code), sorted.

    A text with fewer than ``size`` words has one shingle, its whole word sequence.
    """
    words = split(texts, letters)
    code, at = windows(words, size)
    docs, codes = [words.doc[at]], [code]
    counts = np.bincount(words.doc, minlength=len(texts))
    for short in range(1, size):
        code, at = windows(words, short)
        own = counts[words.doc[at]] == short
        docs.append(words.doc[at][own])
        codes.append(mix(code[own] + np.uint64(short)))
    doc, code = np.concatenate(docs), np.concatenate(codes)
    order = np.lexsort((code, doc))
    doc, code = doc[order], code[order]
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (code[1:] != code[:-1])
    return doc[new], code[new]


def sketch(doc: np.ndarray, code: np.ndarray, total: int, size: int) -> np.ndarray:
    """One row of ``size`` values for each of ``total`` sets; two sets agree in a value with their similarity.

    After ``size`` rounds each remaining bin takes its smallest hash over the whole set, so
    all bins of a non-empty set are filled.
    """
    out = np.full(total * size, _EMPTY)
    for i in range(2 * size):
        value = mix(code + np.uint64((i + 1) * _ROUND % 2**64))
        at = doc * size + ((value >> np.uint64(33)).astype(np.int64) % size if i < size else i - size)
        fresh = out[at] == _EMPTY
        np.minimum.at(out, at[fresh], mix(value[fresh]))
        unfilled = (out.reshape(total, size) == _EMPTY).any(axis=1)[doc]
        if not unfilled.all():
            doc, code = doc[unfilled], code[unfilled]
        if not len(doc):
            break
    return out.reshape(total, size)


def bands_for(threshold: float) -> tuple[int, int]:
    """Bands and values in a band that miss a pair at the threshold with probability ``MISSED`` at most."""
    rows = math.ceil(math.log(0.25) / math.log(threshold))
    return math.ceil(math.log(MISSED) / math.log1p(-(threshold**rows))), rows


def _signatures(docs: DataFrame, size: int, threshold: float) -> DataFrame:
    """One row per document: number of shingles, the code of its set (``node``) and its band codes."""
    bands, rows = bands_for(threshold)
    letters = alphabet(lower=True)

    def signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in blocks(np.array([len(t or b"") for t in texts])):
                doc, code = shingle_sets(texts[part], size, letters)
                total = part.stop - part.start
                count = np.bincount(doc, minlength=total)
                node = np.zeros(total, dtype=np.uint64)
                if len(doc):
                    node[np.unique(doc)] = np.add.reduceat(mix(code), np.flatnonzero(np.diff(doc, prepend=-1)))
                found = sketch(doc, code, total, bands * rows).reshape(total, bands, rows)
                key = np.tile(np.arange(bands, dtype=np.uint64), (total, 1))
                for i in range(rows):
                    key = mix(key ^ found[:, :, i])
                yield pd.DataFrame({
                    "id": batch["id"].iloc[part].array, "row": batch["row"].iloc[part].array, "n_shingles": count,
                    "node": mix(node + count.astype(np.uint64)).view(np.int64), "bands": list(key.view(np.int64)),
                })

    own = docs.select(id_text("id").alias("id"), "row", F.col("text").cast("binary").alias("text"))
    found = own.mapInPandas(signed, "id string, row long, n_shingles long, node long, bands array<long>")
    return own_ids(found, docs, "id")


def linked(members: pd.DataFrame, size: int, percent: int, letters: Alphabet) -> list[tuple[int, int]]:
    """Links that join all members of a block, or of two blocks, that are similar enough.

    Similarities are exact. Of the links found only those that join two groups are returned,
    so there are fewer of them than members.
    """
    members = members.drop_duplicates("node").reset_index(drop=True)
    texts, sets = members["text"].tolist(), []
    for part in blocks(np.array([len(t or b"") for t in texts])):
        doc, code = shingle_sets(texts[part], size, letters)
        sets.append((doc + part.start, code))
    doc, code = (np.concatenate(x) for x in zip(*sets, strict=True))
    number = np.unique(code, return_inverse=True)[1]
    first = np.flatnonzero(np.diff(doc, prepend=-1))
    count = np.diff(first, append=len(doc))
    side, node = members["own"].to_numpy(), members["node"].to_numpy()
    across = len(np.unique(side)) > 1
    group, found = np.arange(len(members)), []
    marked = np.zeros(number.max() + 1, dtype=np.uint8)
    for i in range(len(members)):
        if across and side[i] != side.min():
            continue
        own = number[first[i] : first[i] + count[i]]
        marked[own] = 1
        common = np.add.reduceat(marked[number], first, dtype=np.int64)
        marked[own] = 0
        near = 100 * common >= percent * (count + count[i] - common)
        near &= side != side[i] if across else np.arange(len(members)) > i
        others, at = np.unique(group[near], return_index=True)
        for other, j in zip(others, np.flatnonzero(near)[at], strict=True):
            if group[i] != other:
                found.append((int(node[i]), int(node[j])))
                group[group == other] = group[i]
    return found


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold_percent: int = 80,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Groups of documents linked, directly or over others, by similar shingle sets.

    Words are separated by ASCII white space and compared with A-Z in lower case. Returns one
    row per input row: its id, ``row`` (a hash of id and text), ``n_shingles``,
    ``component_id`` (the smallest id of its group) and ``kept`` (it has that id). A text
    without words, or NULL, has no shingles and links with nothing. Rows without an id belong
    to groups but never name one; such a row is kept if its whole group has no id.

    Families that the bands propose are compared within blocks of bounded size. A family of
    many different near copies takes time in proportion to the square of its size, spread
    over tasks; exact copies count once.
    """
    own = as_texts(docs, id=id_column, text=text_column).withColumn(
        "row", F.xxhash64("id", "text")
    )
    signed = _signatures(own, shingle_words, threshold_percent / 100).checkpoint()
    classes = signed.where("n_shingles > 0").groupBy("node").agg(F.min("row").alias("row"), F.first("bands").alias("bands"), F.first("n_shingles").alias("n"))
    buckets = classes.select("node", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.min("node").alias("other"), F.max("node").alias("last")).where("other < last")
    families = components(buckets.join(shared, "band").select("node", "other"))

    families = families.join(classes.select("node", "row", "n"), "node")
    needed = F.greatest(F.ceil(F.count("*") / FAMILY_BLOCK), F.ceil(F.sum("n") / FAMILY_SHINGLES))
    members = (
        families.join(families.groupBy("root").agg(needed.alias("n_blocks")), "root")
        .withColumn("own", F.expr("pmod(xxhash64(node), n_blocks)"))
        .join(own.select("row", F.col("text").cast("binary").alias("text")), "row")
        .withColumn("partner", F.explode(F.expr("sequence(0, n_blocks - 1)")))
        .select("root", "node", "own", "text", F.least("own", "partner").alias("a"), F.greatest("own", "partner").alias("b"))
    )
    letters = alphabet(lower=True)

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(linked(rows, shingle_words, threshold_percent, letters), columns=["node", "other"]).astype("int64")

    roots = components(members.groupBy("root", "a", "b").applyInPandas(links, "node long, other long"))
    grouped = signed.drop("bands").join(roots, "node", "left").withColumn(
        "root", F.when(F.col("n_shingles") > 0, F.coalesce("root", "node"))
    )
    named = grouped.where("root IS NOT NULL").groupBy("root").agg(F.min("id").alias("component_id"))
    component = F.when(F.col("root").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return grouped.join(named, "root", "left").select(
        F.col("id").alias(id_column), "row", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("id") == component, component.isNull()).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles overlap by 85 percent or more."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle_words=3, threshold_percent=85)
    return found.drop("row")
