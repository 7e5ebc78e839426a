"""Remove passages that an earlier document already has.

The suffixes of all texts, one from every word, would form one large suffix tree. It is
built in parts: suffixes are dealt by their first word, and where a word starts more
suffixes than a part can hold, by their first two words, and so on. A part is the tree
below its prefixes, held as its leaves in sorted order and only as deep as the shortest
passage of interest. Neighbouring leaves that agree to that depth are an internal node: a
passage that occurs more than once. All but its occurrences in the smallest document go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eodlake.llm.words import Words, alphabet, as_texts, blocks, covered, mix, prefixes, split, window_starts

#: Bytes of text whose suffixes make up one part of the tree.
PART_BYTES = 8 << 20
FEWEST_PARTS = 64
_SUFFIXES = "part int, block long, ids binary, many binary, first binary, rows binary, place binary, code binary, known binary"


def _planes(numbers: np.ndarray, width: int) -> bytes:
    """Low ``width`` bytes of each number, all first bytes, then all second ones: zeros then compress well."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _numbers(planes: bytes, width: int) -> np.ndarray:
    out = np.zeros((len(planes) // width, 8), dtype=np.uint8)
    out[:, :width] = np.frombuffer(planes, np.uint8).reshape(width, -1).T
    return out.view("<u8").ravel()


def _rising(places: np.ndarray) -> bytes:
    return _planes(np.diff(places, prepend=0), 4)


def _places(planes: bytes) -> np.ndarray:
    return np.cumsum(_numbers(planes, 4).astype(np.int64))


def _text_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, Words]]:
    letters = alphabet()
    for batch in batches:
        texts = batch["text"].tolist()
        for part in blocks(np.array([len(t or b"") for t in texts])):
            yield batch.iloc[part], split(texts[part], letters)


def _frequent_prefixes(docs: DataFrame, length: int, parts: int) -> list[np.ndarray]:
    """For 1, 2, ... words: sorted codes of the prefixes that start more suffixes than half a part holds.

    At most ``2 * parts`` for each number of words, so their size is known before they are sent out.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, words in _text_blocks(batches):
            left = window_starts(words, length)
            yield pd.DataFrame({"words": [0], "code": [0], "total": [len(left)]})
            least = max(2, len(left) // (4 * parts))
            for depth, code in enumerate(prefixes(words, length), 1):
                code, back, total = np.unique(code[left], return_inverse=True, return_counts=True)
                often = total >= least
                left = left[often[back]]
                if not len(left):
                    break
                yield pd.DataFrame({"words": depth, "code": code[often].view(np.int64), "total": total[often]})

    counts = docs.select("text").mapInPandas(counted, "words int, code long, total long")
    totals = counts.groupBy("words", "code").agg(F.sum("total").alias("total"))
    total = totals.where("words = 0").agg(F.sum("total")).first()[0] or 0
    found = totals.where((F.col("words") > 0) & (F.col("total") > total / (2 * parts))).collect()
    return [np.sort(np.array([r.code for r in found if r.words == i + 1], dtype=np.int64).view(np.uint64)) for i in range(length)]


def _suffixes(docs: DataFrame, length: int, parts: int, frequent: list[np.ndarray]) -> DataFrame:
    """Suffixes of every block of texts, dealt to the parts of the tree.

    A part gets the ids of those documents only that have suffixes in it. What belongs to the whole block
    goes to one of its parts. Where documents of a block share a passage, only the smallest one asks for earlier
    occurrences; for the others the answer is known. So a passage that very many documents
    share comes to its part once for each block.
    """

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = TaskContext.get().partitionId() << 32
        for rows, words in _text_blocks(batches):
            at = window_starts(words, length)
            part = np.zeros(max(len(words.code) - length + 1, 0), dtype=np.uint64)
            growing = np.ones(len(part), dtype=bool)
            for code, often in zip(prefixes(words, length), frequent, strict=True):
                part[growing] = code[growing]
                if growing.any():
                    growing &= np.isin(code, often)
            ids = rows["id"].to_numpy()
            code, part = code[at], (mix(part[at]) % np.uint64(parts)).astype(np.int64)
            own = ids[words.doc[at]]
            order = np.lexsort((own, code))
            new = np.diff(code[order], prepend=~code[order[:1]]) != 0
            smallest = own[order][new][np.cumsum(new) - 1] if len(new) else own
            known = np.zeros(len(at), dtype=bool)
            known[order] = own[order] > smallest
            first = np.searchsorted(words.doc, np.arange(len(ids)))
            order = np.argsort(part, kind="stable")
            out, whole = [], (_planes(first, 4), rows["row"].to_numpy().astype("<i8").tobytes())
            for mine in np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(order) else ():
                ask, told = mine[~known[mine]], mine[known[mine]]
                asking, many = np.unique(words.doc[at[ask]], return_counts=True)
                out.append((
                    part[mine[0]], block, _planes(ids[asking], 8), _planes(many, 4), *whole, _rising(at[ask]),
                    _planes(code[ask], 7), _rising(at[told]),
                ))
                whole = None, None
            block += 1
            yield pd.DataFrame(out, columns=["part", "block", "ids", "many", "first", "rows", "place", "code", "known"])

    return docs.where("id IS NOT NULL").mapInPandas(dealt, _SUFFIXES)


def _repeated(rows: pd.DataFrame) -> pd.DataFrame:
    """For each block of a part: the suffixes whose first words start in a smaller document too."""
    places = [_places(p) for p in rows["place"]]
    code = np.concatenate([_numbers(c, 7) for c in rows["code"]])
    own = np.concatenate([
        np.repeat(_numbers(ids, 8).view(np.int64), _numbers(many, 4).astype(np.int64))
        for ids, many in zip(rows["ids"], rows["many"], strict=True)
    ])
    order, later = np.argsort(code), np.zeros(len(code), dtype=bool)
    if len(order):
        code, own = code[order], own[order]
        node = np.flatnonzero(np.diff(code, prepend=~code[:1]))
        later[order] = own > np.repeat(np.minimum.reduceat(own, node), np.diff(node, append=len(order)))
    cuts = np.cumsum([len(p) for p in places])[:-1]
    found = [_rising(np.union1d(p[x], _places(k))) for p, x, k in zip(places, np.split(later, cuts), rows["known"], strict=True)]
    return pd.DataFrame({"block": rows["block"], "first": rows["first"], "rows": rows["rows"], "place": found})


def _places_of(first: bytes) -> np.ndarray:
    return _numbers(first, 4).astype(np.int64)


def _spans(length: int):
    """Puts a block's repeated places together: for each document the runs of words to remove."""

    def joined(rows: pd.DataFrame) -> pd.DataFrame:
        place = np.concatenate([_places(p) for p in rows["place"]])
        if not len(place):
            return pd.DataFrame({"row": [], "begin": [], "stop": []}, dtype=object)
        head = rows[rows["rows"].notna()].iloc[0]
        first, names = _places_of(head["first"]), np.frombuffer(head["rows"], "<i8")
        total = int(place.max()) + length
        gone = covered(place, length, total)
        edge = gone & np.isin(np.arange(total), first)  # a run ends where the next document begins
        start = np.flatnonzero(gone & (edge | ~np.concatenate(([False], gone[:-1]))))
        last = np.append(edge[1:], True) | ~np.append(gone[1:], False)
        end = np.flatnonzero(gone & last) + 1
        doc = np.searchsorted(first, start, side="right") - 1
        runs = pd.DataFrame({"row": names[doc], "begin": start - first[doc], "stop": end - first[doc]})
        return runs.groupby("row", as_index=False).agg(list)

    return joined


def _cut(text: pd.Series, begin: pd.Series, stop: pd.Series) -> pd.DataFrame:
    """Texts without the words of their runs, and how many words they had and lost."""
    texts, counts, removed = text.tolist(), [], np.zeros(len(text), dtype=np.int64)
    letters, losing = alphabet(), begin.notna().to_numpy()
    for part in blocks(np.array([len(t or b"") for t in texts])):
        words = split(texts[part], letters)
        edges = np.searchsorted(words.doc, np.arange(part.stop - part.start + 1))
        counts.append(np.diff(edges))
        for i in np.flatnonzero(losing[part]):
            row, whole = part.start + int(i), texts[part.start + int(i)]
            starts = words.start[edges[i] : edges[i + 1]] - words.first_byte[i]
            starts, kept, at = np.append(starts, len(whole)), [], 0
            for first, after in zip(begin.iloc[row], stop.iloc[row], strict=True):
                kept.append(whole[at : starts[first]])
                at, removed[row] = starts[after], removed[row] + after - first
            texts[row] = b"".join([*kept, whole[at:]])
    return pd.DataFrame({"text": texts, "n_words": np.concatenate(counts) if counts else [], "n_removed": removed})


def remove_repeats(docs: DataFrame, window: int = 13, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Texts without the passages that also start in a document with a smaller id.

    A word goes if it lies in ``window`` consecutive words that a smaller document has in the
    same order. Words are separated by ASCII white space and compared unchanged; what counts
    is the input, not what is left of it. Returns one row per input row: its id, ``doc`` (the
    whole input row), ``text`` without the removed words, ``n_words`` and ``n_removed``. Ids
    are whole numbers. Rows without an id stay whole and remove nothing, rows that share an id do
    not remove each other, and a NULL text stays NULL.
    """
    own = as_texts(docs, id=F.col(id_column).cast("long"), text=F.col(text_column).cast("binary"), doc=F.struct("*"))
    own = own.withColumn("row", F.xxhash64("id", "text"))
    size = own.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(FEWEST_PARTS, -(-size // PART_BYTES))
    texts = own.select("id", "row", "text")
    suffixes = _suffixes(texts, window, parts, _frequent_prefixes(texts, window, parts))
    found = suffixes.groupBy("part").applyInPandas(_repeated, "block long, first binary, rows binary, place binary")
    spans = (
        found.groupBy("block").applyInPandas(_spans(window), "row long, begin array<int>, stop array<int>")
        .groupBy("row").agg(F.first(F.struct("begin", "stop")).alias("gone"))
        .select("row", "gone.*")
    )
    text = F.col("doc").getField(text_column).cast("binary")
    cut = F.pandas_udf(_cut, "text binary, n_words long, n_removed long")
    rest = own.select("doc", "row").join(spans, "row", "left").select("doc", cut(text, "begin", "stop").alias("rest"))
    own_id = F.col("doc").getField(id_column).alias(id_column)
    return rest.select(own_id, "doc", F.col("rest.text").cast("string").alias("text"), "rest.n_words", "rest.n_removed")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat an earlier one, and a digest of the words that stay."""
    found = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
