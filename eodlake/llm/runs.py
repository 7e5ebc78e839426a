"""Find the stretches of a text that repeat themselves, and keep one period of each.

Short periods are found by comparing every word with the one a period later. For longer ones,
each scale selects places whose hashed context is the smallest nearby. The choice depends on
the context alone, so a stretch that repeats itself has the same selected places in every
period, and places with equal contexts propose their distance as a period. Regions that a much
shorter period already explains have no selected places. A long period can only hide there
where two such regions of one short period meet, and those places propose periods too. Every
proposal is extended as far as the words agree, so what is returned is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eodlake.llm.words import Words, alphabet, as_texts, blocks, mix, split

#: Width of the first scale; periods under three times this width are compared directly.
FIRST_WIDTH = 8
_ODD = np.uint64(0x9E3779B97F4A7C15)
_NONE = np.uint64(2**64 - 1)


def _fragments(code: np.ndarray, longest: int) -> list[np.ndarray]:
    """Codes of the 1, 2, 4, ... words from every place. They wrap around the end, where nothing is equal."""
    out = [code]
    while 1 << len(out) <= longest:
        out.append(mix(out[-1] * _ODD + np.roll(out[-1], -(1 << (len(out) - 1)))))
    return out


def _extended(fragments: list[np.ndarray], at: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Stretches (begin, end, period) around ``at`` whose words equal those one period later, if two periods long."""
    ahead, back = np.zeros_like(at), np.zeros_like(at)
    for level in reversed(range(len(fragments))):
        code, size = fragments[level], 1 << level
        ahead += size * (code.take(at + ahead, mode="wrap") == code.take(at + ahead + period, mode="wrap"))
        before = at - back - size
        back += size * (code.take(before, mode="wrap") == code.take(before + period, mode="wrap"))
    long = ahead + back >= period
    return np.column_stack((at - back, at + ahead + period, period))[long]


def _distinct(found: list[np.ndarray]) -> np.ndarray:
    """Each stretch once, with its smallest period."""
    rows = np.concatenate(found)
    rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]
    return rows[np.append(True, (np.diff(rows[:, :2], axis=0) != 0).any(axis=1))] if len(rows) else rows


def _short_periods(code: np.ndarray, below: int) -> np.ndarray:
    found = [np.zeros((0, 3), dtype=np.int64)]
    for period in range(1, min(below, len(code))):
        same = np.flatnonzero(code[:-period] == code[period:])
        first = np.flatnonzero(np.diff(same, prepend=-2) != 1)
        size = np.diff(first, append=len(same))
        first, size = same[first[size >= period]], size[size >= period]
        found.append(np.column_stack((first, first + size + period, np.full(len(first), period))))
    return _distinct(found)


def _equal_contexts(fragments: list[np.ndarray], level: int, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of one scale and the distance to a later place with an equal context, from three to six widths."""
    width, name = 1 << level, fragments[level].copy()
    begin, end, period = known[(3 * known[:, 2] <= width) & (known[:, 1] - known[:, 0] >= width)].T
    change = np.zeros(len(name) + 1, dtype=np.int64)
    np.add.at(change, begin, 1)
    np.add.at(change, end - width + 1, -1)
    name[np.cumsum(change[:-1]) > 0] = _NONE
    low = name
    for i in range(level):
        low = np.minimum(low, np.roll(low, -(1 << i)))
    last = np.roll(name, -width)
    low = np.minimum(low, last)
    place = np.flatnonzero(((low == name) | (low == last)) & (low != _NONE))
    context = fragments[level + 1][place]
    at, distance = [], []
    for step in range(1, len(place)):
        gap = place[step:] - place[:-step]
        if gap.min() >= 6 * width:
            break
        equal = (gap >= 3 * width) & (gap < 6 * width) & (context[step:] == context[:-step])
        at.append(place[:-step][equal])
        distance.append(gap[equal])
    return np.concatenate([*at, np.zeros(0, np.int64)]), np.concatenate([*distance, np.zeros(0, np.int64)])


def _meeting_regions(fragments: list[np.ndarray], width: int, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Periods of three to six widths that can span two regions of one much shorter period, where these meet."""
    region = known[(3 * known[:, 2] <= width) & (known[:, 1] - known[:, 0] >= 3 * width)]
    begin, end, period = region[np.lexsort((region[:, 0], region[:, 2]))].T
    meet = np.flatnonzero((period[:-1] == period[1:]) & (begin[1:] <= end[:-1]))
    size = end - begin
    count = np.minimum(np.minimum(size[meet], size[meet + 1]), 6 * width - 1) - 3 * width + 1
    distance = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + 3 * width
    at, level = np.repeat(end[meet], count) - distance, np.frexp(np.repeat(period[meet], count))[1] - 1
    equal = np.zeros(len(at), dtype=bool)
    for i in np.unique(level):
        own = level == i
        equal[own] = fragments[i].take(at[own], mode="wrap") == fragments[i].take(at[own] + distance[own], mode="wrap")
    return at[equal], distance[equal]


def find_runs(code: np.ndarray, longest: int) -> np.ndarray:
    """All stretches (begin, end, smallest period) of at least two periods that cannot be extended.

    ``longest`` is the length of the longest text in ``code``. Texts are separated, and the last
    one is followed, by codes that occur once.
    """
    fragments = _fragments(code, longest)
    known = _short_periods(code, 3 * FIRST_WIDTH)
    level = FIRST_WIDTH.bit_length() - 1
    while 6 << level <= longest:
        proposed = _equal_contexts(fragments, level, known), _meeting_regions(fragments, 1 << level, known)
        at, period = (np.concatenate(x) for x in zip(*proposed, strict=True))
        known = _distinct([known, _extended(fragments, at, period)])
        level += 1
    return known


def _joined(words: Words, kept: np.ndarray, total: int) -> pa.Array:
    """The kept words of each of ``total`` texts, joined by one space."""
    start, end, doc = words.start[kept], words.end[kept], words.doc[kept]
    last = np.diff(doc, append=total) != 0
    text, change = words.text.copy(), np.zeros(len(words.text) + 1, dtype=np.int8)
    text[end] = 32
    change[start] = 1
    change[end + ~last] -= 1
    size = np.bincount(doc, weights=end - start + ~last, minlength=total).astype(np.int64)
    edges = np.append(0, np.cumsum(size)).astype(np.int32)
    data = text[np.cumsum(change[:-1], dtype=np.int8) > 0].tobytes()
    return pa.Array.from_buffers(pa.binary(), total, [None, pa.py_buffer(edges.tobytes()), pa.py_buffer(data)])


def collapse_runs(
    docs: DataFrame, shortest: int = 12, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The stretches of every text that repeat themselves, and the text with one period of each.

    Words are separated by ASCII white space and compared unchanged. A run is a stretch of
    ``shortest`` words or more whose words equal those one period later, holds its smallest period
    at least twice and can't be extended. A word goes if any run has it after its first period.
    Returns one row per input row: its id, ``n_words``, ``runs`` (``start``, ``length`` and
    ``period`` in words, ordered by start, then period) and ``text``, the words that stay joined
    by one space. NULL and empty texts have no words, no runs and the empty text. Repeated rows
    stay, and so do rows without an id.
    """
    letters = alphabet()
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for part in blocks(np.array([len(t or b"") for t in texts])):
                words = split(texts[part], letters)
                total = part.stop - part.start
                count = np.bincount(words.doc, minlength=total)
                first = np.cumsum(count + 1) - count - 1
                code = np.empty(len(words.code) + total, dtype=np.uint64)
                code[np.arange(len(words.code)) + words.doc] = words.code
                code[first + count] = mix(np.arange(1, total + 1, dtype=np.uint64))
                found = find_runs(code, int(count.max()))
                begin, end, period = found[found[:, 1] - found[:, 0] >= shortest].T
                order = np.lexsort((period, begin))
                begin, end, period = begin[order], end[order], period[order]
                doc = np.searchsorted(first, begin, side="right") - 1
                change = np.zeros(len(code) + 1, dtype=np.int64)
                np.add.at(change, begin + period, 1)
                np.add.at(change, end, -1)
                gone = (np.cumsum(change[:-1]) > 0)[np.arange(len(words.code)) + words.doc]
                runs = pa.StructArray.from_arrays(
                    [pa.array(begin - first[doc]), pa.array(end - begin), pa.array(period)], fields=list(kind.value_type)
                )
                edges = pa.array(np.searchsorted(doc, np.arange(total + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(part.start, total), pa.array(count),
                        pa.ListArray.from_arrays(edges, runs), _joined(words, ~gone, total),
                    ],
                    names=["id", "n_words", "runs", "text"],
                )

    own = as_texts(docs, id=id_column, text=F.col(text_column).cast("binary"))
    out = f"id {docs.schema[id_column].dataType.simpleString()}, n_words long, "
    out += "runs array<struct<start: long, length: long, period: long>>, text binary"
    found = own.mapInArrow(collapsed, out)
    return found.select(F.col("id").alias(id_column), "n_words", "runs", F.col("text").cast("string").alias(text_column))
