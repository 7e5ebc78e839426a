"""Split whole texts into words and hash words and word windows, a few megabytes at a time.

Texts come in as UTF-8 bytes. All documents of a block share one NumPy buffer, so the
cost per word does not depend on Python objects. Codes are 64-bit hashes: two different
windows share a code with probability 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Text handled at once; arrays over it take about fifty times as much memory.
BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)
WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"


def as_texts(docs: DataFrame, **columns: str | Column) -> DataFrame:
    """Rows for Python tasks, under the names given.

    Texts can be long, so from now on the session hands a thousand rows to Python at a time
    instead of ten thousand. That bounds the memory of the tasks on both sides.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return docs.select(*((F.col(c) if isinstance(c, str) else c).alias(name) for name, c in columns.items()))


def id_text(id_column: str) -> Column:
    """Ids as text. pandas turns whole numbers beside a NULL into floats, which changes large ones."""
    return F.col(id_column).cast("string")


def own_ids(found: DataFrame, docs: DataFrame, id_column: str) -> DataFrame:
    """Rows whose ``id`` came through Python as text, with the ids' own type and name."""
    return found.withColumn("id", F.col("id").cast(docs.schema[id_column].dataType)).withColumnRenamed("id", id_column)


class Alphabet(NamedTuple):
    """What each byte stands for, and which bytes end a word."""

    value: np.ndarray
    ends: np.ndarray


def alphabet(separators: bytes = WHITE_SPACE, lower: bool = False) -> Alphabet:
    value = np.arange(256, dtype=np.uint64)
    if lower:
        value[65:91] += 32
    ends = np.zeros(256, dtype=bool)
    ends[list(separators)] = True
    return Alphabet(value + np.uint64(1), ends)


class Words(NamedTuple):
    """Words of a block in text order: code, document number, and byte range in ``text``."""

    code: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    first_byte: np.ndarray


def blocks(sizes: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[slice]:
    """Consecutive rows of about ``limit`` bytes; a larger text forms its own block."""
    begin, held = 0, 0
    for i, size in enumerate(sizes):
        if held and held + size > limit:
            yield slice(begin, i)
            begin, held = i, 0
        held += size + 1
    if begin < len(sizes):
        yield slice(begin, len(sizes))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(32))) * _STEP
    x = (x ^ (x >> np.uint64(29))) * _STEP
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    def table(base: int) -> np.ndarray:
        out = np.full(1 << bits, base, dtype=np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    return table(_BASE), table(pow(_BASE, -1, 1 << 64))


def byte_sums(values: np.ndarray) -> np.ndarray:
    """Running sums over byte values from which ``span_codes`` takes the code of any span."""
    up, _ = _powers(max(21, int(len(values)).bit_length()))
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return total


def span_codes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Codes of byte spans; equal bytes have equal codes wherever they are."""
    _, down = _powers(max(21, int(len(sums) - 1).bit_length()))
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def split(texts: list[bytes | None], letters: Alphabet) -> Words:
    """Words of the texts; NULL counts as empty."""
    texts = [t or b"" for t in texts]
    text = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    first = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=first[1:])
    inside = ~letters.ends[text]
    inside[first[1:] - 1] = False
    change = np.flatnonzero(np.diff(inside, prepend=False))
    start, end = change[::2], change[1::2]
    code = span_codes(byte_sums(letters.value[text]), start, end)
    doc = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(start, first)))
    return Words(code, doc, start, end, text, first)


def prefixes(words: Words, length: int) -> Iterator[np.ndarray]:
    """For 1, 2, ... ``length`` words: codes of the words from each place that has ``length`` words ahead."""
    n = max(len(words.code) - length + 1, 0)
    code = np.zeros(n, dtype=np.uint64)
    for i in range(length):
        code = (code ^ words.code[i : i + n]) * _STEP
        code ^= code >> np.uint64(31)
        yield code


def window_starts(words: Words, length: int) -> np.ndarray:
    """Words that start a window of ``length`` words within their document."""
    n = max(len(words.code) - length + 1, 0)
    return np.flatnonzero(words.doc[:n] == words.doc[length - 1 :][:n])


def windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of ``length`` consecutive words and the number of each window's first word."""
    at = window_starts(words, length)
    *_, code = prefixes(words, length)
    return code[at], at


def covered(first: np.ndarray, length: int, total: int) -> np.ndarray:
    """Which of ``total`` words lie in a window of ``length`` words starting at ``first``."""
    change = np.zeros(total + 1, dtype=np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, first + length, -1)
    return np.cumsum(change[:-1]) > 0
