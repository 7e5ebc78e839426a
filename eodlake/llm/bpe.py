"""Byte-pair encoding and decoding of whole text columns.

Words are encoded by proposal and proof. An automaton proposes the longest vocabulary
entry at each position. A segmentation is the byte-pair encoding exactly when no merge
could have crossed any of its cuts, so every adjacent pair of tokens is tested, many at
once. Only words that fail are merged step by step.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eodlake.llm.words import BLOCK_BYTES, as_texts, blocks, byte_sums, id_text, own_ids, span_codes

#: Pre-tokens of the byte-level vocabulary.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Words kept with their ids in each worker process, about 150 MB.
CACHED_PIECES = 800_000
#: Bytes; longer words are merged one by one with a queue, whose time grows evenly with length.
LONG_WORD = 64
_MARKS = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
_NEVER = np.int64(1 << 40)
_GAP = "Ā"
#: First bytes of characters that are not white space; C2 and E1 to E3 also begin wide spaces.
_VISIBLE = np.isin(np.arange(256), [*range(33, 0xC2), *range(0xC3, 0xE1), *range(0xE4, 256)])


def vocabulary_text(path: str | None = None) -> str:
    """The vocabulary file's JSON; by default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def _byte_letters() -> dict[str, int]:
    """Letters that stand for bytes in vocabulary files: visible ones for themselves, the rest from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _cuts(text: np.ndarray, edge: np.ndarray) -> np.ndarray:
    """Where pieces begin: at each text's first byte, before a space or line end that a word follows, and after that line end.

    No pre-token reaches over these cuts.
    """
    visible = np.append(_VISIBLE[text], False)
    visible[edge] = False
    line = (text == 10) & visible[1:]
    begins = np.append(line | ((text == 32) & visible[1:]), False)
    begins[1:] |= line
    begins[edge] = True
    return np.flatnonzero(begins[:-1])


def _sliced(ids: np.ndarray, owner: np.ndarray, total: int) -> list[bytes]:
    """Ids of each of ``total`` owners, which come in order."""
    cuts = (4 * np.searchsorted(owner, np.arange(total + 1))).tolist()
    listed = ids.astype("<u4").tobytes()
    return [listed[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]


class Encoder:
    """Encodes and decodes with one vocabulary. Token ids travel as little-endian 32-bit words."""

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        vocabulary, merges = parsed["model"]["vocab"], parsed["model"]["merges"]
        letters = _byte_letters()
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        size = max([*vocabulary.values(), *self.special.values()]) + 1
        self.piece = [b""] * size
        for word, i in vocabulary.items():
            self.piece[i] = bytes(letters[c] for c in word)
        for word, i in self.special.items():
            self.piece[i] = word.encode()
        self.rank = np.full(size, -1, dtype=np.int64)
        self.left, self.right = np.zeros(size, dtype=np.int64), np.zeros(size, dtype=np.int64)
        self.merge: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(merges):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            x, y, made = vocabulary[a], vocabulary[b], vocabulary[a + b]
            self.merge[x, y] = (rank, made)
            self.rank[made], self.left[made], self.right[made] = rank, x, y
        pairs = np.array([x << 32 | y for x, y in self.merge], dtype=np.int64)
        order = np.argsort(pairs)
        self._pairs, self._pair_rank = pairs[order], np.array([r for r, _ in self.merge.values()])[order]
        self._byte = {self.piece[i]: i for i in vocabulary.values() if len(self.piece[i]) == 1}
        self._byte_id = np.array([self._byte[bytes((b,))] for b in range(256)], dtype=np.int64)
        self._made = np.array([made for _, made in self.merge.values()], dtype=np.int64)
        self._length = np.fromiter(map(len, self.piece), np.int64, size)
        self._automaton = ahocorasick.Automaton()
        made = np.flatnonzero(self.rank >= 0)
        whole = self._uncrossed(self.left[made], self.right[made], self.rank[made])
        sound = dict(zip(made.tolist(), whole.tolist(), strict=True)) | {i: True for i in self._byte.values()}
        for i in made[np.argsort(self.rank[made])].tolist():
            sound[i] = sound[i] and sound[int(self.left[i])] and sound[int(self.right[i])]
        for i, good in sound.items():
            if good:
                self._automaton.add_word(self.piece[i].decode("latin-1"), i)
        self._automaton.make_automaton()
        self._known: dict[bytes, bytes] = {}
        self._marks: dict[bytes, bytes] = {}

    def _uncrossed(self, a: np.ndarray, b: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
        """Whether no merge (of a rank under ``before``) joins bytes on both sides of the cut between a and b.

        Merges happen by rank, so going back in time undoes the later of the two tokens
        at the cut. A pair meets while neither token has grown; its merge crosses the cut
        if it comes first, and on equal ranks the left one does.
        """
        a, b = a.copy(), b.copy()
        until_a = np.full(len(a), _NEVER) if before is None else before.copy()
        until_b = np.full(len(a), _NEVER) if before is None else before - 1
        fine, active = np.ones(len(a), dtype=bool), np.arange(len(a))
        while len(active):
            x, y = a[active], b[active]
            rank = self._pair_ranks(x, y)
            crossed = (rank < until_a[active]) & (rank <= until_b[active])
            fine[active[crossed]] = False
            rank_x, rank_y = self.rank[x], self.rank[y]
            go = ~crossed & (np.maximum(rank_x, rank_y) >= 0)
            undo_x = go & (rank_x > rank_y)
            undo_y = go & ~undo_x
            until_a[active[undo_x]], a[active[undo_x]] = rank_x[undo_x], self.right[x[undo_x]]
            until_b[active[undo_y]], b[active[undo_y]] = rank_y[undo_y], self.left[y[undo_y]]
            active = active[go]
        return fine

    def _merged(self, word: str) -> list[int]:
        """Byte-pair merging in rank order, for a long word whose proposal failed."""
        ids = [self._byte[bytes((ord(c),))] for c in word]
        after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        queue = [(*self.merge[p], i, *p) for i, p in enumerate(zip(ids, ids[1:], strict=False)) if p in self.merge]
        queue = [(rank, i, made, x, y) for rank, made, i, x, y in queue]
        heapq.heapify(queue)
        while queue:
            _, i, made, x, y = heapq.heappop(queue)
            j = after[i]
            if ids[i] != x or j < 0 or ids[j] != y:
                continue
            ids[i], ids[j], after[i] = made, -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for k, n in ((before[i], i), (i, after[i])):
                if k >= 0 and n >= 0 and (found := self.merge.get((ids[k], ids[n]))):
                    heapq.heappush(queue, (found[0], k, found[1], ids[k], ids[n]))
        return [i for i in ids if i >= 0]

    def _pair_ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        key = a << 32 | b
        at = np.minimum(np.searchsorted(self._pairs, key), len(self._pairs) - 1)
        return np.where(self._pairs[at] == key, self._pair_rank[at], _NEVER)

    def _merged_together(self, words: list[str]) -> list[bytes]:
        """The same merging for many short words at once: each round makes every word's next merge."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ids = self._byte_id[np.frombuffer("".join(words).encode("latin-1"), np.uint8)]
        owner = np.repeat(np.arange(len(words)), sizes)
        rank = np.full(len(ids), _NEVER)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        rank[inner] = self._pair_ranks(ids[inner], ids[inner + 1])
        done = []
        while len(ids):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(first, append=len(ids)))
            if (over := lowest == _NEVER).any():
                done.append((owner[over], ids[over]))
                ids, owner, rank, lowest = ids[~over], owner[~over], rank[~over], lowest[~over]
                if not len(ids):
                    break
            at = np.flatnonzero(rank == lowest)
            at = at[np.diff(owner[at], prepend=-1) != 0]
            ids[at] = self._made[rank[at]]
            keep = np.ones(len(ids), dtype=bool)
            keep[at + 1] = False
            at -= np.arange(len(at))
            ids, owner, rank = ids[keep], owner[keep], rank[keep]
            for i in (at, at[at > 0] - 1):
                joined = np.minimum(i + 1, len(ids) - 1)
                inside = (joined > i) & (owner[joined] == owner[i])
                rank[i] = np.where(inside, self._pair_ranks(ids[i], ids[joined]), _NEVER)
        owner, ids = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(owner, kind="stable")
        return _sliced(ids[order], owner[order], len(words))

    def _words(self, words: list[str]) -> list[bytes]:
        """Ids of pre-tokens, given with one letter a byte."""
        if not words:
            return []
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        edges = np.zeros(len(words) + 1, dtype=np.int64)
        np.cumsum(sizes + 1, out=edges[1:])
        found = np.fromiter(chain.from_iterable(self._automaton.iter_long(_GAP.join(words))), np.int64).reshape(-1, 2)
        owner = np.searchsorted(edges, found[:, 0], side="right") - 1
        ids = found[:, 1]
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, back = np.unique(ids[inner] << 32 | ids[inner + 1], return_inverse=True)
        fine = self._uncrossed(pairs >> 32, pairs & 0xFFFFFFFF)[back]
        bad = np.bincount(owner, weights=self._length[ids], minlength=len(words)) != sizes
        bad[owner[inner[~fine]]] = True
        out = _sliced(ids, owner, len(words))
        if short := np.flatnonzero(bad & (sizes <= LONG_WORD)).tolist():
            for i, merged in zip(short, self._merged_together([words[i] for i in short]), strict=True):
                out[i] = merged
        for i in np.flatnonzero(bad & (sizes > LONG_WORD)):
            out[i] = np.array(self._merged(words[i]), dtype="<u4").tobytes()
        return out

    def _pieces(self, pieces: list[str]) -> list[bytes]:
        found = [PRE_TOKEN.findall(p) for p in pieces]
        words = list({w for f in found for w in f})
        known = dict(zip(words, self._words([w.encode().decode("latin-1") for w in words]), strict=True))
        return [b"".join([known[w] for w in f]) for f in found]

    def _learn(self, new: list[bytes]) -> None:
        """Add pieces to the cache. Most are a word with marks after it, which are separate pre-tokens."""
        known = self._known
        bare = [p.rstrip(_MARKS) for p in new]
        plain = [w.decode().removeprefix(" ").isalpha() for w in bare]
        marked = [(p, w, p[len(w) :]) for p, w, simple in zip(new, bare, plain, strict=True) if simple]
        words = list({w for _, w, _ in marked if w not in known})
        known.update(zip(words, self._words([w.decode("latin-1") for w in words]), strict=True))
        marks = list({m for _, _, m in marked if m} - self._marks.keys())
        self._marks.update(zip(marks, self._words([m.decode("latin-1") for m in marks]), strict=True))
        known.update((p, known[w] + self._marks[m]) for p, w, m in marked if m)
        other = [p for p, simple in zip(new, plain, strict=True) if not simple]
        known.update(zip(other, self._pieces([p.decode() for p in other]), strict=True))

    def _encoded(self, data: bytes, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces of ``data`` that begin at ``start``, and how many each piece has.

        Equal pieces are found by their 64-bit codes and looked up once.
        """
        end = np.append(start[1:], len(data))
        code = span_codes(byte_sums(np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)), start, end)
        _, number = np.unique(code, return_inverse=True)
        sample = np.empty(number.max() + 1, dtype=np.int64)
        sample[number] = np.arange(len(number))
        pieces = [data[a:b] for a, b in zip(start[sample].tolist(), end[sample].tolist(), strict=True)]
        if len(self._known) > CACHED_PIECES:
            self._known.clear()
            self._marks.clear()
        self._learn([p for p in pieces if p not in self._known])
        found = [self._known[p] for p in pieces]
        size = np.fromiter(map(len, found), np.int64, len(found)) // 4
        count = size[number]
        move = (np.cumsum(size) - size)[number] - (np.cumsum(count) - count)
        at = np.repeat(move, count) + np.arange(count.sum())
        return np.frombuffer(b"".join(found), "<u4")[at], count

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text. A special token's string becomes its id."""
        special = [any(s in t for s in self.special) for t in texts]
        raw = [b"" if odd else t.encode() for odd, t in zip(special, texts, strict=True)]
        data, edge = b"".join(raw), np.cumsum([0, *map(len, raw)])
        start = _cuts(np.frombuffer(data, np.uint8), edge)
        parts = np.unique([*np.searchsorted(start, np.arange(0, len(data), 2 * BLOCK_BYTES)), len(start)]).tolist()
        ids, total = [], [np.zeros(1, dtype=np.int64)]
        for a, b in pairwise(parts):
            own, count = self._encoded(data[start[a] : start[b] if b < len(start) else None], start[a:b] - start[a])
            ids.append(own.tobytes())
            total.append(count)
        cut = 4 * np.cumsum(np.concatenate(total))[np.searchsorted(start, edge)]
        listed = b"".join(ids)
        out = [listed[a:b] for a, b in pairwise(cut.tolist())]
        for i in np.flatnonzero(special):
            parts = re.split(f"({'|'.join(map(re.escape, self.special))})", texts[i])
            between = iter(self.encode(parts[::2]))
            out[i] = next(between) + b"".join(
                np.array([self.special[s]], dtype="<u4").tobytes() + next(between) for s in parts[1::2]
            )
        return out

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.piece.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def encoder(spec: str) -> Encoder:
    """One encoder for each vocabulary and worker process, so its word cache serves many tasks."""
    return Encoder(spec)


def text_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[str]]]:
    """Rows in blocks of a few megabytes with their texts; NULL becomes the empty text."""
    for batch in batches:
        texts = batch["text"].fillna("").tolist()
        for rows in blocks(np.fromiter(map(len, texts), np.int64, len(texts))):
            yield batch.iloc[rows], texts[rows]


def round_trip(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every text, decode the ids again and return digests of both, one row per input row.

    ``ids_sha256`` is taken over the decimal ids joined by commas, ``decoded_sha256`` over
    the decoded text, ``same`` says whether that equals the text. NULL counts as the empty
    text. Repeated rows stay; a NULL id stays NULL.
    """
    spec = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = encoder(spec.value)
        decimal = list(map(str, range(len(own.piece))))
        for rows, texts in text_blocks(batches):
            out = []
            for text, ids in zip(texts, own.encode(texts), strict=True):
                listed = np.frombuffer(ids, "<u4").tolist()
                decoded = own.decode(ids)
                out.append((
                    len(listed), hashlib.sha256(",".join([decimal[i] for i in listed]).encode()).hexdigest(),
                    hashlib.sha256(decoded.encode()).hexdigest(), decoded == text,
                ))
            result = pd.DataFrame(out, columns=["n_tokens", "ids_sha256", "decoded_sha256", "same"])
            result.insert(0, "id", rows["id"].array)
            yield result

    found = as_texts(docs, id=id_text(id_column), text=text_column).mapInPandas(
        digests, "id string, n_tokens long, ids_sha256 string, decoded_sha256 string, same boolean"
    )
    return own_ids(found, docs, id_column)


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded with the 50k byte-level vocabulary."""
    return round_trip(spark.read.parquet(f"{data_dir}/documents.parquet"), vocabulary_text())
