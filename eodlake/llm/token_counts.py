"""Token counts under a unigram model that is fitted to the corpus, computed once for each shared prefix.

The best segmentation of a word extends the best segmentation of one of its prefixes. So
distinct words are put in a trie, and each of its nodes gets its best score and number of
tokens once, however many words pass through it. A word's count is the one at its last node.

The vocabulary is given; how likely its entries are is learned from the distinct words of all
texts and their numbers, by turns of segmenting them and counting the entries used.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eodlake.llm.bpe import _GAP, PRE_TOKEN, Encoder, _cuts, text_blocks, vocabulary_text
from eodlake.llm.words import as_texts, byte_sums, id_text, own_ids, span_codes

#: Bytes of the longest words that go into the trie; longer ones are segmented by themselves.
TRIE_DEPTH = 64
#: Distinct words that share a trie while the model is fitted.
TRIE_WORDS = 20_000
#: Different pieces of text that a task counts before it hands on their words.
HELD_PIECES = 300_000
#: Turns of segmenting and counting. The first starts from equally likely entries, so it prefers few tokens.
ROUNDS = 2
_MANY = np.int64(1 << 40)


class UnigramCounter(Encoder):
    """Counts tokens of a vocabulary by the likeliest segmentation of each word; of equal ones, the shortest.

    Words have one letter a byte. They and their cache work as for encoding, with a word's number of tokens in
    place of its ids. Special tokens are plain text. ``scores`` are log-probabilities by id.
    """

    def __init__(self, spec: str):
        super().__init__(spec)
        own = set(self.special.values())
        self.special = {}
        self._entries = ahocorasick.Automaton()
        for i, piece in enumerate(self.piece):
            if piece and i not in own:
                self._entries.add_word(piece.decode("latin-1"), i)
        self._entries.make_automaton()
        self.score_with(np.full(len(self.piece), -1.0))

    def score_with(self, scores: np.ndarray) -> None:
        self.scores = scores
        self._known.clear()
        self._marks.clear()

    def _words(self, words: list[str]) -> list[bytes]:
        return [c.tobytes() for c in self.segment(words)[0].astype("<u4")]

    def segment(self, words: list[str], totals: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of each word, and how often each entry is used when a word occurs ``totals`` times."""
        totals = np.zeros(len(words)) if totals is None else totals
        counts, used = np.zeros(len(words), dtype=np.int64), np.zeros(len(self.piece))
        short = np.fromiter((len(w) <= TRIE_DEPTH for w in words), bool, len(words))
        if short.any():
            counts[short], used = self._in_trie([w for w in words if len(w) <= TRIE_DEPTH], totals[short])
        for i in np.flatnonzero(~short):
            entries = self.alone(words[i])
            counts[i] = len(entries)
            np.add.at(used, entries, totals[i])
        return counts, used

    def _in_trie(self, words: list[str], totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """In sorted order, a word's new nodes are those deeper than what it shares with the word before."""
        order = np.array(sorted(range(len(words)), key=words.__getitem__))
        ranked, row = [words[i] for i in order], np.arange(len(words))
        length = np.fromiter(map(len, ranked), np.int64, len(ranked))
        root = np.cumsum(length + 1) - length - 1  # a word's nodes have consecutive numbers
        letter = np.zeros((len(ranked), int(length.max()) + 1), dtype=np.int16)  # 0 after the end
        letter[np.arange(letter.shape[1]) < length[:, None]] = np.frombuffer("".join(ranked).encode("latin-1"), np.uint8) + np.int16(1)
        shared = np.full(len(ranked), -1)
        shared[1:] = (letter[1:] != letter[:-1]).argmax(axis=1)
        depths = np.arange(letter.shape[1])
        holder = np.maximum.accumulate(np.where(shared < depths[:, None], row, 0), axis=1)  # the row that has a word's node

        end, entry = np.fromiter(chain.from_iterable(self._entries.iter(_GAP.join(ranked))), np.int64).reshape(-1, 2).T
        own = np.searchsorted(root, end, side="right") - 1
        depth = end - root[own] + 1
        new = np.flatnonzero(depth > shared[own])
        new = new[np.argsort(depth[new], kind="stable")]
        entry, own, depth, node = entry[new], own[new], depth[new], end[new] + 1
        begin = depth - self._length[entry]
        parent = root[holder[begin, own]] + begin

        score, tokens, steps = np.zeros(root[-1] + length[-1] + 1), np.zeros(root[-1] + length[-1] + 1, dtype=np.int64), []
        for a, b in pairwise(np.searchsorted(depth, [*depths[1:], len(depths)]).tolist()):
            reached, more = score[parent[a:b]] + self.scores[entry[a:b]], tokens[parent[a:b]] + 1
            head = np.flatnonzero(np.diff(node[a:b], prepend=-1))
            each = np.diff(head, append=b - a)
            best = np.maximum.reduceat(reached, head)
            more[reached < np.repeat(best, each)] = _MANY
            fewest = np.minimum.reduceat(more, head)
            chosen = a + np.minimum.reduceat(np.where(more == np.repeat(fewest, each), np.arange(b - a), b), head)
            score[node[chosen]], tokens[node[chosen]] = best, fewest
            steps.append(chosen)

        counts, used = np.empty(len(words), dtype=np.int64), np.zeros(len(self.piece))
        counts[order] = tokens[root + length]
        if totals.any():
            passing = np.zeros(len(score))
            passing[root + length] = totals[order]
            for chosen in reversed(steps):  # what ends at a node or goes on from it also passes its parent
                times = passing[node[chosen]]
                np.add.at(used, entry[chosen], times)
                np.add.at(passing, parent[chosen], times)
        return counts, used

    def alone(self, word: str) -> list[int]:
        """Entries of the best segmentation of a single word, last one first."""
        best = [(0.0, 0, -1), *[(-np.inf, 0, -1)] * len(word)]
        for end, i in self._entries.iter(word):
            score, fewer, _ = best[end + 1 - len(self.piece[i])]
            if (score + self.scores[i], fewer - 1) > best[end + 1][:2]:
                best[end + 1] = score + self.scores[i], fewer - 1, i
        at, entries = len(word), []
        while at:
            entries.append(best[at][2])
            at -= len(self.piece[entries[-1]])
        return entries


@lru_cache(maxsize=2)
def _vocabulary(spec: str) -> UnigramCounter:
    return UnigramCounter(spec)


def _counter(spec: str, scores: np.ndarray) -> UnigramCounter:
    """One counter for each vocabulary and worker process; its word cache lasts while the scores stay the same."""
    own = _vocabulary(spec)
    if not np.array_equal(own.scores, scores):
        own.score_with(scores)
    return own


def word_totals(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The distinct words (pre-tokens) of all texts, one letter a byte, and how often each occurs."""

    def words(pieces: dict[bytes, int]) -> pd.DataFrame:
        totals: dict[str, int] = {}
        for piece, n in pieces.items():
            for word in PRE_TOKEN.findall(piece.decode()):
                totals[word] = totals.get(word, 0) + n
        return pd.DataFrame({"word": [w.encode().decode("latin-1") for w in totals], "total": totals.values()})

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces: dict[bytes, int] = {}
        for _, texts in text_blocks(batches):
            raw = [t.encode() for t in texts]
            data = b"".join(raw)
            if not data:
                continue
            letters = np.frombuffer(data, np.uint8)
            start = _cuts(letters, np.cumsum([0, *map(len, raw)]))
            end = np.append(start[1:], len(data))
            codes = span_codes(byte_sums(letters + np.uint64(1)), start, end)
            _, at, times = np.unique(codes, return_index=True, return_counts=True)
            for a, b, n in zip(start[at].tolist(), end[at].tolist(), times.tolist(), strict=True):
                pieces[data[a:b]] = pieces.get(data[a:b], 0) + n
            if len(pieces) > HELD_PIECES:
                yield words(pieces)
                pieces = {}
        if pieces:
            yield words(pieces)

    found = as_texts(docs, text=text_column).mapInPandas(counted, "word string, total long")
    return found.groupBy("word").agg(F.sum("total").alias("total"))


def fit_unigram(docs: DataFrame, vocabulary: str, text_column: str = "text", rounds: int = ROUNDS) -> np.ndarray:
    """Log-probabilities of the vocabulary's entries, by id, learned from all texts.

    Each round segments every distinct word by the probabilities so far and counts the entries used. One use is
    added to each entry, so none becomes impossible; without any text all are equally likely. Only these
    counts, one for each entry, come to the driver.
    """
    spark = docs.sparkSession
    spec = spark.sparkContext.broadcast(vocabulary)
    words = word_totals(docs, text_column).sortWithinPartitions("word").checkpoint()
    scores = _vocabulary(vocabulary).scores
    for _ in range(rounds):
        held = spark.sparkContext.broadcast(scores)

        def uses(batches: Iterator[pd.DataFrame], held=held) -> Iterator[pd.DataFrame]:
            own = _counter(spec.value, held.value)
            used, waiting = np.zeros(len(own.piece)), []
            for rows in chain(batches, [None]):
                if rows is not None:
                    waiting.append(rows)
                if waiting and (rows is None or sum(map(len, waiting)) >= TRIE_WORDS):
                    some, waiting = pd.concat(waiting), []
                    used += own.segment(some["word"].tolist(), some["total"].to_numpy(dtype=float))[1]
            entry = np.flatnonzero(used)
            yield pd.DataFrame({"entry": entry, "uses": used[entry].astype(np.int64)})

        found = words.mapInPandas(uses, "entry int, uses long").groupBy("entry").agg(F.sum("uses").alias("uses")).collect()
        counts = np.ones(len(scores))
        counts[[r.entry for r in found]] += [r.uses for r in found]
        scores = np.log(counts / counts.sum())
    return scores


def count_tokens(
    docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text", scores: np.ndarray | None = None
) -> DataFrame:
    """``n_tokens`` and ``n_words`` (pre-tokens) of every row's whole text; NULL and empty texts have none.

    ``scores`` come from ``fit_unigram``; without them the model is fitted to these texts.
    """
    scores = fit_unigram(docs, vocabulary, text_column) if scores is None else scores
    model = docs.sparkSession.sparkContext.broadcast((vocabulary, scores))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = _counter(*model.value)
        for rows, texts in text_blocks(batches):
            counts = [np.frombuffer(c, "<u4") for c in own.encode(texts)]
            yield pd.DataFrame({
                "id": rows["id"].array, "n_tokens": [int(c.sum()) for c in counts], "n_words": list(map(len, counts)),
            })

    found = as_texts(docs, id=id_text(id_column), text=text_column).mapInPandas(counted, "id string, n_tokens long, n_words long")
    return own_ids(found, docs, id_column)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under a unigram model of the 50k byte-level vocabulary, fitted to all documents."""
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), vocabulary_text())
