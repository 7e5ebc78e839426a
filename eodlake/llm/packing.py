"""Pack token streams into fixed-length training sequences.

Every partition packs its own documents in one pass, with the sum-of-squares rule: a
document's last tokens go to the open sequence whose choice leaves the smallest sum of
squared counts over all fill levels. The rule spreads open sequences over the levels, so
later documents find an exact fit. Only the level counts and the open sequences are held.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eodlake.llm.bpe import encoder, text_blocks, vocabulary_text
from eodlake.llm.words import as_texts, id_text, own_ids

#: A piece before it gets its place: id, start, ids, tokens of its document.
Piece = tuple[object, int, bytes, int]


class LevelPacker:
    """Online packing into sequences of ``size`` tokens."""

    def __init__(self, size: int):
        self.size = size
        self.count = np.zeros(size + 1, dtype=np.int64)
        self.open: dict[int, list[list[Piece]]] = {}

    def place(self, piece: Piece) -> list[Piece] | None:
        """Put a piece that is shorter than a sequence in its place; returns the sequence if that fills it."""
        length, count = len(piece[2]) // 4, self.count
        # change of the sum of squares when a sequence moves from level h to level h + length
        change = 2 * (count[length:] - count[: self.size + 1 - length]) + 2
        change[count[: self.size + 1 - length] == 0] = np.iinfo(np.int64).max
        change[0] = 2 * count[length] + 1
        if count[self.size - length]:
            change[self.size - length] = 1 - 2 * count[self.size - length]
        level = len(change) - 1 - int(np.argmin(change[::-1]))
        sequence = self.open[level].pop() if level else []
        self.count[level] -= level > 0
        sequence.append(piece)
        if level + length == self.size:
            return sequence
        self.count[level + length] += 1
        self.open.setdefault(level + length, []).append(sequence)
        return None

    def close(self) -> Iterator[list[Piece]]:
        """Cut what is still open into full sequences, and the rest into lengths that are powers of two."""
        pieces = [p for level in sorted(self.open, reverse=True) for s in self.open[level] for p in s]
        left = sum(len(p[2]) // 4 for p in pieces)
        sequence, room = [], 0
        for key, start, ids, total in pieces:
            while ids:
                if not room:
                    if sequence:
                        yield sequence
                    sequence, room = [], self.size if left >= self.size else 1 << (left.bit_length() - 1)
                    left -= room
                taken = min(room, len(ids) // 4)
                sequence.append((key, start, ids[: 4 * taken], total))
                start, ids, room = start + taken, ids[4 * taken :], room - taken
        if sequence:
            yield sequence


def pack(
    docs: DataFrame, vocabulary: str, size: int = 2048, end_id: int = 1,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Pieces of all documents with their place in sequences of ``size`` tokens.

    A document is its text's ids and then ``end_id``; NULL counts as the empty text. Long
    documents first fill whole sequences. ``ids`` holds a piece's ids as little-endian 32-bit
    words, ``start`` the ids before it in its document, ``offset`` its place in the
    sequence. Each partition ends with at most a few short sequences whose lengths are
    powers of two, so no padding is needed. Repeated rows are packed once each.
    """
    spec = docs.sparkSession.sparkContext.broadcast(vocabulary)
    end = np.array([end_id], dtype="<u4").tobytes()

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, packer = encoder(spec.value), LevelPacker(size)
        next_id = TaskContext.get().partitionId() << 32

        def placed(sequences: list[list[Piece]]) -> pd.DataFrame:
            nonlocal next_id
            rows = []
            for sequence in sequences:
                offset = 0
                for key, start, ids, total in sequence:
                    rows.append((key, start, len(ids) // 4, ids, total, next_id, offset))
                    offset += len(ids) // 4
                next_id += 1
            return pd.DataFrame(
                rows, columns=["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            ).astype({"id": "object"})

        for rows, texts in text_blocks(batches):
            full = []
            for key, ids in zip(rows["id"].tolist(), own.encode(texts), strict=True):
                ids += end
                total = len(ids) // 4
                whole = total - total % size
                full += [[(key, i, ids[4 * i : 4 * (i + size)], total)] for i in range(0, whole, size)]
                if whole < total and (done := packer.place((key, whole, ids[4 * whole :], total))):
                    full.append(done)
            yield placed(full)
        yield placed(list(packer.close()))

    found = as_texts(docs, id=id_text(id_column), text=text_column).mapInPandas(
        packed, "id string, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )
    return own_ids(found, docs, id_column)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in 2048-token sequences, with a checksum of its ids."""
    return with_checksum(pack(spark.read.parquet(f"{data_dir}/documents.parquet"), vocabulary_text()))


def with_checksum(pieces: DataFrame) -> DataFrame:
    """The pieces with ``ids_crc32`` in place of their ids."""
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
