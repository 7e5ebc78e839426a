"""Token sequences in files of length-delimited binary records, with an index of their offsets.

A record is the sequence's bytes between a frame: their length (64 bits), a masked checksum of
the length, the bytes, and a masked checksum of them. All numbers are little-endian and the
checksums CRC-32C, so common record readers of training frameworks read the files. The index
says where each record begins. With it, records are read in any order without reading the rest.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eodlake.llm.bpe import vocabulary_text
from eodlake.llm.words import alphabet, as_texts, blocks, split
from eodlake.sources.storage import new_work_dir

Encode = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
#: Text whose sequences make up one file.
FILE_BYTES = 64 << 20
#: White-space-separated words kept with their ids in each worker process, about 150 MB.
CACHED_WORDS = 1_000_000
#: Bytes around a record's data: length and its checksum before, the data's checksum after.
HEAD, TAIL = 12, 4
_MARKS = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
_POLYNOMIAL, _LANE = 0x82F63B78, 256
_MASK = np.uint32(0xA282EAD8)


def _shifted(state: np.ndarray, table: np.ndarray, steps: int) -> np.ndarray:
    """Checksum states after ``steps`` zero bytes."""
    for _ in range(steps):
        state = table[state & 0xFF] ^ (state >> np.uint32(8))
    return state


@lru_cache(maxsize=1)
def _crc_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The change by one byte, the one by a lane of zeros (for each byte of a state), and the opening bytes.

    The opening bytes turn the empty state into all ones, with which a CRC-32C begins.
    """
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> np.uint32(1)) ^ np.uint32(_POLYNOMIAL), table >> np.uint32(1))
    lane = np.stack([_shifted(np.arange(256, dtype=np.uint32) << np.uint32(8 * i), table, _LANE) for i in range(4)])
    state, last = 0xFFFFFFFF, {int(t) >> 24: i for i, t in enumerate(table)}
    for _ in range(4):
        i = last[state >> 24]
        state = ((state ^ int(table[i])) << 8 & 0xFFFFFFFF) | i
    return table, lane, np.array([state], dtype="<u4").view(np.uint8)


def masked_checksums(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Masked CRC-32C of each span of ``data`` between neighbouring ``edges``.

    Spans are laid out in lanes of equal length, all lanes advance together, and a span's lanes
    are then joined in order.
    """
    table, lane, opening = _crc_tables()
    size = np.diff(edges)
    lanes = -(-(size + 4) // _LANE)
    last = np.cumsum(lanes)
    laid = np.zeros(int(last[-1]) * _LANE if len(last) else 0, dtype=np.uint8)
    begin = last * _LANE - size
    laid[np.repeat(begin - edges[:-1], size) + np.arange(edges[0], edges[-1])] = data[edges[0] : edges[-1]]
    laid[(begin[:, None] + np.arange(-4, 0)).ravel()] = np.tile(opening, len(size))
    part = np.zeros(len(laid) // _LANE, dtype=np.uint32)
    for column in laid.reshape(-1, _LANE).T.copy():
        part = table[(part ^ column) & 0xFF] ^ (part >> np.uint32(8))
    state, first = np.zeros(len(size), dtype=np.uint32), last - lanes
    for i in range(int(lanes.max(initial=0))):
        live = np.flatnonzero(lanes > i)
        old = state[live]
        moved = lane[0][old & 0xFF] ^ lane[1][old >> 8 & 0xFF] ^ lane[2][old >> 16 & 0xFF] ^ lane[3][old >> 24]
        state[live] = moved ^ part[first[live] + i]
    crc = ~state
    return (crc >> np.uint32(15) | crc << np.uint32(17)) + _MASK


def framed(sequences: list[bytes]) -> tuple[bytes, np.ndarray]:
    """The sequences as records, one after the other, and where each begins."""
    size = np.fromiter(map(len, sequences), "<u8", len(sequences))
    lengths = size.tobytes()
    of_length = masked_checksums(np.frombuffer(lengths, np.uint8), np.arange(0, len(lengths) + 1, 8)).astype("<u4").tobytes()
    data = b"".join(sequences)
    edges = np.append(0, np.cumsum(size)).astype(np.int64)
    of_data = masked_checksums(np.frombuffer(data, np.uint8), edges).astype("<u4").tobytes()
    records = [
        part for i, sequence in enumerate(sequences)
        for part in (lengths[8 * i : 8 * i + 8], of_length[4 * i : 4 * i + 4], sequence, of_data[4 * i : 4 * i + 4])
    ]
    return b"".join(records), edges[:-1] + (HEAD + TAIL) * np.arange(len(sequences))


def unframed(records: list[bytes]) -> list[bytes]:
    """The sequences of whole records; fails if a length or a checksum doesn't hold."""
    sequences = [r[HEAD:-TAIL] for r in records]
    again, first = framed(sequences)
    if again != b"".join(records):
        ends = np.append(first[1:], len(again))
        bad = next(i for i, r in enumerate(records) if again[first[i] : ends[i]] != r)
        raise ValueError(f"damaged record: number {bad} of {len(records)} read together")
    return sequences


class WordEncoder:
    """Ids under a byte-pair vocabulary with word ends, whose words never reach over white space.

    Equal words are looked up. A new word is most often letters with marks after them, which are
    separate words to the tokenizer, so new letters are encoded together and cut where a word ends.
    """

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task a core
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        vocabulary = self.tokenizer.get_vocab()
        suffix = json.loads(spec)["model"]["end_of_word_suffix"]
        self.ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends[[i for word, i in vocabulary.items() if word.endswith(suffix)]] = True
        self.known: dict[bytes, bytes] = {}

    def _each(self, words: list[bytes]) -> Iterator[bytes]:
        found = self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
        return (np.array(e.ids, dtype="<u4").tobytes() for e in found)

    def _together(self, words: list[bytes]) -> Iterator[bytes]:
        """Ids of words that are letters only; if one of them is more than one word, each is encoded alone."""
        ids = np.array(self.tokenizer.encode(b" ".join(words).decode(), add_special_tokens=False).ids, dtype="<u4")
        cuts = (4 * np.flatnonzero(self.ends[ids]) + 4).tolist()
        if len(cuts) != len(words):
            return self._each(words)
        data = ids.tobytes()
        return (data[a:b] for a, b in pairwise([0, *cuts]))

    def _learn(self, new: list[bytes]) -> None:
        known = self.known
        bare = [w.rstrip(_MARKS) for w in new]
        plain = [b.decode().isalpha() for b in bare]
        letters = list({b for b, p in zip(bare, plain, strict=True) if p and b not in known})
        for i in range(0, len(letters), 1000):
            known.update(zip(letters[i : i + 1000], self._together(letters[i : i + 1000]), strict=True))
        rest = {w[len(b) :] if p else w for w, b, p in zip(new, bare, plain, strict=True)}
        rest = [w for w in rest if w not in known]
        known.update(zip(rest, self._each(rest), strict=True))
        known.update((w, known[b] + known[w[len(b) :]]) for w, b, p in zip(new, bare, plain, strict=True) if p and w != b)

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """Little-endian 32-bit ids of each text; NULL counts as empty."""
        words = split(texts, alphabet())
        number = np.unique(words.code, return_inverse=True)[1]
        sample = np.zeros(number.max(initial=-1) + 1, dtype=np.int64)
        sample[number] = np.arange(len(number))
        data = words.text.tobytes()
        own = [data[a:b] for a, b in zip(words.start[sample].tolist(), words.end[sample].tolist(), strict=True)]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        self._learn([w for w in own if w not in self.known])
        found = [self.known[w] for w in own]
        size = np.fromiter(map(len, found), np.int64, len(found)) // 4
        count = size[number]
        stop = np.append(0, np.cumsum(count))
        at = np.repeat((np.cumsum(size) - size)[number] - stop[:-1], count) + np.arange(stop[-1])
        ids = np.frombuffer(b"".join(found), "<u4")[at].tobytes()
        cuts = (4 * stop[np.searchsorted(words.doc, np.arange(len(texts) + 1))]).tolist()
        return [ids[a:b] for a, b in pairwise(cuts)]


@lru_cache(maxsize=2)
def _word_encoder(spec: str) -> WordEncoder:
    return WordEncoder(spec)


def id_encoder(spark: SparkSession, spec: str, end_id: int) -> Encode:
    """Turns batches of ``id`` and ``text`` into ``id`` and ``ids``: each text's ids and then ``end_id``.

    Ids are little-endian 32-bit numbers. ``spec`` is the JSON of a byte-pair vocabulary with word ends, as
    ``WordEncoder`` reads it. NULL counts as the empty text.
    """
    held = spark.sparkContext.broadcast(spec)
    end = np.array([end_id], dtype="<u4").tobytes()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for part in blocks(np.array([len(t or b"") for t in texts])):
                ids = [i + end for i in _word_encoder(held.value).encode(texts[part])]
                own = batch.column("id").slice(part.start, part.stop - part.start)
                yield pa.RecordBatch.from_arrays([own, pa.array(ids, pa.binary())], names=["id", "ids"])

    return encoded


def in_order(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id`` and ``text`` (as bytes) of the rows by ascending id (NULL first, then by text), in partitions of about ``FILE_BYTES`` of text."""
    size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    parts = max(docs.sparkSession.sparkContext.defaultParallelism, -(-size // FILE_BYTES))
    rows = as_texts(docs, id=id_column, text=F.col(text_column).cast("binary"))
    return rows.repartitionByRange(parts, "id", F.xxhash64("text")).sortWithinPartitions("id", F.xxhash64("text"))


def write_records(sequences: DataFrame, root: str, vocabulary_size: int, encode: Encode = iter) -> None:
    """Write ``(id, ids)`` rows as record files below ``root``, one for each partition, in the order they have.

    ``encode`` may make these rows from others, batch by batch, in the task that writes them.
    Ids under 65,536 take two bytes, so vocabularies up to that size make files half as large.
    Every attempt at a task writes a file of its own. A file counts once the index names it, and the
    index appears when all files are complete, so lost executors leave no damage. ``root`` must be a
    new folder that all executors reach, by a path or an address that Arrow's file systems know.
    """
    width = 2 if vocabulary_size <= 1 << 16 else 4

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}.records"
        files, folder = _file_system(root)
        files.create_dir(folder)
        with files.open_output_stream(f"{folder}/{name}") as out:
            offset = before = 0
            for batch in encode(batches):
                ids = [np.frombuffer(s, "<u4") for s in batch.column("ids").to_pylist()]
                count = np.fromiter(map(len, ids), np.int64, len(ids))
                if max((int(s.max(initial=0)) for s in ids), default=0) >= vocabulary_size:
                    raise ValueError(f"a token id is not below the vocabulary size {vocabulary_size}")
                records, first = framed([s.astype(f"<u{width}").tobytes() for s in ids])
                out.write(records)
                columns = {
                    "id": batch.column("id"), "file": pa.array([name] * len(ids), pa.string()), "offset": pa.array(first + offset),
                    "size": pa.array(count * width + HEAD + TAIL), "width": pa.array(np.full(len(ids), width)),
                    "before": pa.array(before + np.cumsum(count) - count), "n_ids": pa.array(count),
                }
                offset, before = offset + len(records), before + int(count.sum())
                yield pa.RecordBatch.from_pydict(columns)

    kind = sequences.schema["id"].dataType.simpleString()
    index = sequences.mapInArrow(
        written, f"id {kind}, file string, offset long, size long, width long, before long, n_ids long"
    )
    index.write.parquet(f"{root}/index")


def _file_system(root: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(root if "://" in root else f"file://{root.removeprefix('file:')}")


def read_records(spark: SparkSession, root: str, seed: int | None = None) -> DataFrame:
    """``id``, ``start`` and ``ids`` (little-endian 32-bit) of every sequence written to ``root``.

    ``start`` counts the ids of all sequences before it. With a ``seed`` the sequences come shuffled,
    each read at its own offset; without one they come in file order, neighbours read at once.
    """
    index = spark.read.parquet(f"{root}/index")
    files = index.groupBy("file").agg(F.sum("n_ids").alias("total"))  # one row a file
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("first"))
    order = ["file", "offset"] if seed is None else [F.xxhash64(F.lit(seed), "file", "offset")]
    rows = index.join(files, "file").withColumn("start", F.col("first") + F.col("before"))
    rows = rows.select("id", "start", "file", "offset", "size", "width").repartitionByRange(*order).sortWithinPartitions(*order)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = _file_system(root)
        opened, handle = None, None
        for batch in batches:
            names = batch.column("file").to_pylist()
            offset, size, width = (batch.column(c).to_numpy() for c in ("offset", "size", "width"))
            for part in blocks(size):
                records, i = [], part.start
                while i < part.stop:
                    j = i + 1
                    while j < part.stop and names[j] == names[i] and offset[j] == offset[j - 1] + size[j - 1]:
                        j += 1
                    if names[i] != opened:
                        if handle:
                            handle.close()
                        opened, handle = names[i], files.open_input_file(f"{folder}/{names[i]}")
                    data = handle.read_at(int(size[i:j].sum()), int(offset[i]))
                    ends = (offset[i:j] + size[i:j] - offset[i]).tolist()
                    records += [data[a:b] for a, b in zip([0, *ends], ends, strict=False)]
                    i = j
                kinds = width[part].tolist()
                ids = [np.frombuffer(s, f"<u{w}").astype("<u4").tobytes() for s, w in zip(unframed(records), kinds, strict=True)]
                own = [batch.column(c).slice(part.start, part.stop - part.start) for c in ("id", "start")]
                yield pa.RecordBatch.from_arrays([*own, pa.array(ids, pa.binary())], names=["id", "start", "ids"])

    return rows.mapInArrow(read, f"id {index.schema['id'].dataType.simpleString()}, start long, ids binary")


def recorded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place and checksum, read back from record files of its ids in a 49k word vocabulary."""
    spec = vocabulary_text(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    root = new_work_dir(spark, "records")
    docs = in_order(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    write_records(docs, root, vocabulary_size=49_408, encode=id_encoder(spark, spec, end_id=2))
    found = read_records(spark, root)
    return found.select(
        F.col("id").alias("doc_id"), "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
