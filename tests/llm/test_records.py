"""Record files against a plain checksum, and exact round trips of made-up texts."""

import os
import random
import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from eodlake.llm.bpe import vocabulary_text
from eodlake.llm.records import framed, id_encoder, in_order, masked_checksums, read_records, unframed, write_records


@pytest.fixture(scope="session")
def word_vocabulary() -> str:
    return vocabulary_text(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def masked_crc(data):
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ 0x82F63B78 * (crc & 1)
    crc ^= 0xFFFFFFFF
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def test_checksums_of_spans_of_any_length():
    assert masked_crc(b"123456789") == ((0xE3069283 >> 15 | 0xE3069283 << 17) + 0xA282EAD8) & 0xFFFFFFFF
    rng = random.Random(1)
    spans = [rng.randbytes(n) for n in (0, 1, 3, 4, 251, 252, 253, 256, 508, 509, 3000, 0)]
    found = masked_checksums(np.frombuffer(b"".join(spans), np.uint8), np.cumsum([0, *map(len, spans)]))
    assert found.tolist() == [masked_crc(s) for s in spans]


def test_damaged_records_are_found():
    sequences = [b"abcd", b"", b"xy" * 400]
    data, first = framed(sequences)
    records = [data[a:b] for a, b in zip(first, [*first[1:], len(data)])]
    assert records[0] == struct.pack("<QI", 4, masked_crc(struct.pack("<Q", 4))) + b"abcd" + struct.pack("<I", masked_crc(b"abcd"))
    assert unframed(records) == sequences
    records[2] = records[2][:50] + b"?" + records[2][51:]
    with pytest.raises(ValueError, match="number 2 of 3"):
        unframed(records)


ODD_TEXTS = [
    "", None, "one", "The END's  of\tlines\r\n\n and x\u0085y z w", "ΣΑΣ ΟΔΟΣ. İstanbul é ́x a\x1cb\x0bc\x0c",
    "<|endoftext|>mid<|startoftext|> <|endoftext|>", "日本語 テキスト 123 4५", "word " * 3000, "unbroken" * 2000, "a\x00b",
]


def test_round_trip_in_ascending_order(spark, documents, tmp_path, word_vocabulary):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(word_vocabulary)
    rows = [(i * 7 % 10, text) for i, text in enumerate(ODD_TEXTS)] + [(2**60 + 1, "last one"), (None, "no id"), (3, "again"), (3, "again")]
    docs = documents(*rows)
    write_records(in_order(docs), f"{tmp_path}/r", 49_408, id_encoder(spark, word_vocabulary, end_id=2))
    found = sorted(((r.start, r.id, bytes(r.ids)) for r in read_records(spark, f"{tmp_path}/r").collect()))
    expected = {(i, np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes()) for i, t in rows}
    assert {f[1:] for f in found} == expected and len(found) == len(rows)
    assert [f[1] for f in found] == sorted((i for i, _ in rows), key=lambda i: -1 if i is None else i)
    sizes = np.array([len(f[2]) // 4 for f in found])
    assert [f[0] for f in found] == (np.cumsum(sizes) - sizes).tolist()
    shuffled = read_records(spark, f"{tmp_path}/r", seed=5)
    assert sorted((r.start, r.id, bytes(r.ids)) for r in shuffled.collect()) == found
    assert [r.start for r in shuffled.collect()] != [f[0] for f in found]


def test_wide_ids_and_empty_tables(spark, tmp_path):
    ids = np.array([70_000, 5], "<u4").tobytes()
    rows = spark.createDataFrame([("x", ids)], "id string, ids binary")
    write_records(rows, f"{tmp_path}/wide", 100_000)
    assert read_records(spark, f"{tmp_path}/wide").select(F.crc32("ids")).first()[0] == zlib.crc32(ids)
    with pytest.raises(Exception, match="vocabulary size"):
        write_records(rows, f"{tmp_path}/narrow", 50_000)
    write_records(rows.where("false"), f"{tmp_path}/none", 50_000)
    assert read_records(spark, f"{tmp_path}/none").count() == 0
