"""Turn raw documents into packed training sequences.

Every stage takes ``(spark, docs, data_dir)`` and works on all that the stage before it kept. All
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eodlake.llm.bpe import vocabulary_text
from eodlake.llm.near_duplicates import near_duplicates
from eodlake.llm.packing import pack, with_checksum
from eodlake.llm.repeats import remove_repeats
from eodlake.llm.secrets import find_secrets, mask_secrets
from eodlake.llm.toxicity import fit_toxicity, score_toxicity
from eodlake.sources.storage import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half; learned from all labels."""
    model = fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return drop_rows(docs, score_toxicity(docs, model).where("score >= 0.5"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    return drop_rows(docs, near_duplicates(docs).where("NOT kept")).dropDuplicates(["doc_id", "text"])


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document has."""
    found = remove_repeats(docs)
    new = {"text": F.col("text"), "n_chars": F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("doc.n_chars"))}
    kind = {field.name: field.dataType for field in docs.schema}
    return found.select(*(new.get(c, F.col("doc").getField(c)).cast(kind[c]).alias(c) for c in docs.columns))


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their credentials masked."""
    return mask_secrets(docs, find_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places of all pieces of the documents in training sequences."""
    return with_checksum(pack(docs, vocabulary_text()))


def drop_rows(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Documents without those that have a row of the same id and text in ``found``."""
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "text").alias("row"))
    return rows.join(found.select("row"), "row", "left_anti").select("doc.*")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is written to the shared work folder."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
