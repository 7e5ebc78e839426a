"""Quality rules as a ledger of failure bits.

Every rule is evaluated once for each document. The ledger keeps the measurements and one
bit for each failed rule. A policy is a named set of rules, so choosing another version, or
asking what a rule alone removes, needs only bit operations on the ledger.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eodlake.llm.words import Words, alphabet, as_texts, blocks, covered, id_text, own_ids, split, windows

REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"
MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_distinct_words", "n_marks", "n_capitals",
)

#: Failure conditions by name. A rule's place is its bit, so new rules go to the end.
RULES = {
    "few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "100 * n_symbols > 30 * n_words",
    "repeated_lines": "n_lines >= 5 AND 100 * n_dup_lines > 60 * n_lines",
    "exclamation": "100 * n_marks > 50 * n_words",
    "capitals": "n_words >= 10 AND 100 * n_capitals > 50 * word_chars",
    "few_distinct_words": "n_words >= 50 AND 100 * n_distinct_words < 20 * n_words",
    "long_words": "word_chars > 40 * n_words",
}
BASE = ("few_words", "repeated_passages")
#: Rules that each version of the policy applies.
POLICIES = {
    1: BASE,
    2: (*BASE, "many_symbols", "repeated_lines", "exclamation", "capitals", "few_distinct_words", "long_words"),
}


def _per_document(doc: np.ndarray, total: int) -> np.ndarray:
    return np.bincount(doc, minlength=total)


def _repeats(group: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the entries by (group, code), ties by place, and which of them are the first of their kind."""
    order = np.lexsort((np.arange(len(code)), code, group))
    new = (np.diff(group[order], prepend=-1) != 0) | (np.diff(code[order], prepend=np.uint64(0)) != 0)
    if len(new):
        new[0] = True
    return order, new


def measure(texts: list[bytes | None], words: Words, lines: Words) -> dict[str, np.ndarray]:
    """Measurements of each text of a block."""
    total = len(texts)
    text, first = words.text, words.first_byte[:-1]
    by_text = lambda mask: np.add.reduceat(mask, first, dtype=np.int64)
    marks = np.zeros(256, dtype=np.int8)
    marks[list(SYMBOLS)] = 1
    space = alphabet().ends[text]
    out = {"n_words": _per_document(words.doc, total)}
    out["word_chars"] = by_text(~space & ((text & 0xC0) != 0x80))
    out["n_symbols"] = by_text(marks[text])
    out["n_marks"] = by_text(text == ord("!"))
    out["n_capitals"] = by_text((text >= 65) & (text <= 90))

    inked = np.concatenate(([0], np.cumsum(~space)))
    with_word = inked[lines.end] > inked[lines.start]
    doc, code = lines.doc[with_word], lines.code[with_word]
    order, new = _repeats(doc, code)
    out["n_lines"], out["n_dup_lines"] = _per_document(doc, total), _per_document(doc[order[~new]], total)

    order, new = _repeats(words.doc, words.code)
    out["n_distinct_words"] = _per_document(words.doc[order[new]], total)

    code, at = windows(words, REPEAT_WINDOW)
    order, new = _repeats(words.doc[at], code)
    again = ~new | np.append(~new[1:], False) if len(new) else new
    repeated = covered(at[order[again]], REPEAT_WINDOW, len(words.code))
    out["n_repeat_words"] = _per_document(words.doc[repeated], total)
    return out


def ledger(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: its id, the measurements and the bits of the rules it fails.

    NULL and empty texts have no words and fail ``few_words``.
    """
    text_letters, line_letters = alphabet(), alphabet(b"\n")

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for rows in blocks(np.array([len(t or b"") for t in texts])):
                part = texts[rows]
                out = pd.DataFrame(measure(part, split(part, text_letters), split(part, line_letters)))
                out.insert(0, "id", batch["id"].iloc[rows].array)
                yield out

    rows = as_texts(docs, id=id_text(id_column), text=F.col(text_column).cast("binary"))
    found = rows.mapInPandas(measured, "id string, " + ", ".join(f"{m} long" for m in MEASURES))
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(0) for i, rule in enumerate(RULES.values())]
    return own_ids(found.withColumn("failures", sum(bits[1:], bits[0]).cast("long")), docs, id_column)


def _mask(rules: tuple[str, ...]) -> int:
    return sum(1 << i for i, name in enumerate(RULES) if name in rules)


def fails(rules: tuple[str, ...]) -> Column:
    """Whether a ledger row fails any of the rules."""
    return F.col("failures").bitwiseAND(F.lit(_mask(rules))) != 0


def ablation(rows: DataFrame, version: int = max(POLICIES)) -> DataFrame:
    """For each rule of a policy: rows that fail it, and rows that only this rule removes."""
    applied = F.col("failures").bitwiseAND(F.lit(_mask(POLICIES[version])))
    counts = [
        F.struct(
            F.lit(name).alias("rule"), F.count_if(fails((name,))).alias("failed"),
            F.count_if(applied == _mask((name,))).alias("removed_alone"),
        )
        for name in POLICIES[version]
    ]
    return rows.agg(F.array(*counts).alias("rules")).selectExpr("inline(rules)")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failure bits and the verdict of the latest policy for every document."""
    rows = ledger(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return rows.select(
        "doc_id", *MEASURES[:5], fails(BASE).alias("base_failed"), (~fails(POLICIES[max(POLICIES)])).alias("kept"),
        "failures", *MEASURES[5:],
    )
