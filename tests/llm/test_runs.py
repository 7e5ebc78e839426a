"""Repeating stretches against a search over all periods; all texts are made up."""

import random

import numpy as np

from eodlake.llm.runs import collapse_runs, find_runs
from eodlake.llm.words import mix


def every_run(words):
    """All runs by comparing the words at every distance."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j - i >= period:
                found.setdefault((i, j + period), period)
            i = j + 1
    return sorted((begin, end, period) for (begin, end), period in found.items())


def repeating_words(rng):
    letters, words = rng.choice([1, 2, 2, 3, 50]), []
    while len(words) < rng.randint(0, 500):
        unit = [rng.randrange(letters) for _ in range(rng.choice([1, 2, 3, 5, 9, 30, 70]))] * rng.choice([1, 2, 3, 10, 40])
        words += unit[: rng.randint(1, len(unit))]
        if rng.random() < 0.3:
            words += words[-rng.randint(1, len(words)) :]
    return words[:600]


def self_similar():
    """Sequences in which many short periods lie inside longer ones."""
    a, b, sign = [0], [0, 1], [0]
    while len(b) < 500:
        a, b = b, b + a
        sign += [1 - s for s in sign]
    return [b, sign[:512], ([0, 1] * 40 + [1, 0] * 40) * 3, ([0] * 60 + [1]) * 5]


def test_finds_exactly_the_runs_of_every_length():
    rng = random.Random(3)
    for texts in [self_similar(), *([repeating_words(rng) for _ in range(4)] for _ in range(60))]:
        code, expected, at = [], [], 0
        for number, words in enumerate(texts):
            code += [w + 1 for w in words] + [10**6 + number]
            expected += [(a + at, b + at, p) for a, b, p in every_run(words)]
            at = len(code)
        found = find_runs(mix(np.array(code, dtype=np.uint64)), max(map(len, texts)))
        assert sorted(map(tuple, found.tolist())) == sorted(expected)


def collapsed(words, shortest=12):
    runs, gone = [r for r in every_run(words) if r[1] - r[0] >= shortest], set()
    for begin, end, period in runs:
        gone |= {*range(begin + period, end)}
    return [(a, b - a, p) for a, b, p in sorted(runs, key=lambda r: (r[0], r[2]))], " ".join(
        w for i, w in enumerate(words) if i not in gone
    )


def test_collapses_texts_with_odd_rows(spark, documents):
    rng = random.Random(4)
    texts = [" ".join(f"w{x}" for x in repeating_words(rng)) for _ in range(20)]
    texts += ["", " \n ", "one", "a  b\tc\x0bd " * 5, " x y " * 9, "word " * 30_000]
    rows = [*enumerate(texts), (100, None), (2**60 + 1, texts[0]), (None, texts[1]), (3, texts[3])]
    found = collapse_runs(documents(*rows)).collect()
    answers = {}
    for _, text in rows:
        words = [w for w in (text or "").translate(dict.fromkeys([9, 10, 11, 12, 13], " ")).split(" ") if w]
        runs, rest = ([(0, 30_000, 1)], "word") if len(words) == 30_000 else collapsed(words)
        answers[text] = (len(words), runs, rest)
    expected = sorted((str(i), *map(str, answers[text])) for i, text in rows)
    assert sorted((str(r.doc_id), str(r.n_words), str([tuple(x) for x in r.runs]), r.text) for r in found) == expected


def test_empty_table(spark, documents):
    assert collapse_runs(documents((1, "a b")).where("false")).count() == 0
