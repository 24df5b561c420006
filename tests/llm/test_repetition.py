"""Periodic runs against a search of every period at every place."""

import random

import numpy as np
from pyspark.sql import functions as F

from lodgeline.llm import repetition
from lodgeline.llm.queries import repetition_digests
from lodgeline.llm.words import mix


def plain_runs(words):
    """(start, length, period) of all runs, by start and period."""
    found = {}
    for period in range(1, len(words) // repetition.LEAST_PERIODS + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                if i + period - start >= max(repetition.LEAST_WORDS, repetition.LEAST_PERIODS * period):
                    found.setdefault((start, i + period - start), period)
                start = i + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def _repetitive(rng):
    """Made-up words in which many parts repeat."""
    words = []
    for _ in range(rng.randint(0, 12)):
        part = [rng.randrange(rng.choice([1, 2, 60])) for _ in range(rng.choice([1, 2, 3, 7, 33, 70]))]
        words += (part * rng.randint(1, 8))[rng.randint(0, 1):]
    return words


def test_runs_equal_a_plain_search():
    rng = random.Random(3)
    for _ in range(60):
        docs = [_repetitive(rng) for _ in range(rng.randint(1, 6))]
        first = np.cumsum([0, *map(len, docs)])
        document, start, end, period = repetition.find_runs(mix(np.array(sum(docs, []), np.uint64) + np.uint64(9)), first)
        for i, words in enumerate(docs):
            here = document == i
            assert list(zip(start[here] - first[i], (end - start)[here], period[here])) == plain_runs(words)


def test_common_extensions_and_small_batches(monkeypatch):
    rng = np.random.default_rng(5)
    symbols = np.append(np.tile(rng.integers(0, 3, 40), 30), 99).astype(np.uint64)
    i, j = (rng.integers(0, len(symbols), 3000) for _ in range(2))
    i, j = i[i != j], j[i != j]
    plain = []
    for a, b in zip(i.tolist(), j.tolist()):
        n = 0
        while max(a, b) + n < len(symbols) and symbols[a + n] == symbols[b + n]:
            n += 1
        plain.append(n)
    assert repetition.CommonExtensions(symbols).lengths(i, j).tolist() == plain
    monkeypatch.setattr(repetition, "GRID_BATCH", 50)
    test_runs_equal_a_plain_search()


def test_rows_and_digests(spark):
    texts = ["a b " * 4 + "c", "no  é repeats here", None, "", " \n\t", "x " * 5, "x\n" * 50_000, "a b a b a b a", "p q r " * 9 + "p z z z z z z z"]
    rows = [(i, t, "made up", [1]) for i, t in enumerate(texts)] + [(None, "w " * 7, None, None), (0, texts[0], None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string, runs array<int>").repartition(3)
    found = repetition.periodic_runs(docs).collect()
    assert len(found) == len(rows)
    for row in found:
        words = (dict(enumerate(texts))[row.doc_id] if row.doc_id is not None else "w " * 7) or ""
        words = words.encode().split()
        runs = plain_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(r) for r in row.runs] == runs
        assert row.text == b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
    digests = {r.doc_id: r for r in repetition_digests(docs.filter("doc_id is not null")).collect()}
    assert tuple(digests[8])[1:6] == (2, 0, 28, 3, 9333)
    assert tuple(digests[2])[1:6] == (0, None, None, None, None) and digests[2].runs_sha256 == digests[3].collapsed_sha256
    assert repetition_digests(docs.limit(0).select("doc_id", F.col("text"))).count() == 0
