"""The language model against exact seating probabilities, plain counts and held-out texts."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillflow.llm import restaurant_model as model


def test_reseating_reaches_the_exact_distribution():
    """Six customers of one word: the number of tables after many turns against weights summed over all seatings."""
    pull, ways = 0.8, {(1, 1): 1.0}
    for n in range(2, 7):
        for t in range(1, n + 1):
            ways[n, t] = ways.get((n - 1, t - 1), 0) + (n - 1 - t / 2) * ways.get((n - 1, t), 0)
    weights = np.array([ways[6, t] * pull ** t for t in range(1, 7)])
    random, tables = np.random.default_rng(2), np.ones(200_000)
    for _ in range(60):
        tables = model.reseat(np.full(len(tables), 6), tables, np.full(len(tables), pull), random)
    assert np.bincount(tables.astype(int), minlength=7)[1:] / len(tables) == pytest.approx(weights / weights.sum(), abs=0.005)
    assert model.likeliest_tables(np.array([6]), np.array([pull]))[0] == 1 + weights.argmax()


def test_probabilities_add_up_to_one():
    random, contexts = np.random.default_rng(4), 5
    groups = []
    for seed, words in enumerate((3, 40)):
        every = np.arange(contexts * words)
        groups.append(model.Restaurants(every % words, every // words, random.integers(0, 4, len(every)) ** 3 + (every < words), seed))
    history = []
    for sweep in range(model.SWEEPS + 1):
        sums = sum(g.sums(history[-1] if history else None, sweep, contexts) for g in groups)
        history.append(model.Totals(sums[:contexts], sums[contexts:-2], int(sums[-2]), int(sums[-1])))
    known = sum(np.bincount(g.contexts, g.predict(history), contexts) for g in groups)
    unknown = model.Restaurants(np.zeros(contexts, int), np.arange(contexts), np.zeros(contexts, int), 9).predict(history)
    assert known + unknown == pytest.approx(1)


def plain_scores(rows, learn):
    """Tokens, known tokens and smoothed-count scores of each text."""
    split = lambda text: [*(text or "").encode().lower().split(), b"\n"]
    counts = Counter(w for i, t in rows if learn(i) for w in split(t))
    total = counts.total()
    for i, text in rows:
        words = split(text)
        yield i, len(words), sum(w in counts for w in words), total, sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)


def test_held_out_texts_are_more_likely_than_by_counts(spark, folder):
    found = {r["doc_id"]: r for r in model.text_probabilities_job(spark, folder).collect()}
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    assert len(found) == len(rows)
    for i, size, known, total, base in plain_scores(rows, lambda i: zlib.crc32(str(i).encode()) % 10):
        r = found[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"], r["held_out"]) == (size, known, total, zlib.crc32(str(i).encode()) % 10 == 0)
        assert r["base_score"] == pytest.approx(base)
    held = [r for r in found.values() if r["held_out"]]
    assert sum(r["score"] for r in held) > 0.92 * sum(r["base_score"] for r in held)


def test_odd_texts(spark, odd_docs, no_docs):
    rows = [(r["doc_id"], r["text"]) for r in odd_docs.collect()]
    for learn, condition in ((lambda i: i is not None and i > 3, F.col("doc_id") > 3), (lambda i: False, F.lit(False))):
        found = model.score_texts(odd_docs, condition).collect()
        plain = [(i, n, k, t, pytest.approx(b)) for i, n, k, t, b in plain_scores(rows, learn)]
        order = lambda r: (r[0] or 0, r[1])
        assert [tuple(r)[:5] for r in sorted(found, key=order)] == sorted(plain, key=order)
        assert all(r["score"] < 0 and r["perplexity"] >= 1 or not learn(9) for r in found)
    assert model.score_texts(no_docs, F.lit(True)).count() == 0
