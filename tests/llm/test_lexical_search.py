"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import re
from collections import Counter

from tillflow.llm import lexical_search

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return Counter(WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def plain_search(docs, items, k):
    """Scores of all pairs, as ``(item, rank, document, score)``."""
    known = [(i, c) for i, t in docs if (c := plain_terms(t))]
    size, words = len(known), sum(c.total() for _, c in known)
    holding = Counter(w for _, c in known for w in c)
    found = []
    for item, text in items:
        scores = []
        for doc, counts in known:
            damp = 100 - 25 + 25 * counts.total() * size // words
            score = sum(n * math.floor(1000 * math.log((2 * size + 2) / (2 * holding[w] + 1))) * (1_000_000_000 * counts[w] // (1000 * counts[w] + 12 * damp))
                        for w, n in plain_terms(text).items() if w in counts)
            if score > 0:
                scores.append((-score, doc is None, doc))
        scores.sort(key=lambda s: (s[0], s[1], s[2] or 0))
        found += [(item, at + 1, doc, -score) for at, (score, _, doc) in enumerate(scores[:k])]
    return found


def test_search_equals_scoring_every_pair(spark, folder):
    docs, items = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet")
    expected = plain_search(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect(), 20)
    for query_bytes in (lexical_search.QUERY_BYTES, 3000):
        found = lexical_search.search_documents(docs.repartition(5), items, query_bytes=query_bytes)
        assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_search_with_ties_missing_ids_and_empty_texts(spark, odd_docs, no_docs):
    items = spark.createDataFrame([("a", "the FOX, the two"), ("a", "déjà-vu"), (None, "one"), ("b", None), ("c", "..."), ("d", "absentword")], "item_id string, text string")
    same = [(i, "one fox and two dogs", "en", "a", "x", 1, "y", 2.0) for i in (9, 8, None, 7)]
    docs = odd_docs.union(spark.createDataFrame(same, odd_docs.schema))
    expected = plain_search(docs.select("doc_id", "text").collect(), items.collect(), 3)
    found = lexical_search.search_documents(docs, items, k=3).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))
    assert lexical_search.search_documents(no_docs, items).count() == lexical_search.search_documents(docs, items.limit(0)).count() == 0
