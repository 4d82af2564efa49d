"""Ranked search for texts by their words, exact, with upper bounds from hashed sketches.

Every word of a document has an impact that grows with its frequency and falls
with the document's length. A document's impacts are folded into a sketch: each
word is hashed to one of ``SKETCH_WIDTH`` places, and a place keeps the greatest
impact that lands there. Looking up a query's words in the sketch therefore
never gives less than the document's true score. Documents are scored exactly in
falling order of that bound, until no bound reaches the lowest score still kept.

A task keeps only its best ``k`` documents of each query, so what is shuffled
depends on the number of tasks and queries, not on the text. Queries are taken
in blocks of bounded size, each of which reads the documents once for word
statistics and once for the search.

Odd input: NULL and empty texts have no words and are never found, nor do they
find anything; equal scores are ordered by id, those without one last; repeated
documents are found as often as they stand in the table, and repeated items are
searched separately.
"""

from __future__ import annotations

import math
from bisect import insort
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.llm.batches import quoted, read_table, text_slices
from tillflow.session import ship_package

TOP = 20
SKETCH_WIDTH = 4096

#: Documents whose sketches are held at once.
SKETCHED_DOCS = 512

#: Text of the queries that are searched together.
QUERY_BYTES = 8 << 20

#: Other ASCII characters than letters and digits separate words; A-Z become small.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


class Query(NamedTuple):
    item: object
    weights: dict[bytes, int]


class Statistics(NamedTuple):
    """Documents with words, all their words, and in how many documents a word stands."""

    documents: int
    words: int
    holding: dict[bytes, int]


def terms(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8, repeats included."""
    return (text or "").encode().translate(WORD_BYTES).split()


def damping(length: int, documents: int, words: int) -> int:
    """How much a document's length takes from the impact of its words."""
    return 75 + 25 * length * documents // words


def impact(count, damp):
    """The impact of a word that stands ``count`` times in a document."""
    return 1_000_000_000 * count // (1000 * count + 12 * damp)


def query_blocks(items: DataFrame, id_col: str, text_col: str, most_bytes: int) -> Iterator[list[tuple]]:
    """The items with words, read one partition at a time, in blocks of bounded text."""
    block, held = [], 0
    for item, text in items.select(quoted(id_col), quoted(text_col)).toLocalIterator():
        counts = Counter(terms(text))
        if counts:
            block.append((item, counts))
            held += len(text)
        if held > most_bytes:
            yield block
            block, held = [], 0
    if block:
        yield block


def corpus_statistics(texts: DataFrame, wanted: list[bytes]) -> Statistics:
    """Statistics of all documents; only ``wanted`` words are told apart."""
    def count(batches):
        places = {word: at for at, word in enumerate(wanted)}
        holding, documents, words = np.zeros(len(wanted), np.int64), 0, 0
        for batch in batches:
            for part in text_slices(batch, 0):
                for text in part.column(0).to_pylist():
                    found = terms(text)
                    documents += bool(found)
                    words += len(found)
                    holding[[places[w] for w in places.keys() & set(found)]] += 1
        at = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array([*at, -1, -2], pa.int32()), pa.array([*holding[at], documents, words], pa.int64())], names=["place", "n"])

    sums = dict(texts.select("text").mapInArrow(count, "place int, n long").groupBy("place").sum("n").collect())
    return Statistics(sums.pop(-1, 0), sums.pop(-2, 0), {wanted[at]: n for at, n in sums.items()})


def word_weight(documents: int, holding: int) -> int:
    """A word weighs more the fewer documents hold it."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def exact_score(weights: dict[bytes, int], counts: Counter, damp: int) -> int:
    return sum([weights[word] * impact(counts[word], damp) for word in weights.keys() & counts.keys()])


class BestDocuments:
    """The best documents of each query among those shown so far."""

    def __init__(self, queries: list[Query], stats: Statistics, k: int):
        self.queries, self.stats, self.k = queries, stats, k
        self.best = [[] for _ in queries]
        self.places = [np.fromiter(map(hash, q.weights), np.int64) % SKETCH_WIDTH for q in queries]
        self.factors = [np.fromiter(q.weights.values(), np.float64) for q in queries]

    def sketches(self, counts: list[Counter], damps: list[int]) -> np.ndarray:
        """One column per document, with the greatest impact that each place received."""
        sizes = [len(c) for c in counts]
        words = np.fromiter(map(hash, chain.from_iterable(counts)), np.int64, sum(sizes)) % SKETCH_WIDTH
        found = np.fromiter(chain.from_iterable(c.values() for c in counts), np.int64, sum(sizes))
        sketch = np.zeros((SKETCH_WIDTH, len(counts)))
        np.maximum.at(sketch, (words, np.repeat(np.arange(len(counts)), sizes)), impact(found, np.repeat(damps, sizes)))
        return sketch

    def show(self, ids: list, texts: list) -> None:
        """Look at some more documents."""
        known = [(i, c) for i, t in zip(ids, texts) if (c := Counter(terms(t)))]
        if not known:
            return
        counts = [c for _, c in known]
        damps = [damping(c.total(), self.stats.documents, self.stats.words) for c in counts]
        sketch = self.sketches(counts, damps)
        for (_, weights), best, places, factors in zip(self.queries, self.best, self.places, self.factors):
            bounds = factors @ sketch[places] * (1 + 1e-12)
            least = -best[-1][0] if len(best) == self.k else 1
            hopeful = np.flatnonzero(bounds >= least)
            for at in hopeful[np.argsort(-bounds[hopeful])].tolist():
                if bounds[at] < least:
                    break
                score = exact_score(weights, counts[at], damps[at])
                if score >= least:
                    insort(best, (-score, known[at][0] is None, known[at][0]))
                    del best[self.k:]
                    least = -best[-1][0] if len(best) == self.k else 1


def search_block(texts: DataFrame, block: list[tuple], k: int, item_type: T.DataType) -> DataFrame:
    """The best ``k`` documents of each query of one block: ``query``, ``item``, ``id`` and ``score``."""
    stats = corpus_statistics(texts, sorted({word for _, counts in block for word in counts}))
    queries = [Query(item, {w: n * word_weight(stats.documents, stats.holding[w]) for w, n in counts.items() if w in stats.holding})
               for item, counts in block]
    schema = T.StructType([T.StructField("query", T.IntegerType()), T.StructField("id", texts.schema["id"].dataType), T.StructField("score", T.LongType())])

    def search(batches):
        kept, kind = BestDocuments(queries, stats, k), None
        for batch in batches:
            kind = batch.column(1).type
            for part in text_slices(batch, 0):
                for start in range(0, part.num_rows, SKETCHED_DOCS):
                    some = part.slice(start, SKETCHED_DOCS)
                    kept.show(some.column(1).to_pylist(), some.column(0).to_pylist())
        rows = [(at, found[2], -found[0]) for at, best in enumerate(kept.best) for found in best]
        if rows:
            at, ids, scores = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(ids, kind), pa.array(scores, pa.int64())], names=schema.names)

    found = texts.mapInArrow(search, schema).withColumn("part", F.pmod(F.xxhash64("id"), F.lit(64)))
    for group in (["query", "part"], ["query"]):  # the best of parts first, so that no task sees all candidates of a query
        order = Window.partitionBy(*group).orderBy(F.desc("score"), F.asc_nulls_last("id"))
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = texts.sparkSession.createDataFrame([(at, q.item) for at, q in enumerate(queries)],
                                               T.StructType([T.StructField("query", T.IntegerType()), T.StructField("item", item_type)]))
    return found.join(F.broadcast(names), "query").select("item", "rank", "id", "score")


def search_documents(docs: DataFrame, items: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                     item_text_col: str = "text", k: int = TOP, query_bytes: int = QUERY_BYTES) -> DataFrame:
    """The ``k`` best documents for the text of each item.

    Columns: the item's id, ``rank`` from 1, the document's id and ``score``,
    above 0. An item without words, or whose words no document holds, has no rows.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(quoted(text_col).alias("text"), quoted(id_col).alias("id"))
    kind = items.select(quoted(item_col)).schema[0].dataType
    parts = [search_block(texts, block, k, kind) for block in query_blocks(items, item_col, item_text_col, query_bytes)]
    if not parts:
        parts = [texts.limit(0).select(F.lit(None).cast(kind).alias("item"), F.lit(0).alias("rank"), "id", F.lit(0).cast("long").alias("score"))]
    return reduce(DataFrame.union, parts).select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")


def benchmark_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that best match each benchmark item."""
    return search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
