"""A language model of words in context: a hierarchical Pitman-Yor process.

Every context is a restaurant whose customers are the words that followed it.
Customers of one word share tables, and each table sends one customer to the
parent restaurant, which all contexts share; its own tables draw words from an
even distribution over the known words and one unknown word. Contexts are the
frequent words before a token; rarer words share a restaurant by their last byte.

Seating is sampled by Gibbs sweeps: customers leave and sit down again, given
the numbers of tables that the sweep before left. With a discount of one half the
chance that a leaving customer sat alone has a closed form, so only the number of
tables of each word is kept, not who sits where. Predictions are averaged over the
last sweeps, each of which gives probabilities that add up to one.

The words are spread over buckets by their hash, so a task seats all customers of
its words, and only the tables of each context, whose number is bounded, are
summed over tasks. Words so frequent that they would fill a task are few; their
counts are summed before they leave the tasks and are seated on the driver.

Odd input: a NULL text is an empty one, which consists of its end alone; repeated
rows count and are scored like any other; without texts to learn from, every token
is unknown.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.llm.batches import fold, keep_stage, quoted, read_table, text_slices
from tillflow.session import ship_package

#: Ends every text; words hold no white space, so it is none of them.
END = b"\n"

#: A word is frequent from this share of all tokens, so there are at most 2,500 of them.
FREQUENT = 4e-4

#: Tokens that a task prepares at once, and those of one bucket of words.
CHUNK_TOKENS = 2_000_000
BUCKET_TOKENS = 3_000_000

STRENGTH = 20.0
SWEEPS, KEPT_SWEEPS, ROUNDS = 5, 3, 8

#: What a bucket returns for each text of a chunk, as packed arrays: known tokens and log10 probabilities by counts and by the model.
SUMS = {"known": np.uint32, "base": np.float64, "score": np.float32}

#: What the plain word counts are smoothed with, for comparison.
SMOOTHING = 0.1


class Numbers(dict):
    """Numbers words in the order in which they are first seen."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


@dataclass
class Chunk:
    """The tokens of some texts; the first ``learned`` texts are those to learn from."""

    words: list[bytes]
    tokens: np.ndarray
    sizes: np.ndarray
    ids: pa.Array
    keys: np.ndarray
    learned: int

    @cached_property
    def docs(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def contexts(self, frequent: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
        """Per token the number of its frequent word (or -1) and of its context."""
        known = np.fromiter((frequent.get(w, -1) for w in self.words), np.int64, len(self.words))
        last = np.fromiter((w[-1] for w in self.words), np.int64, len(self.words))
        before = np.roll(self.tokens, 1)  # each text ends with END, which so stands before the next one, and before the first
        return known[self.tokens], np.where(known < 0, len(frequent) + last, known)[before]


def read_chunks(batches) -> Iterator[Chunk]:
    """Texts as numbered words; the columns are text, key, learn and id."""
    words, held, count, kind = Numbers(), ([], []), 0, None

    def chunk():
        docs = held[0] + held[1]
        tokens = [t for t, _, _ in docs]
        return Chunk(list(words), np.concatenate(tokens), np.array([len(t) for t in tokens]), pa.array([i for _, _, i in docs], kind),
                     np.array([k for _, k, _ in docs], np.int64), len(held[0]))

    for batch in batches:
        kind = batch.column(3).type
        for part in text_slices(batch, 0):
            for text, key, learn, name in zip(*(column.to_pylist() for column in part.columns)):
                found = [*(text or "").encode().lower().split(), END]
                held[not learn].append((np.fromiter(map(words.__getitem__, found), np.int32, len(found)), key, name))
                count += len(found)
                if count >= CHUNK_TOKENS or len(held[0]) + len(held[1]) == 1 << 16:
                    yield chunk()
                    words, held, count = Numbers(), ([], []), 0
    if count:
        yield chunk()


def frequent_words(texts: DataFrame, share: float = FREQUENT) -> tuple[list[bytes], int]:
    """The most frequent words to learn, and the number of all tokens.

    A task reports the words that reach half the share in one of its chunks.
    """
    def run(batches):
        for chunk in read_chunks(batches):
            learn = chunk.tokens[:chunk.sizes[:chunk.learned].sum()]
            counts = np.bincount(learn, minlength=len(chunk.words))
            at = np.flatnonzero(counts > len(learn) * share / 2)
            yield pa.RecordBatch.from_arrays([pa.array([chunk.words[i] for i in at] + [b"", b" "], pa.binary()),
                                              pa.array([*counts[at], len(learn), len(chunk.tokens)], pa.int64())], names=["word", "n"])

    sums = texts.mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    total = {bytes(w): n for w, n in sums.where(F.col("word").isin(b"", b" ")).collect()}
    found = sums.where((F.col("n") >= share * total.get(b"", 0)) & ~F.col("word").isin(b"", b" ")).select("word").collect()
    return sorted(bytes(r["word"]) for r in found), total.get(b" ", 0)


@dataclass
class Totals:
    """Sums over all words: customers and tables of each context, tables of the parent, and known words."""

    customers: np.ndarray
    tables: np.ndarray
    parent_tables: int
    words: int

    def parent_share(self, customers, tables):
        """The parent's probability of words with these customers and tables."""
        free = (STRENGTH + self.parent_tables / 2) / (self.words + 1)
        return (customers - tables / 2 + free) / (STRENGTH + self.tables.sum())


def likeliest_tables(customers: np.ndarray, pull: np.ndarray) -> np.ndarray:
    """The most probable number of tables, where new tables have the weight ``pull``."""
    half = customers - 0.5 + 2 * pull
    return np.clip(np.ceil(half - np.sqrt(np.maximum(half * half - 4 * pull * customers, 0))), np.minimum(customers, 1), customers)


def reseat(customers: np.ndarray, tables: np.ndarray, pull: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """One customer of each word leaves, perhaps a table of its own, and sits down again."""
    several = customers > 1
    others = np.where(several, tables - (random.random(len(tables)) * (2 * customers - tables - 1) < tables - 1), 1)
    opens = random.random(len(tables)) * (pull + customers - 1 - others / 2) < pull
    return np.where(several, others + opens, tables)


class Restaurants:
    """All customers of some words: how often each word stands in each context."""

    def __init__(self, words: np.ndarray, contexts: np.ndarray, customers: np.ndarray, seed: int):
        self.words, self.contexts, self.customers, self.seed = words, contexts, customers, seed
        self.size = int(words.max()) + 1 if len(words) else 0

    def per_word(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.words, values, self.size)

    def seat(self, totals: Totals, sweep: int) -> tuple[np.ndarray, np.ndarray]:
        """The tables of each word in each context and in the parent, sampled given all other tables."""
        random = np.random.default_rng((sweep, self.seed))
        seen = np.flatnonzero(self.customers)
        customers, words, strength = self.customers[seen], self.words[seen], STRENGTH + totals.tables[self.contexts[seen]] / 2
        parent_pull = (STRENGTH + totals.parent_tables / 2) / (totals.words + 1)
        tables = np.ones(len(seen))
        above = likeliest_tables(sent := np.bincount(words, tables, self.size), parent_pull)
        for turn in range(ROUNDS):
            pull = strength * totals.parent_share(sent, above)[words]
            tables = reseat(customers, tables, pull, random) if turn else likeliest_tables(customers, pull)
            sent = np.bincount(words, tables, self.size)
            above = reseat(sent, np.clip(above, np.minimum(sent, 1), sent), parent_pull, random)
        every = np.zeros(len(self.customers))
        every[seen] = tables
        return every, above

    def sums(self, totals: Totals | None, sweep: int, contexts: int) -> np.ndarray:
        """These words' part of the totals that a sweep leaves; without totals, all customers of a word share a table."""
        known = self.per_word(self.customers) > 0
        tables, above = self.seat(totals, sweep) if totals else ((self.customers > 0).astype(float), known)
        per_context = [np.bincount(self.contexts, values, contexts) for values in (self.customers, tables)]
        return np.concatenate([*per_context, [above.sum(), known.sum()]]).astype(np.int64)

    def predict(self, history: list[Totals]) -> np.ndarray:
        """The probability of each word in each context, averaged over the last sweeps."""
        shares = np.zeros(len(self.words))
        for sweep in range(len(history) - KEPT_SWEEPS, len(history)):
            tables, above = self.seat(history[sweep - 1], sweep)
            totals = history[sweep]
            free = STRENGTH + totals.tables[self.contexts] / 2
            parent = totals.parent_share(self.per_word(tables), above)[self.words]
            shares += (self.customers - tables / 2 + free * parent) / (STRENGTH + totals.customers[self.contexts])
        return shares / KEPT_SWEEPS


def frequent_restaurants(texts: DataFrame, frequent: dict[bytes, int]) -> Restaurants:
    """The customers of the frequent words, in all contexts."""
    size = max(1, len(frequent))

    def run(batches):
        for chunk in read_chunks(batches):
            words, contexts = chunk.contexts(frequent)
            learn = (words >= 0) & (chunk.docs < chunk.learned)
            pairs, counts = np.unique(contexts[learn] * size + words[learn], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs, pa.int64()), pa.array(counts, pa.int64())], names=["pair", "n"])

    rows = np.array(sorted(texts.mapInArrow(run, "pair long, n long").groupBy("pair").sum("n").collect()), np.int64).reshape(-1, 2)
    return Restaurants(rows[:, 0] % size, rows[:, 0] // size, rows[:, 1], 0)


TOKEN_ROWS = "bucket int, chunk long, learned int, words binary, runs binary, contexts binary, docs binary"


def rare_tokens(texts: DataFrame, frequent: dict[bytes, int], buckets: int) -> DataFrame:
    """The other tokens, a row for each chunk and bucket of words, together by bucket.

    Rows of bucket -1 hold the keys of a chunk's texts.
    """
    def run(batches):
        for number, chunk in enumerate(read_chunks(batches)):
            name = (TaskContext.get().partitionId() << 32) + number
            words, contexts = chunk.contexts(frequent)
            rare = words < 0
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, chunk.words), np.uint64, len(chunk.words))[chunk.tokens[rare]]
            order = np.argsort(hashes)
            hashes, contexts, docs = hashes[order], contexts[rare][order].astype(np.uint16), chunk.docs[rare][order].astype(np.uint16)
            bucket = (hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
            cuts = np.searchsorted(bucket, np.arange(buckets + 1))
            rows = [(-1, name, chunk.learned, chunk.keys.tobytes(), None, None, None)]
            for at, (a, b) in enumerate(zip(cuts, cuts[1:])):
                if a < b:
                    own, runs = np.unique(hashes[a:b], return_counts=True)
                    rows.append((at, name, chunk.learned, own.tobytes(), runs.astype(np.uint32).tobytes(), contexts[a:b].tobytes(), docs[a:b].tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), (pa.int32(), pa.int64(), pa.int32(), *[pa.binary()] * 4))],
                                             names=[f.split()[0] for f in TOKEN_ROWS.split(", ")])

    tasks = max(buckets, int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return keep_stage(texts.mapInArrow(run, TOKEN_ROWS).repartition(tasks, "bucket").sortWithinPartitions("bucket", "chunk"))


def read_buckets(batches, contexts: int):
    """Per bucket its rows, their restaurants, and where the tokens of all rows find their word and context."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for bucket, group in groupby(rows, lambda row: row["bucket"]):
        group = list(group)
        join = lambda name, kind: np.concatenate([np.frombuffer(row[name], kind) for row in group])
        _, word = np.unique(join("words", np.uint64), return_inverse=True)
        docs = [np.frombuffer(row["docs"], np.uint16) for row in group]
        learn = np.concatenate([d < row["learned"] for d, row in zip(docs, group)])
        pairs, at = np.unique(np.repeat(word, join("runs", np.uint32)) * contexts + join("contexts", np.uint16), return_inverse=True)
        yield group, docs, Restaurants(pairs // contexts, pairs % contexts, np.bincount(at, learn, len(pairs)).astype(np.int64), bucket + 1), at


def learn_totals(tokens: DataFrame, frequent: Restaurants, contexts: int) -> list[Totals]:
    """The totals after each sweep; seating is repeatable, so they are all that the tasks need to know."""
    history = []
    for sweep in range(SWEEPS + 1):
        last = history[-1] if history else None

        def run(batches, last=last, sweep=sweep):
            total = sum(r.sums(last, sweep, contexts) for _, _, r, _ in read_buckets(batches, contexts))
            if np.ndim(total):
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total)), pa.int32()), pa.array(total)], names=["at", "n"])

        sums = frequent.sums(last, sweep, contexts)
        for at, n in tokens.where("bucket >= 0").mapInArrow(run, "at int, n long").groupBy("at").sum("n").collect():
            sums[at] += n
        history.append(Totals(sums[:contexts], sums[contexts:-2], int(sums[-2]), int(sums[-1])))
    return history


def base_logs(counts: np.ndarray, totals: Totals) -> np.ndarray:
    """The log10 probabilities that smoothed counts alone give to words."""
    return np.log10((counts + SMOOTHING) / (totals.customers.sum() + SMOOTHING * (totals.words + 1)))


def add_up(table: pa.Table) -> pa.Table:
    """The sums of each text of a chunk, over all buckets."""
    keys, sums = np.zeros(0, np.int64), np.zeros((3, 1 << 16))
    for row in table.to_pylist():
        if row["keys"] is None:
            sums[:, np.frombuffer(row["docs"], np.uint16)] += np.stack([np.frombuffer(row[name], kind) for name, kind in SUMS.items()])
        else:
            keys = np.frombuffer(row["keys"], np.int64)
    return pa.Table.from_arrays([pa.array(keys), *map(pa.array, sums[:, :len(keys)])], names=["key", "known", "base", "score"])


def score_rare_tokens(tokens: DataFrame, history: list[Totals], contexts: int) -> DataFrame:
    """Per key of a text, over its rare tokens: how many are known, and their log10 probabilities by counts and by the model."""
    def run(batches):
        for rows, places, restaurants, at in read_buckets(batches, contexts):
            counts = restaurants.per_word(restaurants.customers)[restaurants.words]
            values = np.stack([counts > 0, base_logs(counts, history[-1]), np.log10(restaurants.predict(history))])[:, at]
            start = 0
            for row, docs in zip(rows, places):
                found, doc = np.unique(docs, return_inverse=True)
                sums = {name: np.bincount(doc, v[start:start + len(docs)]).astype(kind).tobytes() for v, (name, kind) in zip(values, SUMS.items())}
                start += len(docs)
                yield pa.RecordBatch.from_pylist([{"chunk": row["chunk"], "docs": found.tobytes(), **sums}])

    sums = tokens.where("bucket >= 0").mapInArrow(run, "chunk long, docs binary, known binary, base binary, score binary")
    keys = tokens.where("bucket < 0").select("chunk", F.col("words").alias("keys"))
    return sums.unionByName(keys, allowMissingColumns=True).groupBy("chunk").applyInArrow(add_up, "key long, known double, base double, score double").dropDuplicates(["key"])


def score_frequent_tokens(texts: DataFrame, frequent: dict[bytes, int], seated: Restaurants, history: list[Totals]) -> DataFrame:
    """Per text its id, key and number of tokens, and the same sums over its frequent words."""
    words, contexts = len(frequent), len(frequent) + 256
    every = np.arange(contexts * words)
    customers = np.zeros(len(every), np.int64)
    customers[seated.contexts * words + seated.words] = seated.customers
    whole = Restaurants(every % max(1, words), every // max(1, words), customers, seated.seed)
    logs, bases = np.log10(whole.predict(history)).astype(np.float32), base_logs(whole.per_word(customers), history[-1])
    schema = T.StructType([texts.schema["id"], *[T.StructField(n, T.LongType()) for n in ("text_key", "n_tokens", "own_known")],
                           *[T.StructField(n, T.DoubleType()) for n in ("own_base", "own_score")]])

    def run(batches):
        for chunk in read_chunks(batches):
            word, context = chunk.contexts(frequent)
            own = word >= 0
            docs, word, context, size = chunk.docs[own], word[own], context[own], len(chunk.sizes)
            sums = [chunk.sizes, np.bincount(docs, minlength=size), np.bincount(docs, bases[word], size), np.bincount(docs, logs[context * words + word], size)]
            yield pa.RecordBatch.from_arrays([chunk.ids, pa.array(chunk.keys), *[pa.array(v, k) for v, k in zip(sums, [pa.int64()] * 2 + [pa.float64()] * 2)]], names=schema.names)

    return texts.mapInArrow(run, schema)


def score_texts(docs: DataFrame, learn, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text by a model learned from those for which the condition ``learn`` holds.

    Columns: the id, ``n_tokens``, ``n_known``
    (tokens whose word was learned), ``train_tokens``, ``base_score`` (from smoothed
    word counts), ``score``, the model's log10 probability of the text, and
    ``perplexity``, by token.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(quoted(text_col).alias("text"), F.xxhash64(quoted(id_col), quoted(text_col)).alias("key"), F.coalesce(learn, F.lit(False)).alias("learn"),
                        quoted(id_col).alias("id"))
    words, size = frequent_words(texts)
    frequent = {word: at for at, word in enumerate(words)}
    contexts = len(frequent) + 256
    seated = frequent_restaurants(texts, frequent)
    tokens = rare_tokens(texts, frequent, 1 + size // BUCKET_TOKENS)
    history = learn_totals(tokens, seated, contexts)
    rare = score_rare_tokens(tokens, history, contexts)
    both = score_frequent_tokens(texts, frequent, seated, history).join(rare, F.col("text_key") == F.col("key"), "left")
    total = lambda own, name: F.col(own) + F.coalesce(name, F.lit(0.0))
    return both.select(F.col("id").alias(id_col), "n_tokens", total("own_known", "known").cast("long").alias("n_known"),
                       F.lit(int(history[-1].customers.sum())).cast("long").alias("train_tokens"), total("own_base", "base").alias("base_score"),
                       total("own_score", "score").alias("score"), F.pow(F.lit(10.0), -total("own_score", "score") / F.col("n_tokens")).alias("perplexity"))


def text_probabilities_job(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document, by a model that never saw a tenth of them."""
    held_out = lambda key: fold(key, 10) == 0
    return score_texts(read_table(spark, folder, "documents"), ~held_out(F.col("doc_id"))).withColumn("held_out", held_out(F.col("doc_id")))
