"""Find benchmark passages inside documents with one Aho-Corasick automaton.

Benchmark items are cut into windows of 13 consecutive normalised words (an
item with fewer words is one window). All windows go into one automaton, and
each document is scanned once; every match is mapped back to the words, and
to the characters, of the original text.

Odd input: a NULL or empty text has no words and is never contaminated; NULL
and wordless items are ignored; the text of an item without an id counts, but the
item is not listed; items or ids that repeat count once; rows of documents that
repeat are judged one by one.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter, defaultdict
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.batches import SLICE_BYTES, map_texts, read_table

WINDOW_WORDS = 13

#: Benchmark text that one automaton may hold, which takes about 150 times as much memory; a larger benchmark is scanned in blocks.
BLOCK_BYTES = 4 << 20

#: Text for which a task builds the automata of several blocks, one after the other.
BLOCK_SLICE_BYTES = 64 << 20

#: Lower-cases A-Z, keeps digits, letters and all non-ASCII bytes, and turns the rest into spaces.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def normal_words(text: str | None) -> list[bytes]:
    """The normalised words of a text, as UTF-8."""
    return (text or "").encode().translate(NORMAL).split()


def word_codes(words: Counter) -> dict[bytes, str]:
    """A code for each word: one symbol for the most frequent ones, two for all others.

    Single, first and second symbols come from ranges of their own, so a sequence of
    codes is found only where the words are. Few symbols keep the automaton small,
    and few different ones keep its steps short.
    """
    ranked = [word for word, _ in words.most_common()]
    codes = {word: chr(0x100 + i) for i, word in enumerate(ranked[:256])}
    codes.update((word, chr(0x20000 + i // 256) + chr(0x1000 + i % 256)) for i, word in enumerate(ranked[256:]))
    return codes


class BenchmarkAutomaton:
    """An Aho-Corasick automaton over the windows of benchmark items, given as pairs of id and text."""

    def __init__(self, items, window: int = WINDOW_WORDS):
        import ahocorasick

        items = [(None if item is None else str(item), normal_words(text)) for item, text in items]
        self.codes = word_codes(Counter(chain.from_iterable(words for _, words in items)))
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self.sizes, self.holder, self.more = array("i"), [], defaultdict(set)
        for item, words in items:
            codes = [self.codes[word] for word in words]
            for at in range(max(1, len(codes) - window + 1) if codes else 0):
                key = "".join(codes[at:at + window])
                number = self.automaton.get(key, len(self.holder))
                if number < len(self.holder):
                    self.more[number].add(item)
                else:
                    self.automaton.add_word(key, number)
                    self.sizes.append(min(window, len(codes)))
                    self.holder.append(item)
        if self.holder:
            self.automaton.make_automaton()

    def scan(self, text: str | None) -> tuple[int, list[int], list[int], set[str]]:
        """Number of words, starts and ends (in words) of the hit runs, and the items found."""
        words = normal_words(text)
        codes = [self.codes.get(word, " ") for word in words]
        hits = list(self.automaton.iter("".join(codes))) if self.holder else []
        if not hits:
            return len(words), [], [], set()
        last, found = np.array(hits, np.int64).T
        ends = np.searchsorted(np.cumsum([len(code) for code in codes]), last + 1) + 1
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, ends - np.frombuffer(self.sizes, np.int32)[found], 1)
        np.add.at(change, ends, -1)
        edges = np.diff(np.concatenate([[0], np.cumsum(change)[:-1] > 0, [0]]).astype(np.int8))
        items = set()
        for number in np.unique(found).tolist():
            items.add(self.holder[number])
            items.update(self.more.get(number, ()))
        return len(words), np.flatnonzero(edges > 0).tolist(), np.flatnonzero(edges < 0).tolist(), items - {None}


def benchmark_blocks(benchmark: DataFrame, item_col: str, text_col: str, block_bytes: int):
    """The benchmark's items in blocks of bounded size."""
    block, held = [], 0
    rows = benchmark.select(F.col(item_col).cast("string"), text_col)
    for item, text in rows.toLocalIterator():
        if block and held + len(text or "") > block_bytes:
            yield block
            block, held = [], 0
        block.append((item, text))
        held += len(text or "")
    yield block


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                        item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW_WORDS,
                        block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per document: word count, hit runs (in words and in characters) and items found.

    Columns: the id, ``n_words``, ``word_starts`` and ``word_ends``,
    ``char_starts`` and ``char_ends`` (offsets into the original text, ends
    exclusive) and ``items`` (sorted ids, joined by commas).

    A benchmark beyond ``block_bytes`` is split; each task then applies the
    automata one after the other to its texts and joins what they find.
    """
    spark = docs.sparkSession
    blocks = [spark.sparkContext.broadcast(block) for block in benchmark_blocks(benchmark, item_col, item_text_col, block_bytes)]

    def prepare():
        built = {}

        def automaton(at):
            if at not in built:
                built.clear()  # one automaton in memory at a time
                built[at] = BenchmarkAutomaton(blocks[at].value, window)
            return built[at]

        def work(texts):
            found = [automaton(0).scan(text) for text in texts]
            for at in range(1, len(blocks)):
                found = [merge_scans(one, automaton(at).scan(text)) for one, text in zip(found, texts)]
            chars = [char_offsets(text, one[1], one[2]) if one[1] else ([], []) for one, text in zip(found, texts)]
            return ([f[0] for f in found], [f[1] for f in found], [f[2] for f in found],
                    [c[0] for c in chars], [c[1] for c in chars], [",".join(sorted(f[3])) for f in found],
                    [len(f[3]) for f in found])

        return work

    fields = [("n_words", "long"), ("word_starts", "array<int>"), ("word_ends", "array<int>"),
              ("char_starts", "array<int>"), ("char_ends", "array<int>"), ("items", "string"), ("n_items", "long")]
    return map_texts(docs, prepare, fields, id_col, text_col, slice_bytes=SLICE_BYTES if len(blocks) == 1 else BLOCK_SLICE_BYTES)


def merge_scans(one, other):
    """Unite what two automata found in the same text."""
    runs = []
    for start, end in sorted([*zip(one[1], one[2]), *zip(other[1], other[2])]):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([start, end])
    return one[0], [r[0] for r in runs], [r[1] for r in runs], one[3] | other[3]


def char_offsets(text: str, starts: list[int], ends: list[int]) -> tuple[list[int], list[int]]:
    """Character offsets of runs given in words."""
    spans = [m.span() for m in WORD.finditer(text)]
    return [spans[s][0] for s in starts], [spans[e - 1][1] for e in ends]


def judged(found: DataFrame, percent: int = 5) -> DataFrame:
    """Add the hit words and the verdict: at least ``percent`` of the words are benchmark text."""
    hit = F.aggregate(F.zip_with("word_starts", "word_ends", lambda s, e: (e - s).cast("long")), F.lit(0).cast("long"), lambda a, x: a + x)
    return (found.withColumn("n_hit", hit)
            .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * 100 >= F.col("n_words") * percent)))


def benchmark_contamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, which items it holds, and the verdict."""
    found = judged(find_benchmark_text(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2("items", 256).alias("items_sha256"), "contaminated",
                        "char_starts", "char_ends")

