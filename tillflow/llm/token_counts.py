"""Count the tokens of a byte-level BPE vocabulary with array operations.

Texts are split into pre-tokens; the distinct ones of a batch are held as one
ragged array of symbols. In every step each pre-token merges its lowest-ranked
adjacent pair, all at the same time, until no pair has a rank. The symbols that
survive are its tokens. Counts of pre-tokens seen before are reused.

Odd input: a NULL or empty text has no bytes and no tokens; added tokens of the
vocabulary (such as an end-of-text mark) count as one token wherever their text
stands, as the tokenizer's library does by default. Letters are those of the
``regex`` package's Unicode version; a letter that Unicode added after the
library's version may be cut differently.
"""

from __future__ import annotations

import json
import os
from itertools import chain

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.batches import map_texts, read_table

#: How byte-level vocabularies of this kind cut text before merging.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Pre-tokens whose counts a task remembers before it starts afresh.
REMEMBERED = 1_000_000

#: Symbols merged at once.
CHUNK_SYMBOLS = 1 << 20

TOKEN_LIMIT = 512


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file, and its byte.

    Printable Latin-1 characters stand for themselves; the others take the
    code points from 256 on, in order.
    """
    letters, spare = {}, 256
    for byte in range(256):
        if 33 <= byte <= 126 or 161 <= byte <= 172 or byte >= 174:
            letters[chr(byte)] = byte
        else:
            letters[chr(spare)] = byte
            spare += 1
    return letters


class PairMerger:
    """Merge tables of a vocabulary, and the counting of tokens with them."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        vocab = parsed["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in parsed["model"]["merges"]]
        self.width = max(vocab.values()) + 1
        pairs = np.array([vocab[a] * self.width + vocab[b] for a, b in merges], np.int64)
        self.order = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.order]
        self.made = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.first = np.zeros(256, np.int64)
        for letter, byte in byte_letters().items():
            self.first[byte] = vocab[letter]
        added = sorted((t["content"] for t in parsed.get("added_tokens", [])), key=len, reverse=True)
        self.added = regex.compile("|".join(map(regex.escape, added))) if added else None
        self.split = regex.compile(PRE_TOKEN)
        self.known: dict[str, int] = {}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair, or the number of merges where it has none."""
        key = left * self.width + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.order[at], len(self.pairs))

    def surviving(self, tokens: list[bytes]) -> np.ndarray:
        """Number of symbols left of each pre-token after all merges."""
        sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        counts = np.zeros(len(tokens), np.int64)
        owner = np.repeat(np.arange(len(tokens)), sizes)
        symbols = self.first[np.frombuffer(b"".join(tokens), np.uint8)]
        none = len(self.pairs)
        while len(symbols) > 1:
            inside = owner[:-1] == owner[1:]
            rank = np.where(inside, self.ranks(symbols[:-1], symbols[1:]), none)
            heads = np.flatnonzero(np.concatenate([[True], ~inside]))
            best = np.minimum.reduceat(np.append(rank, none), heads)
            # Pre-tokens without a ranked pair are finished and leave the arrays.
            length = np.diff(np.append(heads, len(symbols)))
            open_ = best < none
            counts[owner[heads[~open_]]] = length[~open_]
            merge = (rank == np.repeat(best, length)[:-1]) & (rank < none)
            # In a run of equal symbols every other pair merges, from the left.
            at = np.flatnonzero(merge)
            if len(at):
                begins = np.concatenate([[True], np.diff(at) > 1])
                run_start = at[begins][np.cumsum(begins) - 1]
                at = at[(at - run_start) % 2 == 0]
            symbols[at] = self.made[rank[at]]
            stays = np.repeat(open_, length)
            stays[at + 1] = False
            symbols, owner = symbols[stays], owner[stays]
        counts[owner] = 1
        return counts

    def learn(self, tokens: list[str]) -> None:
        """Count new pre-tokens, a bounded number of symbols at a time."""
        part, held = [], 0
        for token in chain(tokens, [None]):
            if token is None or held + len(token) > CHUNK_SYMBOLS:
                if part:
                    self.known.update(zip(part, self.surviving([t.encode() for t in part]).tolist()))
                part, held = [], 0
            if token is not None:
                part.append(token)
                held += len(token)

    def count(self, texts: list[str | None]) -> list[int]:
        """Number of tokens of each text."""
        cut, extra = [], []
        for text in texts:
            pieces, marks = [text or ""], 0
            if self.added and self.added.search(text or ""):
                pieces = self.added.split(text)
                marks = len(pieces) - 1
            cut.append([t for p in pieces for t in self.split.findall(p)] if marks else self.split.findall(pieces[0]))
            extra.append(marks)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.learn([t for t in set().union(*cut) if t not in self.known])
        known = self.known.__getitem__
        return [sum(map(known, tokens)) + marks for tokens, marks in zip(cut, extra)]


def count_tokens(docs: DataFrame, vocabulary: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its id, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``vocabulary`` is the path of a tokenizer definition (JSON) that the driver
    can read; its content, a few megabytes, goes to every task.
    """
    with open(vocabulary, encoding="utf-8") as source:
        definition = docs.sparkSession.sparkContext.broadcast(source.read())

    def prepare():
        merger = PairMerger(definition.value)
        return lambda texts: ([len((t or "").encode()) for t in texts], merger.count(texts))

    return map_texts(docs, prepare, [("n_bytes", "long"), ("n_tokens", "long")], id_col, text_col)


def token_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    counted = count_tokens(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
