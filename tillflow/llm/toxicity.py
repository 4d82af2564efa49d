"""Toxicity by compression distance.

Two zstandard dictionaries are made from labelled text: one of ordinary text,
and one that also holds what is typical of toxic text. A document is cut into
windows of a few words, and each window is compressed with both. Where the
toxic dictionary saves bytes, the window reads like toxic text. The largest
savings and their number are turned into a score with a calibration fitted on
the same labelled documents.

A word is typical of toxic text if it follows many different words there and
hardly any elsewhere; counting the words before it, not its uses, keeps copies
of one document from passing as evidence.

Odd input: a NULL or empty text has no windows and scores as a text without
savings; labels that are NULL or belong to no document are ignored; with labels
of one kind only, the score is close to their share.
"""

from __future__ import annotations

import math

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.batches import bounded_sample, fold, map_texts, quoted, read_table
from tillflow.llm.words import most_varied, neighbours, words_of

#: Labelled documents per label that the dictionaries and the calibration use, at most.
SAMPLE_PER_LABEL = 3000

WINDOW_WORDS = 4

#: The shortest match that the compressor finds; words that begin alike count together.
STEM_BYTES = 5
ORDINARY_WORDS = 3000
FOLDS = 5

#: Parts of the sample that take turns in the calibration.
PARTS = 4

#: A typical word follows this share of the toxic documents' number of different words, and this many more.
LEAST_SHARE, LEAST_COUNT = 0.03, 2
#: ... and is this many times (as a logarithm) as frequent as in ordinary text.
LEAST_LOG_RATIO = 2.5

#: Bytes saved on a window that count as a sign, and as a strong one.
SIGN, STRONG_SIGN = 2, 4

#: A fast search for matches of five bytes, the length at which short windows differ most.
SEARCH = {"strategy": zstandard.STRATEGY_DFAST, "min_match": 5, "hash_log": 17, "chain_log": 16, "window_log": 18}


class CompressionDistance:
    """Dictionaries of toxic and ordinary text, and the calibrated score."""

    def __init__(self, texts: list[str | None], labels: list[int]):
        # The calibration sees each text with dictionaries that were made from the others.
        signs = np.zeros((len(texts), 7))
        for part in range(PARTS):
            others = [i for i in range(len(texts)) if i % PARTS != part]
            self.learn_words([texts[i] for i in others], [labels[i] for i in others])
            for i in range(part, len(texts), PARTS):
                signs[i] = self.signs(texts[i])
        self.calibrate(signs, np.array(labels, np.float64))
        self.learn_words(texts, labels)

    def learn_words(self, texts: list[str | None], labels: list[int]) -> None:
        """Make the two dictionaries."""
        toxic = [t for t, y in zip(texts, labels) if y]
        odd, usual = neighbours(toxic, STEM_BYTES), neighbours((t for t, y in zip(texts, labels) if not y), STEM_BYTES)
        scale = math.log((sum(odd.values()) + 1) / (sum(usual.values()) + 1))
        typical = {w: n for w, n in odd.items() if n >= LEAST_SHARE * len(toxic) + LEAST_COUNT
                   and math.log((n + 0.5) / (usual.get(w, 0) + 0.5)) - scale > LEAST_LOG_RATIO}
        # The most frequent words stand last, where references are shortest.
        base = most_varied(usual, ORDINARY_WORDS)
        self.ordinary = b" ".join([*base, b""]).rjust(8)
        self.toxic = b" ".join([*base, *most_varied(typical, len(typical)), b""]).rjust(8)
        self.packers = None

    def __getstate__(self):
        return self.__dict__ | {"packers": None}

    def signs(self, text: str | None) -> tuple:
        """The largest savings on a window, how many windows save bytes, and the length."""
        if self.packers is None:
            self.packers = [self.packer(self.ordinary), self.packer(self.toxic)]
        usual, odd = self.packers
        words = words_of(text)
        saved = []
        for at in range(0, len(words), WINDOW_WORDS):
            window = b" ".join([b"", *words[at:at + WINDOW_WORDS], b""])  # a blank on both sides lengthens the match of a short word
            saved.append(len(usual(window)) - len(odd(window)))
        top = sorted(saved, reverse=True)[:3] + [0, 0, 0]
        count = len(saved) + 1
        return (top[0], top[1], top[2], sum(s >= SIGN for s in saved) / math.sqrt(count), sum(s >= STRONG_SIGN for s in saved),
                math.log(count), sum(saved) / count)

    @staticmethod
    def packer(content: bytes):
        how = zstandard.ZstdCompressionParameters(write_content_size=False, **SEARCH)
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(compression_params=how)
        return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=how).compress

    def calibrate(self, signs: np.ndarray, labels: np.ndarray) -> None:
        """Fit the weights of the signs by regularised logistic regression."""
        self.mean, self.spread = (signs.mean(0), signs.std(0) + 1e-6) if len(signs) else (np.zeros(7), np.ones(7))
        x = np.column_stack([(signs - self.mean) / self.spread, np.ones(len(signs))])
        self.weights = np.zeros(8)
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))
            curve = (x * (p * (1 - p))[:, None]).T @ x + np.eye(8)
            self.weights += np.linalg.solve(curve, x.T @ (labels - p) - self.weights)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is toxic."""
        signs = np.array([self.signs(t) for t in texts], np.float64).reshape(-1, 7)
        return 1 / (1 + np.exp(-np.clip((signs - self.mean) / self.spread @ self.weights[:7] + self.weights[7], -30, 30)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                 per_label: int = SAMPLE_PER_LABEL) -> CompressionDistance:
    """Fit on at most ``per_label`` labelled documents of each label."""
    wanted = bounded_sample(labels.where(F.col(label_col).isNotNull()), label_col, id_col, per_label).select(id_col, F.col(label_col).alias("label"))
    # The sample is bounded, so it can go to the texts instead of shuffling them.
    rows = docs.select(quoted(id_col).alias(id_col), quoted(text_col).alias("text")).join(F.broadcast(wanted), id_col).toPandas().sort_values(id_col)
    return CompressionDistance(rows["text"].tolist(), rows["label"].astype(int).tolist())


def score_toxicity(docs: DataFrame, model: CompressionDistance, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its id and ``score``, the probability that it is toxic."""
    return map_texts(docs, lambda: lambda texts: (model.score(texts),), [("score", "double")], id_col, text_col)


def toxicity_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, from a model that never saw the held-out fifth of the labels."""
    docs = read_table(spark, folder, "documents")
    model = fit_toxicity(docs, read_table(spark, folder, "labels").where(fold(F.col("doc_id"), FOLDS) != 0))
    return (score_toxicity(docs, model).withColumn("held_out", fold(F.col("doc_id"), FOLDS) == 0)
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")).select("doc_id", "held_out", "score", "predicted"))
