"""Document quality by attention over passages, learned from document labels alone.

A text is cut into passages of 1,000 bytes. Each passage is encoded by how
often it uses each character, by the repetition of earlier text in it, and by
its word lengths. A small network turns the encodings into features, gives each
passage a gated attention weight, and scores the weighted sum of the passages,
so that one telling passage can decide about a long document. Only whole
documents have labels; which passages matter is learned.

Odd input: a NULL or empty text is one empty passage and gets a score like any
other; labels that are NULL or belong to no document are ignored; with labels
of one kind only, the score is their share.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.batches import bounded_sample, fold, map_texts, quoted, read_table

PASSAGE_BYTES = 1000

#: Characters looked at to tell whether text has occurred before in the document.
ECHO_BYTES = 16

#: Labelled documents per label that the model is fitted on, at most.
SAMPLE_PER_LABEL = 1500

HIDDEN = 24
ROUNDS = 150
FOLDS = 5

#: ASCII bytes by value; other bytes by their upper four bits.
SYMBOLS = np.array([b if b < 128 else 128 + (b >> 4) - 8 for b in range(256)], np.int64)
WIDTH = 136 + 3


def encode(text: str | None) -> np.ndarray:
    """One row per passage of the text."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    count = max(1, -(-len(data) // PASSAGE_BYTES))
    at = np.arange(len(data)) // PASSAGE_BYTES
    size = np.maximum(1, np.bincount(at, minlength=count))
    out = np.zeros((count, WIDTH), np.float32)
    out[:, :136] = np.sqrt(np.bincount(at * 136 + SYMBOLS[data], minlength=count * 136).reshape(count, 136) / size[:, None])
    starts = np.flatnonzero((data[1:] > 32) & (data[:-1] <= 32)) + 1 if len(data) > 1 else np.zeros(0, np.int64)
    words = np.bincount(at[starts], minlength=count)
    out[:, 136] = words * 6 / size
    whole = starts[starts <= len(data) - ECHO_BYTES]
    if len(whole):
        pieces = np.lib.stride_tricks.sliding_window_view(data, ECHO_BYTES)[whole].view("<u8")
        key = pieces[:, 0] * np.uint64(0x9E3779B97F4A7C15) ^ pieces[:, 1] * np.uint64(0xC2B2AE3D27D4EB4F)
        _, first = np.unique(key, return_index=True)
        again = np.ones(len(whole), bool)
        again[first] = False
        out[:, 137] = np.bincount(at[whole[again]], minlength=count) / np.maximum(1, words)
    out[:, 138] = np.log1p(len(data)) / 10
    return out


class AttentionScorer:
    """Gated attention pooling over passages, with its training."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        draw = lambda rows, cols: rng.normal(0, rows ** -0.5, (rows, cols))
        self.w = {"enc": draw(WIDTH, HIDDEN), "enc_b": np.zeros(HIDDEN), "tan": draw(HIDDEN, HIDDEN), "sig": draw(HIDDEN, HIDDEN),
                  "att": np.zeros(HIDDEN), "out": np.zeros(HIDDEN), "out_b": np.zeros(1)}
        self.mean, self.scale = np.zeros(WIDTH), np.ones(WIDTH)

    def forward(self, rows: np.ndarray, heads: np.ndarray):
        """Scores of documents whose passages are the rows from each head on."""
        w, x = self.w, (rows - self.mean) / self.scale
        owner = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(rows))))
        h = np.tanh(x @ w["enc"] + w["enc_b"])
        t, s = np.tanh(h @ w["tan"]), 1 / (1 + np.exp(-(h @ w["sig"])))
        e = (t * s) @ w["att"]
        e = np.exp(e - np.maximum.reduceat(e, heads)[owner])
        a = e / np.add.reduceat(e, heads)[owner]
        z = np.add.reduceat(h * a[:, None], heads, axis=0)
        p = 1 / (1 + np.exp(-np.clip(z @ w["out"] + w["out_b"], -30, 30)))
        return p, (x, owner, h, t, s, a, z)

    def gradients(self, p, y, kept):
        """Gradients of the mean log loss."""
        w, (x, owner, h, t, s, a, z) = self.w, kept
        d = (p - y) / len(y)
        dz = d[:, None] * w["out"]
        da = (h * dz[owner]).sum(1)
        de = a * (da - np.bincount(owner, a * da, minlength=len(y))[owner])
        dt, ds = de[:, None] * w["att"] * s * (1 - t * t), de[:, None] * w["att"] * t * s * (1 - s)
        dh = (a[:, None] * dz[owner] + dt @ w["tan"].T + ds @ w["sig"].T) * (1 - h * h)
        return {"enc": x.T @ dh, "enc_b": dh.sum(0), "tan": h.T @ dt, "sig": h.T @ ds, "att": (t * s).T @ de, "out": z.T @ d, "out_b": d.sum(keepdims=True)}

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, rounds: int = ROUNDS, rate: float = 0.01, decay: float = 1e-3) -> AttentionScorer:
        """Learn from one array of passages and one label per document."""
        rows, heads = np.concatenate(bags).astype(np.float64), np.cumsum([0, *map(len, bags[:-1])])
        self.mean, self.scale = rows.mean(0), rows.std(0) + 0.02
        share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
        self.w["out_b"][:] = np.log(share / (1 - share))
        if labels.min() == labels.max():
            return self
        first, second = ({k: np.zeros_like(v) for k, v in self.w.items()} for _ in range(2))
        for step in range(1, rounds + 1):
            p, kept = self.forward(rows, heads)
            for k, g in self.gradients(p, labels, kept).items():
                g = g + decay * self.w[k] * (k != "out_b")
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                self.w[k] = self.w[k] - rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
        return self

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability of label 1 for each text."""
        bags = [encode(t) for t in texts]
        return self.forward(np.concatenate(bags), np.cumsum([0, *map(len, bags[:-1])]))[0] if bags else np.zeros(0)


def fit_quality(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                per_label: int = SAMPLE_PER_LABEL) -> AttentionScorer:
    """Fit on at most ``per_label`` labelled documents of each label; their passages are encoded by Spark."""
    wanted = bounded_sample(labels.where(F.col(label_col).isNotNull()), label_col, id_col, per_label).select(id_col, F.col(label_col).alias("label"))
    # The sample is bounded, so it can go to the texts instead of shuffling them.
    chosen = docs.select(quoted(id_col), quoted(text_col)).join(F.broadcast(wanted), id_col)

    def prepare():
        return lambda texts: ([encode(t).ravel() for t in texts],)

    rows = map_texts(chosen, prepare, [("passages", "array<float>")], id_col, text_col, [("label", F.col("label").cast("double"))]).toPandas()
    if rows.empty:
        return AttentionScorer()
    rows = rows.sort_values(id_col)
    return AttentionScorer().fit([np.asarray(p).reshape(-1, WIDTH) for p in rows["passages"]], rows["label"].to_numpy(np.float64))


def score_quality(docs: DataFrame, model: AttentionScorer, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its id and ``score``, the probability of good quality."""
    return map_texts(docs, lambda: lambda texts: (model.score(texts),), [("score", "double")], id_col, text_col)


def quality_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, from a model that never saw the held-out fifth of the labels."""
    docs = read_table(spark, folder, "documents")
    model = fit_quality(docs, read_table(spark, folder, "labels").where(fold(F.col("doc_id"), FOLDS) != 0))
    return (score_quality(docs, model).withColumn("held_out", fold(F.col("doc_id"), FOLDS) == 0)
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")).select("doc_id", "held_out", "score", "predicted"))
