"""The stages that turn documents into a training mix, on rows whose ids are missing or repeat."""

from __future__ import annotations

import corpus_pipeline
from tillflow.llm.mixing import BLOCK_WORDS
from tillflow.llm.simhash import drop_near_copies

#: Made-up texts.
FOX = "The quick brown fox jumps over the lazy dog near the old river bank every morning."
RAIN = "Heavy rain fell on the northern hills while farmers moved their sheep to dry ground."
SHIP = "A small ship left the harbour at noon with salt, timber and forty barrels of oil."


def test_rows_without_an_id_or_with_the_same_one_are_judged_apart(spark, tmp_path):
    docs = spark.createDataFrame([(None, FOX), (None, RAIN), (None, RAIN), (7, SHIP), (7, FOX + " " + SHIP), (8, SHIP)], "doc_id long, text string")
    kept = sorted((r["doc_id"] or 0, r["text"]) for r in drop_near_copies(docs).collect())
    assert kept == sorted([(0, FOX), (0, RAIN), (7, SHIP), (7, FOX + " " + SHIP)])
    spark.createDataFrame([("b1", RAIN)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.without_benchmarks(spark, docs, str(tmp_path))
    assert sorted(r["text"] for r in clean.collect()) == sorted([FOX, SHIP, FOX + " " + SHIP, SHIP])


def test_mix_returns_the_text_of_every_slot(spark, tmp_path):
    texts = {(s, i): " ".join(f"{s}{i}w{k}" for k in range(300)) for s in "abc" for i in range(40)}
    docs = spark.createDataFrame([(None, t, s, 0) for (s, _), t in texts.items()], "doc_id long, text string, source string, n_chars int")
    rows = corpus_pipeline.mixed_sources(spark, docs, str(tmp_path)).collect()
    assert all(len(r["text"].split()) == r["taken_words"] <= BLOCK_WORDS and r["n_chars"] == len(r["text"]) for r in rows)
    assert all(any(r["text"].strip() in t for t in texts.values()) for r in rows)
    words = {s: sum(r["taken_words"] for r in rows if r["source"] == s) for s in "abc"}
    assert words == {"a": 24_000, "b": 10_000, "c": 20_000}
