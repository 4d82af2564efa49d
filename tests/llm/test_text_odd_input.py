"""Every text operator on nulls, empty and long texts, repeated rows, clashing columns and empty tables."""

from __future__ import annotations

import os

import pytest

from tillflow.llm import attention_quality, decontaminate, language, line_dedup, mixing, quality_rules, repeats, simhash, token_counts, toxicity


def classifiers(docs):
    """Models fitted on labels that cover some of the rows."""
    labels = docs.sparkSession.createDataFrame([(1, 1, 0), (3, 0, 1), (4, 0, 0), (99, 1, 1), (5, None, None)], "doc_id long, quality int, toxic int")
    return attention_quality.fit_quality(docs, labels), toxicity.fit_toxicity(docs, labels), labels


OPERATORS = {
    "tokens": lambda d: token_counts.count_tokens(d, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")),
    "language": lambda d: language.identify_languages(d, language.fit_languages(d)),
    "near copies": simhash.simhash_groups,
    "benchmarks": lambda d: decontaminate.find_benchmark_text(d, d.selectExpr("doc_id as item_id", "text")),
    "repeats": repeats.remove_repeats,
    "mix": mixing.mix_sources,
    "shared lines": line_dedup.remove_shared_lines,
    "quality": lambda d: attention_quality.score_quality(d, classifiers(d)[0]),
    "toxicity": lambda d: toxicity.score_toxicity(d, classifiers(d)[1]),
    "rules": lambda d: quality_rules.apply_cutoffs(quality_rules.measure_texts(d), quality_rules.fit_cutoffs(quality_rules.measure_texts(d), classifiers(d)[2])),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_per_document(odd_docs, no_docs, name):
    got = sorted((r["doc_id"] is None, r["doc_id"] or 0) for r in OPERATORS[name](odd_docs).collect())
    assert got == sorted((r["doc_id"] is None, r["doc_id"] or 0) for r in odd_docs.select("doc_id").collect())
    assert OPERATORS[name](no_docs).count() == 0


def test_defined_results(odd_docs):
    found = {r["doc_id"]: r for r in OPERATORS["language"](odd_docs).collect()}
    assert found[2]["lang_pred"] == found[5]["lang_pred"] == "und" and found[2]["rejected"]
    groups = {r["doc_id"]: r["component_id"] for r in simhash.simhash_groups(odd_docs).collect()}
    assert groups[2] == groups[3] == groups[5] == 2 and groups[6] == 6
    kept = [r["doc_id"] for r in simhash.drop_near_copies(odd_docs).collect()]
    assert sorted(k for k in kept if k) == [1, 2, 4, 6]
    cleaned = line_dedup.remove_shared_lines(odd_docs)
    assert cleaned.columns == odd_docs.columns
    assert sorted(map(str, cleaned.collect())) == sorted(map(str, odd_docs.collect()))
