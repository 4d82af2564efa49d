"""Each text operator against a brute-force version, a public library or held-out labels."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tillflow.llm import attention_quality, decontaminate, language, line_dedup, mixing, quality_rules, repeats, simhash, token_counts, toxicity
from tillflow.llm.batches import bounded_sample
from tillflow.llm.components import connected_components

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def texts_of(spark, folder, count=None):
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source").orderBy("doc_id").collect()
    return [(r[0], r[1] or "", r[2]) for r in rows][:count]


def test_token_counts_equal_the_library(spark, folder):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = [t for _, t, _ in texts_of(spark, folder, 300)]
    texts += ["", " ", "a" * 3000, "<|endoftext|>", "x <|endoftext|><|endoftext|> y", "it's we'll  \n\n end ", "日本語 ñandú 🙂🙂 ½ ٣"]
    merger = token_counts.PairMerger(open(path, encoding="utf-8").read())
    assert merger.count(texts) == [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]


def plain_fingerprint(text):
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_components_equal_brute_force(spark, folder):
    rows = texts_of(spark, folder, 400)
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    least = {i: i for i in prints}

    def root(i):
        while least[i] != i:
            i = least[i]
        return i

    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= 4:
                x, y = sorted((root(a), root(b)))
                least[y] = x
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    got = {r["doc_id"]: (r["bits"] % (1 << 64), r["component_id"]) for r in simhash.simhash_groups(docs).collect()}
    assert got == {i: (prints[i], root(i)) for i in prints}


def test_signatures_find_every_close_pair(spark):
    rng = np.random.default_rng(3)
    values = [int(v) for v in rng.integers(-(1 << 63), 1 << 63, 40)]
    for _ in range(160):
        flips = sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 7), replace=False))
        near = (values[rng.integers(40)] % (1 << 64)) ^ flips
        values.append(near - (1 << 64) if near >> 63 else near)
    pairs = simhash.close_pairs(spark.createDataFrame([(v,) for v in values], "bits long"))
    groups = connected_components(pairs)
    got = {r["node"]: r["component"] for r in groups.collect()}
    for a in values:
        for b in values:
            if a != b and ((a ^ b) % (1 << 64)).bit_count() <= 4:
                assert got[a] == got[b]


def test_benchmark_words_equal_brute_force(spark):
    base = [f"w{i}" for i in range(40)]
    items = [("b1", " ".join(base[:20])), ("b2", "Short, item!"), ("b3", None), ("b1", " ".join(base[5:18])), ("b4", "...")]
    texts = ["start " + " ".join(base[2:16]) + " middle short ITEM end", " ".join(base[:12]), "w1 " * 5, "xshort item", None, " ".join(base[:20] * 2)]
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item, text in items:
        words = pattern.findall((text or "").lower())
        for at in range(max(1, len(words) - 12) if words else 0):
            windows[tuple(words[at:at + 13])].add(item)
    expected = []
    for text in texts:
        words, hit, found = pattern.findall((text or "").lower()), set(), set()
        for window, ids in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at:at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    found |= ids
        expected.append((len(words), len(hit), ",".join(sorted(found)), len(hit) > 0 and 20 * len(hit) >= len(words)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id string, text string")
    for block_bytes in (1 << 20, 30):
        rows = decontaminate.judged(decontaminate.find_benchmark_text(docs, bench, block_bytes=block_bytes)).orderBy("doc_id").collect()
        assert [(r["n_words"], r["n_hit"], r["items"], r["contaminated"]) for r in rows] == expected
    first = rows[0]
    assert texts[0][first["char_starts"][0]:first["char_ends"][0]] == " ".join(base[2:16])


def test_windows_of_many_different_words_match_whole_words_only():
    draw = random.Random(5)
    words = [f"w{i}" for i in range(2000)]  # more words than have a code of one symbol
    items = [(f"b{i}", " ".join(draw.choices(words, k=draw.randint(1, 30)))) for i in range(150)]
    automaton = decontaminate.BenchmarkAutomaton(items, window=4)
    windows = defaultdict(set)
    for item, text in items:
        for at in range(max(1, len(text.split()) - 3)):
            windows[tuple(text.split()[at:at + 4])].add(item)
    for _ in range(100):
        text = " ".join(draw.choice([draw.choice(words), "unknown", " ".join(draw.choice(items)[1].split()[draw.randint(0, 3):][:6])]) for _ in range(40)).split()
        hit, found = set(), set()
        for at in range(len(text)):
            for size in range(1, 5):
                if ids := windows.get(tuple(text[at:at + size])):
                    if at + size <= len(text):
                        hit |= set(range(at, at + size))
                        found |= ids
        n, starts, ends, got = automaton.scan(" ".join(text))
        assert (n, {i for s, e in zip(starts, ends) for i in range(s, e)}, got) == (len(text), hit, found)


def test_benchmark_items_without_an_id_count(spark):
    docs = spark.createDataFrame([(1, "the hidden answer is nine"), (2, "something else")], "doc_id long, text string")
    bench = spark.createDataFrame([(None, "Hidden answer"), ("b1", "is nine")], "item_id string, text string")
    rows = decontaminate.judged(decontaminate.find_benchmark_text(docs, bench)).orderBy("doc_id").collect()
    assert [(r["n_hit"], r["items"], r["n_items"], r["contaminated"]) for r in rows] == [(4, "b1", 1, True), (0, "", 0, False)]


def test_removed_repeats_equal_brute_force(spark, folder):
    rows = [(i, t) for i, t, _ in texts_of(spark, folder, 150)] + [(9001, "ab" * 200), (9002, "x" + "ab" * 90), (9003, "é" * 60), (9004, "é" * 30), (9005, "short")]
    first = {}
    for doc, text in rows:
        data = text.encode()
        for at in range(len(data) - 49):
            first[data[at:at + 50]] = min(first.get(data[at:at + 50], doc), doc)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r for r in repeats.remove_repeats(docs).collect()}
    for doc, text in rows:
        data, gone = text.encode(), np.zeros(len(text.encode()), bool)
        for at in range(len(data) - 49):
            if first[data[at:at + 50]] < doc:
                gone[at:at + 50] = True
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) > 0).sum())
        assert (got[doc]["n_removed"], got[doc]["n_spans"], got[doc]["kept_sha256"]) == (int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())


def test_maximal_repeats_name_all_occurrences():
    texts = [b"__banana_split__", b"..banana_split..", b"xxbananaxx"]
    owner, offset, common, before = repeats.suffix_array(texts, 6)
    groups = {texts[owner[a]][offset[a]:offset[a] + size]: sorted(owner[a:b + 1].tolist()) for size, a, b in repeats.maximal_repeats(common, before, 6)}
    assert groups == {b"banana_split": [0, 1], b"banana": [0, 1, 2]}


def test_quality_counts_equal_brute_force(spark, folder):
    for _, text, _ in texts_of(spark, folder, 300):
        words = WORDS.findall(text)
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        covered = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        lines, seen = 0, set()
        for line in text.split("\n"):
            if WORDS.search(line):
                lines += line in seen
                seen.add(line)
        assert quality_rules.text_counts(text)[:5] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), lines, len(covered))


def test_cutoffs_hold_their_promise():
    exact = sum(math.comb(400, i) * 0.03 ** i * 0.97 ** (400 - i) for i in range(5))
    assert quality_rules.tail(4, 400, 0.03) == pytest.approx(exact)
    good = {0: 5000, 10: 5, 50: 400}
    cutoff = quality_rules.certified_cutoff(good, 0.01, 0.01)
    assert cutoff == 51 and quality_rules.certified_cutoff({0: 50}, 0.01, 0.01) is None


def test_boilerplate_goes_and_copies_stay(spark):
    shared, rare = "All rights reserved by the made-up press.", "This line stands on only a few of the sites."
    page = "\n".join(f"A copied page with line number {i} of its text." for i in range(5))
    rows = [(i, f"Own text number {i} about something else entirely, of some length indeed.\n{shared}\n" + (rare if i < 9 else "Own end."), f"s{i}") for i in range(12)]
    rows += [(100 + i, page, f"s{i}") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r["doc_id"]: r["text"] for r in line_dedup.remove_shared_lines(docs).collect()}
    assert got == {i: text.replace(shared + "\n", "") for i, text, _ in rows}


def test_short_pages_lose_a_long_shared_header(spark):
    header = "Welcome to the made-up press of the north.\nAll rights reserved by the made-up press."
    docs = spark.createDataFrame([(i, f"{header}\n\nOwn {i}.", f"s{i}") for i in range(12)], "doc_id long, text string, source string")
    assert {r["doc_id"]: r["text"] for r in line_dedup.remove_shared_lines(docs).collect()} == {i: f"\nOwn {i}." for i in range(12)}


def test_short_shared_lines_go_unless_they_are_ordinary(spark):
    rows = [(i, f"Own text {i} says yes and yes, home and home.\nYes.\nMore of text {i}.\nImprint\nThe end of {i}.\nHome\n \nYes.", f"s{i}") for i in range(12)]
    rows += [(100 + i, "home yes " * 20 + str(i), "s0") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r["doc_id"]: r["text"] for r in line_dedup.remove_shared_lines(docs).collect()}
    assert got == {i: f"Own text {i} says yes and yes, home and home.\nYes.\nMore of text {i}.\nThe end of {i}.\n " if i < 100 else text for i, text, _ in rows}


def test_shared_lines_without_words_go(spark):
    docs = spark.createDataFrame([(i, f"Own text {i} of some length.\n* * *\nAnd its end {i}.\n---\nLast {i}", f"s{i}") for i in range(12)], "doc_id long, text string, source string")
    assert {r["text"] for r in line_dedup.remove_shared_lines(docs).collect()} == {f"Own text {i} of some length.\nAnd its end {i}.\nLast {i}" for i in range(12)}


def test_copied_pages_lose_only_real_boilerplate(spark):
    footer = "All rights reserved by the made-up press."
    page = "A made-up page that twelve sites copy.\nIts second line is longer than the first.\n" + footer
    rows = [(i, page, f"s{i}") for i in range(12)] + [(100 + i, f"Text {i} of a site of its own.\n{footer}", f"t{i}") for i in range(12)]
    got = {r["doc_id"]: r["text"] for r in line_dedup.remove_shared_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got == {i: text.removesuffix("\n" + footer) for i, text, _ in rows}


def test_signs_that_are_no_letters_have_no_language(spark):
    docs = spark.createDataFrame([(1, "the cat and the dog", "en"), (2, "½ ² ① Ⅷ", None), (3, "ª", None)], "doc_id long, text string, lang string")
    found = {r["doc_id"]: r["lang_pred"] for r in language.identify_languages(docs, language.fit_languages(docs)).collect()}
    assert found == {1: "en", 2: "und", 3: "en"}


def test_mix_meets_its_targets(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = mixing.mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        assert r["taken"] <= 2 * r["size"]
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    names = sorted(sizes)
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    goal, free = dict.fromkeys(names, 0.0), set(names)
    while free:  # hand out what is left by weight until no source is above its limit
        left = 1.5 * sum(sizes.values()) - sum(goal[s] for s in names if s not in free)
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if share[s] > 2 * sizes[s]}
        goal.update({s: 2 * sizes[s] for s in over} if over else share)
        free = free - over if over else set()
    for s in names:
        assert target[s] == pytest.approx(goal[s]) and abs(taken[s] - goal[s]) <= 0.01 * goal[s] + 10
    assert Counter((r["doc_id"], r["taken"]) for r in rows) == Counter((r[0], r[1]) for r in mixing.mix_sources(docs).select("doc_id", "taken").collect())


def test_small_source_meets_its_target_beside_a_large_one(spark):
    docs = (spark.range(40).selectExpr("id as doc_id", "repeat('w ', 1000000) as text", "'large' as source")
            .union(spark.createDataFrame([(100 + i, "w " * 50, "small") for i in range(10)] + [(200, "w " * 8, "tiny")], "doc_id long, text string, source string")))
    taken = mixing.mix_sources(docs, weights=(1.0, 1.0, 1.0)).groupBy("source_size").agg(F.sum("taken")).collect()
    assert {r[0]: r[1] for r in taken} == {40_000_000: 59_999_746, 500: 1000, 8: 16}


def test_every_stretch_of_the_mix_has_the_target_shares(spark):
    docs = spark.createDataFrame([(i, "w " * 1000, "abc"[i % 3]) for i in range(900)], "doc_id long, text string, source string")
    pieces = mixing.mix_pieces(docs, volume=0.9).where("slot is not null")
    for r in pieces.groupBy(F.floor(F.col("slot") / 600).alias("part")).pivot("place", [0, 1, 2]).sum("words").where("part < 10").collect():
        assert [r[1] / 38_400, r[2] / 12_800, r[3] / 25_600] == pytest.approx([1, 1, 1], abs=0.04)


def test_documents_of_a_source_are_taken_at_even_intervals(spark):
    docs = spark.createDataFrame([(i, "w " * 1000, "abc"[i % 3]) for i in range(900)], "doc_id long, text string, source string")
    slots = defaultdict(set)
    for r in mixing.mix_sources(docs, volume=0.9).collect():
        slots["abc"[r["doc_id"] % 3]].update(r["slots"])
    for source, share in (("a", 1 / 2), ("b", 1 / 6), ("c", 1 / 3)):
        held = Counter(slot // 100 for slot in slots[source])
        # Slots drawn at random would miss the share by ten and more in some stretch of a hundred.
        assert all(abs(held[part] - 100 * share) <= 3 for part in range(60))


def test_sample_keeps_small_strata_whole(spark):
    rows = spark.range(1060).selectExpr("id", "if(id < 60, 'rare', 'common') as label")
    got = Counter(r["label"] for r in bounded_sample(rows, "label", "id", 60).collect())
    assert got["rare"] == 60 and 50 <= got["common"] <= 60


def test_held_out_accuracy(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = language.document_languages_job(spark, folder).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    folder = os.path.join(os.path.dirname(folder), "sf0.1")  # the small tables hold too few labels to judge by
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    for job, label, least_found in ((attention_quality.quality_scores_job, "quality", 0.9), (toxicity.toxicity_scores_job, "toxic", 0.55)):
        judged = job(spark, folder).where("held_out").join(labels, "doc_id")
        share = {r[label]: r["share"] for r in judged.groupBy(label).agg(F.avg("predicted").alias("share")).collect()}
        assert share[1] >= least_found and share[0] <= 0.1, (label, share)
