"""Operators that judge or measure single texts, against plain Python."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from martlet.llm import language_id, language_model, license_scan, quality_rules, url_filter
from tests.llm.conftest import ODD

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def statistics(text):
    words = WORD.findall(text or "")
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_text_statistics_equal_a_plain_count(spark):
    draw = random.Random(3)
    texts = [t for _, t in ODD] + [
        "".join(draw.choice(["a ", "b ", "c\n", "#x ", "\u00e9  ", "\t"]) for _ in range(n)) for n in (3, 8, 60, 400)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string") \
        .select("text", quality_rules.text_statistics(F.col("text")).alias("s")).collect()
    assert [tuple(r.s)[:5] for r in rows] == [statistics(r.text) for r in rows]


def test_rules_learned_from_labels_reject_the_bad_texts(spark, odd):
    draw = random.Random(5)
    good = [(i, " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(80))) for i in range(200)]
    bad = [(i + 200, t.upper()) for i, t in good[:60]]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 200), 0) for i in range(260)] + [(None, 0, 0), (999, 0, 0)],
                                   "doc_id long, quality int, toxic int")
    rules = quality_rules.fit(docs, labels)
    kept = {r.doc_id for r in quality_rules.judge(docs, rules).where("kept").collect()}
    assert kept == set(range(200))
    assert quality_rules.keep_good(odd, rules).columns == odd.columns
    assert quality_rules.judge(odd, quality_rules.fit(odd, labels.limit(0))).count() == len(ODD)


def test_languages_of_unseen_texts(spark, sf_medium, odd):
    docs = spark.read.parquet(f"{sf_medium}/documents.parquet")
    unseen = language_id.held_out(F.col("doc_id"))
    model = language_id.fit(docs.where(~unseen))
    found = language_id.identify(docs.where(unseen), model)
    assert found.where(F.col("language.lang_pred") == F.col("lang")).count() >= 0.97 * found.count()
    got = {r.doc_id: r.language.lang_pred for r in language_id.identify(odd.where("doc_id < 5"), model).collect()}
    assert got == {1: "und", 2: "und", 3: "und", 4: "und"}
    assert language_id.decode(language_id.fit(docs.limit(0)), "some text")[0] == "und"


def test_license_phrases_equal_a_plain_search(spark):
    texts = ["Under the MIT license, under the mit-license. under the mit", "CC BY-NC cc by nc", None, "",
             "x " * 40 + "Apache License, Version 2.0", "the GNU General Public License, version 3", "apache license",
             "license version 2", "mit license under the"]
    rows = license_scan.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    for r in rows.collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[r.doc_id] or "").lower())
        places = [(i, t.label) for t in license_scan.NAMES for i in range(len(words))
                  if words[i:i + len(t.text.split())] == t.text.split()]
        starts = [i for i, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))
    assert rows.where("doc_id = 5").first().labels == "gpl-3"


def test_gpl_file_headers_are_named(spark):
    header = """/* This program is free software{} you can redistribute it and/or modify
     * it under the terms of the GNU {}General Public License as published by
     * the Free Software Foundation{} either version {} of the License, or
     * (at your option) any later version. */"""
    texts = [header.format(":", "", ",", 3), header.format(";", "", ";", 2), header.format(":", "Affero ", ",", 3)]
    rows = license_scan.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.labels, r.base_labels) for r in rows} == {0: ("gpl-3", ""), 1: ("gpl-2", ""), 2: ("agpl", "")}
    assert {r.doc_id: r.score for r in rows}[0] == 1


def test_url_rules_and_templates(spark):
    urls = ["http://a.com/x", "https://Example.COM/en/1", "https://www.example.com/en/1", "x://b.net/fr/1?q",
            "x://b.net", "no url", None, "http://c.org/a#b", "http://notexample.com/en/1"]
    urls += [f"http://d.net/es/{i}" for i in range(40)] + ["http://d.net/es"]
    got = {r.page_id: r for r in url_filter.judge_urls(
        spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()}
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(9)] == [
        ("a.com", "/x", "com/"), ("example.com", "/en/1", "example.com/en/"),
        ("www.example.com", "/en/1", "www.example.com/en/"), ("b.net", "/fr/1", "net/fr/"), ("b.net", "", None),
        ("", "", None), ("", "", None), ("c.org", "/a", None), ("notexample.com", "/en/1", "com/")]
    assert got[7].verdict == "allow" and got[len(urls) - 1].verdict == "block"


def test_labels_of_one_branch_do_not_block_another(spark):
    urls = [f"http://{host}/{part}/{i}" for host, part, n in (
        ("d.net", "es", 40), ("d.net", "en", 40), ("e.net", "fr", 40), ("f.org", "en", 5), ("a.com", "es", 9))
        for i in range(n)] + ["http://d.net", "http://d.net/"] + [f"http://e.net/{i}/x" for i in range(50)]
    rows = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"))
    assert {r.path[:4] for r in rows.where("verdict = 'block'").collect()} == {"/es/", "/fr/"}
    assert rows.where("rule is null").select("blocked_share").distinct().count() == 1


def test_branches_are_told_apart_at_any_depth(spark):
    urls = [f"http://g.org/a/b/c/d/{part}/{i}" for part in ("bad", "good") for i in range(40)]
    rows = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"),
                                 [url_filter.Rule("block", "g.org", "/a/b/c/d/bad/")])
    assert {r.page_id for r in rows.where("verdict = 'block'").collect()} == set(range(40))


def test_base_scores_equal_a_plain_sum_and_the_model_beats_them(spark, odd, sf_medium):
    tokens = lambda t: [w.lower() for w in WORD.findall(t or "")] + [None]
    counts = Counter(x for _, t in ODD for x in tokens(t))
    whole = sum(counts.values()) + len(counts) + 1
    got = sorted(r.base_score for r in language_model.score_documents(odd, odd).collect())
    want = sorted(sum(math.log10((counts[x] + 1) / whole) for x in tokens(t)) for _, t in ODD)
    assert all(math.isclose(a, b, abs_tol=1e-6) for a, b in zip(got, want, strict=True))
    unseen = language_model.scores_job(spark, sf_medium).where("held_out")
    base, model = unseen.agg(F.sum("base_score"), F.sum("score")).first()
    assert base < model < 0
    assert all(zlib.crc32(str(r.doc_id).encode()) % 7 == 2 for r in unseen.collect())


def test_pairs_of_rare_words_are_learned(spark):
    often = " ".join(f"w{i} w{i}" for i in range(5000))
    docs = spark.createDataFrame([(1, often), (2, "left right"), (3, "right left"), (4, "up down")],
                                 "doc_id long, text string")
    got = {r.doc_id: r.score for r in language_model.score_documents(docs, docs.where("doc_id <> 3")).collect()}
    assert got[2] > got[3] + 1 and math.isclose(got[2], got[4], abs_tol=0.01)


def test_the_filter_grows_with_its_entries():
    hashes = np.random.default_rng(1).integers(0, 1 << 63, 800_000, dtype=np.uint64)
    held, other = hashes[:400_000], hashes[400_000:]
    bits = language_model.build_filter(held, np.full(len(held), 1))
    assert (language_model.read_levels(bits, held) >= 1).all()
    assert (language_model.read_levels(bits, other) > 0).mean() < 0.004
