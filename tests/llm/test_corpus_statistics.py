"""Repeated strings, source divergences and whitening, against plain versions of each."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from martlet.llm import repeats, source_audit, whitening


def plain_repeats(docs, length=repeats.LENGTH):
    """What is left of each text, by looking at every string in order."""
    seen, left = set(), {}
    for doc_id, text in docs:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            string = data[at:at + length]
            if string in seen:
                gone[at:at + length] = b"\1" * length
            seen.add(string)
        spans = len(re.findall(b"\1+", gone))
        left[doc_id] = (len(data), sum(gone), spans, bytes(x for x, cut in zip(data, gone) if not cut))
    return left


@pytest.fixture(scope="module")
def near_copies():
    """Made-up texts: copies with replaced words, passages in new surroundings, long runs of one letter."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefghé", k=draw.randint(2, 7))) for _ in range(300)]
    passages = [draw.choices(words, k=draw.randint(5, 120)) for _ in range(25)]
    docs = []
    for i in range(120):
        text = draw.choice(passages) + draw.choices(words, k=draw.randint(0, 9)) + draw.choice(passages)
        for _ in range(draw.randint(0, 4)):
            text[draw.randrange(len(text))] = draw.choice(words)
        docs.append((i, " ".join(text)))
    return docs + [(1000, None), (1001, ""), (1002, "z" * 500), (1003, "ab" * 300), (1004, "z" * 99), (1005, "z" * 100)]


@pytest.mark.parametrize("limits", [{}, {"CROWDED": 3}, {"MERGED": 2000}])
def test_bytes_of_repeated_strings_go(spark, near_copies, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(repeats, name, value)
    docs = spark.createDataFrame(near_copies, "doc_id long, text string").repartition(3)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
             for r in repeats.without_repeats(docs).collect()}
    assert found == plain_repeats(near_copies)


def test_stretches_cover_each_string_once_however_texts_are_cut(monkeypatch):
    data = np.random.default_rng(1).integers(97, 100, 9000, dtype=np.uint8)
    bounds = np.array([0, 50, 50, 4000, 4099, 9000])
    whole = list(repeats.stretches(data, bounds))
    monkeypatch.setattr(repeats, "BLOCK", 1000)
    for parts in (whole, list(repeats.stretches(data, bounds))):
        starts = [(r, s + k) for _, _, row, start, n in parts for r, s, m in zip(row, start, n) for k in range(m)]
        assert sorted(starts) == [(r, s) for r in range(5) for s in range(bounds[r + 1] - bounds[r] - 99)]


def test_merged_transforms_put_equal_strings_in_one_block():
    strings = [b"x" * 20 + bytes(range(97, 122)) * 5, b"yy" + bytes(range(97, 122)) * 5, b"ab" * 70]
    shards, ranks = zip(*(repeats.transform(np.frombuffer(s, np.uint8), np.array([0, len(s)]), np.array([0]))
                          for s in strings))
    block, _ = repeats.interleave(list(shards))
    rows = [base + rank for base, rank in zip(np.cumsum([0, *map(len, shards)]), ranks)]
    same = {(i, a, j, b) for i in range(3) for j in range(3) for a in range(len(strings[i]) - 99)
            for b in range(len(strings[j]) - 99) if block[rows[i][a]] == block[rows[j][b]]}
    assert same == {(i, a, j, b) for i in range(3) for j in range(3) for a in range(len(strings[i]) - 99)
                    for b in range(len(strings[j]) - 99) if strings[i][a:a + 100] == strings[j][b:b + 100]}


def test_odd_documents_keep_what_is_new(spark, odd):
    left = sorted((r.doc_id or 0, r.n_removed, len(r.kept)) for r in repeats.without_repeats(odd).collect())
    assert len(left) == 10 and sum(n for _, n, _ in left) == 8996 and left[-1] == (7, 8996, 4)
    assert repeats.without_repeats(odd.limit(0)).count() == 0


def plain_divergences(docs, least, top):
    counts, found_in, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in ((t or "", g or "", s or "") for t, g, s in docs):
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        counts[lang, source].update(terms)
        found_in[lang].update(set(terms))
        sources[lang].add(source)
    rows = set()
    for lang, names in sources.items():
        kept = [t for t, n in found_in[lang].items() if n >= least]
        share = lambda n, total: 1 + 10**9 * (n + 2) // (total + 2 * len(kept))
        total = {s: sum(counts[lang, s][t] for t in kept) for s in names}
        p = {s: {t: share(counts[lang, s][t], total[s]) for t in kept} for s in names}
        q = {t: share(sum(counts[lang, s][t] for s in names), sum(total.values())) for t in kept}
        apart = lambda a, b: (a - b) ** 2 // (a + b)
        for s in names:
            pairs = [(-sum(apart(p[s][t], p[o][t]) for t in kept), o.encode()) for o in names - {s}]
            terms = [(-apart(p[s][t], q[t]), t.encode()) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                rows |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return rows


@pytest.mark.parametrize("limits", [{}, {"CELLS": 50}])
def test_sources_diverge_as_counted_one_by_one(spark, odd_dir, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(source_audit, name, value)
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    rows = [tuple(r) for r in docs.select("text", "lang", "source").collect()]
    found = source_audit.divergences(docs).select("lang", "source", "part", "item", "value", "rank")
    assert {tuple(r) for r in found.collect()} == plain_divergences(rows, 10, 10)


def test_sources_without_terms_are_compared(spark, odd):
    rows = source_audit.divergences(odd).collect()
    assert {(r.lang, r.source, r.part, r.item, r["value"]) for r in rows} == set()
    more = odd.selectExpr("text", "'en' as lang", "if(doc_id = 4, 'numbers', 'rest') as source")
    assert sorted((r.source, r.item, r["value"]) for r in source_audit.divergences(more).collect()) == \
        [("numbers", "rest", 0), ("rest", "numbers", 0)]
    assert source_audit.divergences(odd.limit(0)).count() == 0


def test_long_texts_are_cut_between_terms(monkeypatch):
    import pyarrow as pa
    monkeypatch.setattr(source_audit, "BLOCK", 7)
    found = source_audit._terms(pa.array(["One twoé three-one ONE", "", "one", "x" * 50])).to_pylist()
    assert {(r["row"], r["term"], r["count"]) for r in found} == \
        {(0, "one", 3), (0, "twoé", 1), (0, "three", 1), (2, "one", 1), (3, "x" * 50, 1)}


def test_large_batches_are_counted_a_slice_at_a_time(monkeypatch):
    import pyarrow as pa
    monkeypatch.setattr(source_audit, "SLICE", 100)
    monkeypatch.setattr(source_audit, "HELD", 20)
    sizes, terms_of = [], source_audit._terms
    monkeypatch.setattr(source_audit, "_terms", lambda texts: sizes.append((len(texts), texts.nbytes)) or terms_of(texts))
    texts = [f"common {'abcdefgh'[i % 8]} {'xyz'[i % 3]} common" for i in range(500)] + ["long " * 90, "", None]
    batch = pa.record_batch({"lang": ["en"] * 503, "source": [f"s{i % 2}" for i in range(503)], "text": texts})
    counts, docs = Counter(), Counter()
    for part in source_audit._count(iter([batch, batch.slice(0, 0), batch.slice(400)])):
        for r in part.to_pylist():
            counts[r["source"], r["term"]] += r["count"]
            docs[r["source"], r["term"]] += r["docs"]
    rows = list(zip([f"s{i % 2}" for i in range(503)], texts))
    rows += rows[400:]
    assert counts == Counter((s, t) for s, text in rows for t in (text or "").split())
    assert docs == Counter((s, t) for s, text in rows for t in set((text or "").split()))
    assert max(n for n, _ in sizes) <= 7


def test_shares_stay_exact_for_large_counts():
    count, total = 9_000_000_000_000, 9_100_000_000_001
    assert source_audit.shares(np.array([count]), np.array([total]), np.array([5]))[0] == \
        1 + 10**9 * (count + 2) // (total + 10)


def test_whitened_vectors_equal_a_direct_decomposition(spark):
    draw = np.random.default_rng(5)
    vectors = (draw.normal(size=(300, 8)) * 3.0 ** -np.arange(8)) @ draw.normal(size=(8, 8))
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)] + [(900 + i, vectors[0].tolist(), 0) for i in range(50)]
    bad = [(1000, None, 0), (1001, [], 0), (1002, [1.0] * 7 + [None], 0), (1003, [float("nan")] * 8, 0), (1004, [1.0], 0)]
    found = whitening.whiten(spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>, n int")).toPandas()
    x = np.floor(256 * np.array([v for _, v, _ in rows])).astype(int)
    distinct = np.unique(x, axis=0)
    n, total = len(distinct), distinct.sum(axis=0)
    away = distinct - total / n
    variance, axes = np.linalg.eigh(away.T @ away / n)
    white = found.pivot_table(index="vec_id", columns="component", values="whitened").to_numpy()
    expected = (x - total / n) @ axes[:, ::-1][:, :4] / np.sqrt(variance[::-1][:4])
    assert len(found) == 4 * len(rows) and set(found.n) == {300}
    assert np.abs(white * np.sign((white * expected).sum(axis=0)) - expected).max() < 1e-9
    assert np.allclose(found.explained[:4], variance[::-1][:4] / variance.sum()) and found.identity_error.max() < 1e-9
    assert found[found.component == 1].sort_values("vec_id").deviation.tolist() == ((n * x - total) ** 2).sum(axis=1).tolist()


def test_directions_without_variance_have_no_coordinate(spark):
    rows = [(i, [1.0, float(i), 2.0 * i]) for i in range(5)]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.component for r in found if r.whitened is None} == {2, 3} and len(found) == 15
    same = whitening.whiten(spark.createDataFrame(rows[:1], "vec_id long, embedding array<double>")).collect()
    assert [r.whitened for r in same] == [None] * 3
    assert whitening.whiten(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0
