"""Finding licence notices with a positional index of rare words.

Every template is indexed by its words and their places.  Document frequencies
over the whole corpus tell which of a template's words are rarest; only where a
text holds the rarest word of a template's key phrase, and the second rarest at
the right distance from it, is the whole phrase compared.  The other words of the
template at their relative places give the match's coverage.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.words import Words, byte_codes, column_words
from martlet.sources.tables import read_table


class Template(NamedTuple):
    label: str
    text: str  # lower-case words
    phrase: str  # part of ``text`` that must stand in a file


#: Short phrases that name a licence by themselves.
NAMES = (
    Template("mit", "under the mit license", "under the mit license"),
    Template("apache-2", "apache license version 2", "apache license version 2"),
    Template("cc-by-nc", "cc by nc", "cc by nc"),
)
#: Customary notices of further licences, and of the same ones in other words.
NOTICES = (
    Template("gpl-3", "licensed under the gnu general public license version 3",
             "gnu general public license version 3"),
    Template("gpl-2", "licensed under the gnu general public license version 2",
             "gnu general public license version 2"),
    Template("gpl-3", "this program is free software you can redistribute it and or modify it under the terms of "
             "the gnu general public license as published by the free software foundation either "
             "version 3 of the license or at your option any later version",
             "gnu general public license as published by the free software foundation either "
             "version 3 of the license"),
    Template("gpl-2", "this program is free software you can redistribute it and or modify it under the terms of "
             "the gnu general public license as published by the free software foundation either "
             "version 2 of the license or at your option any later version",
             "gnu general public license as published by the free software foundation either "
             "version 2 of the license"),
    Template("lgpl", "licensed under the gnu lesser general public license",
             "gnu lesser general public license"),
    Template("agpl", "licensed under the gnu affero general public license",
             "gnu affero general public license"),
    Template("mpl-2", "subject to the terms of the mozilla public license v 2 0",
             "the mozilla public license v 2 0"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of "
             "this software and associated documentation files",
             "hereby granted free of charge to any person obtaining a copy"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose",
             "use copy modify and or distribute this software for any purpose"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification "
             "are permitted", "redistribution and use in source and binary forms"),
    Template("unlicense", "this is free and unencumbered software released into the public domain",
             "free and unencumbered software"),
    Template("cc-by-sa", "creative commons attribution sharealike", "creative commons attribution sharealike"),
)
_CODES = byte_codes(bytes(b for b in range(128) if not chr(b).isalnum()))


class Posting(NamedTuple):
    label: str
    base: bool
    words: np.ndarray  # hashes of the template
    first: int  # the phrase's place in it
    length: int
    rare: tuple[int, int]  # places of its two rarest words in the phrase


def _hashes(text: str) -> np.ndarray:
    return next(column_words(pa.array([text]), _CODES)).hashes


def vocabulary() -> np.ndarray:
    return np.unique(np.concatenate([_hashes(t.text) for t in NAMES + NOTICES]))


def document_frequencies(docs: DataFrame) -> dict[int, int]:
    """In how many documents each template word occurs (by its hash), over all of ``docs``."""
    words = vocabulary()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(len(words), np.int64)
        for batch in batches:
            for w in column_words(batch.column(0), _CODES):
                at = np.minimum(np.searchsorted(words, w.hashes), len(words) - 1)
                hit = words[at] == w.hashes
                n += np.bincount(np.unique(w.row[hit] * len(words) + at[hit]) % len(words), minlength=len(words))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(words))), pa.array(n)], ["word", "n"])

    found = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n"))
    counts = dict(found.collect())  # a row per template word
    return {int(w): counts.get(i, 0) for i, w in enumerate(words)}


def build_index(frequencies: dict[int, int]) -> list[Posting]:
    """Postings of all templates, led by the words with the highest inverse document frequency."""
    out = []
    for t in NAMES + NOTICES:
        words, phrase = _hashes(t.text), _hashes(t.phrase)
        first = next(i for i in range(len(words)) if (words[i:i + len(phrase)] == phrase).all())
        rare = sorted(range(len(phrase)), key=lambda i: (frequencies[int(phrase[i])], i))
        out.append(Posting(t.label, t in NAMES, words, first, len(phrase), (rare[0], rare[1])))
    return out


def _places(w: Words, order: np.ndarray, ranked: np.ndarray, posting: Posting) -> np.ndarray:
    """Where the posting's phrase begins in a slice of texts."""
    phrase = posting.words[posting.first:posting.first + posting.length]
    a, b = posting.rare
    lo, hi = np.searchsorted(ranked, phrase[a], "left"), np.searchsorted(ranked, phrase[a], "right")
    start = np.sort(order[lo:hi]) - a
    start = start[(start >= 0) & (start + posting.length <= len(w.hashes))]
    start = start[w.hashes[start + b] == phrase[b]]
    whole = (w.hashes[start[:, None] + np.arange(posting.length)] == phrase).all(axis=1)
    return start[whole & (w.row[start] == w.row[start + posting.length - 1])]


def _coverage(w: Words, start: np.ndarray, posting: Posting) -> np.ndarray:
    """The share of the template's words that stand at their places around each phrase."""
    at = start[:, None] - posting.first + np.arange(len(posting.words))
    inside = (at >= 0) & (at < len(w.hashes))
    at = np.where(inside, at, 0)
    return (inside & (w.hashes[at] == posting.words) & (w.row[at] == w.row[start][:, None])).mean(axis=1)


SCAN = ("doc_id long, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double")


def scan(docs: DataFrame) -> DataFrame:
    """The licences named in every document, over its whole text.

    Places are those where a phrase of ``NAMES`` stands; ``first_word`` and
    ``last_word`` are the smallest and largest, counted in words from 0.
    ``score`` is the best coverage of a template found, 0 without one.  A null or
    empty text has no words or labels.  Other columns of ``docs`` aren't read.
    """
    index = build_index(document_frequencies(docs))
    anchors = np.unique([p.words[p.first + p.rare[0]] for p in index])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in column_words(batch.column(1), _CODES):
                yield _scanned(batch.column(0).slice(w.first, w.rows), w)

    def _scanned(ids: pa.Array, w: Words) -> pa.RecordBatch:
        n_words = np.bincount(w.row, minlength=w.rows)
        begin = np.concatenate(([0], np.cumsum(n_words)))
        held = np.flatnonzero(anchors[np.minimum(np.searchsorted(anchors, w.hashes), len(anchors) - 1)] == w.hashes)
        order = held[np.argsort(w.hashes[held], kind="stable")]
        ranked = w.hashes[order]
        base: dict[int, list[int]] = {}
        labels: dict[int, tuple[set[str], set[str]]] = {}
        score = np.zeros(w.rows)
        for posting in index:
            start = _places(w, order, ranked, posting)
            if not len(start):
                continue
            np.maximum.at(score, w.row[start], _coverage(w, start, posting))
            for row, at in zip(w.row[start].tolist(), (start - begin[w.row[start]]).tolist()):
                own, every = labels.setdefault(row, (set(), set()))
                every.add(posting.label)
                if posting.base:
                    own.add(posting.label)
                    base.setdefault(row, []).append(at)
        rows = range(w.rows)
        joined = lambda k: [",".join(sorted(labels[r][k])) if r in labels else "" for r in rows]
        return pa.RecordBatch.from_arrays(
            [ids, pa.array(n_words), pa.array([len(base.get(r, ())) for r in rows], pa.int64()),
             pa.array([min(base[r]) if r in base else None for r in rows], pa.int64()),
             pa.array([max(base[r]) if r in base else None for r in rows], pa.int64()),
             pa.array(joined(0)), pa.array(joined(1)), pa.array(score)],
            [c.split()[0] for c in SCAN.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, SCAN)


def license_scan_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licence notices of all documents."""
    return scan(read_table(spark, base_dir, "documents"))
