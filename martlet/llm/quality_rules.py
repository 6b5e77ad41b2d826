"""Quality filtering by learned decision lists.

Every text gets a few statistics.  From labelled documents, sequential covering
learns rules for the bad ones: a rule grows one threshold at a time, taking the
condition that gains most (FOIL gain), is pruned back on labelled rows it has
not seen, and is kept while it rejects almost only bad documents; the documents
it covers are set aside and the next rule begins.  The result is an ordered list
of readable threshold conjunctions, applied as one conditional expression.

All statistics, counts and verdicts are built-in column functions.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.columns import BLANKS, WORD, let, once
from martlet.session import checkpoint_root
from martlet.sources.tables import read_table

#: What rules may test.
FEATURES = ("n_words", "word_length", "symbol_share", "dup_line_share", "repeat_share",
            "capital_share")


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def holds(self) -> Column:
        value = F.col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def text_statistics(text: Column) -> Column:
    """Counts over a whole text; a null text has no words.

    ``n_repeat_words`` counts the words inside three-word windows that occur at
    least twice, first occurrence included.  ``n_dup_lines`` counts lines with a
    word that equal an earlier line.
    """
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(WORD))

    def without(pattern: str) -> Column:
        return F.length(whole) - F.length(F.regexp_replace(whole, pattern, ""))

    def counted(words: Column) -> Column:
        return let(lines, lambda kept: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            without(r"[#*$%&|<>]+").cast("long").alias("n_symbols"),
            (F.size(kept) - F.size(F.array_distinct(kept))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
            F.size(kept).cast("long").alias("n_lines"),
            without("[A-Z]+").cast("long").alias("n_capitals")))

    return let(F.array_remove(F.split(whole, BLANKS), ""), counted)


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows found twice or more.

    Each window's hash, its low bits replaced by its place, is one long; sorted,
    windows that may be equal are neighbours.  Only those are compared by their
    whole hashes, and each repeat adds the words up to the next, at most three.
    """
    low = (1 << 28) - 1
    high = (1 << 63) - 1 - low  # without the sign, so that differences can't overflow

    def windows(w: Column) -> Column:
        return F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
                           lambda x, i: F.xxhash64(x, w[i + 1], w[i + 2]))

    def alike(s: Column) -> Column:
        return F.filter(s, lambda x, i: (x - F.get(s, i - 1) <= low) | (F.get(s, i + 1) - x <= low))

    def repeats(s: Column) -> Column:
        same = lambda x, at: F.get(s, at)["h"] == x["h"]
        return F.sort_array(F.transform(
            F.filter(s, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["at"]))

    def covered(at: Column) -> Column:
        return F.aggregate(F.transform(at, lambda x, i: F.least(
            F.lit(3), F.coalesce(F.get(at, i + 1) - x, F.lit(3)))), F.lit(0), lambda a, b: a + b)

    def count(w: Column) -> Column:
        packed = F.transform(w, lambda x, i: x.bitwiseAND(F.lit(high)).bitwiseOR(i))
        full = lambda candidates: F.sort_array(F.transform(candidates, lambda x: let(
            x.bitwiseAND(F.lit(low)).cast("int"), lambda i: F.struct(w[i].alias("h"), i.alias("at")))))
        return F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(let(
            F.sort_array(packed), lambda s: let(
                alike(s), lambda c: let(full(c), lambda f: let(repeats(f), covered)))))

    return let(windows(words), count)


def with_features(rows: DataFrame, stats: str = "stats") -> DataFrame:
    """Add the columns of ``FEATURES`` from a ``text_statistics`` column."""
    s = F.col(stats)
    share = lambda part, whole: s[part] / F.greatest(s[whole], F.lit(1))
    return rows.withColumns({
        "n_words": s["n_words"].cast("double"), "word_length": share("word_chars", "n_words"),
        "symbol_share": share("n_symbols", "word_chars"),
        "dup_line_share": share("n_dup_lines", "n_lines"),
        "repeat_share": share("n_repeat_words", "n_words"),
        "capital_share": share("n_capitals", "word_chars")})


def learn_rules(labelled: DataFrame, *, bad: str = "bad", fold: str = "fold", bins: int = 64,
                max_rules: int = 12, max_conditions: int = 4, min_precision: float = 0.9,
                min_covered: int = 5) -> list[Rule]:
    """Ordered rules for the rows where ``bad`` is true; no rules if there are none.

    ``labelled`` has the columns of ``FEATURES``, ``bad`` and ``fold`` (0 to 2:
    rules grow on folds 0 and 1 and are pruned on fold 2).  Candidate thresholds
    are the ``bins`` quantiles of each feature over the bad and over the good
    rows.  Each step is one aggregation into (feature, bin) counts, whose size
    depends on neither the rows nor the labels.
    """
    cuts = _thresholds(labelled, bad, bins)
    if not cuts:
        return []
    binned = labelled.select(bad, fold, *FEATURES, F.array(*(
        _bin(F.col(f), cuts[f]) for f in FEATURES)).alias("_bins"))
    checkpoint_root(labelled.sparkSession)
    left = binned.checkpoint()
    rules: list[Rule] = []
    failed: frozenset[str] = frozenset()  # features whose rules didn't hold on unseen rows
    while len(rules) < max_rules:
        grown = _grow(left.where(F.col(fold) != 2), bad, cuts, max_conditions, min_covered, failed)
        if not grown:
            break
        if rule := _prune(left.where(F.col(fold) == 2), bad, grown, min_precision):
            rules.append(rule)
            left = left.where(~_all(rule))
        else:  # begin with another feature
            failed |= {grown[0].feature}
    return rules


def _thresholds(rows: DataFrame, bad: str, bins: int) -> dict[str, list[float]]:
    at = [i / bins for i in range(1, bins)]
    found = rows.groupBy(bad).agg(*(F.percentile_approx(f, at, 10_000).alias(f) for f in FEATURES))
    both = found.collect()  # two rows of a few quantiles
    return {f: sorted({x for r in both for x in r[f]}) for f in FEATURES} if len(both) == 2 else {}


def _bin(value: Column, cuts: list[float]) -> Column:
    """How many of ``cuts`` lie below ``value``."""
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < value))


def _all(rule: Rule) -> Column:
    out = F.lit(True)
    for condition in rule:
        out = out & condition.holds()
    return out


def _grow(rows: DataFrame, bad: str, cuts: dict[str, list[float]], most: int, least: int,
          failed: frozenset[str]) -> Rule:
    """Add the best condition until none gains; the first one isn't on a ``failed`` feature."""
    rule: Rule = ()
    while len(rule) < most:
        counts = (rows.where(_all(rule)).select(bad, F.posexplode("_bins").alias("f", "bin"))
                  .groupBy("f", "bin").agg(F.sum(F.col(bad).cast("long")), F.count(F.lit(1))).collect())
        table: dict[int, dict[int, tuple[int, int]]] = {}
        for f, b, positive, n in counts:  # at most features x bins rows
            table.setdefault(f, {})[b] = (positive, n - positive)
        best = max((x for x in _gains(table, cuts, least) if rule or x[1][0] not in failed), default=None)
        if best is None or best[0] <= 0:
            break
        rule += (Condition(*best[1]),)
        if best[2] == 0:  # covers no good row any more
            break
    return rule


def _gains(table, cuts, least):
    """(FOIL gain, condition, good rows covered) of each possible condition."""
    for f, by_bin in table.items():
        positive, negative = (sum(x[i] for x in by_bin.values()) for i in (0, 1))
        if not positive or not negative:
            continue
        before = math.log2(positive / (positive + negative))
        p = n = 0
        for k, cut in enumerate(cuts[FEATURES[f]]):
            p, n = p + by_bin.get(k, (0, 0))[0], n + by_bin.get(k, (0, 0))[1]
            for above, (a, b) in ((False, (p, n)), (True, (positive - p, negative - n))):
                if a >= least and (a, b) != (positive, negative):
                    yield a * (math.log2(a / (a + b)) - before), (FEATURES[f], above, cut), b


def _prune(rows: DataFrame, bad: str, rule: Rule, min_precision: float) -> Rule:
    """The prefix of ``rule`` that is best on unseen rows, or () if none is precise enough."""
    if not rule:
        return ()
    counts = rows.agg(*(c for k in range(1, len(rule) + 1) for c in (
        F.count_if(_all(rule[:k]) & F.col(bad)), F.count_if(_all(rule[:k]) & ~F.col(bad))))).first()
    scored = [((p - n) / (p + n), k) for k, (p, n) in enumerate(zip(counts[::2], counts[1::2]), 1)
              if p and p >= min_precision * (p + n)]
    return rule[:max(scored, key=lambda x: (x[0], -x[1]))[1]] if scored else ()


def first_rule(rules: list[Rule]) -> Column:
    """The number, from 1, of the first rule that rejects a row; null if none does."""
    out = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        out = F.when(_all(rule), number).otherwise(out)
    return out


def base_failed(stats: Column) -> Column:
    """Fixed limits: under 50 words, or over half of the words repeated."""
    return (stats["n_words"] < 50) | (100 * stats["n_repeat_words"] > 50 * stats["n_words"])


def fit(docs: DataFrame, labels: DataFrame, *, max_labelled: int = 20_000) -> list[Rule]:
    """Learn rules from the documents that ``labels`` (doc_id, quality 0 or 1) covers.

    At most ``max_labelled`` labels are used, those of the lowest id hashes; their
    ids are so few that they reach the scan as a broadcast.  Labels that are null
    or whose document is missing count for nothing.
    """
    chosen = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select((F.col("quality") == 0).alias("bad"),
                    F.pmod(F.xxhash64(F.col("doc_id"), F.lit("fold")), F.lit(3)).alias("fold"),
                    text_statistics(F.col("text")).alias("stats")))
    checkpoint_root(docs.sparkSession)
    return learn_rules(with_features(rows.checkpoint()))


def judge(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per document: its counts, the fixed limits and the rules' verdict.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, rule``.  Documents without words fail the
    fixed limits.  Other columns of ``docs`` aren't read.
    """
    rows = with_features(docs.select("doc_id", text_statistics(F.col("text")).alias("stats")))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    judged = rows.select("doc_id", "stats", base_failed(F.col("stats")).alias("base_failed"),
                         first_rule(rules).alias("rule"))
    return judged.select("doc_id", *(F.col("stats")[c].alias(c) for c in counts), "base_failed",
                         (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"), "rule")


def keep_good(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """The documents that no learned rule rejects, with their own columns."""
    rows = with_features(docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"),
                                     once(text_statistics(F.col("text"))).alias("stats")))
    return rows.where(first_rule(rules).isNull()).select("doc.*")


def quality_verdicts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdicts on all documents by rules learned from the quality labels."""
    docs = read_table(spark, base_dir, "documents")
    return judge(docs, fit(docs, read_table(spark, base_dir, "labels")))
