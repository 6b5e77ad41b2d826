"""Judging URLs by explicit rules and a learned tree of path templates.

Rules name a host and a path prefix.  URLs that a rule judges also serve as
labels: per host, their paths form a tree of segments.  A segment that varies
(many different values, few pages each) becomes a wildcard, so pages of one kind
share a template.  The share of blocked pages is smoothed from each template
towards its parent's, and a branch whose labels don't differ clearly from its
parent's is merged into it.  URLs without a rule get the verdict of their
template.  Labels say nothing about other branches of a host: a branch without any
has the share of all hosts together, and is allowed.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.columns import once
from martlet.session import checkpoint_root
from martlet.sources.tables import read_table


class Rule(NamedTuple):
    """A host with all its subdomains, and what their paths begin with."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda n: F.coalesce(F.regexp_extract(url, pattern, n), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def longest_rule(rules: Sequence[Rule]) -> Column:
    """(rule, verdict) of the longest rule that fits ``host`` and ``path``; null if none does."""
    out = F.lit(None)
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == r.host) | F.col("host").endswith(f".{r.host}")) & F.col("path").startswith(r.path)
        out = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) \
            .otherwise(out)
    return out


def learn_templates(urls: DataFrame, *, depth: int = 3, max_children: int = 20, min_pages: float = 3.0,
                    smoothing: float = 4.0, min_difference: float = 2.0) -> DataFrame:
    """``host``, ``path``, template (``node``), smoothed share of blocked pages and whether the
    template's own branch has labels (``known``), one row per distinct host and path.

    ``urls`` has ``host``, ``path`` and ``blocked`` (null: not labelled).  Templates go
    ``depth`` segments deep, and on while pages with and without labels share one.  Below a
    node, a segment is a wildcard if the node has over ``max_children`` children or
    under ``min_pages`` pages for each, unless the segment alone has ``min_pages`` pages
    and one in ``max_children`` of the node's.  A page belongs to the branch its path ends in; an
    empty path is the root page's, like ``/``.  Hosts are smoothed towards the share of all
    labels, which branches without labels keep.  A child is merged into its parent unless its
    share lies ``min_difference`` standard errors from the parent's.
    """
    checkpoint_root(urls.sparkSession)
    segments = F.split(F.when(F.col("path") == "", "/").otherwise(F.col("path")), "/")
    tree = (urls.groupBy("host", "path").agg(
        F.count(F.lit(1)).alias("pages"), F.count("blocked").alias("labelled"),
        F.coalesce(F.sum(F.col("blocked").cast("long")), F.lit(0)).alias("bad"))
        .withColumns({"node": F.col("host"), "known": F.lit(False)}).checkpoint())
    overall = F.lit(tree.agg(F.sum("bad") / F.nullif(F.sum("labelled"), F.lit(0))).first()[0]).cast("double")
    overall = F.coalesce(overall, F.lit(0.5))
    tree = tree.withColumn("share", overall)
    level, undecided = 0, True
    while level <= depth or undecided:
        segment = F.get(segments, F.lit(level))
        if level:
            children = tree.groupBy("node", segment.alias("segment")).agg(F.sum("pages").alias("own"))
            nodes = children.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.sum("own").alias("all"))
            varies = (F.col("n") > max_children) | (F.col("all") < min_pages * F.col("n"))
            small = (F.col("own") < min_pages) | (F.col("own") * max_children < F.col("all"))
            rare = children.join(nodes, "node").where(varies & small & F.col("segment").isNotNull()) \
                .select("node", "segment", F.lit("*").alias("wildcard"))
            tree = (tree.withColumn("segment", segment).join(rare, ["node", "segment"], "left")
                    .withColumn("node", F.concat_ws("/", "node", F.coalesce("wildcard", "segment")))
                    .drop("segment", "wildcard"))
        counts = tree.groupBy("node").agg(F.sum("labelled").alias("n"), F.sum("bad").alias("k"))
        smoothed = (F.col("k") + smoothing * F.col("share")) / (F.col("n") + smoothing)
        error = F.sqrt(smoothed * (1 - smoothed) / (F.col("n") + smoothing))
        differs = (F.abs(smoothed - F.col("share")) > min_difference * error) | F.lit(level == 0)
        share = F.when(F.col("n") == 0, overall).when(differs, smoothed).otherwise(F.col("share"))
        ended = segment.isNull()
        tree = (tree.join(counts, "node").withColumns({
            "share": F.when(ended, F.col("share")).otherwise(share),
            "known": F.when(ended, F.col("known")).otherwise(F.col("n") > 0)}).drop("n", "k").checkpoint())
        level += 1
        if level > depth:
            open_pages = F.col("labelled") < F.col("pages")
            undecided = not tree.groupBy("node").agg(
                F.sum("labelled").alias("n"), F.max(F.when(open_pages, F.size(segments))).alias("longest")) \
                .where((F.col("n") > 0) & (F.col("longest") > level)).isEmpty()
    return tree.select("host", "path", "node", "share", "known")


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, *, max_share: float = 0.7) -> DataFrame:
    """``page_id, host, path, rule, verdict, template, blocked_share`` of every page.

    The longest rule that fits decides; elsewhere, a template is blocked if its branch
    has labels and its smoothed share of blocked pages exceeds ``max_share``.  A URL that is null or
    has no ``://`` has an empty host and path.  Other columns aren't read.
    """
    host, path = url_parts(F.col("url"))
    parsed = pages.select("page_id", once(F.struct(host.alias("host"), path.alias("path"))).alias("u")) \
        .select("page_id", "u.host", "u.path").withColumn("found", longest_rule(rules))
    templates = learn_templates(parsed.select("host", "path", (F.col("found.verdict") == "block").alias("blocked")))
    learned = F.when(F.col("known") & (F.col("share") > max_share), "block").otherwise("allow")
    return parsed.join(templates, ["host", "path"]).select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", learned).alias("verdict"),
        F.col("node").alias("template"), F.col("share").alias("blocked_share"))


def url_verdicts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdicts on the URLs of all pages."""
    return judge_urls(read_table(spark, base_dir, "pages").select("page_id", "url"))
