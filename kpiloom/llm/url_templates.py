"""URL filter that learns path templates of each host.

Rules given by hand decide first. The urls that they decide are also the labels for
the rest: paths of each host form a tree, whose segments become templates. Sibling branches
whose labels do not differ significantly merge into ``*``, with the segments that vary (ids,
slugs) and have no labels. A branch that alone has labels says nothing about its siblings and
stays literal, however rare it is. A template whose labelled urls are mostly
blocked blocks its other urls as well.

NULL urls and urls without ``://`` have an empty host and path; no rule fits them and
the empty template allows them. Repeated urls count as often as they occur.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.llm.text import ascii_lower, packed, table

ALLOW, BLOCK = "allow", "block"
#: Path segments that templates tell apart; what lies deeper is one more wildcard.
DEPTH = 3
#: A segment without labels stays literal with this many urls.
LITERAL_URLS = 5
#: Sibling branches merge unless their block rates differ by so many standard errors.
MERGE_Z = 1.96
#: Smoothing: so many pseudo-labels at this block rate join those of every template.
PRIOR_WEIGHT, PRIOR_RATE = 4.0, 0.1
BLOCK_PURITY = 0.5


@dataclass(frozen=True)
class UrlRule:
    """``target`` is a host, which stands for its subdomains too, and the start of a path."""

    verdict: str
    target: str

    def fits(self, host: Column, path: Column) -> Column:
        domain, _, start = self.target.partition("/")
        return ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)


DEFAULT_RULES = (UrlRule(BLOCK, "net/"), UrlRule(ALLOW, "example.net/en/"), UrlRule(BLOCK, "example.com/de/"), UrlRule(ALLOW, "org/fr/"))


def url_part(url: Column, group: int) -> Column:
    """Part 1: the host in lower case; part 2: the path, without query and fragment."""
    part = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", group)
    return ascii_lower(part) if group == 1 else part


def first_rule(rules: tuple[UrlRule, ...], host: Column, path: Column) -> Column:
    """Target and verdict of the longest rule that fits, else NULL."""
    ranked = sorted(rules, key=lambda r: (-len(r.target), r.target))
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in reversed(ranked):
        chosen = F.when(r.fits(host, path), F.struct(F.lit(r.target).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def templates(urls: DataFrame) -> DataFrame:
    """Adds ``template`` to ``host``, ``path`` and ``label`` (1 blocked, 0 allowed, NULL unknown).

    Level by level, from the host down.
    """
    segments = F.split(F.regexp_replace("path", "^/|/$", ""), "/")
    tree = urls.withColumn("_segments", segments).withColumn("template", F.col("host"))
    for level in range(DEPTH):
        tree = tree.withColumn("_segment", F.get("_segments", F.lit(level)))
        counts = tree.groupBy("template", "_segment").agg(
            F.count("*").alias("n"), F.count("label").alias("known"), F.coalesce(F.sum("label"), F.lit(0)).alias("blocked")
        )
        branches = counts.groupBy("template").agg(F.sum("known").alias("all_known"), F.sum("blocked").alias("all_blocked"))
        rest_known = F.col("all_known") - F.col("known")
        rate = F.try_divide("all_blocked", "all_known")
        gap = F.try_divide("blocked", "known") - F.try_divide(F.col("all_blocked") - F.col("blocked"), rest_known)
        error = F.sqrt(rate * (1 - rate) * (F.try_divide(F.lit(1), "known") + F.try_divide(F.lit(1), rest_known)))
        # A branch with labels beside branches without any cannot be shown to be like them.
        one_sided = (F.col("all_known") > 0) & ((F.col("known") == 0) | (rest_known == 0))
        differs = one_sided | F.coalesce(F.abs(gap) > MERGE_Z * error, F.lit(False))
        literal = (
            counts.filter(F.col("_segment").isNotNull() & ((F.col("known") > 0) | (F.col("n") >= LITERAL_URLS)))
            .join(branches, "template")
            .filter(differs)
            .select("template", "_segment", F.col("_segment").alias("_literal"))
        )
        step = F.when(F.col("_segment").isNull(), "").otherwise(F.concat(F.lit("/"), F.coalesce("_literal", F.lit("*"))))
        tree = tree.join(literal, ["template", "_segment"], "left").withColumn("template", F.concat("template", step)).drop("_literal", "_segment")
    deeper = F.when(F.size("_segments") > DEPTH, "/**").otherwise("")
    return tree.withColumn("template", F.concat("template", deeper)).drop("_segments")


def judge_urls(pages: DataFrame, url: str = "url", rules: tuple[UrlRule, ...] = DEFAULT_RULES) -> DataFrame:
    """``_row`` (the page), host, path, template, the rule that fits and the verdict."""
    parts = pages.select(packed(pages), url_part(pages[url], 1).alias("host"), url_part(pages[url], 2).alias("path"))
    ruled = parts.withColumn("_rule", first_rule(rules, F.col("host"), F.col("path")))
    tree = templates(ruled.withColumn("label", (F.col("_rule.verdict") == BLOCK).cast("int")))
    purity = tree.groupBy("template").agg(
        ((F.coalesce(F.sum("label"), F.lit(0)) + PRIOR_WEIGHT * PRIOR_RATE) / (F.count("label") + PRIOR_WEIGHT)).alias("_purity")
    )
    rejected = purity.filter(F.col("_purity") >= BLOCK_PURITY)
    learned = F.when(F.col("_purity").isNull(), ALLOW).otherwise(BLOCK)
    return tree.join(rejected, "template", "left").select(
        "_row", "host", "path", "template", F.col("_rule.rule").alias("rule"), F.coalesce("_rule.verdict", learned).alias("verdict")
    )


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the url of every page."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages).select(F.col("_row.page_id").alias("page_id"), "host", "path", "rule", "verdict", "template")
