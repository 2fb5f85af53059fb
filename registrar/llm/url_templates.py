"""Judging urls by host rules and by a tree of path templates learnt per host.

Every host's paths form a tree of segments. Where segments vary, those with few urls each,
such as numbers or titles, become a wildcard, so the tree stays small. Urls that a rule
decides serve as labels. Sibling branches whose share of blocked labels doesn't differ
from their parent's beyond chance are merged. A template is rejected when the smoothed
share of blocked labels passes one half; a template with few labels leans on the same
template over all hosts, and that on the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.llm.common import corpus_table, stored

#: A segment of several urls is kept if it has this many, or this share of those below its parent,
#: or if its parent's segments have so many on average that they hardly vary. Others are wildcards.
OWN_URLS, FIXED_SHARE, MEAN_URLS = 20, 0.05, 5
#: Labels that the wider template counts for.
PRIOR_LABELS = 10.0
#: Standard errors by which a branch must differ from its parent to stand alone.
DISTINCT = 2.0

RULES = (
    ("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"), ("com", "/de/", "block"),
)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path, both empty for a null url or one without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"(?s)^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), path


def with_rules(pages: DataFrame, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """``pages(host, path)`` with ``rule`` and ``ruled``: the longest rule that fits, or null.

    A rule fits its host and all subdomains where the path starts with the rule's. Rules are
    looked up once per host, by every suffix of its name."""
    table = pages.sparkSession.createDataFrame(
        [(h, p, h + p, v) for h, p, v in rules] or [("", "", "", "")], "suffix string, path string, rule string, verdict string"
    ).where("verdict <> ''")
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.concat_ws(".", F.slice(labels, i, F.size(labels))))
    hosts = pages.select("host").distinct().withColumn("suffix", F.explode(suffixes)).join(table, "suffix")
    hosts = hosts.groupBy("host").agg(F.collect_list(F.struct(F.length("rule").alias("n"), "rule", "path", "verdict")).alias("_rules"))
    best = F.array_max(F.filter("_rules", lambda r: F.startswith(F.col("path"), r["path"])))
    found = pages.join(stored(hosts, "host_rules"), "host", "left").withColumn("_best", best)
    return found.select(*pages.columns, F.col("_best.rule").alias("rule"), F.col("_best.verdict").alias("ruled"))


def with_templates(pages: DataFrame) -> DataFrame:
    """``pages(host, path)`` with the path's template, such as ``/en/*``, and its parent's.

    Each pass takes the next segment of the urls that have any left, or all segments that the
    urls of a branch share. What remains of a url that is alone in its branch holds wildcards
    only. So neither a long path nor copies of it cost more passes than a short one."""
    joined = lambda steps: F.concat_ws("", F.transform(steps, lambda s: F.concat(F.lit("/"), s)))
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    found = stored(pages.withColumns({"_rest": segments, "template": F.lit(""), "parent": F.lit("")}), "url_paths")
    whole, going = found.where("size(_rest) = 0"), found.where("size(_rest) > 0")
    while not going.isEmpty():
        here = going.withColumn("_segment", F.get("_rest", F.lit(0)))
        urls = here.groupBy("host", "template", "_segment").agg(F.count("*").alias("n"), F.min("_rest").alias("_low"), F.max("_rest").alias("_high"))
        below = urls.groupBy("host", "template").agg(F.sum("n").alias("urls"), F.count("*").alias("segments"))
        # What the first and the last in order have in common, all between them have too.
        apart = F.array_position(F.zip_with("_low", "_high", lambda a, b: a.eqNullSafe(b)), F.lit(False))
        shared = F.when(apart > 0, apart - 1).otherwise(F.least(F.size("_low"), F.size("_high"))).cast("int")
        enough = (F.col("n") >= OWN_URLS) | (F.col("n") >= FIXED_SHARE * F.col("urls")) | (F.col("urls") >= MEAN_URLS * F.col("segments"))
        steps = (
            F.when(F.col("urls") == 1, F.transform("_low", lambda s: F.lit("*")))
            .when(F.col("segments") == 1, F.slice("_low", F.lit(1), shared))
            .when(enough & (F.col("n") > 1), F.array("_segment")).otherwise(F.array(F.lit("*"))))
        taken = urls.join(below, ["host", "template"]).select("host", "template", "_segment", steps.alias("_steps"))
        n = F.size("_steps")
        parent = F.concat("template", joined(F.slice("_steps", F.lit(1), n - 1)))
        found = stored(here.join(taken, ["host", "template", "_segment"]).select(
            *pages.columns, F.slice("_rest", n + 1, F.size("_rest")).alias("_rest"),
            F.concat("template", joined(F.col("_steps"))).alias("template"), parent.alias("parent")), "url_paths")
        whole = whole.unionByName(found.where("size(_rest) = 0"))
        going = found.where("size(_rest) > 0")
    return whole.drop("_rest")


def template_verdicts(labelled: DataFrame) -> DataFrame:
    """(host, template, rejected, purity) from rows (host, template, parent, ruled)."""
    counts = (F.count("ruled").alias("labels"), F.count_if(F.col("ruled") == "block").alias("blocked"))
    branches = stored(labelled.groupBy("host", "template", "parent").agg(*counts), "url_templates")
    sums = (F.sum("labels").alias("p_labels"), F.sum("blocked").alias("p_blocked"))
    smooth = lambda blocked, labels, prior: (blocked + PRIOR_LABELS * prior) / (labels + PRIOR_LABELS)
    corpus = branches.agg(*sums).select(smooth(F.coalesce("p_blocked", F.lit(0)), F.coalesce("p_labels", F.lit(0)), F.lit(0.5)).alias("overall"))
    shared = branches.groupBy("template").agg(*sums).crossJoin(corpus)  # one row
    shared = shared.select("template", smooth(F.col("p_blocked"), F.col("p_labels"), F.col("overall")).alias("prior"))
    parents = branches.groupBy("host", "parent").agg(*sums)
    share = F.col("p_blocked") / F.greatest("p_labels", F.lit(1))
    error = F.sqrt(share * (1 - share) / F.greatest("labels", F.lit(1)))
    alike = F.abs(F.col("blocked") / F.greatest("labels", F.lit(1)) - share) <= DISTINCT * error
    compared = branches.join(parents, ["host", "parent"]).withColumn("alike", (F.col("labels") > 0) & alike)
    merged = compared.where("alike").groupBy("host", "parent").agg(F.sum("labels").alias("m_labels"), F.sum("blocked").alias("m_blocked"))
    pooled = lambda c: F.when(F.col("alike"), F.col(f"m_{c}")).otherwise(F.col(c))
    return (
        compared.join(merged, ["host", "parent"], "left").join(shared, "template")
        .withColumn("purity", smooth(pooled("blocked"), pooled("labels"), F.col("prior")))
        .select("host", "template", "parent", "purity", (F.col("purity") > 0.5).alias("rejected"))
    )


def judged_urls(pages: DataFrame, url: str = "url", rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """``pages`` with host, path, rule, template, purity and verdict (allow or block).

    A rule decides where one fits, else the url's template. Null urls and those without a
    scheme have an empty host and path and are judged together. Repeated rows get the same
    verdict. Columns of ``pages`` may have any names; the result holds them in ``row``.
    """
    host, path = url_parts(F.col(url))
    parts = pages.select(F.struct(*pages.columns).alias("row"), host.alias("host"), path.alias("path"))
    ruled = stored(with_templates(with_rules(parts, rules)), "ruled_urls")
    verdicts = template_verdicts(ruled)
    own = F.when(F.col("rejected"), "block").otherwise("allow")
    return ruled.join(verdicts, ["host", "template", "parent"]).select(
        "row", "host", "path", "rule", "template", "purity", F.coalesce("ruled", own).alias("verdict"))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page's url."""
    pages = judged_urls(corpus_table(spark, tables_dir, "pages").select("page_id", "url"))
    return pages.select("row.page_id", "host", "path", "rule", "verdict", "template", "purity")
