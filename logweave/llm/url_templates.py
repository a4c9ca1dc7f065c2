"""Allowing and blocking pages by URL: fixed rules first, learned path templates for the rest.

The paths of each host form a tree of segments.  Segments that vary become
wildcards, and sibling branches whose labelled pages are blocked at rates that
don't differ significantly are merged, from the leaves up.  A template is
rejected when most of its labelled pages are blocked, smoothed by the same
template on other hosts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.session import checkpoint_dir
from logweave.sources.tables import read_table

# Host suffix with path prefix, and what happens to the pages it fits.
RULES = (
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
)

# A segment stays literal if more than this share of its host's other pages, or
# of all pages, have it at its place; others are wildcards.
LITERAL_SHARE = 0.05
# Branches differ if their rates are this many standard errors apart.
SIGNIFICANT = 1.96
# Pages that a prior rate counts for.
SMOOTHING = 5.0
REJECT_ABOVE = 0.5

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?`` or ``#``, A to Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _UPPER.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of ``rules`` that fits, as a struct with ``rule`` and ``verdict``, or null.

    A rule fits its host and all subdomains where the path starts with the rule's.
    """
    fitting = F.lit(None)
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        fitting = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
                         ).otherwise(fitting)
    return fitting


def path_templates(paths: DataFrame) -> DataFrame:
    """``(host, path, template)``: the path with its variable segments as ``*``.

    ``paths`` has one row per ``host`` and ``path``, with its number of ``pages``.
    """
    segments = paths.select(
        "host", "path", "pages", F.posexplode(F.split("path", "/")).alias("place", "segment"))
    on_host = segments.groupBy("host", "place", "segment").agg(F.sum("pages").alias("pages"))
    anywhere = on_host.groupBy("place", "segment").agg(F.sum("pages").alias("pages_anywhere"))
    totals = on_host.groupBy("host", "place").agg(F.sum("pages").alias("total"))
    places = totals.groupBy("place").agg(F.sum("total").alias("total_anywhere"))
    # Both sides of the join below are then shuffled, so that a host with very
    # many pages can be split.
    literal = (
        on_host.join(anywhere.join(places, "place"), ["place", "segment"]).join(totals, ["host", "place"])
        .where((F.col("pages_anywhere") > LITERAL_SHARE * F.col("total_anywhere")) | (F.col("segment") == "")
               | (F.col("pages") - 1 > LITERAL_SHARE * (F.col("total") - 1)))
        .select("host", "place", "segment", F.lit(True).alias("literal")).checkpoint()
    )
    named = segments.join(literal, ["host", "place", "segment"], "left").withColumn(
        "segment", F.when(F.col("literal"), F.col("segment")).otherwise(F.lit("*")))
    return named.groupBy("host", "path").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "segment"))),
                                 lambda s: s["segment"]), "/").alias("template"))


def _difference(bad: Column, seen: Column, all_bad: Column, all_seen: Column) -> Column:
    """Standard errors between a branch's rate and its siblings'; null if either has no labels."""
    others, rate = all_seen - seen, all_bad / all_seen
    error = F.sqrt(rate * (1 - rate) * (1 / seen + 1 / others))
    apart = F.abs(bad / seen - (all_bad - bad) / others)
    return F.when((seen > 0) & (others > 0), F.when(error > 0, apart / error).otherwise(F.lit(0.0)))


def merge_branches(templates: DataFrame) -> DataFrame:
    """Add ``merged``: the template with the last literal segments given up that tell no rates apart.

    Each step merges branches one segment further up, so there are no more steps
    than a path has segments.
    """
    rows = templates.withColumn("merged", F.col("template"))
    while True:
        # The branch point: the last literal segment given up.
        nodes = rows.groupBy("host", "merged").agg(
            F.sum("bad").alias("node_bad"), F.sum("labelled").alias("node_labelled")
        ).withColumn("above", F.regexp_replace("merged", r"[^/*]+((/\*?)*)$", "*$1"))
        points = nodes.groupBy("host", "above").agg(
            F.sum("node_bad").alias("all_bad"), F.sum("node_labelled").alias("all_labelled"))
        differs = _difference(*map(F.col, ("node_bad", "node_labelled", "all_bad", "all_labelled")))
        steps = nodes.join(points, ["host", "above"]).where(
            (differs < SIGNIFICANT) & (F.col("above") != F.col("merged"))).select("host", "merged", "above").checkpoint()
        if steps.isEmpty():
            return rows
        rows = rows.join(steps, ["host", "merged"], "left").withColumn(
            "merged", F.coalesce("above", "merged")).select(*templates.columns, "merged").checkpoint()


def template_verdicts(templates: DataFrame) -> DataFrame:
    """``(host, template, merged, rate, verdict)`` for every template of every host.

    ``templates`` has one row per ``host`` and ``template`` with its ``labelled``
    pages and how many of them are ``bad``.
    """
    rows = merge_branches(templates)
    own = rows.groupBy("host", "merged").agg(F.sum("bad").alias("own_bad"), F.sum("labelled").alias("own_labelled"))
    anywhere = rows.groupBy("merged").agg(F.sum("bad").alias("any_bad"), F.sum("labelled").alias("any_labelled"))
    bad, labelled = templates.agg(F.sum("bad"), F.sum("labelled")).first()
    overall = (bad or 0) / max(1, labelled or 0)
    prior = (F.col("any_bad") + SMOOTHING * overall) / (F.col("any_labelled") + SMOOTHING)
    rate = (F.col("own_bad") + SMOOTHING * prior) / (F.col("own_labelled") + SMOOTHING)
    return (
        rows.select("host", "template", "merged").join(own, ["host", "merged"]).join(anywhere, "merged")
        .select("host", "template", "merged", rate.alias("rate"),
                F.when(rate > REJECT_ABOVE, "block").otherwise("allow").alias("verdict"))
    )


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
               rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """``(id, host, path, rule, verdict, template, rate)`` for every row of ``pages``.

    Pages that a rule fits get the rule's verdict, and label the templates for
    the others.  Null URLs and URLs without ``://`` have an empty host and path
    and are judged like any other.  Repeated rows each keep their row.
    """
    checkpoint_dir(pages.sparkSession)
    parts = pages.select(F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"),
                         path_of(F.col(url_col)).alias("path"))
    counted = parts.groupBy("host", "path").agg(F.count(F.lit(1)).alias("pages")).withColumn(
        "fitting", longest_rule(F.col("host"), F.col("path"), rules)).checkpoint()
    templates = counted.join(path_templates(counted), ["host", "path"]).checkpoint()
    labelled = F.col("fitting").isNotNull()
    verdicts = template_verdicts(templates.groupBy("host", "template").agg(
        F.sum(F.when(labelled, F.col("pages")).otherwise(0)).alias("labelled"),
        F.sum(F.when(F.col("fitting.verdict") == "block", F.col("pages")).otherwise(0)).alias("bad")).checkpoint())
    judged = templates.join(verdicts, ["host", "template"]).select(
        "host", "path", "fitting.rule", F.coalesce("fitting.verdict", "verdict").alias("verdict"),
        F.col("merged").alias("template"), "rate").checkpoint()
    return parts.join(judged, ["host", "path"]).select(
        "id", "host", "path", "rule", "verdict", "template", "rate")


def url_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return judge_urls(read_table(spark, tables_dir, "pages")).withColumnRenamed("id", "page_id")
