"""Language, quality and URL classifiers: held-out accuracy, rules and odd rows."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import functions as F

from logweave.llm import language_id, quality, url_templates
from tests.llm.conftest import documents


def test_languages_of_held_out_documents(spark, corpus):
    found = language_id.language_job(spark, corpus).toPandas()
    docs = pd.read_parquet(f"{corpus}/documents.parquet")[["doc_id", "lang"]]
    both = found.merge(docs, on="doc_id")
    unseen = both[both.held_out]
    assert len(found) == len(docs) and len(unseen) > 200
    assert (unseen.lang_pred == unseen.lang).mean() > 0.97
    assert found.score.between(0, 1).all()


def test_languages_of_odd_rows(spark, odd_rows):
    docs = documents(spark, odd_rows)
    found = language_id.predict_languages(docs, language_id.fit_languages(docs)).collect()
    assert len(found) == len(odd_rows)
    assert {r.id for r in found if r.lang == "und"} == {3, 4, 5, 8, None}
    assert {r.lang for r in found} == {"und", "en", "de"}
    untrained = language_id.fit_languages(docs.limit(0))
    assert {r.lang for r in language_id.predict_languages(docs, untrained).collect()} == {"und"}


def test_quality_of_held_out_documents(spark, corpus):
    found = quality.quality_job(spark, corpus).toPandas()
    both = found.merge(pd.read_parquet(f"{corpus}/labels.parquet"), on="doc_id")
    unseen = both[both.held_out]
    assert len(unseen) > 50 and found.score.between(0, 1).all()
    assert (unseen.predicted == unseen.quality).mean() > 0.93
    assert ((found.score >= 0.3) == found.predicted).all()


def test_quality_of_odd_rows(spark, odd_rows):
    docs = documents(spark, odd_rows)
    labels = spark.createDataFrame([(1, 1), (7, 0), (7, 1), (None, 1), (2, None)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    assert quality.score_quality(docs, model).where("score between 0 and 1").count() == len(odd_rows)
    kept = quality.keep_good(docs, model)
    assert kept.columns == docs.columns and kept.count() <= len(odd_rows)
    untrained = quality.fit_quality(docs, labels.limit(0))
    assert quality.keep_good(docs, untrained).count() == len(odd_rows)


def plain_parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.split("[/?#]", rest)[0]
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), re.split("[?#]", rest[len(host):])[0]


def plain_rule(host, path):
    fitting = [(len(rule), rule, verdict) for rule, verdict in url_templates.RULES
               for name, _, start in [rule.partition("/")]
               if (host == name or host.endswith("." + name)) and path.startswith("/" + start)]
    return max(fitting)[1:] if fitting else None


def test_urls_follow_the_longest_rule(spark, corpus):
    pages = dict(pd.read_parquet(f"{corpus}/pages.parquet")[["page_id", "url"]].itertuples(index=False))
    found = url_templates.url_filter_job(spark, corpus).collect()
    assert len(found) == len(pages)
    for r in found:
        assert (r.host, r.path) == plain_parts(pages[r.page_id])
        rule = plain_rule(r.host, r.path)
        assert (r.rule, r.verdict) == rule if rule else r.rule is None and r.verdict in ("allow", "block")


def test_templates_learn_from_labelled_pages(spark):
    # Made-up addresses: rules decide /spam/ and /news/ on one host, templates the same paths elsewhere.
    rules = (("a.test/spam/", "block"), ("a.test/news/", "allow"))
    urls = [f"http://{h}.test/{p}/{n}" for h in "abc" for p in ("spam", "news") for n in range(30)]
    urls += [None, "", "no scheme", "http://A.test", "http://a.test?x=/spam/", "http://b.test/spam/1"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = url_templates.judge_urls(pages, rules=rules).collect()
    assert len(found) == len(urls)
    for r in found:
        if r.path.startswith("/spam/"):
            assert r.verdict == "block"
        if r.path.startswith("/news/"):
            assert r.verdict == "allow"
    assert url_templates.judge_urls(pages.limit(0)).count() == 0


def test_templates_stay_the_same_on_more_hosts(spark):
    # Made-up addresses: /item/ is on every host, the numbers and one host's /blog/ are not.
    def pages(copies):
        urls = [f"http://h{host}-{copy}.example/{'blog' if host == 3 else 'item'}/{host * 100 + n}"
                for copy in range(copies) for host in range(12) for n in range(12)]
        return spark.createDataFrame([*enumerate(urls)], "page_id long, url string")

    def templates(copies):
        found = url_templates.path_templates(pages(copies).select(
            url_templates.host_of(F.col("url")).alias("host"), url_templates.path_of(F.col("url")).alias("path"),
            F.lit(1).alias("pages"))).collect()
        return {(r.host, r.path): r.template for r in found if r.host.endswith("-0.example")}

    url_templates.checkpoint_dir(spark)
    few = templates(1)
    assert few == templates(10)
    assert set(few.values()) == {"/item/*", "/blog/*"}


def test_branches_merge_up_to_where_rates_differ(spark):
    rows = [("h", f"/{top}/{middle}/{leaf}", 40, 40 if top == "ads" else 0)
            for top in ("ads", "news", "maps") for middle in ("a", "b") for leaf in ("x", "y")]
    found = url_templates.merge_branches(spark.createDataFrame(rows, "host string, template string, labelled long, bad long"))
    merged = {r.template: r.merged for r in found.collect()}
    assert merged["/ads/a/x"] == merged["/ads/b/y"] == "/ads/*/*"
    assert merged["/news/a/x"] != merged["/ads/a/x"]


def test_a_small_dictionary_has_text_from_all_over():
    pieces = [f"{n:04d}".encode() * 256 for n in range(500)]
    model = quality._dictionary(pieces[:3])
    assert all(piece[:4] in model for piece in pieces[:3])
