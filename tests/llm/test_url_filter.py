"""URL parts and rules by hand-worked cases; the filter cascade against sets."""

from pyspark.sql import functions as F

from mailsift.llm import url_filter

RULES = [url_filter.Rule("net/", "block"), url_filter.Rule("example.net/en/", "allow"), url_filter.Rule("org/fr/", "allow")]
URLS = {  # url: host, path, rule, verdict
    None: ("", "", None, "allow"),
    "no scheme/": ("", "", None, "allow"),
    "http://A.Example.NET/en/x?y=/z#t": ("a.example.net", "/en/x", "example.net/en/", "allow"),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
    "http://net": ("net", "", None, "allow"),
    "x://É.org/fr/://\n/b": ("É.org", "/fr/://\n/b", "org/fr/", "allow"),
    "https://h.com?x=/fr/": ("h.com", "", None, "allow"),
    "https://h.com/listed#now": ("h.com", "/listed", None, "block"),
}


def test_parts_rules_and_list(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)] * 2, "page_id long, url string, key string")
    listed = spark.createDataFrame([("h.com/listed",), ("not/seen",), (None,), ("net/",)], "key string")
    for limit in (url_filter.MAX_BYTES, 4):  # the second takes several cascades
        rows = url_filter.judge_urls(pages, RULES, listed, limit).collect()
        assert {(r.page_id, r.host, r.path, r.rule, r.verdict) for r in rows} == {(i, *v) for i, v in enumerate(URLS.values())}
        assert len(rows) == 2 * len(URLS)


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(30_000).select(F.concat(F.lit("k"), "id").alias("key"))
    listed = universe.where("key like '%7' or key like '%13'")
    (cascade,) = url_filter.build_cascades(universe, listed)
    assert len(cascade.levels) > 2
    wrong = universe.where(cascade.has(F.col("key")) != F.expr("key like '%7' or key like '%13'"))
    assert wrong.count() == 0
    assert sum(level.size for level in cascade.levels) < 30_000 * 4


def test_a_long_list_takes_several_exact_cascades(spark):
    universe = spark.range(3000).select(F.concat(F.lit("http://h/k"), "id").alias("url"), F.col("id").alias("page_id"))
    listed = universe.where("url like '%7'").select(F.concat(*url_filter.address(F.col("url"))).alias("key"))
    assert len(url_filter.build_cascades(universe.select(F.col("url").alias("key")), listed, 80)) > 2
    assert url_filter.judge_urls(universe, [], listed, 80).where("(verdict = 'block') != (path like '%7')").count() == 0


def test_empty_list_and_empty_table(spark):
    universe = spark.createDataFrame([("a",), (None,)], "key string")
    assert [r[0] for r in universe.select(url_filter.build_cascades(universe, universe.limit(0))[0].has(F.col("key"))).collect()] == [False, False]
    pages = spark.createDataFrame([], "page_id long, url string")
    assert url_filter.judge_urls(pages, RULES, universe.limit(0)).count() == 0
