"""Terms of mail counted where it is read, against plain counts, and what is shuffled for it."""

from pyspark.sql import functions as F

from mailsift.functions.text import tokenize
from mailsift.operators.features import Vocabulary, count_terms
from mailsift.plans import mail
from mailsift.plans.classify import featurize


def test_count_terms_of_each_row(spark):
    terms = spark.createDataFrame([("b", 1, 5), ("a", 0, 9), ("é", 2, 1)], "term string, term_id int, n long")
    rows = [(1, ["b", "x", "a", "b"]), (1, ["b", "x", "a", "b"]), (2, []), (3, None), (4, ["x"]), (5, ["é", "é"])]
    got = count_terms(spark.createDataFrame(rows, "id long, tokens array<string>").coalesce(1), "tokens", Vocabulary(terms, 3)).collect()
    assert [tuple(r) for r in got] == [(1, [0, 1], [1, 2]), (1, [0, 1], [1, 2]), (2, [], []), (3, [], []), (4, [], []), (5, [2], [2])]
    none = count_terms(spark.createDataFrame(rows, "id long, tokens array<string>"), "tokens", Vocabulary(terms.limit(0), 0)).collect()
    assert all(r["terms"] == [] and r["counts"] == [] for r in none)


def test_neither_texts_nor_single_terms_are_shuffled(spark, tiny):
    plan = mail.mail_features(spark, tiny).tc._jdf.queryExecution().optimizedPlan().toString()
    cached = plan[plan.index("InMemoryRelation") :]
    assert "Generate" not in cached and "first(content" not in cached


def test_mail_is_not_made_into_words_before_they_are_counted(spark, tiny):
    plan = mail.mail_features(spark, tiny).tc._jdf.queryExecution().optimizedPlan().toString()
    assert "MapInArrow" in plan and "regexp_extract_all" not in plan


def test_quarters_are_not_joined_to_the_scored_mail(spark, tiny):
    plan = mail.classify_mailboxes_bayes_by_quarter(spark, tiny)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan[: plan.index("InMemoryRelation")]


def test_whole_texts_are_split_like_tokens(spark):
    texts = ["A b,a;A\tc\r\nÉ'b' \"b\" (c)?!a.b:c", "a\fb a\x0bb a\u00a0b a-b", "", None, " .,", "é É a"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, body string")
    terms = spark.createDataFrame([(t, i, 1) for i, t in enumerate(["a", "a\fb", "b", "c", "é"])], "term string, term_id int, n long")
    whole = count_terms(rows.select("id", F.lower("body").alias("text")), "text", Vocabulary(terms, 5))
    tokens = count_terms(rows.select("id", tokenize("body").alias("tokens")), "tokens", Vocabulary(terms, 5))
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, tokens.collect()))
    assert [r["counts"] for r in whole.orderBy("id").collect()] == [[4, 4, 3, 1], [1], [], [], [], [1, 2]]


def test_terms_of_documents_are_counted_where_they_are_read(spark):
    rows = spark.createDataFrame([(i, "xy"[i % 2], f"the word {i % 3} the") for i in range(12)], "seq long, label string, body string")
    f = featurize(rows, ["x", "y"], 4, 10)
    known = {r["term"]: r["term_id"] for r in f.vocab.terms.collect()}
    assert {(r["seq"], r["x"]) for r in f.tc.where(F.col("term_id") == known["the"]).collect()} == {(i, 2) for i in range(12)}
    plan = f.tc._jdf.queryExecution().optimizedPlan().toString()
    assert "MapInArrow" in plan and "Join" not in plan[plan.index("InMemoryRelation") :]
