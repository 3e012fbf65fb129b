"""Results that must not follow the session's time zone, and mail in Latin-1."""

from pyspark.sql import functions as F

from mailsift.operators import metrics
from mailsift.plans import mail, runs
from mailsift.sinks.metrics_csv import read_metrics_csv
from mailsift.sources import mail as sources
from tests import reference_python as P


def test_quarters_and_months_follow_utc(spark, tiny):
    found = []
    for zone in ("UTC", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            found.append([sorted(map(tuple, job(spark, tiny).collect())) for job in (mail.mailbox_monthly_landings, lambda s, r: mail.reset_on_epoch(s, r).select("seq", "epoch"))])
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found[0] == found[1]


def test_quarterly_curves_cover_the_same_predictions(spark, tiny, tmp_path):
    curve = mail.classify_mailboxes_bayes_by_quarter(spark, tiny).cache()
    pairs = mail.reset_on_epoch(spark, tiny).select("seq", "epoch")
    assert sorted(map(tuple, curve.select("seq", "epoch").collect())) == sorted(map(tuple, pairs.collect()))
    right, before = {}, 0
    seqs = sorted(r.seq for r in curve.collect())
    for r in sorted(mail.classify_mailboxes_bayes(spark, tiny, str(tmp_path / "out")).collect(), key=lambda r: r.n):
        now = round(r.accuracy * r.n)
        right[seqs[r.n - 1]], before = now - before, now
    for epoch in range(1, 5):
        rows = sorted((r for r in curve.collect() if r.epoch == epoch), key=lambda r: r.n)
        assert [r.n for r in rows] == list(range(1, len(rows) + 1))
        assert all(abs(r.accuracy - sum(right[x.seq] for x in rows[: r.n]) / r.n) < 1e-9 for r in rows)
    assert spark.read.parquet(str(tmp_path / "out" / "vocabulary")).count() >= 200
    assert read_metrics_csv(spark, str(tmp_path / "out" / "curves")).count() == len(seqs)


def test_kappa_of_billions_of_rows(spark):
    n = 4 * 10**9
    row = spark.createDataFrame([(2 * n, n, n, n, n, n // 2, n // 2, 2)], "n long, p0 long, p1 long, a0 long, a1 long, d0 long, d1 long, k int")
    scores = metrics.scores_from_counts(row, [], 2).first()
    assert (scores.accuracy, scores.kappa) == (0.5, 0.0)


def test_short_curve(spark, tiny):
    every = runs.learning_curve(spark, tiny).where(F.col("n") % 50 == 0)
    assert sorted(map(tuple, runs.learning_curve_every(spark, tiny).collect())) == sorted(map(tuple, every.collect()))


def test_no_letter_is_lost(spark, odd):
    files = {i: r for i, r in P.distinct_landings(odd).items() if r["content"] is not None}
    rows = sources.read_mail_latin1_fallback(spark, odd).collect()
    assert len(rows) == len(files) and len({r.charset for r in rows}) == 2
    for r in rows:
        try:
            text, charset = files[r.file_id]["content"].decode(), "UTF-8"
        except UnicodeDecodeError:
            text, charset = files[r.file_id]["content"].decode("latin-1"), "ISO-8859-1"
        assert (r.charset, r.body) == (charset, P.strip_headers(text))
