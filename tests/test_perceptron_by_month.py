"""The monthly perceptron against a single-machine model, under another time zone than UTC."""

import datetime
from collections import defaultdict

import numpy as np
import pytest

from mailsift.plans import mail
from tests import reference_models as M
from tests import reference_python as P
from tests.compare import assert_same_rows


def sigmoid(z):
    return 1 / (1 + np.exp(-z))


def rows_of(root, labels):
    stops = P.english_stop_words(root)
    by_label = defaultdict(list)
    for path, r in P.current_files(root).items():
        if r["content"] is not None and path.split("/")[0] in labels:
            by_label[path.split("/")[0]].append(r)
    rows = []
    for i, label in enumerate(labels):
        for rank, r in enumerate(sorted(by_label[label], key=lambda r: (r["landed_at"], r["file_id"]))):
            tokens = [t for t in P.tokenize(P.strip_headers(P.decode(r["content"]))) if t not in stops]
            landed = r["landed_at"]
            rows.append({"seq": rank * len(labels) + i, "label_id": i, "tokens": tokens, "month": datetime.date(landed.year, landed.month, 1)})
    return sorted(rows, key=lambda r: r["seq"])


def expected(root, e):
    labels = list(e["labels"])
    rows = rows_of(root, labels)
    warm = e["warmup_per_label"] * len(labels)
    vocab = M.fit_vocab(rows, warm, e["words_to_keep"])
    x = np.zeros((len(rows), len(vocab) + 1))
    x[:, -1] = 1
    for i, counts in enumerate(M.vectors(rows, vocab)):
        for t, value in M.unit(counts).items():
            x[i, t] = value
    y = np.array([r["label_id"] for r in rows])
    w = np.zeros((len(labels), len(vocab) + 1))
    for month in sorted({r["month"] for r in rows}):
        at = [i for i, r in enumerate(rows) if r["month"] == month]
        h = sigmoid(x[at] @ w.T)
        votes = np.round(h / h.sum(axis=1, keepdims=True), 9)
        pred = votes.argmax(axis=1)
        yield from ((e["experiment_id"], rows[i]["seq"], month, int(y[i]), v.tolist(), int(p)) for i, v, p in zip(at, votes, pred))
        learn = [i for i, p in zip(at, pred) if e["online"] or i < warm or p == y[i]]
        for _ in range(20 if learn else 0):
            h = sigmoid(x[learn] @ w.T)
            w += 10 * ((np.eye(len(labels))[y[learn]] - h) * h * (1 - h)).T @ x[learn] / len(learn)


@pytest.mark.parametrize("zone", ["Asia/Tokyo"])
def test_perceptron_by_month(spark, odd, zone):
    runs = [e for e in P.table(odd, "experiments") if e["learner"] == "perceptron"]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert_same_rows(mail.perceptron_by_month(spark, odd), [row for e in runs for row in expected(odd, e)])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
