"""Mailbox learners on the odd tables against sequential single-machine models."""

import pytest

from mailsift.plans import mail
from tests import reference_models as M
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def model(odd):
    rows, labels = M.mail_rows(odd)
    vocab = M.fit_vocab(rows, 15 * len(labels), 200)
    return rows, labels, vocab, M.vectors(rows, vocab)


def test_fit_vocabulary(spark, odd, model):
    rows, labels, vocab, _ = model
    from collections import Counter

    counts = Counter(t for r in rows[: 15 * len(labels)] for t in r["tokens"])
    assert_same_rows(mail.fit_vocabulary(spark, odd), [(t, i, counts[t]) for t, i in vocab.items()])


def test_vectorize(spark, odd, model):
    rows, _, _, vecs = model
    assert_same_rows(mail.vectorize(spark, odd), [(r["seq"], r["label_id"], v) for r, v in zip(rows, vecs)])


def test_classify_mailboxes_bayes(spark, odd, model):
    rows, labels, vocab, vecs = model
    nb = M.Multinomial(len(labels), len(vocab))
    preds = []
    for r, x in zip(rows, vecs):
        preds.append((M.argmax(nb.votes(x)), r["label_id"]))
        nb.learn(x, r["label_id"])
    exp = [c + (r["label"],) for c, r in zip(M.curve(preds, len(labels)), rows)]
    assert_same_rows(mail.classify_mailboxes_bayes(spark, odd), exp)


def test_tune_words_to_keep(spark, odd, model):
    rows, labels, _, _ = model
    expected = []
    for words in (5, 50, 100000):
        vocab = M.fit_vocab(rows, 15 * len(labels), words)
        nb = M.Multinomial(len(labels), len(vocab))
        preds = []
        for r, x in zip(rows, M.vectors(rows, vocab)):
            preds.append((M.argmax(nb.votes(x)), r["label_id"]))
            nb.learn(x, r["label_id"])
        expected.append((words, len(vocab), *M.curve(preds, len(labels))[-1]))
    assert_same_rows(mail.tune_words_to_keep(spark, odd, (5, 50, 100000)), expected)


def test_nb_multinomial_score_and_train(spark, odd, model):
    rows, labels, vocab, vecs = model
    b = 15 * len(labels)
    nb = M.Multinomial(len(labels), len(vocab))
    for r, x in zip(rows[:b], vecs[:b]):
        nb.learn(x, r["label_id"])
    assert_same_rows(mail.nb_multinomial_score(spark, odd), [(r["seq"], nb.votes(x)) for r, x in zip(rows, vecs)])
    full = M.Multinomial(len(labels), len(vocab))
    for r, x in zip(rows, vecs):
        full.learn(x, r["label_id"])
    exp = [(c, None, full.n[c]) for c in range(len(labels))] + [(c, t, v) for (c, t), v in full.nt.items() if v > 0]
    assert_same_rows(mail.nb_multinomial_train(spark, odd), exp)


def test_nb_gaussian(spark, odd, model):
    rows, labels, vocab, vecs = model
    b = 15 * len(labels)
    votes = M.gaussian_votes(vecs[:b], [r["label_id"] for r in rows[:b]], vecs, len(labels), len(vocab))
    assert_same_rows(mail.nb_gaussian(spark, odd), [(r["seq"], v) for r, v in zip(rows, votes)])


def test_perceptron(spark, odd, model):
    rows, labels, vocab, vecs = model
    votes, w = M.perceptron(rows, vecs, len(labels), len(vocab))
    exp = [(r["seq"], v, M.argmax(v)) for r, v in zip(rows, votes)]
    assert_same_rows(mail.prequential_perceptron(spark, odd), exp)
    k, v = len(labels), len(vocab)
    weights = [(c, None, w[c][v]) for c in range(k)] + [(c, t, w[c][t]) for c in range(k) for t in range(v) if w[c][t] != 0]
    assert_same_rows(mail.perceptron_train(spark, odd), weights)


def test_selective_training(spark, odd, model):
    rows, labels, vocab, vecs = model
    exp = M.selective(rows, vecs, len(labels), len(vocab), 15 * len(labels))
    assert_same_rows(mail.selective_training(spark, odd), exp)


def test_reset_on_epoch(spark, odd, model):
    rows, labels, _, _ = model
    assert_same_rows(mail.reset_on_epoch(spark, odd), M.reset_on_epoch(odd, rows, len(labels)))


def test_epochs_are_ranked_without_their_texts(spark, odd, monkeypatch):
    ranked, running_rank = [], mail.running_rank
    monkeypatch.setattr(mail, "running_rank", lambda df, *rest: ranked.append(df.columns) or running_rank(df, *rest))
    mail.reset_on_epoch(spark, odd)
    assert ranked and not {"tokens", "content"} & {c for columns in ranked for c in columns}
