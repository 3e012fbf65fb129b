"""Passage removal against a plain search over all windows."""

import random

import numpy as np
import pytest

from mailsift.llm import substrings
from mailsift.llm.suffix_automaton import SuffixAutomaton
from mailsift.llm.word_windows import word_hashes


def rows():
    rng = random.Random(11)
    text = lambda n, k=10**6: [f"é{rng.randrange(k)}" for _ in range(n)]
    passage, common = text(70), text(55)
    docs = [None, "", "short text", " ".join(text(49))]
    docs += [" ".join(text(rng.randrange(0, 60)) + part + text(rng.randrange(0, 60))) for part in [passage, passage[:50], passage[5:54], common, passage] * 4]
    docs += ["one " * 200, "one " * 90, "one " * 49, " ".join(text(400, 3)), " ".join((common + text(3)) * 3)]
    base = text(300)
    docs += ["\n".join([*base[:i], "changed", *base[i + 1 :]]) for i in range(0, 300, 40)] + [" ".join(base), "\t".join(base)]
    data = [(i * 2, t, "x") for i, t in enumerate(docs)]
    rng.shuffle(data)
    return [*data, data[0], (10, data[5][1], "x"), (None, " ".join(base), "x"), (None, " ".join(text(60) + base[:60]), "x")]


def expected(data, window):
    order = lambda d: float("inf") if d is None else d
    first = {}
    for doc_id, text, _ in data:
        words = (text or "").split()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            first[key] = min(order(doc_id), first.get(key, float("inf")))
    for doc_id, text, _ in data:
        words = (text or "").split()
        gone = {j for i in range(len(words) - window + 1) if first[tuple(words[i : i + window])] < order(doc_id) for j in range(i, i + window)}
        yield str(doc_id), len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.mark.parametrize(("window", "crowded"), [(50, substrings.CROWDED), (50, 3), (7, 10)])
def test_removed_words_match_a_plain_search(spark, window, crowded):
    data = rows()
    docs = spark.createDataFrame(data, "doc_id long, text string, row string").repartition(4)
    got = [(str(r.doc_id), r.n_words, r.n_removed, r.kept) for r in substrings.remove_repeats(docs, window, crowded).collect()]
    assert sorted(got) == sorted(expected(data, window))


def test_empty_table(spark):
    assert substrings.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_matching_statistics():
    rng = random.Random(2)
    known, automaton = [[rng.randrange(3) for _ in range(40)] for _ in range(5)], SuffixAutomaton()
    for words in known:
        automaton.add(words)
    runs = {tuple(w[i:j]) for w in known for i in range(40) for j in range(i + 1, 41)}
    query = [rng.randrange(4) for _ in range(300)]
    longest = [max((n for n in range(1, i + 2) if tuple(query[i + 1 - n : i + 1]) in runs), default=0) for i in range(300)]
    assert list(automaton.matches(query)) == longest


def test_words_hash_by_content():
    texts = [b"a b\tc", None, b" ", b"c a" + b"x" * 5000, b"x" * 4096 + b"y" + b"x" * 4095, b"y" + b"x" * 8191, b"b" * 2_000_000 + b" a"]
    hashes = [h.tolist() for h in word_hashes(texts)]
    assert [len(h) for h in hashes] == [3, 0, 0, 2, 1, 1, 2]
    assert hashes[0][0] == hashes[6][1] and hashes[0][2] == hashes[3][0]
    assert len(np.unique(sum(hashes, []))) == 7
